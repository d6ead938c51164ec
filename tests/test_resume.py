"""Resuming from saved state, checked against the sequential model.

Every key of the sf0.01 and odd logs is replayed one event at a time by
``model.judge_sequence``, starting from the key's row of the saved-state table
(or empty state); the distributed job must give the same verdict and shown
account for every message.
"""

from __future__ import annotations

from datetime import timezone

import pytest
from conftest import data_dir
from model import KeyState, judge_sequence

from cardauth.plans.authorize import authorize_from_saved_state
from cardauth.sources.inputs import read_auth_inputs, read_auth_state, table

DA, DT = "default-account-id", "default-transaction-id"


def _us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def _run_dates(rows):
    """Per message id, the latest ingestion date of its log partition so far."""
    dates, latest = {}, {}
    for r in sorted(rows, key=lambda r: (r.log_partition, r.log_offset)):
        day = r.ingested_at.date()
        latest[r.log_partition] = max(latest.get(r.log_partition, day), day)
        dates[(r.log_partition, r.log_offset)] = latest[r.log_partition]
    return dates


def _model_run(spark, folder, use_saved=True, by_day=False):
    """(verdict per message id, final state per key with events, saved rows by key)."""
    raw = read_auth_inputs(spark, table(folder, "auth_inputs")).collect()
    dates = _run_dates(raw)
    seen, by_key = set(), {}
    for r in raw:
        mid = (r.log_partition, r.log_offset)
        if mid in seen:
            continue
        seen.add(mid)
        acc, txn = r.account, r.transaction
        if acc is None and txn is None:
            continue
        if txn is not None and txn.time is None:
            continue
        ev = {}
        if acc is not None:
            ev["account"] = (
                bool(acc.active_card) if acc.active_card is not None else False,
                acc.available_limit if acc.available_limit is not None else 0,
            )
            key = acc.account_id if acc.account_id is not None else DA
        if txn is not None:
            ev["txn"] = (
                txn.transaction_id if txn.transaction_id is not None else DT,
                txn.account_id if txn.account_id is not None else DA,
                txn.merchant,
                txn.amount if txn.amount is not None else 0,
                _us(txn.time),
            )
            if acc is None:
                key = ev["txn"][1]
        order = (dates[mid], *mid) if by_day else (r.log_offset, r.log_partition)
        by_key.setdefault(key, []).append((order, mid, ev))

    saved = {}
    for s in read_auth_state(spark, table(folder, "auth_state")).collect():
        st = KeyState()
        if s.account is not None:
            st.account = (
                bool(s.account.active_card) if s.account.active_card is not None else False,
                s.account.available_limit if s.account.available_limit is not None else 0,
            )
        t = s.last_transaction
        if t is not None:
            st.last_txn = (
                t.transaction_id if t.transaction_id is not None else DT,
                t.account_id if t.account_id is not None else DA,
                t.merchant,
                t.amount if t.amount is not None else 0,
                _us(t.time),
            )
        if s.window_start is not None and s.window_count is not None:
            st.window = (_us(s.window_start), s.window_count)
        saved[s.account_id] = st

    out, final = {}, {}
    for key, events in by_key.items():
        events.sort(key=lambda e: e[0])
        verdicts, state = judge_sequence(
            [e[2] for e in events], state=saved.get(key) if use_saved else None
        )
        final[key] = state
        for (_, mid, _), (shown, codes) in zip(events, verdicts):
            out[mid] = (key, shown, tuple(codes))
    rows = {s.account_id: s for s in read_auth_state(spark, table(folder, "auth_state")).collect()}
    return out, final, rows


def _model_verdicts(spark, folder, use_saved=True):
    return _model_run(spark, folder, use_saved)[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumed_verdicts_match_the_sequential_model(spark, folder):
    sf = data_dir(folder)
    want = _model_verdicts(spark, sf)
    got = {}
    for r in authorize_from_saved_state(spark, sf).collect():
        shown = None if r.active_card is None else (r.active_card, r.available_limit)
        got[(r.log_partition, r.log_offset)] = (r.account_id, shown, tuple(r.violations))
    fresh = _model_verdicts(spark, sf, use_saved=False)
    assert any(fresh[k] != v for k, v in want.items())  # the saved state matters
    assert len(got) == len(want)
    mismatches = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert mismatches[:5] == []


def _saved_tuple(row):
    acc, t = row.account, row.last_transaction
    return (
        None if acc is None else (acc.active_card, acc.available_limit),
        None
        if t is None
        else (t.transaction_id, t.account_id, t.merchant, t.amount, None if t.time is None else _us(t.time)),
        None if row.window_start is None else _us(row.window_start),
        row.window_count,
    )

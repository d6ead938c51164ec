"""Estimates against exact values, within the errors that they promise."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from cardauth.plans.authorize import judge
from cardauth.plans.messages import approx_lag_quantiles
from cardauth.plans.reports import approx_distinct_keys_per_code, approx_distinct_merchants_per_day
from cardauth.plans.sketches import approx_top_merchants
from cardauth.sources.inputs import read_auth_inputs, table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark):
    """Folder, judged messages and distinct messages of one log."""
    folder = data_dir(request.param)
    raw = read_auth_inputs(spark, table(folder, "auth_inputs"))
    messages = {(r.log_partition, r.log_offset): r for r in raw.collect()}
    return folder, judge(raw).collect(), list(messages.values())


def test_distinct_accounts_by_code(spark, log):
    folder, judged, _ = log
    exact = defaultdict(set)
    for r in judged:
        for code in r.violations:
            exact[code].add(r.account_id)
    for r in approx_distinct_keys_per_code(spark, folder).collect():
        assert r.accounts == pytest.approx(len(exact[r.code]), rel=0.05, abs=0)


def test_distinct_merchants_by_day(spark, log):
    folder, judged, _ = log
    exact = defaultdict(set)
    for r in judged:
        if r.has_txn and r.merchant is not None:
            exact[r.time.date()].add(r.merchant)
    got = {r.txn_date: r.merchants for r in approx_distinct_merchants_per_day(spark, folder).collect()}
    assert got == pytest.approx({day: len(names) for day, names in exact.items()}, rel=0.05, abs=0)


def test_lag_quantiles_by_rank(spark, log):
    folder, _, messages = log
    lags = defaultdict(list)
    for r in messages:
        if r.transaction is not None and r.transaction.time is not None:
            lags[r.log_partition].append((r.ingested_at - r.transaction.time).total_seconds())
    got = approx_lag_quantiles(spark, folder).collect()
    assert {r.log_partition for r in got} == lags.keys()
    for r in got:
        known = sorted(lags[r.log_partition])
        for value, target in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = bisect_left(known, value - 1e-6), bisect_right(known, value + 1e-6)
            assert low < high
            assert low / len(known) <= target + 0.01 and high / len(known) >= target - 0.01


def test_top_merchants(spark, log):
    folder, judged, _ = log
    exact = Counter(r.merchant for r in judged if r.has_txn and r.merchant is not None)
    total = exact.total()
    got = {r.merchant: r.transactions for r in approx_top_merchants(spark, folder).collect()}
    assert len(got) <= 20
    assert {name for name, n in exact.items() if n > 0.02 * total} <= got.keys()
    for name, estimate in got.items():
        assert exact[name] >= 0.005 * total
        assert abs(exact[name] - estimate) <= 0.001 * total

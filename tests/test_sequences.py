"""Rule and sequence cases on small hand-built event logs.

A(active, limit) is an account record, T(merchant, amount, seconds[, id]) a
transaction that many seconds after a fixed base time. Expected verdicts are
listed per event; each sequence is also checked against the sequential model.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from model import judge_sequence
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardauth.functions import rules as R
from cardauth.operators.history import attach_history
from cardauth.plans.authorize import shown_account

BASE = datetime(2019, 2, 13, 10, 0, 0, tzinfo=timezone.utc)
DA, DT = "default-account-id", "default-transaction-id"

CODE = {
    "R1": "ACCOUNT_ALREADY_INITIALIZED",
    "R2": "ACCOUNT_NOT_INITIALIZED",
    "R3": "CARD_NOT_ACTIVE",
    "R4": "INSUFFICIENT_LIMIT",
    "R5": "HIGH_FREQUENCY_SMALL_INTERVAL",
    "R6": "DOUBLED_TRANSACTION",
}

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("has_account", T.BooleanType()),
        T.StructField("has_txn", T.BooleanType()),
        T.StructField("active_card", T.BooleanType()),
        T.StructField("available_limit", T.IntegerType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("txn_account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
    ]
)


def A(active, limit, key=DA):
    return {"key": key, "account": (active, limit)}


def Tx(merchant, amount, seconds, tid=DT, key=DA):
    return {"key": key, "txn": (tid, key, merchant, amount, seconds)}


def both(a, t):
    return {"key": a["key"], "account": a["account"], "txn": t["txn"]}


def _rows(events):
    rows = []
    for i, ev in enumerate(events):
        acc = ev.get("account")
        txn = ev.get("txn")
        rows.append(
            (
                ev["key"],
                i,
                acc is not None,
                txn is not None,
                acc[0] if acc else None,
                acc[1] if acc else None,
                txn[0] if txn else None,
                txn[1] if txn else None,
                txn[2] if txn else None,
                txn[3] if txn else None,
                BASE + timedelta(seconds=txn[4]) if txn else None,
            )
        )
    return rows


def judge_events(spark, events, interval_s=120, max_txns=3, **kw):
    df = spark.createDataFrame(_rows(events), EVENT_SCHEMA)
    ctx = attach_history(df, ["seq"], interval_s=interval_s, **kw)
    active, limit = shown_account()
    out = (
        ctx.withColumn("violations", R.violations(R.default_rules(interval_s, max_txns)))
        .select("seq", "violations", active.alias("a"), limit.alias("l"))
        .orderBy("seq")
        .collect()
    )
    return [(list(r.violations), None if r.a is None else (r.a, r.l)) for r in out]


def model_verdicts(events, interval_s=120, max_txns=3):
    by_key: dict = {}
    out = [None] * len(events)
    for i, ev in enumerate(events):
        by_key.setdefault(ev["key"], []).append((i, ev))
    for evs in by_key.values():
        conv = []
        for _, ev in evs:
            c = {}
            if "account" in ev:
                c["account"] = ev["account"]
            if "txn" in ev:
                tid, acct, merchant, amount, s = ev["txn"]
                c["txn"] = (tid, acct, merchant, amount, round(s * 1_000_000))
            conv.append(c)
        verdicts, _ = judge_sequence(conv, interval_s, max_txns)
        for (i, _), (shown, codes) in zip(evs, verdicts):
            out[i] = (codes, shown)
    return out


def expect(spec: str):
    """'-; R3 R4; R1' as lists of codes."""
    out = []
    for part in spec.split(";"):
        part = part.strip()
        out.append([] if part == "-" else [CODE[c] for c in part.split()])
    return out


SEQUENCES = {
    # The reference's stateful cases.
    "M1": ([A(True, 1), Tx("test", 1, 0)], "-; -"),
    "M2": ([Tx("test", 10, 0), A(True, 1)], "R2; -"),
    "M3": ([A(False, 1), Tx("test", 10, 0), Tx("test", 10, 0)], "-; R3 R4; R3 R4 R6"),
    "M4": (
        [A(False, 1)] + [Tx("test", 19, 0)] * 4,
        "-; R3 R4; R3 R4 R6; R3 R4 R6; R3 R4 R5 R6",
    ),
    "M5": ([A(True, 10), Tx("test", 10, 0), A(True, 10)], "-; -; R1"),
    # Edge cases.
    "X1": ([A(True, 100), Tx("a", 80, 0), Tx("b", 80, 1)], "-; -; -"),
    "X2": (
        [Tx("a", 1, 0), Tx("a", 1, 1), Tx("b", 1, 2), A(True, 9), Tx("b", 1, 3)],
        "R2; R2 R6; R2; -; R5 R6",
    ),
    "X3": ([A(True, 10), A(False, 99), Tx("a", 50, 0)], "-; R1; R4"),
    "X4": (
        [A(True, 9)] + [Tx(m, 1, s) for m, s in zip("abcdef", [0, 118, 119, 120, 121, 122])],
        "-; -; -; -; -; -; -",
    ),
    "X5": (
        [A(True, 9)] + [Tx(m, 1, s) for m, s in zip("abcd", [100, 110, 130, 219.999])],
        "-; -; -; -; R5",
    ),
    "X6": ([A(True, 9), Tx("a", 1, 0), Tx("a", 1, 120), Tx("a", 1, 239.999)], "-; -; -; R6"),
    "X7": (
        [A(True, 9), Tx("a", 1, 9000), Tx("b", 1, 9001), Tx("c", 1, 9002), Tx("c", 1, 0), Tx("c", 1, 9003)],
        "-; -; -; -; R5 R6; R5",
    ),
    "X8": ([A(True, 9), Tx("a", 1, 0), Tx("b", 1, 1), Tx("a", 1, 2)], "-; -; -; -"),
    "X9": ([A(True, 9), Tx("a", 1, 0), Tx("a", 1, 100), Tx("a", 1, 200)], "-; -; R6; R6"),
    "X10": (
        [A(True, 9), Tx("a", 1, 0, "x"), Tx("a", 1, 1, "y"), Tx("a", 1, 2, "y")],
        "-; -; -; R6",
    ),
    "X11": ([A(True, 9), Tx(None, 1, 0), Tx(None, 1, 1)], "-; -; R6"),
    "X12": (
        [both(A(False, 1), Tx("a", 5, 0)), both(A(True, 9), Tx("a", 5, 1))],
        "R2; R1 R3 R4 R6",
    ),
    "X13": ([A(True, 0), Tx("a", 0, 0), Tx("a", -5, 1), Tx("a", 1, 2)], "-; -; -; R4"),
    "X14": (
        [A(True, 9, "p"), Tx("a", 1, 0, key="p"), Tx("a", 1, 1, key="q"), Tx("a", 1, 2, key="p")],
        "-; -; R2; R6",
    ),
    "X15": ([A(True, 2147483647), Tx("a", -1, 0)], "-; -"),
}


@pytest.mark.parametrize("name", sorted(SEQUENCES))
def test_sequence(spark, name):
    events, spec = SEQUENCES[name]
    got = judge_events(spark, events)
    assert [codes for codes, _ in got] == expect(spec)
    assert got == model_verdicts(events)


def test_shown_accounts_follow_incoming_then_stored(spark):
    got = judge_events(spark, SEQUENCES["X3"][0])
    assert [shown for _, shown in got] == [(True, 10), (False, 99), (True, 10)]
    first_of_m2 = judge_events(spark, SEQUENCES["M2"][0])[0]
    assert first_of_m2 == (["ACCOUNT_NOT_INITIALIZED"], None)


def test_chunked_scan_equals_single_scan(spark):
    """Cutting every key into small chunks changes no verdict."""
    events = []
    for i in range(60):
        events.append(Tx("m" if i % 3 else "n", 1, i * 37 % 300 + (i // 7) * 50))
        if i == 5:
            events.append(A(True, 3))
    events.append(A(False, 1))
    plain = judge_events(spark, events)
    chunked = judge_events(
        spark, events, chunk=F.floor(F.col("seq") / F.lit(4)), hot_rows=0
    )
    assert plain == chunked == model_verdicts(events)


# ---------------------------------------------------------------------------
# Rule cases with the prior state given directly.
# ---------------------------------------------------------------------------

CTX_SCHEMA = T.StructType(
    [
        T.StructField("has_account", T.BooleanType()),
        T.StructField("has_txn", T.BooleanType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("txn_account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("prior_exists", T.BooleanType()),
        T.StructField("prior_active_card", T.BooleanType()),
        T.StructField("prior_available_limit", T.IntegerType()),
        T.StructField("prev_exists", T.BooleanType()),
        T.StructField("prev_transaction_id", T.StringType()),
        T.StructField("prev_txn_account_id", T.StringType()),
        T.StructField("prev_merchant", T.StringType()),
        T.StructField("prev_amount", T.IntegerType()),
        T.StructField("prev_time", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_count", T.LongType()),
    ]
)


def _ctx(event, account=None, prev=None, window=None):
    is_acct = event[0] == "A"
    txn = None if is_acct else event[1:]

    def at(seconds):
        return BASE + timedelta(seconds=seconds)

    return (
        is_acct,
        not is_acct,
        None if is_acct else DT,
        None if is_acct else DA,
        None if is_acct else txn[0],
        None if is_acct else txn[1],
        None if is_acct else at(txn[2]),
        account is not None,
        account[0] if account else None,
        account[1] if account else None,
        prev is not None,
        DT if prev else None,
        DA if prev else None,
        prev[0] if prev else None,
        prev[1] if prev else None,
        at(prev[2]) if prev else None,
        at(window[0]) if window else None,
        window[1] if window else None,
    )


RULE_CASES = [
    ("V1", R.account_already_initialized, ("A", True, 1), dict(account=(True, 1)), True),
    ("V2", R.account_already_initialized, ("A", True, 1), {}, False),
    ("V3", R.account_not_initialized, ("T", "test", 1, 0), dict(account=(True, 1)), False),
    ("V4", R.account_not_initialized, ("T", "test", 1, 0), {}, True),
    ("V5", R.card_not_active, ("T", "test", 1, 0), dict(account=(True, 1)), False),
    ("V6", R.card_not_active, ("T", "test", 1, 0), dict(account=(False, 1)), True),
    ("V7", R.insufficient_limit, ("T", "test", 1, 0), dict(account=(False, 1)), False),
    ("V8", R.insufficient_limit, ("T", "test", 10, 0), dict(account=(False, 1)), True),
    ("V9", R.high_frequency_small_interval, ("T", "test", 10, 60000), dict(window=(0, 3)), False),
    ("V10", R.high_frequency_small_interval, ("T", "test", 10, 0.001), dict(window=(0, 1)), False),
    ("V11", R.high_frequency_small_interval, ("T", "test", 19, 0.001), dict(window=(0, 3)), True),
    ("V12", R.doubled_transaction, ("T", "test", 10, 60000), dict(prev=("test", 10, 0)), False),
    ("V13", R.doubled_transaction, ("T", "test", 10, 0.001), dict(prev=("test", 10, 0)), True),
]


@pytest.mark.parametrize("case", RULE_CASES, ids=[c[0] for c in RULE_CASES])
def test_rule_case(spark, case):
    _, factory, event, state, fires = case
    rule = factory()
    df = spark.createDataFrame([_ctx(event, **state)], CTX_SCHEMA)
    got = df.select(R.violations([rule]).alias("v")).collect()[0].v
    assert got == ([rule.code] if fires else [])


def test_rules_combine_without_short_circuit(spark):
    """V14: an inactive card and a low limit both fire."""
    df = spark.createDataFrame([_ctx(("T", "test", 10, 0), account=(False, 1))], CTX_SCHEMA)
    got = df.select(R.violations(R.default_rules()).alias("v")).collect()[0].v
    assert got == [CODE["R3"], CODE["R4"]]


def test_user_rule_appended_after_builtins(spark):
    user = R.Rule("NON_POSITIVE_AMOUNT", F.col("has_txn") & (F.col("amount") <= 0))
    df = spark.createDataFrame([_ctx(("T", "test", -3, 0), account=(False, 1))], CTX_SCHEMA)
    got = df.select(R.violations([*R.default_rules(), user]).alias("v")).collect()[0].v
    assert got == [CODE["R3"], "NON_POSITIVE_AMOUNT"]


# ---------------------------------------------------------------------------
# Hot-key chunks on the sf0.01 log, with and without saved state.
# ---------------------------------------------------------------------------


@pytest.mark.parametrize("with_state", [False, True])
def test_chunked_log_equals_single_scan(spark, with_state):
    """Cutting hot keys into offset ranges changes no verdict, also when resuming."""
    from conftest import data_dir

    from cardauth.plans.authorize import judge, verdict_rows
    from cardauth.sources.inputs import read_auth_inputs, read_auth_state, table

    folder = data_dir("sf0.01")
    raw = read_auth_inputs(spark, table(folder, "auth_inputs"))
    state = read_auth_state(spark, table(folder, "auth_state")) if with_state else None
    cols = ["log_partition", "log_offset", "account_id", "active_card", "available_limit"]

    def rows(df):
        return sorted(
            tuple(r[c] for c in cols) + (tuple(r["violations"]),)
            for r in verdict_rows(df).collect()
        )

    single = rows(judge(raw, initial_state=state))
    chunked = rows(judge(raw, initial_state=state, hot_rows=300, chunk_span=257))
    assert len(single) == len(chunked) > 0
    assert single == chunked

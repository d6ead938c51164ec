"""Busiest intervals and repeated charges against comparisons of all pairs."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from conftest import data_dir

from cardauth.plans.authorize import judge
from cardauth.plans.charges import busiest_intervals, peak_transaction_rate, repeated_charges, repeats_from
from cardauth.sources.inputs import read_auth_inputs, table

REACH = timedelta(seconds=120)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def accounts(spark, request):
    """Each account's judged transactions in arrival order."""
    folder = data_dir(request.param)
    found = defaultdict(list)
    judged = judge(read_auth_inputs(spark, table(folder, "auth_inputs"))).where("has_txn")
    for row in judged.orderBy("log_partition", "log_offset").collect():
        found[row.account_id].append(row)
    return folder, found


def test_busiest_intervals(spark, accounts):
    folder, found = accounts
    want = []
    for account, rows in found.items():
        times = sorted(r.time for r in rows)
        counts = [(sum(t <= x < t + REACH for x in times), t) for t in times]
        peak = max(n for n, _ in counts)
        flagged = sum("HIGH_FREQUENCY_SMALL_INTERVAL" in r.violations for r in rows)
        want.append((account, len(rows), peak, min(t for n, t in counts if n == peak), flagged, peak > 3 and not flagged))
    got = sorted(map(tuple, peak_transaction_rate(spark, folder).collect()))
    assert got == sorted(want) and any(row[-1] for row in got)


def test_repeated_charges(spark, accounts):
    folder, found = accounts
    want = []
    for account, rows in found.items():
        for k, row in enumerate(rows):
            same = [
                j for j in range(k)
                if (rows[j].merchant, rows[j].amount) == (row.merchant, row.amount) and abs(rows[j].time - row.time) < REACH
            ]
            if same:
                last = rows[same[-1]]
                flagged = "DOUBLED_TRANSACTION" in row.violations
                want.append((row.log_partition, row.log_offset, account, len(same), last.log_partition, last.log_offset, k - same[-1] - 1, flagged))
    got = sorted(map(tuple, repeated_charges(spark, folder).collect()))
    assert got == sorted(want) and got


def test_repeats_that_the_duplicate_rule_misses(spark):
    """Made-up charges around the hour, so that matches lie on both sides of a span's border."""
    start = datetime(2024, 3, 4, 10, 58, 30)
    charges = [("m", 5, 0), ("n", 5, 10), ("m", 5, 100), ("m", 5, -19), (None, 5, 119), (None, 5, 150), ("m", 5, 220)]
    rows = [
        (k // 5, k, start, "g", None, (str(k), "a", merchant, amount, start + timedelta(seconds=shift)))
        for k, (merchant, amount, shift) in enumerate(charges)
    ]
    schema = (
        "log_partition int, log_offset long, ingested_at timestamp, producer string, "
        "account struct<account_id string, active_card boolean, available_limit int>, "
        "transaction struct<transaction_id string, account_id string, merchant string, amount int, time timestamp>"
    )
    judged = judge(spark.createDataFrame(rows, schema))
    got = sorted(tuple(r)[1:] for r in repeats_from(judged).collect())
    # the last one lies exactly 120 seconds after the one at 100
    assert got == [(2, "a", 1, 0, 0, 1, False), (3, "a", 2, 0, 2, 0, False), (5, "a", 1, 0, 4, 0, False)]
    assert busiest_intervals(judged).first().peak == 4


def test_few_groups_of_charges_leave_the_jvm(spark):
    """Made-up charges: every second one recurs after 10 minutes, too late for a match, the others never."""
    rows = spark.range(2000).selectExpr(
        "0 AS log_partition", "id AS log_offset", "'a' AS account_id", "true AS has_txn", "array('') AS violations",
        "concat('m', id % 1500) AS merchant", "5 AS amount", "timestamp_seconds(1709550000 + id * 4 div 10) AS time",
    )
    repeats = repeats_from(rows)
    plan = repeats._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "MapInArrow" in plan  # no call per group
    assert not repeats.count()

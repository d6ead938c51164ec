"""Verdicts against the remaining limit, replayed one by one for each account."""

from __future__ import annotations

import pytest
from conftest import data_dir

from cardauth.plans import authorize
from cardauth.plans.remaining_limit import against_remaining_limit, authorize_against_remaining_limit
from cardauth.schema import CODES
from cardauth.sources.inputs import read_auth_inputs, table

LIMIT = "INSUFFICIENT_LIMIT"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_approved_amounts_use_up_the_limit(spark, name):
    raw = read_auth_inputs(spark, table(data_dir(name), "auth_inputs"))
    judged = authorize.judge(raw, order=authorize.PARTITION_ORDER).collect()
    got = {(r.log_partition, r.log_offset): r for r in authorize_against_remaining_limit(spark, data_dir(name)).collect()}
    assert len(got) == len(judged)
    left, differing = {}, 0
    for row in sorted(judged, key=lambda r: (r.log_partition, r.log_offset)):
        verdict = got[row.log_partition, row.log_offset]
        key, before = row.account_id, left.get(row.account_id)
        codes = set(row.violations) - {LIMIT}
        if row.has_txn and before is not None and row.amount > before:
            codes.add(LIMIT)
        if row.has_account and before is None:
            left[key] = row.available_limit
        elif row.has_txn and not codes:
            left[key] = before - row.amount
        assert (verdict.violations, verdict.remaining) == ([code for code in CODES if code in codes], left.get(key))
        differing += verdict.violations != row.violations
    assert differing


def test_equal_amounts_pass_and_refunds_give_limit_back(spark):
    # made-up charges of one account, a second apart, and one after its second account record
    amounts = [60, 41, 40, 1, -2147483648, 2147483647, 1, 1]
    at = lambda k: f"timestamp_seconds({200 * k})"
    rows = [
        f"SELECT 1, {k + 1}L, {at(k)}, 'g', NULL, named_struct('transaction_id', 't{k}', 'account_id', 'a', "
        f"'merchant', 'm{k}', 'amount', int({amount}), 'time', {at(k)})"
        for k, amount in enumerate(amounts)
    ]
    record = "SELECT 1, {}L, timestamp_seconds(0), 'g', named_struct('account_id', 'a', 'active_card', true, 'available_limit', {}), NULL"
    log = spark.sql(" UNION ALL ".join([record.format(0, 100), record.format(90, 5000), *rows]))
    log = log.toDF("log_partition", "log_offset", "ingested_at", "producer", "account", "transaction")
    got = against_remaining_limit(authorize.judge(log, order=authorize.PARTITION_ORDER)).orderBy("log_offset").collect()
    assert [r.remaining for r in got] == [100, 40, 40, 0, 0, 2147483648, 1, 0, 0, 0]
    assert [r.log_offset for r in got if LIMIT in r.violations] == [2, 4, 8]

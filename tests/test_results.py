"""Result sinks: what is written reads back as the same records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardauth.plans.results import rendered, write_results

SCHEMA = (
    "log_partition int, log_offset bigint, "
    "account struct<account_id:string,active_card:boolean,available_limit:int>, "
    "violations array<string>"
)
ROWS = [
    (0, 1, ("default-account-id", True, 100), []),
    (0, 2, None, ["ACCOUNT_NOT_INITIALIZED"]),
    (1, 7, ("ac_1 ", False, 0), ["CARD_NOT_ACTIVE", "INSUFFICIENT_LIMIT", "DOUBLED_TRANSACTION"]),
]


def _records(df):
    return sorted(
        (r.log_partition, r.log_offset, None if r.account is None else tuple(r.account), tuple(r.violations))
        for r in df.collect()
    )


@pytest.fixture
def results(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_batch_records_round_trip(spark, results, tmp_path, fmt):
    path = str(tmp_path / fmt)
    write_results(results, fmt, path)
    back = spark.read.schema(results.schema).format(fmt).load(path)
    assert _records(back) == _records(results)


def test_text_sink_renders_one_line_per_record(spark, results, tmp_path):
    path = str(tmp_path / "text")
    write_results(results, "text", path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(
        [
            "ValidationResult(account=Account(accountId=default-account-id, activeCard=true, "
            "availableLimit=100), violations=[])",
            "ValidationResult(account=null, violations=[ACCOUNT_NOT_INITIALIZED])",
            "ValidationResult(account=Account(accountId=ac_1 , activeCard=false, availableLimit=0), "
            "violations=[CARD_NOT_ACTIVE, INSUFFICIENT_LIMIT, DOUBLED_TRANSACTION])",
        ]
    )


def test_unknown_format_is_refused(results):
    with pytest.raises(ValueError):
        write_results(results, "xml", "/nowhere")


def test_rendered_keeps_one_row_per_record(results):
    assert rendered(results).count() == results.count()
    assert rendered(results).where(F.col("value").startswith("ValidationResult(")).count() == 3

"""Busy accounts: their messages are divided among tasks from the start."""

from __future__ import annotations

from conftest import data_dir

from cardauth.operators import history
from cardauth.plans.authorize import judge
from cardauth.sources.inputs import read_auth_inputs, read_auth_state, table


def test_every_account_is_divided_without_a_job_beforehand(spark):
    """Micro-batches are short, so each job before the verdicts' own would count."""
    folder = data_dir("sf0.01")
    raw = read_auth_inputs(spark, table(folder, "auth_inputs"))
    for saved in (None, read_auth_state(spark, table(folder, "auth_state"))):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "beforehand")
        divided = judge(raw, initial_state=saved, hot_rows=0, chunk_span=7)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("beforehand")
        whole = judge(raw, initial_state=saved)
        assert sorted(map(str, divided.collect())) == sorted(map(str, whole.collect()))


def test_tasks_do_not_grow_with_the_log(spark, monkeypatch):
    raw = read_auth_inputs(spark, table(data_dir("sf0.001"), "auth_inputs"))
    whole = judge(raw)
    monkeypatch.setattr(history, "TASK_EVENTS", 100)
    for hot_rows in (50, 1_000_000):
        judged = judge(raw, hot_rows=hot_rows, chunk_span=50)
        assert judged.rdd.getNumPartitions() >= whole.count() / 100
        assert sorted(map(str, judged.collect())) == sorted(map(str, whole.collect()))

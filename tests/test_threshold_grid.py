"""The grid of settings: one pass over the history for all of them."""

from __future__ import annotations

from conftest import data_dir

from cardauth.functions.rules import default_rules
from cardauth.plans.authorize import judge
from cardauth.plans.reports import threshold_grid
from cardauth.sources.inputs import read_auth_inputs, table


def test_one_pass_counts_what_each_setting_counts_alone(spark):
    """Also where a busy account is divided among tasks."""
    folder = data_dir("sf0.001")
    raw = read_auth_inputs(spark, table(folder, "auth_inputs"))
    grid = threshold_grid(spark, folder, hot_rows=50, chunk_span=50)
    assert grid._jdf.queryExecution().optimizedPlan().toString().count("_ws_300") > 0
    found = {(r.interval_s, r.max_txns): (r.high_frequency, r.doubled, r.rejected) for r in grid.collect()}
    assert len(found) == 9
    for interval_s, n in ((60, 2), (120, 3), (300, 5)):
        rules = default_rules(interval_s, n)
        verdicts = [r.violations for r in judge(raw, interval_s=interval_s, rules=rules).select("violations").collect()]
        alone = (sum(rules[4].code in v for v in verdicts), sum(rules[5].code in v for v in verdicts), sum(map(bool, verdicts)))
        assert found[interval_s, n] == alone

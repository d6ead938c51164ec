"""Windows that enter the chunks of a busy account, against one step per transaction."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardauth.operators.history import attach_history
from cardauth.operators.window_tree import combine, summarize

INTERVAL = 120


def step(window, t):
    start, count = window
    return (start, count + 1) if start is not None and t < start + INTERVAL else (t, 1)


def random_times(rng, size):
    now, times = 0, []
    for _ in range(size):
        now += rng.choice([0, 1, 2, 7, 30, 119, 120, 121, -1, -90, -400])
        times.append(now)
    return times


@pytest.mark.parametrize("seed", range(300))
def test_summaries_give_the_windows_of_single_steps(seed):
    """Random cuts, empty chunks among them, and any grouping of neighbours."""
    rng = random.Random(seed)
    times = random_times(rng, rng.randint(1, 60))
    cuts = sorted(rng.choices(range(len(times) + 1), k=rng.randint(0, 8)))
    saved = (rng.randint(-200, 50), rng.randint(1, 9)) if seed % 2 else (None, None)

    windows = [saved]
    for t in times:
        windows.append(step(windows[-1], t))
    summaries = []
    for begin, end in pairwise([0, *cuts, len(times)]):
        known = times[:begin] + ([saved[0]] if seed % 2 else [])
        ends = times[:begin] + ([saved[0] + INTERVAL - 1] if seed % 2 else [])
        latest, latest_end = (max(known), max(ends) + INTERVAL) if known else (None, None)
        summaries.append(summarize(np.array(times[begin:end], np.int64), latest, latest_end, INTERVAL))
    whole = combine(summaries, INTERVAL)
    assert whole.after(*saved, INTERVAL) == windows[-1]
    middle = rng.randint(1, len(summaries))
    halves = [combine(part, INTERVAL) for part in (summaries[:middle], summaries[middle:]) if part]
    assert combine(halves, INTERVAL).after(*saved, INTERVAL) == windows[-1]


def test_summaries_stay_as_short_as_one_interval():
    """A transaction every second for three hours: no summary has more entries than an interval has seconds."""
    chunks = np.arange(10_800).reshape(-1, 100)
    parts = [
        summarize(chunk, int(chunk[0]) - 1 if i else None, int(chunk[0]) - 1 + INTERVAL if i else None, INTERVAL)
        for i, chunk in enumerate(chunks)
    ]
    assert max(len(part.restarts) for part in parts) <= INTERVAL + 1
    assert 0 < len(combine(parts[1:], INTERVAL).restarts) <= INTERVAL + 1


def test_dense_account_over_many_chunks(spark):
    """600 chunks make a tree of three levels; the windows are those of one scan."""
    times = random_times(random.Random(5), 3_000)
    rows = [("busy", i, t) for i, t in enumerate(times)] + [("calm", i, 50 * i) for i in range(9)]
    events = spark.createDataFrame(rows, "account_id string, seq long, second long").select(
        "account_id",
        "seq",
        F.timestamp_seconds("second").alias("time"),
        F.lit(False).alias("has_account"),
        F.lit(True).alias("has_txn"),
        F.lit(None).cast("boolean").alias("active_card"),
        F.lit(None).cast("int").alias("available_limit"),
        F.lit("t").alias("transaction_id"),
        F.lit("a").alias("txn_account_id"),
        F.lit("m").alias("merchant"),
        F.lit(1).alias("amount"),
    )
    found = attach_history(events, ["seq"], chunk=F.floor(F.col("seq") / 5), hot_rows=100)
    found = found.select("account_id", "seq", F.unix_seconds("window_start"), "window_count")
    expected = []
    window = (None, None)
    for name, seq, t in rows:
        if not seq:
            window = (None, None)
        expected.append((name, seq, *window))
        window = step(window, t)
    assert sorted(map(tuple, found.collect())) == expected

"""The anchored window scan over small Arrow batches, against one step per row."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cardauth.operators.history import _window_scan

INTERVAL = 120
FIELDS = {
    "account_id": pa.string(),
    "_chunk": pa.int64(),
    "has_txn": pa.bool_(),
    "_t": pa.int64(),
    "_c_ws": pa.int64(),
    "_c_wc": pa.int64(),
}


def one_by_one(rows):
    last, window = None, (None, None)
    for row in rows:
        if (row["account_id"], row["_chunk"]) != last:
            last = (row["account_id"], row["_chunk"])
            window = (row["_c_ws"], row["_c_wc"])
        yield window
        if row["has_txn"]:
            start, count = window
            inside = start is not None and row["_t"] < start + INTERVAL
            window = (start, count + 1) if inside else (row["_t"], 1)


def random_rows(rng):
    """Accounts with and without a saved window, account records, late and equal times."""
    rows = []
    for key in range(rng.randint(1, 5)):
        for chunk in range(rng.randint(1, 2)):
            saved = (rng.randint(-200, 200), rng.randint(1, 9)) if rng.random() < 0.5 else (None, None)
            now = rng.randint(-300, 300)
            for _ in range(rng.randint(1, 30)):
                now += rng.choice([0, 1, 30, 60, 119, 120, 121, -90, -400])
                txn = rng.random() < 0.8
                rows.append(
                    {
                        "account_id": f"a{key}",
                        "_chunk": chunk,
                        "has_txn": txn,
                        "_t": now if txn else None,
                        "_c_ws": saved[0],
                        "_c_wc": saved[1],
                    }
                )
    return rows


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_batches_of_any_size_give_the_windows_of_single_steps(size):
    rng = random.Random(size)
    for _ in range(150):
        rows = random_rows(rng)
        table = pa.Table.from_pylist(rows, pa.schema(FIELDS.items()))
        found = pa.Table.from_batches(_window_scan(INTERVAL)(table.to_batches(size)))
        windows = zip(found["_ws"].to_pylist(), found["_wc"].to_pylist(), strict=True)
        assert list(windows) == list(one_by_one(rows))

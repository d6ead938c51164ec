"""Streaming jobs against their batch twins.

The message log is cut into files along each log partition's offsets, so
every key's messages stay in order across files, and a last file redelivers
copies of messages already judged. Streams read one file per micro-batch and
are stopped and restarted from their checkpoints halfway through; the final
sink must equal the batch job row for row.
"""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime
from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F
from cardauth.sources import named_files
from cardauth.sources.inputs import read_auth_inputs, table

N_FILES = 4


def _rows(df, cols):
    def norm(v):
        if isinstance(v, list):
            return tuple(v)
        if hasattr(v, "asDict"):
            return tuple(sorted(v.asDict().items()))
        return v

    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _write_in_order(frames, folder: Path) -> None:
    """Write frames as numbered single files with rising modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    base = time.time() - 1000
    for i, frame in enumerate(frames):
        tmp = tempfile.mkdtemp(prefix="part-", dir=folder.parent)
        frame.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(p for p in Path(tmp).iterdir() if p.suffix == ".parquet")
        target = folder / f"part-{i:03d}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (base + i, base + i))


def _stage(files: list[Path], landing: Path) -> None:
    landing.mkdir(parents=True, exist_ok=True)
    for src in files:
        dst = landing / src.name
        dst.write_bytes(src.read_bytes())
        st = src.stat()
        os.utime(dst, (st.st_atime, st.st_mtime))


@pytest.fixture(scope="module")
def message_log(spark, tmp_path_factory):
    """The sf0.01 message log as ordered files plus one file of late copies."""
    raw = read_auth_inputs(spark, table(data_dir("sf0.01"), "auth_inputs"))
    by_partition = Window.partitionBy("log_partition").orderBy("log_offset")
    ranked = raw.withColumn("_slice", F.ntile(N_FILES).over(by_partition))
    slices = [ranked.where(F.col("_slice") == i + 1).drop("_slice") for i in range(N_FILES)]
    # Copies of earlier messages, delivered again after everything else.
    late = raw.where(F.col("log_offset") % 7 == 0).orderBy("log_partition", "log_offset").limit(400)
    root = tmp_path_factory.mktemp("messages")
    _write_in_order(slices + [late], root / "log")
    return raw, root / "log", raw.schema


SEGMENTS = "log_partition int, log_offset long, ingested_at timestamp, producer string, account struct<account_id string, active_card boolean, available_limit int>, transaction struct<transaction_id string, account_id string, merchant string, amount int, time timestamp>"


def _charges(spark, places, account=None):
    """Made-up messages of one account at the given (log partition, offset)."""
    time_of = lambda k: datetime(2024, 3, 4, 10, k // 60 % 60, k % 60)
    rows = [(p, o, time_of(o), "g", account, (None, "a", f"m{o % 3}", 5, time_of(7 * o))) for p, o in places]
    return spark.createDataFrame(rows, SEGMENTS)


def test_names_that_come_late_are_read_once(tmp_path, monkeypatch):
    monkeypatch.setattr(named_files, "RECENT_FILES", 3)
    reader, at, seen = named_files.NamedFilesReader(str(tmp_path)), None, []
    at = reader.initialOffset()
    for arrived in (["b", "d", "f", "h", "j"], ["g", "_tmp"], [], ["k", "l", "m", "n", "e"]):
        for name in arrived:
            (tmp_path / name).write_text("x")
        end = reader.latestOffset()
        seen.append([file.name for file in reader.partitions(at, end)])
        at = end
    assert seen == [["b", "d", "f", "h", "j"], ["g"], [], ["k", "l", "m", "n"]]

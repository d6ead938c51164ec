"""Writing result records to a sink, for batch and streaming frames alike.

A result record is a verdict shaped for output: message ids, the ``account``
shown with it (struct or null) and the ``violations`` list. Formats:

* ``parquet`` and ``json``: the records as they are;
* ``text``: one rendered line per record (see :mod:`cardauth.functions.render`);
* ``console``: printed, for looking at a few records while developing.

A streaming frame is appended with the exactly-once file sink (or the
console sink) and needs a checkpoint folder; a batch frame is appended to the
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardauth.functions.render import render_line

FORMATS = ("parquet", "json", "text", "console")


def rendered(results: DataFrame) -> DataFrame:
    """The text form of result records, one ``value`` line each."""
    return results.select(render_line(F.col("account"), F.col("violations")).alias("value"))


def write_results(
    results: DataFrame,
    fmt: str,
    path: str | None = None,
    *,
    checkpoint: str | None = None,
    available_now: bool = True,
    console_rows: int = 20,
) -> StreamingQuery | None:
    """Append result records to a sink; returns the query for a streaming frame."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    out = rendered(results) if fmt == "text" else results
    if results.isStreaming:
        writer = out.writeStream.outputMode("append").format(fmt)
        if fmt != "console":
            if path is None or checkpoint is None:
                raise ValueError("a streaming file sink needs a path and a checkpoint folder")
            writer = writer.option("path", path)
        if checkpoint is not None:
            writer = writer.option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    if fmt == "console":
        out.show(console_rows, truncate=False)
        return None
    if path is None:
        raise ValueError("a file sink needs a path")
    out.write.mode("append").format(fmt).save(path)
    return None

"""Reading, saving and matching rows of document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.session import run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"

#: Bytes of text that one step of a per-document loop works on at a time.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the written table.

    Later reads see one fixed set of rows, also after executors are lost.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """Tells apart rows that share an id (or have none) when decisions are joined back."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text_key are in ``kept``, with all their columns.

    Of rows repeated in full, one stays.
    """
    rows = docs.select(F.col("doc_id").alias("id"), text_key().alias("key"), F.struct("*").alias("row"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["key"] == kept["kept_key"])
    order = Window.partitionBy("id", "key").orderBy(F.lit(0))
    found = rows.join(kept, same, "left_semi").withColumn("nth", F.row_number().over(order))
    return found.where("nth = 1").select("row.*")


def as_bytes(text: str = "text") -> Column:
    """The text in UTF-8 for Arrow functions; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def map_rows(
    df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict]]
) -> DataFrame:
    """Run a function over Arrow batches; ``make`` builds it once per task.

    The function returns the columns of ``schema`` as lists or arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(work(part), schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds few bytes, whatever the texts' lengths."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)

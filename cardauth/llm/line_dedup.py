"""Removal of lines that many documents share: menus, notices, signatures.

Digests of the lines seen so far lie in runs, tables sorted by digest that say in how
many documents each line was. A new batch of documents is merged against the runs;
lines known to be common are done, and the rest become a run of their own. When
a level has several runs, they are merged into one run of the next level, so there
are few runs however many batches came. All runs are cut into the same buckets by
digest, so merging them with a batch moves only the batch.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.llm.tables import SPACES, saved, text_key
from cardauth.session import run_folder

LEAST_DOCS = 10
LEAST_LENGTH = 1
#: So many runs of one level are merged into one of the next.
RUNS_A_LEVEL = 3
#: A whole corpus goes through the runs in so many batches.
BATCHES = 4
DIGEST = ["high", "low"]


def line_key(line: Column) -> Column:
    """What makes lines equal: white space around them and the case of A to Z don't count."""
    return F.btrim(line, F.lit(SPACES))


def hashed_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Rows (doc_id, text_key, place, high, low): a 128-bit digest of each line's key.

    Places count from 0. Lines whose key has fewer than ``least_length`` code points are left out.
    """
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= least_length)
    digest = F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")
    return lines.select("doc_id", "text_key", "place", *digest)


class LineRuns:
    """In how many documents each line was, kept as levelled sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, least_docs: int = LEAST_DOCS, runs_a_level: int = RUNS_A_LEVEL) -> None:
        self.spark, self.least_docs, self.runs_a_level = spark, least_docs, runs_a_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of new documents' lines, as ``hashed_lines`` gives them."""
        new = lines.select("doc_id", "text_key", *DIGEST).distinct()
        new = new.groupBy(*DIGEST).agg(F.count("*").alias("docs"))
        for name in self.runs():
            known = self.spark.table(name).where(F.col("docs") >= self.least_docs)
            new = new.join(known, DIGEST, "left_anti")
        self.levels[0].append(self.write(new))
        self.compact()

    def runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def write(self, rows: DataFrame) -> str:
        """Save rows as a new run."""
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = rows.repartition(self.buckets, *DIGEST)
        writer = dealt.write.bucketBy(self.buckets, *DIGEST).sortBy(*DIGEST)
        writer.option("path", f"{run_folder(self.spark, 'line-runs')}/run").saveAsTable(name)
        return name

    def compact(self) -> None:
        """Merge the runs of each level that has enough of them."""
        for k, level in enumerate(self.levels):
            if len(level) < self.runs_a_level:
                return
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self.write(self.merged(level)))
            self.levels[k] = []
            self.forget(level)

    def merged(self, names: list[str]) -> DataFrame:
        """Counts of several runs, added up by merge joins."""
        # not as a union: Spark 4.1 takes one of bucketed tables for bucketed, but doesn't align its parts
        rows = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).withColumnRenamed("docs", "more")
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            rows = rows.join(other, DIGEST, "full_outer").select(*DIGEST, docs.alias("docs"))
        return rows

    def common(self) -> DataFrame:
        """Digests of the lines that at least ``least_docs`` documents have, of all batches so far."""
        names = self.runs()
        if not names:
            return self.spark.createDataFrame([], "high long, low long")
        return self.merged(names).where(F.col("docs") >= self.least_docs).select(*DIGEST)

    def forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay in the shared folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def drop_common_lines(
    docs: DataFrame, least_docs: int = LEAST_DOCS, least_length: int = LEAST_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Rows (doc_id, n_lines, n_dropped, kept): every text without the lines that many documents share.

    A line goes from all documents if at least ``least_docs`` of them have it; how often one
    of them repeats it doesn't matter. Lines with fewer than ``least_length`` code points between
    white space always stay. There is one row for each input row; rows with equal doc_id and text count
    as one document. Null and empty texts are one empty line.
    """
    spark = docs.sparkSession
    folder = f"{run_folder(spark, 'hashed-lines')}/table"
    batch = F.pmod("text_key", F.lit(batches)).cast("int")
    hashed = hashed_lines(docs, least_length).withColumn("batch", batch)
    hashed.write.partitionBy("batch").parquet(folder)
    hashed = spark.read.schema(hashed.schema).parquet(folder)
    runs = LineRuns(spark, least_docs)
    for k in range(batches):
        runs.add(hashed.where(F.col("batch") == k))
    common = saved(runs.common(), "common-lines")
    runs.forget(runs.runs())

    found = hashed.join(common, DIGEST, "left_semi").groupBy("doc_id", "text_key")
    found = found.agg(F.collect_set("place").alias("dropped"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "dropped")
    # split before the join, so that each text is split once and not once a line
    lines = docs.select("doc_id", text_key().alias("text_key"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    same = lines["doc_id"].eqNullSafe(found["found_id"]) & (lines["text_key"] == found["found_key"])
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.transform(F.array_except(places, "dropped"), lambda place: F.get("lines", place))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(left)
    return lines.join(found, same, "left").select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept"),
    )

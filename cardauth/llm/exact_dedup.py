"""Exact deduplication with streaming state.

Every document's digest, id and length go through a streaming aggregation whose
state is kept on disk (RocksDB), never expires and is saved to the shared
folder: one entry for each content, with the document that stays and where its
text is found. Contents that came more than once are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import SPACES, keep_rows, saved, text_key
from cardauth.session import run_folder

STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.allowFAllocate": "false",  # else every store reserves tens of megabytes
}
#: Bytes of digest rows that one micro-batch takes in.
BATCH_BYTES = 1 << 30
#: Up to so many repeated contents are broadcast to pick the texts to compare.
BROADCAST_CONTENTS = 200_000


def squeezed(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    column = F.coalesce(F.col(text), F.lit(""))
    for space in SPACES:
        column = F.replace(column, F.lit(space), F.lit(""))
    return column


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def content_state(rows: DataFrame) -> DataFrame:
    """One row (digest, best, copies) for each digest, from the state of a finished stream.

    ``rows`` must be a saved table. ``best`` is the largest ``rank`` struct.
    """
    spark = rows.sparkSession.newSession()  # the store's settings stay out of the caller's session
    partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for name, value in STORE_SETTINGS.items():
        spark.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    checkpoint = run_folder(spark, "content-state")
    source = spark.readStream.schema(rows.schema).option("maxBytesPerTrigger", BATCH_BYTES)
    folders = sorted({path.rsplit("/", 1)[0] for path in rows.inputFiles()})
    state = source.parquet(*folders).groupBy("digest")
    state = state.agg(F.max("rank").alias("best"), F.count("*").alias("copies"))
    query = (
        state.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = rows.sparkSession.read.format("statestore").load(checkpoint)
    best, copies = (F.col("value")[name] for name in stored.schema["value"].dataType.names)
    return stored.select(F.col("key")["digest"].alias("digest"), best.alias("best"), copies.alias("copies"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which documents have equal texts, white space aside.

    Returns one row for each row of ``docs``: doc_id, text_key, digest, keep_id,
    group_size and kept. Of equal texts the longest original stays, then the
    smallest doc_id (null last); of rows repeated in full, each is marked as kept
    when the one that stays is among them. Null texts count as empty.
    """
    length = F.char_length(F.coalesce("text", F.lit("")))
    rank = F.struct(length.alias("length"), (-F.col("doc_id")).alias("id"), text_key().alias("text_key"))
    rows = docs.select(digest(squeezed()).alias("digest"), rank.alias("rank"))
    rows = saved(rows, "digests")
    state = saved(content_state(rows), "contents")

    clashes = different_texts(docs, state, digest)
    if not clashes.isEmpty():
        # different texts with one digest: for these, the text itself is the key
        exact = F.when(F.col("clash"), squeezed())
        known = docs.withColumn("_digest", digest(squeezed()))
        known = known.join(clashes.withColumn("clash", F.lit(True)), F.col("_digest") == F.col("digest"), "left")
        rows = known.select("digest", "_digest", exact.alias("content"), rank.alias("rank"))
        rows = saved(rows.drop("digest").withColumnRenamed("_digest", "digest"), "digests")
        state = rows.groupBy("digest", "content").agg(F.max("rank").alias("best"), F.count("*").alias("copies"))
        same = (rows["digest"] == state["digest"]) & rows["content"].eqNullSafe(state["content"])
        joined = rows.join(state, same).drop(state["digest"])
    else:
        joined = rows.join(state, "digest")
    return joined.select(
        (-F.col("rank.id")).alias("doc_id"),
        F.col("rank.text_key").alias("text_key"),
        "digest",
        (-F.col("best.id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("rank").eqNullSafe(F.col("best")).alias("kept"),
    )


def different_texts(docs: DataFrame, state: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests that stand for more than one text: whole texts of repeated contents are compared.

    Equal texts are brought down to one in each task before anything is shuffled.
    """
    hits = state.where("copies > 1").select("digest")
    few = hits.limit(BROADCAST_CONTENTS + 1).count() <= BROADCAST_CONTENTS
    texts = docs.select(digest(squeezed()).alias("digest"), squeezed().alias("content"))
    texts = texts.join(F.broadcast(hits) if few else hits, "digest", "left_semi")
    return saved(
        texts.distinct().groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each content, with all their columns."""
    return keep_rows(docs, find_copies(docs).where("kept"))

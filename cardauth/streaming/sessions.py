"""Sessions of card use, kept up to date as transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardauth.functions.rules import default_rules, violations
from cardauth.plans.authorize import INPUT_ORDER
from cardauth.plans.card_sessions import GAP_S, joined_sessions, session_parts
from cardauth.sources.inputs import MESSAGE_ID
from cardauth.streaming.jobs import message_events
from cardauth.streaming.state import stream_context
from cardauth.streaming.updated import MERGE_EVERY, UpdatedTable, start_updates

SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("spent", T.LongType()),
    ]
)


def session_table(spark: SparkSession, out_dir: str, merge_every: int = MERGE_EVERY) -> UpdatedTable:
    return UpdatedTable(spark, f"{out_dir}/sessions", SCHEMA, ["account_id", "session_start"], merge_every)


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far. Those that went into an earlier one stay in the table without transactions."""
    return session_table(spark, out_dir).read().where("transactions > 0")


def start_card_sessions(
    raw: DataFrame,
    out_dir: str,
    *,
    gap_s: int = GAP_S,
    merge_every: int = MERGE_EVERY,
    available_now: bool = True,
) -> StreamingQuery:
    """Judge a stream of messages and keep every account's sessions in a table.

    A late transaction extends or joins sessions, however old they are. A batch that is
    repeated after a failure counts once.
    """
    sessions = session_table(raw.sparkSession, out_dir, merge_every)
    events = stream_context(message_events(raw), INPUT_ORDER, copies=MESSAGE_ID)
    judged = events.select("has_txn", "account_id", "time", "amount", violations(default_rules()).alias("violations"))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the judgement runs once
        try:
            parts = session_parts(batch, gap_s)
            known = sessions.read(batch_id - 1).where("transactions > 0")
            known = known.join(parts.select("account_id").distinct(), "account_id", "left_semi")
            now = joined_sessions(known.unionByName(parts), gap_s)
            gone = known.join(now, ["account_id", "session_start"], "left_anti")
            for name in ("transactions", "rejected", "spent"):
                gone = gone.withColumn(name, F.lit(0).cast("long"))
            sessions.put(now.unionByName(gone), batch_id)
        finally:
            batch.unpersist()

    return start_updates(judged, update, f"{out_dir}/_checkpoints/sessions", available_now=available_now)

"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.
It is written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.llm import exact_dedup, mixture, packing, quality, queries, simhash
from cardauth.llm.tables import read_documents, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, keep one."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with linked fingerprints, keep one."""
    return simhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents to the target words of their source; some come twice."""
    members = F.array("source")
    return mixture.mixed_documents(mixture.plan_mix(docs, members, queries.mix_quotas), docs, members)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack(packing.tokenize(docs, queries.tokenizer_file()))


STAGES = [
    ("quality_rules", good_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)

"""The operators on the shared tables, with production settings.

Each function takes (spark, folder of parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    mixture,
    packing,
    pseudonyms,
    quality,
    simhash,
    substring_dedup,
    token_alignment,
    url_filter,
)
from cardauth.llm import secrets as secret_scan
from cardauth.llm.tables import read_documents

#: Hosts and paths whose pages are accepted or rejected without a model.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: The mixture has so many words for each word of the corpus, in these shares by source.
MIX_SHARE, MIX_WEIGHTS, MIX_MOST = 1.5, (3, 1, 2), 2.0


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_quotas(sizes: dict[str | None, int]) -> dict[str | None, float]:
    return mixture.weighted_quotas(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into as few sequences of 4096 tokens as possible."""
    return packing.pack(packing.tokenize(read_documents(spark, folder), tokenizer_file()))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linkable pseudonyms.

    The key is the first line of the file that the setting cardauth.pseudonyms.key_file
    names. Without it, each call takes a random key, so pseudonyms link within one run only.
    """
    path = spark.conf.get("cardauth.pseudonyms.key_file", None)
    key = spark.read.text(path).limit(1) if path else token_hex(32)
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is accepted, by rule or else by language model."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    found = exact_dedup.find_copies(read_documents(spark, folder))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its counts and whether the quality rules keep it."""
    return quality.judge(read_documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels outside one fold in three."""
    docs = read_documents(spark, folder).withColumn("held_out", language_id.held_out())
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model, "doc_id", "held_out")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mixture, with its source's target."""
    docs = read_documents(spark, folder)
    mix = mixture.plan_mix(docs, F.array("source"), mix_quotas)
    goals = spark.createDataFrame(
        [(mix.written[name,], size, float(mix.quotas[name])) for name, size in mix.sizes.items()],
        "pattern string, source_size long, target double",
    )
    words = (F.col("size") * F.size("taken")).alias("taken")
    mixed = mixture.mixed_sizes(mix).join(F.broadcast(goals), "pattern", "left")
    return mixed.select("doc_id", "size", "source_size", "target", words)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in each document, with counts by kind."""
    found = secret_scan.find_secrets(read_documents(spark, folder))
    base = secret_scan.KINDS[:3]

    def joined(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(strong).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier ones have already, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read_documents(spark, folder))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return found.select("doc_id", "n_words", "n_removed", digest)


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(read_documents(spark, folder), *files)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document many others have too, and a digest of the rest."""
    found = line_dedup.drop_common_lines(read_documents(spark, folder))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return found.select("doc_id", "n_lines", "n_dropped", digest)

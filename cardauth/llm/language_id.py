"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled document. The table of log
probabilities has one row per hash bucket and one column per language, so its
size doesn't depend on the corpus; it is broadcast, and batches of texts are
scored against it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import map_rows, slices

BUCKETS = 1 << 14
MAX_LANGUAGES = 500
UNKNOWN = "und"
#: Odd factors that mix the characters of an n-gram, one for each place.
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
CHARS_AT_ONCE = 1 << 20


def hashed(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of one to three characters, lower-cased.

    Yields the first text's number, the buckets (n-grams by length, in rows) and
    where each text starts. A very long text comes in several pieces. Spaces around each text keep n-grams from reaching
    into the next one.
    """
    first = 0
    while first < len(texts):
        end, size = first + 1, len(texts[first])
        while end < len(texts) and size + len(texts[end]) < CHARS_AT_ONCE:
            size += len(texts[end])
            end += 1
        parts = [f"  {text.lower()} " for text in texts[first:end]]
        joined = "".join(parts) + "  "
        starts = np.cumsum([0, *map(len, parts[:-1])])
        step = CHARS_AT_ONCE if len(parts) == 1 else len(joined)
        for at in range(0, len(joined) - 2, step):
            codes = np.frombuffer(joined[at : at + step + 2].encode("utf-32-le"), "<u4")
            mixed = codes * np.uint32(FACTORS[0])
            rows = [mixed]
            for n in (1, 2):
                mixed = mixed.copy()
                mixed[:-n] += codes[n:] * np.uint32(FACTORS[n])
                mixed ^= mixed >> np.uint32(15)
                rows.append(mixed * np.uint32(FACTORS[2 - n]))
            buckets = np.stack(rows)[:, :-2] >> np.uint32(32 - (BUCKETS - 1).bit_length())
            yield first, buckets, starts
        first = end


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities (bucket x language) from rows with text and lang.

    All rows count; rows with a null text or lang are left out. More than
    ``MAX_LANGUAGES`` different labels are an error. No rows give no languages.
    """
    rows = docs.select("text", "lang").dropna()
    found = sorted(r[0] for r in rows.select("lang").distinct().take(MAX_LANGUAGES + 1))
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    number = {name: k for k, name in enumerate(found)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(number), BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch):
                names = np.array([number[name] for name in part.column("lang").to_pylist()])
                for first, buckets, starts in hashed(part.column("text").to_pylist()):
                    sizes = np.diff([*starts, buckets.shape[1]])
                    row = np.repeat(names[first : first + len(starts)], sizes)
                    cell = row * BUCKETS + buckets
                    seen += np.bincount(cell.ravel(), minlength=seen.size).reshape(seen.shape)
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(seen.ravel()[cells])], ["cell", "n"]
        )

    cells = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.ones((len(found), BUCKETS))
    table = cells.toPandas()  # BUCKETS rows for each language at most
    total.ravel()[table["cell"].to_numpy(np.int64)] += table["n"].to_numpy(np.int64)
    return found, np.log(total / total.sum(1, keepdims=True)).T.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], *keep: str) -> DataFrame:
    """Columns ``keep``, lang_pred and score, the posterior probability of lang_pred.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when the model has no languages. Equal scores go to the first language
    in code-point order. Only the text is looked at, all of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        names, table = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            texts = [text or "" for text in batch.column("_text").to_pylist()]
            score = np.zeros((len(texts), max(len(names), 1)))
            for first, buckets, starts in hashed(texts) if names else ():
                terms = table[buckets[0]] + table[buckets[1]] + table[buckets[2]]
                score[first : first + len(starts)] += np.add.reduceat(terms, starts, 0, np.float64)
            best = score.argmax(1)
            odds = np.exp(score - score.max(1, keepdims=True)).sum(1)
            known = [bool(names) and any(map(str.isalpha, text)) for text in texts]
            return {name: batch.column(name) for name in keep} | {
                "lang_pred": [names[k] if ok else UNKNOWN for k, ok in zip(best, known)],
                "score": np.where(known, 1 / odds, 0.0),
            }

        return work

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{name}` {kinds[name]}" for name in keep), "lang_pred string"])
    return map_rows(docs.select(*keep, F.col("text").alias("_text")), schema + ", score double", make)


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether an id belongs to the fold that training leaves out (a null id doesn't)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))

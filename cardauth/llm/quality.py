"""Quality rules for documents, run as a short-circuit cascade.

The order of the rules is worked out on a sample: each rule's time and the
share of documents it rejects are measured, and the rules that reject most per
second run first. A document stops at the first rule that rejects it. The
order changes the cost only, never the verdict. Only the least number of words is
checked before all rules, as it costs nothing and they need a word.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from cardauth.llm.tables import as_bytes, map_rows

SYMBOLS = b"#*$%&|<>"
SPACE_BYTES = b" \t\n\x0b\x0c\r"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 500


class Document:
    """A text in UTF-8 and what the rules look at, worked out on first use."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.words = text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, SPACE_BYTES).decode())

    @cached_property
    def symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.split()]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines with a word that are equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside windows of ``REPEAT_WINDOW`` words that the text has twice or more."""
        count = len(self.words) - REPEAT_WINDOW + 1
        if count < 2:
            return 0
        joined = b" ".join(self.words)
        ends = np.cumsum([len(word) + 1 for word in self.words])
        first = [0, *ends[: count - 1].tolist()]
        windows = [
            joined[a:b] for a, b in zip(first, (ends[REPEAT_WINDOW - 1 :] - 1).tolist(), strict=True)
        ]
        if len(set(windows)) == count:
            return 0
        times = Counter(windows)
        covered = np.zeros(len(self.words) + 1, np.int64)
        starts = np.flatnonzero([times[window] > 1 for window in windows])
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + REPEAT_WINDOW, -1)
        return int((np.cumsum(covered) > 0).sum())

    @property
    def too_short(self) -> bool:
        return len(self.words) < MIN_WORDS


def many_repeated_words(doc: Document) -> bool:
    return 100 * doc.repeated_words > MAX_REPEATED_PERCENT * len(doc.words)


def odd_word_length(doc: Document) -> bool:
    return not 3 <= doc.word_chars / len(doc.words) <= 12


def many_symbols(doc: Document) -> bool:
    return doc.symbols > 0.1 * len(doc.words)


def many_repeated_lines(doc: Document) -> bool:
    return doc.repeated_lines > 0.3 * len(doc.lines)


def few_alphabetic_words(doc: Document) -> bool:
    letters = sum(1 for word in doc.words if not word.isascii() or word.lower() != word.upper())
    return letters < 0.8 * len(doc.words)


def mostly_capitals(doc: Document) -> bool:
    return sum(map(bytes.isupper, doc.words)) > 0.3 * len(doc.words)


def mostly_cut_off_lines(doc: Document) -> bool:
    cut = sum(line.rstrip().endswith((b"...", "…".encode())) for line in doc.lines)
    return cut > 0.3 * len(doc.lines)


def one_word_dominates(doc: Document) -> bool:
    return max(Counter(doc.words).values()) > 0.3 * len(doc.words)


Rule = Callable[[Document], bool]
RULES: tuple[Rule, ...] = (
    many_repeated_words,
    odd_word_length,
    many_symbols,
    many_repeated_lines,
    few_alphabetic_words,
    mostly_capitals,
    mostly_cut_off_lines,
    one_word_dominates,
)


def order_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS
) -> tuple[Rule, ...]:
    """The rules by documents rejected per second, most first, on a sample of ``docs``."""

    sample = docs.select(as_bytes().alias("text")).sample(0.1, seed=1).take(sample_rows)
    texts = [bytes(row["text"]) for row in sample]

    def rejected_per_second(rule: Rule) -> float:
        # documents keep what a rule worked out, so each rule gets new ones
        docs = [doc for doc in map(Document, texts) if not doc.too_short]
        began = time.perf_counter()
        rejected = sum(map(rule, docs))
        return rejected / (time.perf_counter() - began + 1e-9)

    return tuple(sorted(rules, key=rejected_per_second, reverse=True))


def passes(doc: Document, rules: tuple[Rule, ...]) -> bool:
    return not doc.too_short and not any(rule(doc) for rule in rules)


def judge(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with word, symbol and repetition counts and the verdict.

    One row for each row of ``docs``, in whole texts. Null and empty texts have no
    words and fail. Nulls elsewhere, repeated rows and other columns don't matter.
    """
    rules = order_rules(docs)

    def make():
        def work(batch):
            out = {name: batch.column(name) for name in keep}
            texts = [Document(text) for text in batch.column("_text").to_pylist()]
            failed = [doc.too_short or many_repeated_words(doc) for doc in texts]
            return out | {
                "n_words": [len(doc.words) for doc in texts],
                "word_chars": [doc.word_chars for doc in texts],
                "n_symbols": [doc.symbols for doc in texts],
                "n_dup_lines": [doc.repeated_lines for doc in texts],
                "n_repeat_words": [doc.repeated_words for doc in texts],
                "base_failed": failed,
                "kept": [passes(doc, rules) for doc in texts],
            }

        return work

    kinds = dict(docs.dtypes)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in keep)
    schema += f", {counts}, base_failed boolean, kept boolean"
    return map_rows(docs.select(*keep, as_bytes().alias("_text")), schema, make)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns and order of columns."""
    rules = order_rules(docs)

    def run(batches):
        for batch in batches:
            texts = map(Document, batch.column(batch.num_columns - 1).to_pylist())
            good = [passes(doc, rules) for doc in texts]
            rows = batch.filter(np.array(good, bool)) if good else batch
            yield rows.select(range(batch.num_columns - 1))

    return docs.select("*", as_bytes().alias("_judged_text")).mapInArrow(run, docs.schema)

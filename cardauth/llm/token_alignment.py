"""Alignment of two tokenizers' tokens on the same texts, and how often their tokens meet.

Words are the coarse cuts, since no token reaches over their ends. Inside a word, the tokens'
own bytes give the exact places, also where a character is cut into several tokens: only words
that both tokenizers give back unchanged are aligned. Where tokens of both end together, a group
of aligned tokens ends.

Documents travel in slices. A slice names each pair of linked ids once, with its count;
Spark sums the counts over all slices and sends them back to the slices that asked.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardauth.llm.tables import as_bytes, saved, slices

#: Bytes of text in one slice. Longer ones name fewer pairs in all, and take more memory.
SLICE_TEXT = 8 << 20
#: Bytes of aligned words that a worker process remembers before it starts afresh.
CACHE_BYTES = 96 << 20
#: Words that are encoded together.
WORDS_AT_ONCE = 4096
#: A word with the white space before it. No token of either kind reaches over its ends.
WORDS = re.compile(r"\s+\S*(?:[^\S \n]\s*\S*)*")
#: Nor does one reach from a letter to such a mark.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
ENDS_WITH_MARK = re.compile(f".*[{LETTERS}][{MARKS}]", re.DOTALL).fullmatch
ACROSS = re.compile(f"[^\\s▁][ \\n▁]|[{LETTERS}][{MARKS}]")
#: Stands before each word, so that the piece tokenizer doesn't take it for a text's start.
BEFORE = "a"


class Tokens(NamedTuple):
    """The tokens of some words: ids, sizes in bytes, and how many each word has."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens end together, and which overlap.

    Both cover the same bytes. Returns for each of A's tokens whether one of B's ends with it, the
    same for B's, then for each link, in order, the place of its A token and of its B token.
    """
    a_ends, b_ends = np.cumsum(a.sizes), np.cumsum(b.sizes)
    ending = np.zeros((2, a_ends[-1] + 1), bool)
    ending[0, a_ends] = ending[1, b_ends] = True
    ends = np.flatnonzero(ending.any(axis=0))
    a_linked, b_linked = (np.cumsum(side[ends]) - side[ends] for side in ending)
    return ending[1, a_ends], ending[0, b_ends], a_linked, b_linked


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the others get the letters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [k for k in range(256) if k not in visible]
    return {chr(k): k for k in visible} | {chr(256 + n): k for n, k in enumerate(hidden)}


class AlignedWords(dict):
    """Words with the white space before them: (counts, groups, links).

    ``counts`` holds the numbers of A tokens, B tokens and groups in 40 bits each of one
    integer, ``groups`` is text (``a1,a2|b1;a3|b2``), ``links`` are 64-bit integers a << 32 | b.
    None stands for a word that a tokenizer doesn't give back unchanged.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor()
        self.b.LoadFromSerializedProto(pieces)
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, k in vocabulary.items():
            self.a_bytes[k] = bytes(map(letters.get, token))
        self.b_bytes = []
        for k in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(k)
            if ACROSS.search(piece):
                raise ValueError(f"Piece {k} reaches over the end of a word: {piece!r}")
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode())
        self.own_sizes = [np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes)]
        #: How each token stands in a group: with others of its kind after it, and last.
        self.written = [f"{k}{end}" for k in range(len(self.a_bytes)) for end in ",|"]
        self.written += [f"{k}{end}" for k in range(len(self.b_bytes)) for end in ",;"]
        self.held = 0

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't known yet."""
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        new = words - self.keys()
        marked = [word for word in new if ENDS_WITH_MARK(word)]
        plain = new.difference(marked).union(word[:-1] for word in marked).union(word[-1] for word in marked)
        plain = list(plain - self.keys())
        for k in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[k : k + WORDS_AT_ONCE]
            self.update(zip(some, self.aligned(some), strict=True))
        for word in marked:
            letters, mark = self[word[:-1]], self[word[-1]]
            self[word] = letters and (letters[0] + mark[0], f"{letters[1]};{mark[1]}", letters[2] + mark[2])
        for word in (*plain, *marked):
            found = self[word]
            self.held += 300 + len(word) + (len(found[1]) + len(found[2]) if found else 0)

    def encoded(self, words: list[str]) -> tuple[Tokens, Tokens]:
        """Both kinds of tokens of some words."""
        a = [one.ids for one in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([BEFORE + word for word in words], return_type=int, num_threads=1)
        sides = []
        for found, first, own in zip((a, b), (0, 1), self.own_sizes, strict=True):
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
            if first:  # the piece of BEFORE
                ids = np.delete(ids, np.cumsum(counts) - counts)
            sides.append(Tokens(ids, own[ids], counts - first))
        return tuple(sides)

    def aligned(self, words: list[str]) -> list[tuple[int, str, bytes] | None]:
        """(counts, groups, links) of each word."""
        texts = [word.encode() for word in words]
        sizes = np.array(list(map(len, texts)))
        a, b = self.encoded(words)
        edges = [np.cumsum([0, *side.counts]) for side in (a, b)]
        whole = self.unchanged(texts, sizes, (a.ids, b.ids), edges)
        if not whole.all():
            good = iter(self.aligned([words[k] for k in np.flatnonzero(whole)]) if whole.any() else [])
            return [next(good) if fits else None for fits in whole]

        a_last, b_last, a_linked, b_linked = align(a, b)
        links = (a.ids[a_linked] << 32 | b.ids[b_linked]).tobytes()
        link_edges = 8 * np.searchsorted(a_linked, edges[0])
        # a group's A tokens come first, then its B tokens
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        places = np.concatenate([2 * a.ids + a_last, 2 * (len(self.a_bytes) + b.ids) + b_last])
        written = [self.written[k] for k in places[np.argsort(group, kind="stable")].tolist()]
        tokens = edges[0] + edges[1]
        groups = np.cumsum([0, *b_last])[edges[1]]
        counts = zip(a.counts.tolist(), b.counts.tolist(), np.diff(groups).tolist(), strict=True)
        spans = zip(*(x.tolist() for x in (tokens[:-1], tokens[1:], link_edges[:-1], link_edges[1:])), strict=True)
        return [
            (n_a | n_b << 40 | n_groups << 80, "".join(written[start:end])[:-1], links[first:last])
            for (n_a, n_b, n_groups), (start, end, first, last) in zip(counts, spans, strict=True)
        ]

    def unchanged(self, texts: list[bytes], sizes: np.ndarray, ids: tuple, edges: list[np.ndarray]) -> np.ndarray:
        """Which words both tokenizers give back as they were."""
        fits = np.ones(len(texts), bool)
        for own, spelled, found, edge in zip(self.own_sizes, (self.a_bytes, self.b_bytes), ids, edges, strict=True):
            tokens = [spelled[k] for k in found.tolist()]
            same_sizes = np.array_equal(np.diff(np.cumsum([0, *own[found]])[edge]), sizes)
            if not same_sizes or b"".join(tokens) != b"".join(texts):
                fits &= [b"".join(tokens[x:y]) == text for x, y, text in zip(edge[:-1], edge[1:], texts, strict=True)]
        return fits


@lru_cache(maxsize=1)
def aligned_words(byte_level: str, pieces: bytes) -> AlignedWords:
    """The words aligned so far, shared by all tasks of one worker process."""
    return AlignedWords(byte_level, pieces)


def aligned_slices(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Rows (slice, docs, pairs, counts): packed documents, and how often each id pair is linked in them."""
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        definitions = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligned_words(*definitions.value)
        rows: list[tuple] = []
        links: list[bytes] = []
        held = 0
        for batch in chain.from_iterable(map(slices, batches)):
            ids, texts = (column.to_pylist() for column in batch.columns)
            split = [WORDS.findall(" " + text.decode()) if text else [] for text in texts]
            known.learn(set().union(*split))
            for doc_id, text, words in zip(ids, texts, split, strict=True):
                found = [known[word] for word in words]
                if None in found:
                    found = []
                counts = sum(map(itemgetter(0), found))
                groups = ";".join(map(itemgetter(1), found)).encode()
                own = b"".join(map(itemgetter(2), found))
                digest = hashlib.sha256(groups).hexdigest() if found else ""
                low = (1 << 40) - 1
                rows.append((doc_id, counts & low, counts >> 40 & low, counts >> 80, len(own) // 8, digest))
                links.append(own)
                held += len(text) + 100
                if held >= SLICE_TEXT:
                    yield packed(rows, links)
                    rows, links, held = [], [], 0
        if rows:
            yield packed(rows, links)

    def packed(rows: list[tuple], links: list[bytes]) -> pa.RecordBatch:
        pairs, places, counts = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True, return_counts=True)
        names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
        types = [pa.int64()] * 5 + [pa.string()]
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        head = sink.getvalue().to_pybytes()
        data = len(head).to_bytes(8, "little") + head + places.astype(np.uint32).tobytes()
        return pa.RecordBatch.from_pydict(
            {"docs": [zstandard.compress(data, 1)], "pairs": [pairs], "counts": [counts]}, schema=schema
        )

    schema = pa.schema({"docs": pa.binary(), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})
    rows = docs.select(F.col("doc_id").cast("long"), as_bytes().alias("text"))
    rows = rows.mapInArrow(run, "docs binary, pairs array<long>, counts array<long>")
    return rows.select(F.monotonically_increasing_id().alias("slice"), "docs", "pairs", "counts")


def pair_counts(slices: DataFrame) -> DataFrame:
    """Rows (slice, pair, total, best): each slice's id pairs with their links in the whole corpus.

    ``best`` tells if no other A id is linked more often with the pair's B id. A slice has a
    pair once, so even the most frequent one comes only once for each slice.
    """
    rows = slices.select("slice", F.explode(F.arrays_zip("pairs", "counts")).alias("one"))
    rows = rows.select("slice", F.col("one.pairs").alias("pair"), F.col("one.counts").alias("n"))
    totals = rows.groupBy("pair").agg(F.sum("n").alias("total"))
    piece = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    totals = totals.withColumn("piece", piece)  # at most as many rows as there are pairs of ids
    highest = F.max("total").over(Window.partitionBy("piece"))
    totals = totals.select("pair", "total", (F.col("total") == highest).alias("best"))
    return rows.select("slice", "pair").join(totals, "pair")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How each document's tokens align, and how usual the links between them are.

    ``byte_level`` is the path of a byte-level tokenizer file (A), ``pieces`` that of a
    sentencepiece model (B). Texts are encoded with a space before them and without special
    tokens. Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest
    for their B id, ties included), count_sum (the links' counts in the whole corpus) and
    groups_sha256. Null and empty texts, and those that a tokenizer doesn't give back
    unchanged, have no tokens: zeros and an empty digest. There is one row for each input row.
    Memory follows the longest text, and its longest stretch without a space or line feed.
    """
    packed = saved(aligned_slices(docs, byte_level, pieces), "aligned-slices")
    answers = pair_counts(packed).groupBy("slice").agg(F.collect_list(F.struct("pair", "total", "best")).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = zstandard.decompress(batch.column("docs")[k].as_py())
                size = int.from_bytes(data[:8], "little")
                table = pa.ipc.open_stream(data[8 : 8 + size]).read_all()
                places = np.frombuffer(data, np.uint32, -1, 8 + size)
                edges = np.cumsum([0, *table.column("n_links").to_pylist()])
                said = batch.column("answers")[k].values
                sums = [np.zeros(table.num_rows, np.int64)] * 2
                if said is not None and len(places):
                    order = np.argsort(said.field("pair").to_numpy())  # as the slice numbered them
                    sums = [
                        np.diff(np.concatenate([[0], np.cumsum(said.field(name).cast(pa.int64()).to_numpy()[order][places])])[edges])
                        for name in ("best", "total")
                    ]
                columns = {name: table.column(name).combine_chunks() for name in table.column_names}
                columns |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    return packed.select("slice", "docs").join(answers, "slice", "left").select("docs", "answers").mapInArrow(run, schema)

"""Conversation trie, token alignment and common lines against plain models."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from conftest import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardauth.llm import conversation_trie, line_dedup, queries, token_alignment

TRIE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie_model(turns: list[tuple], conv_ids: set[int]) -> list[tuple]:
    """Every prefix of every conversation, counted one by one. Each conversation's turns are distinct in order."""
    talks = {c: [] for c in conv_ids} | {row[0]: [] for row in turns if row[0] is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(step[2:] for step in sorted(steps)) for c, steps in talks.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    rows = []
    for path, convs in members.items():
        below = [other for other in members if other[: len(path)] == path]
        spared = sum((len(members[o]) - 1) * len(o[-1][1].encode().split()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[o] for o in below)
        rows.append((min(convs), len(path), parent, len(convs), children[path], leaves, spared, sha256(ends)))
    return sorted(rows, key=str)


#: Invented chats: few different turns, so that many conversations begin alike.
def some_chats(seed: int, size: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for conv in range(size):
        for turn in range(pick.choice([1, 2, 3, 5, 9])):
            same = pick.random() < 0.7
            text = "hello  there you" if same else pick.choice(["", None, "no", "well\tthen", "é x"])
            rows.append((conv, turn or None, pick.choice(["user", None]) if not same else "user", text))
    rows += [(size + k, t, "system", f"copied turn {t}") for k in range(40) for t in range(30)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("most_turns", [5, 100, 10**6])
def test_trie_of_chats(spark, most_turns):
    rows = [*some_chats(most_turns, 120), (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn long, role string, text string, depth int, head string")
    ids = spark.createDataFrame([(3,), (900,), (None,)], "conv_id long")
    got = conversation_trie.prefix_trie(turns, ids, most_turns)
    assert got.columns == TRIE_COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == trie_model(rows, {3, 900})


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))


def alignment_model(rows: list[tuple], tokenizers) -> list[tuple]:
    """Whole texts are encoded at once; every pair of tokens of a group is compared."""
    a, b = tokenizers
    letters = token_alignment.byte_letters()
    found, counts = [], Counter()
    for doc_id, text in rows:
        text = text or ""
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        sides = [
            [(k, bytes(letters[x] for x in a.id_to_token(k))) for k in a_ids],
            [(k, bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()) for k in b_ids for p in [b.id_to_piece(k)]],
        ]
        if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at, own = 0, []
            for k, token in side:
                own.append((k, at, at + len(token)))
                at += len(token)
            spans.append(own)
        ends = {e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}
        groups, links = [], []
        parts = [[], []]
        for end in sorted(ends):
            for part, side in zip(parts, spans, strict=True):
                part.clear()
                while side and side[0][2] <= end:
                    part.append(side.pop(0))
            groups.append("|".join(",".join(str(t[0]) for t in part) for part in parts))
            links += [(p[0], q[0]) for p in parts[0] for q in parts[1] if p[1] < q[2] and q[1] < p[2]]
        counts.update(links)
        found.append((doc_id, len(sides[0]), len(sides[1]), groups, links))
    best = defaultdict(int)
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return sorted(
        (
            (
                doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                sum(counts[x] for x in links), sha256(";".join(groups)) if groups else "",
            )
            for doc_id, n_a, n_b, groups, links in found
        ),
        key=str,
    )


#: Invented texts: scripts, byte-fallback characters, odd white space, names of special tokens, marks that get lost.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", " a  b ", "x\r\ny\r \r\n z", "tab\tbed\t\t x　y\xa0z", "漢字かな交じり文 𝔘𝔫𝔦 🏳️‍🌈", "a▁b", "ok a▁ b",
    "<|endoftext|> <s> </s> <0x41>", "I'll don't 's 123abc 4,5", "if (x) {\r\n}\r\n", "\x1c!\x1c \x00", "é" * 500, "end \n\n\n  begin", "é ½ ﬁ",
]


def aligned(df) -> list[tuple]:
    names = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    return sorted(map(tuple, df.select(*names).collect()), key=str)


def test_token_places_follow_from_their_bytes():
    """abc|d|ef against ab|cd|ef: the places need no spans from the tokenizers."""
    a = token_alignment.Tokens(np.array([7, 8, 9]), np.array([3, 1, 2]), np.array([3]))
    b = token_alignment.Tokens(np.array([4, 5, 6]), np.array([2, 2, 2]), np.array([3]))
    a_last, b_last, a_linked, b_linked = (side.tolist() for side in token_alignment.align(a, b))
    assert (a_last, b_last) == ([False, True, True], [False, True, True])
    assert list(zip(a_linked, b_linked, strict=True)) == [(0, 0), (0, 1), (1, 1), (2, 2)]


def test_alignment_of_odd_texts(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_TEXT", 2000)
    pick = random.Random(1)
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id"), (3, "  "), (3, "  ")]
    letters = "ab é漢\n\t \r'.▂🙂S1  "
    rows += [(100 + k, "".join(pick.choices(letters, k=pick.randrange(40)))) for k in range(400)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, docs string, slice int")
    files = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
    assert aligned(token_alignment.align_tokens(docs, *files)) == alignment_model(rows, tokenizers)
    assert aligned(token_alignment.align_tokens(docs.limit(0), *files)) == []


def test_alignment_of_documents(spark, tokenizers):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert aligned(queries.token_alignment_counts(spark, folder)) == alignment_model(rows, tokenizers)


def lines_model(rows: list[tuple], least_docs: int, least_length: int = 1) -> list[tuple]:
    space = " \t\n\x0b\x0c\r"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line: str) -> str:
        return line.strip(space).translate(lower)

    texts = [(doc_id, text or "") for doc_id, text in rows]
    seen = Counter(k for _, text in set(texts) for k in {key(line) for line in text.split("\n")})
    out = []
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or seen[key(x)] < least_docs]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


#: Invented texts: common lines in other cases and with white space, some repeated in a document, some once too rare.
LINE_ROWS = (
    [(k, f"own line {k}\n  Read MORE \nread more\n\nÉté {k % 3}\n") for k in range(12)]
    + [(20 + k, "just too rare\nété") for k in range(9)]
    + [(40, None), (41, ""), (42, "read more"), (43, "\n\n"), (None, "read more\x0b\nno id"), (44, "a b　\nread more　")]
    + [(45, "again\n" * 5000), (46, "same row\nread more"), (46, "same row\nread more"), (46, "same id")]
)


@pytest.mark.parametrize("least_docs,least_length,batches", [(10, 1, 4), (10, 0, 1), (2, 5, 7)])
def test_common_lines(spark, least_docs, least_length, batches):
    docs = spark.createDataFrame([(*row, 1, 2) for row in LINE_ROWS], "doc_id long, text string, batch int, high long")
    got = line_dedup.drop_common_lines(docs, least_docs, least_length, batches)
    assert sorted(map(tuple, got.collect()), key=str) == lines_model(LINE_ROWS, least_docs, least_length)
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_common_lines_of_documents(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, m, sha256(kept)) for d, n, m, kept in lines_model(rows, 10)]
    assert sorted(map(tuple, queries.shared_lines(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_runs_stay_few(spark):
    runs = line_dedup.LineRuns(spark, least_docs=3)
    lines = line_dedup.hashed_lines(spark.createDataFrame([(k, f"common\nown {k}") for k in range(13)], "doc_id long, text string"))
    for k in range(13):
        runs.add(lines.where(F.col("doc_id") == k))
    assert [len(level) for level in runs.levels] == [1, 1, 1]  # 13 = 1 + 3 + 9
    assert runs.common().count() == 1
    runs.forget(runs.runs())

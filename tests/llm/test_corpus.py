"""Corpus operators against plain models, on the odd tables and on rows built here."""

from __future__ import annotations

import re
import sys
import time
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
import zstandard
from conftest import data_dir
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import models

from cardauth.llm import (
    components,
    exact_dedup,
    language_id,
    mixture,
    packing,
    pseudonyms,
    quality,
    queries,
    secrets,
    simhash,
    substring_dedup,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"
PASSAGE = " ".join(f"w{k}" for k in range(30))
#: Invented texts: nulls, blanks, repeated rows, ties, copies and one very long text.
ROWS = [
    (1, PASSAGE, "en", "a", None, "x", "y"),
    (2, PASSAGE.replace(" ", "\n"), None, "a", 1, None, None),
    (3, PASSAGE + " Tail words here", "en", None, 1, "x", "y"),
    (3, PASSAGE + " Tail words here", "en", None, 1, "x", "y"),
    (4, None, "fr", "b", 0, "x", "y"),
    (5, "", "fr", "b", 0, "x", "y"),
    (6, " \n\t", None, "", 0, "x", "y"),
    (None, "no id but " + PASSAGE, "fr", "b", 0, "x", "y"),
    (7, "été çà là " * 30_000, "fr", "b", 0, "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    return docs, [tuple(row) for row in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module", params=["rows", "empty"])
def edge(spark, request):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_exact_copies(spark, odd):
    assert found(queries.exact_copies(spark, data_dir("odd"))) == sorted(
        models.exact_copies(odd[1]), key=repr
    )


def test_different_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "ac"), (3, "a b"), (4, "x"), (5, "x")], "doc_id long, text string")
    weak = exact_dedup.find_copies(docs, lambda text: F.substring(text, 1, 1))
    got = found(weak.select("doc_id", "keep_id", "group_size", "kept"))
    assert got == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 2, True), (5, 4, 2, False)]


def test_near_copies(spark, odd):
    assert found(queries.near_copies(spark, data_dir("odd"))) == sorted(models.near_copies(odd[1]), key=repr)


def test_links_in_large_and_tiled_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    rng = np.random.default_rng(3)
    prints = {int(sum(1 << int(b) for b in rng.integers(0, 64, 4))) for _ in range(400)}
    nodes = [(k, simhash.signed(value)) for k, value in enumerate(sorted(prints))]
    links = simhash.linked(spark.createDataFrame(nodes, "node long, fingerprint long"), 4)
    group = {k: k for k, _ in nodes} | {r.node: r.component for r in components.components(links).collect()}
    want = {}
    for start, _ in nodes:
        reached = [] if start in want else [start]
        while reached:
            one = reached.pop()
            want.setdefault(one, start)
            reached += [
                k for k, v in nodes
                if k not in want and k not in reached and ((v ^ nodes[one][1]) & (1 << 64) - 1).bit_count() <= 4
            ]
    assert group == want


def test_manhattan_distance_of_segment_counts_rules_out_no_link():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, 400, np.uint64)
    prints[200:] = prints[:200]
    for _ in range(5):  # up to five bits differ
        prints[200:] ^= np.uint64(1) << rng.integers(0, 64, 200, np.uint64)
    counts = simhash.segment_counts(prints)
    plain = [[int(word) >> 2 * k & 3 for k in range(32)] for word in prints]
    plain = np.array([[segment.bit_count() for segment in word] for word in plain])
    a, b = (side.ravel() for side in np.indices((400, 400)))
    distance = np.abs(plain[a] - plain[b]).sum(1)
    assert (np.bitwise_count(counts[a] ^ counts[b]) == distance).all()
    exact = np.bitwise_count(prints[a] ^ prints[b]) <= 4
    assert 400 < exact.sum() and (distance[exact] <= 4).all()
    assert (simhash.near(prints, counts, a, b, 4) == exact).all()


def test_near_copies_without_an_id(spark):
    words = lambda name: " ".join(f"{name}{k}" for k in range(400))
    one, two = words("a"), words("b")
    texts = [(5, one), (None, f"{one} end"), (None, two), (None, f"{two} end"), (None, two.upper())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = simhash.near_duplicates(docs)
    assert rows.select("fingerprint").distinct().count() == 4
    assert sorted(str(r.component_id) for r in rows.collect()) == ["5", "5", "None", "None", "None"]
    kept = simhash.drop_near_copies(docs).collect()
    assert sorted((str(r.doc_id), r.text[0].lower()) for r in kept) == [("5", "a"), ("None", "b")]


def test_quality_counts(spark, odd):
    got = queries.quality_verdicts(spark, data_dir("odd"))
    assert found(got.drop("kept")) == sorted(((i, *models.quality_counts(t)) for i, t in odd[1]), key=repr)
    assert not got.where("base_failed and kept").count()


def test_kept_documents_pass_every_rule(spark, odd):
    docs, rows = odd
    good = Counter()
    for doc_id, text in rows:
        doc = quality.Document((text or "").encode())
        good[doc_id] += not doc.too_short and not any([rule(doc) for rule in quality.RULES])
    got = Counter(row["doc_id"] for row in quality.judge(docs).where("kept").collect())
    assert 0 < len(got) and got == +good
    assert Counter(row["doc_id"] for row in quality.keep_good(docs).collect()) == got


def test_secrets(spark, odd):
    rows = secrets.find_secrets(odd[0]).collect()
    base = {r.doc_id: [tuple(s) for s in r.spans if s.kind in secrets.KINDS[:3]] for r in rows}
    assert base == {i: models.base_secrets(t) for i, t in odd[1]}


def test_weak_parts_count_only_together():
    # invented credentials
    key, secret = "QX7PLM29RT4VBN81", "aB3dE5gH7jK9mN1pQ3sT5vX7"
    kinds = lambda text: [secrets.KINDS[kind] for _, kind, _ in secrets.scan(text)]
    assert kinds(f"id {key} and {secret}") == ["identifier", "random"]
    assert kinds(f"id {key}") == kinds(secret) == kinds(f"{key}\n\n{secret}") == []
    assert kinds(f"{key} {'far ' * 60}{secret}") == []


def test_endpoint_beside_a_password():
    # invented credentials
    text = "https://db.example.net/v1 password = hunter2hunter2"
    assert secrets.scan(text) == [(0, 5, 25), (26, 0, len(text))]
    assert secrets.scan(text[:25]) == []


def test_long_parts_are_found_whole():
    # invented credentials
    key, token = "QX7PLM29RT4VBN81", "aB3dE5gH7jK9" * 25
    assert secrets.scan(f"{key} {token}") == [(0, 3, 16), (17, 4, 317)]
    url = "https://db.example.net/" + "path." * 60
    assert secrets.scan(f"{url} password = hunter2hunter2")[0] == (0, 5, len(url))
    # a secret at the end of the endpoint, and an identifier at its beginning
    assert secrets.scan(f"{url}?token=hunter2hunter2")[0] == (0, 5, len(url) + 21)
    url = f"https://{key}." + "path." * 60
    assert (0, 5, len(url)) in secrets.scan(f"{url} {token}")
    assert (len(url) + 1, 4, len(url) + 301) in secrets.scan(f"{url} {token}")


def test_repeated_passages(spark, odd):
    got = substring_dedup.remove_repeats(odd[0])
    assert found(got) == sorted(models.without_repeats(odd[1]), key=repr)


def test_windows_of_a_frequent_word_pair_are_divided(spark, odd, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 500)
    assert found(substring_dedup.remove_repeats(odd[0])) == sorted(models.without_repeats(odd[1]), key=repr)

    # one pair of words in every window, and a passage that all documents share
    filler = lambda doc, k: " ".join(f"{doc}x{k}x{j}" for j in range(9))
    texts = [" ".join(f"of the {filler(doc, k)}" for k in range(40)) + " " + PASSAGE for doc in range(20)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    slices = substring_dedup.saved(substring_dedup.in_slices(docs), "slices")
    parts = substring_dedup.large_buckets(slices, 1)
    sizes = Counter()
    for row in substring_dedup.send_runs(slices, 1, parts).collect():
        data = zstandard.decompress(row.data)
        runs = data[8 + 16 * int.from_bytes(data[:8], "little") :].split(b"\n")
        sizes[row.bucket] += sum(len(run.split()) - substring_dedup.WINDOW + 1 for run in runs)
    assert sum(sizes.values()) > 8000 and max(sizes.values()) <= 500


def test_packing_is_gapless_and_tight(spark, odd):
    rows = queries.packed_documents(spark, data_dir("odd")).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 4096 and len(sizes) <= 1.01 * sizes.sum() / 4096 + 1


def test_packed_ids_round_trip(spark, odd):
    from tokenizers import Tokenizer

    docs = odd[0].limit(30)
    pieces = packing.tokenize(docs, queries.tokenizer_file(), capacity=256, with_ids=True)
    packed = packing.pack(pieces, 256)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    encoder = Tokenizer.from_file(queries.tokenizer_file())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in packed.collect():
        ids = [*encoder.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        got = whole[row.sequence_id][row.offset : row.offset + row.length]
        assert got == ids[row.start : row.start + row.length]


def test_words_with_end_marks_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(queries.tokenizer_file())
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        known = packing.WordIds(file.read())
    for word in ["a.b", "it's.", "é.", "e\u0301.", "a...!", "...", "1,2,", "ab#'s", "İ.", "ª.", "中。.", "x-.", "ß%"]:
        ids = encoder.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(known[word.encode()], "<u4").tolist() == ids


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = queries.languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_mixture_meets_its_targets(spark):
    rows = queries.source_mixture(spark, data_dir("sf0.01"))
    assert not rows.where("taken > 2 * size").count()
    off = rows.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"))
    assert not off.where("abs(taken - target) > 0.06 * target").count()
    again = queries.source_mixture(spark, data_dir("sf0.01"))
    assert found(rows) == found(again)


def test_overlapping_sources_share_documents():
    flow = mixture.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 12, "b": 14})
    given = lambda source: sum(size for (_, name), size in flow.items() if name == source)
    assert (given("a"), given("b")) == (12, 14)
    # no words are used twice before all have been used once
    assert flow[("a",), "a"] >= 10 and flow[("b",), "b"] >= 2


def test_url_rules(spark):
    urls = [
        "http://News.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2#a",
        "http://a.com/fr/x", "no scheme", None, "http://notexample.org/es/", "http://a.net",
    ]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [rows[k].rule for k in range(8)] == [
        "example.org/es/", "example.org/en/1", "org/", "com/fr/", None, None, "org/", None,
    ]
    assert [rows[k].verdict for k in (0, 1, 2, 3, 6)] == ["block", "block", "allow", "allow", "allow"]
    assert (rows[0].host, rows[0].path) == ("news.example.org", "/es/1")
    assert (rows[5].host, rows[5].path) == (rows[4].host, rows[4].path) == ("", "")


def test_url_models_learn_from_the_rules(spark):
    hosts = ["alpha", "beta", "gamma", "delta"]
    urls = [f"http://{h}{k}.org/good/{k}" for h in hosts for k in range(20)]
    urls += [f"http://{h}{k}.com/spam/{k}" for h in hosts for k in range(20)]
    urls += ["http://alpha.net/good/7", "http://alpha.net/spam/7"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rows = url_filter.judge_urls(pages, [("allow", "org/"), ("block", "com/")])
    assert [r.verdict for r in rows.orderBy("page_id").collect()[-2:]] == ["allow", "block"]


def test_pseudonyms_keep_format_and_link(spark):
    # invented personal data; the second card number fails its check digit
    text = "card 4111 1111 1111 1111, 4111111111111112, +1 (212) 555-0100 on 2024-02-29 from 10.0.0.255 a.b@mail.example 999.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "plain 4.0"), (4, None)], "doc_id long, text string")
    one, two, plain, null = pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert one.text == two.text and one.n_replaced == 5
    assert (plain.text, plain.n_replaced, null.text, null.n_replaced) == ("plain 4.0", 0, None, 0)
    assert "4111111111111112" in one.text and "999.1.1.1" in one.text and "2024-02-29" not in one.text
    card = one.text[5:24]
    digits = [int(c) for c in card if c != " "]
    doubled = [d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)]
    assert [k for k, c in enumerate(card) if c == " "] == [4, 9, 14] and sum(doubled) % 10 == 0


def test_phone_numbers_with_any_area_code_and_exchange(spark):
    # invented phone numbers
    numbers = ["+1 (017) 555-7713", "(132) 055-1352", "100.155.0000", "+1 212-555-0100"]
    docs = spark.createDataFrame([*enumerate(numbers)], "doc_id long, text string")
    rows = pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()
    shape = lambda text: re.sub(r"\d", "0", text.removeprefix("+1"))
    assert [shape(r.text) for r in rows] == [shape(number) for number in numbers]
    assert all(r.n_replaced == 1 and r.text != number for r, number in zip(rows, numbers, strict=True))
    assert [r.text[:2] for r in rows if "+" in r.text] == ["+1", "+1"]


def test_permutation_is_one_to_one(spark):
    number = F.col("id")
    pair = pseudonyms.permuted(F.floor(number / 7), number % 7, 11, 7, F.lit("key"), "test")
    rows = spark.range(77).select((pair["l"] * 7 + pair["r"]).alias("to"))
    assert sorted(r.to for r in rows.collect()) == list(range(77))


def test_edge_rows(spark, edge):
    """Every operator gives one row for each input row; filters keep the columns."""
    count = edge.count()
    model = language_id.train(edge)
    for result in (
        exact_dedup.find_copies(edge),
        simhash.near_duplicates(edge),
        quality.judge(edge),
        secrets.find_secrets(edge),
        substring_dedup.remove_repeats(edge),
        language_id.identify(edge, model, "doc_id"),
        pseudonyms.pseudonymize(edge, "key"),
        mixture.mixed_sizes(mixture.plan_mix(edge, F.array("source"), queries.mix_quotas)),
    ):
        assert result.count() == count
    mix = mixture.plan_mix(edge, F.array("source"), queries.mix_quotas)
    packed = packing.pack(packing.tokenize(edge, queries.tokenizer_file()))
    assert packed.where("piece = 0").count() == count
    kept = {
        "good": quality.keep_good(edge),
        "exact": exact_dedup.drop_copies(edge),
        "near": simhash.drop_near_copies(edge),
        "mixed": mixture.mixed_documents(mix, edge, F.array("source")),
    }
    for rows in kept.values():
        assert rows.columns == edge.columns
    if count:
        stay = sorted(str(row.doc_id) for row in kept["exact"].collect())
        assert stay == ["1", "3", "6", "7", "None"]  # the longest text, then the smallest id


def test_first_and_last_dates_stay_valid(spark):
    docs = spark.createDataFrame([(1, "0001-01-01 9999-12-31 2024-02-29", "a", "b")], "doc_id long, text string, found string, _new string")
    for key in map(str, range(12)):
        row = pseudonyms.pseudonymize(docs, key).first()
        first, last, plain = map(date.fromisoformat, row.text.split())
        assert first.year < 200 and last.year > 9800 and 1900 < plain.year < 2200
        assert (row.found, row._new) == ("a", "b")


def test_plans_do_not_show_the_key(spark, tmp_path):
    (tmp_path / "key").write_text("invented-key\n")
    docs = spark.createDataFrame([(1, "call 212-555-0147")], "doc_id long, text string")
    texts = set()
    for key in ("invented-key", spark.read.text(str(tmp_path / "key"))):
        rows = pseudonyms.pseudonymize(docs, key)
        texts.add(rows.first().text)
        assert "invented-key" not in rows._jdf.queryExecution().toString()
    assert len(texts) == 1 and texts != {"call 212-555-0147"}


def test_long_texts_without_spaces_are_scanned_once():
    start = time.process_time()
    assert secrets.scan("\u6f22" * 1_000_000) == secrets.scan("aB3" * 300_000 + "~" * 300_000 + "x=y" * 100_000) == []
    assert time.process_time() - start < 20


def test_symbols_are_no_letters_and_long_texts_come_in_pieces(spark, monkeypatch):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "\u00b2\u00bd\u2460 12 \u20ac", None), (4, "und die katze " * 500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model, "doc_id").collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "de"}
    whole = [np.concatenate([b for _, b, _ in language_id.hashed([rows[3][1]])], 1)]
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 1000)
    pieces = list(language_id.hashed([rows[3][1]]))
    assert len(pieces) == 8 and np.array_equal(np.concatenate([b for _, b, _ in pieces], 1), whole[0])


def test_sources_may_have_any_name(spark, tmp_path):
    names = ["a\x0bb", 'q"\\/', "\u00e9\u2028", None, "\x7f"]
    rows = [(k, "five words in each text", "en", names[k % 5]) for k in range(500)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_mixture(spark, str(tmp_path))
    assert got.where("target is null or source_size != 500").count() == 0
    assert got.agg(F.sum("taken")).first()[0] > 0.9 * 1.5 * 2500

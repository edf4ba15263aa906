"""Benchmark overlap, licences, toxicity, URL lists and vector search on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import numpy as np
import pytest

from leaseline.llm import benchmark_overlap, url_lists
from leaseline.llm.benchmark_overlap import WORD_PATTERN, find_benchmark_overlap, plain_words
from leaseline.llm.licenses import Postings, scan_licenses
from leaseline.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from leaseline.llm.url_lists import judge_captures
from leaseline.llm.vector_search import nearest_vectors, whole_vectors
from tests.conftest import assert_same_rows, normalise, spark_rows


def test_benchmark_overlap(spark, documents, monkeypatch):
    item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, item), (2, "Two Words"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    texts = [None, "", f"start {item.upper()}! end", "two, words two words", " ".join(item.split()[:9]), "twoé words"]
    for most in (200_000, 2):  # one join, and several over parts of the windows
        monkeypatch.setattr(benchmark_overlap, "BROADCAST_WINDOWS", most)
        rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark_overlap(documents(texts), items).collect()}
        assert rows == {0: (0, 0, []), 1: (0, 0, []), 2: (16, 14, ["1"]), 3: (4, 4, ["2"]), 4: (9, 0, []), 5: (2, 0, [])}
    assert find_benchmark_overlap(documents(texts), items.limit(0)).where("n_hit > 0").count() == 0


def test_words_are_letters_digits_and_all_beyond_ascii(documents):
    assert "[^" not in WORD_PATTERN  # a class that excludes characters makes Java several times slower
    characters = [chr(c) for c in (*range(256), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF)]
    texts = [None, "", " ", "".join(characters), *(f"A{c}1 {c}" for c in characters)]
    found = documents(texts).select("doc_id", plain_words("text").alias("words")).collect()
    small = lambda word: "".join(c.lower() if c.isascii() else c for c in word)
    assert {r["doc_id"]: r["words"] for r in found} == {
        i: [small(w) for w in re.findall("[^\\x00-/:-@\\[-`{-\\x7f]+", text or "")] for i, text in enumerate(texts)
    }


def test_licences(documents):
    texts = [None, "", "Under the MIT License. MIT license!", "Licensed under the Apache License, Version 2.0.", "committed license", "x cc by"]
    rows = {r["doc_id"]: (r["places"], r["phrase_labels"], r["notice_labels"]) for r in scan_licenses(documents(texts)).collect()}
    assert rows == {
        0: ([], [], []),
        1: ([], [], []),
        2: ([2, 4], ["mit"], []),
        3: ([3], ["apache"], ["apache-2.0"]),
        4: ([], [], []),
        5: ([1], ["cc-by"], []),
    }


def test_phrases_are_proposed_by_their_rarest_words():
    rng = np.random.default_rng(2)
    numbers, row = rng.integers(-1, 4, 3_000), np.sort(rng.integers(0, 300, 3_000))
    postings = Postings(numbers, row, np.array([1.0, 4.0, 2.0, 3.0]))
    for phrase in ([2], [0, 1], [0, 0, 3], [0, 2, 0, 1]):
        n = len(phrase)
        expected = [i for i in range(3_001 - n) if numbers[i : i + n].tolist() == phrase and row[i] == row[i + n - 1]]
        assert expected and postings.phrase(np.array(phrase)).tolist() == expected
    by_rarest = postings.proposed(np.array([0, 2, 0, 1]))[0]
    assert by_rarest.tolist() == (np.flatnonzero(numbers == 1) - 3).tolist()


def test_toxicity_learns_a_word(spark, documents):
    # "grumbold" is an invented insult
    labelled = [(f"a plain text about thing {i}", 0) for i in range(60)] + [(f"you grumbold number {i}", 1) for i in range(20)]
    model = fit_toxicity(spark.createDataFrame(labelled, "text string, label int"))
    texts = [None, "", "what a GRUMBOLD he is", "a plain text", "plain words " * 5_000 + "grumbold"]
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(documents(texts), model).collect()}
    assert scores[2] > 0.5 > scores[3] and scores[4] > scores[3] and scores[0] == scores[1]
    nothing = fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert {r["score"] for r in score_toxicity(documents(texts), nothing).collect()} == {0.5}


def test_toxicity_does_not_depend_on_the_next_text(spark):
    # "grumbold" is an invented insult
    labelled = [(f"plain thing {i}", 0) for i in range(60)] + [(f"grumbold {i}", 1) for i in range(20)]
    model = fit_toxicity(spark.createDataFrame(labelled, "text string, label int"))
    short = [None, "", "he", "grumbold"]
    scores = []
    for following in ("grumbold", "plain", ""):
        rows = [(i, t) for k, text in enumerate(short) for i, t in ((k, text), (-1, following))]
        found = score_toxicity(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1), model).collect()
        scores.append([r["score"] for r in found if r["doc_id"] >= 0])
    assert scores[0] == scores[1] == scores[2]
    assert scores[0][0] == scores[0][1] == 1 / (1 + np.exp(-model.bias)) and scores[0][3] > 0.5


def test_labelled_sample_is_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(i % 4, f"text {i}") for i in range(400)] + [(4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, 1), (4, 0), (9, 1)], "doc_id long, toxic int")
    rows = sorted(tuple(r) for r in labelled_sample(docs, labels).fillna("").collect())
    assert rows == [("", 0), ("text 0", 1), ("text 1", 0), ("text 10", 1)]
    assert labelled_sample(docs, labels, per_class=1).count() <= 2


def test_captures_are_judged_by_the_entries_in_force(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [
        ("spam", "A.org", day(5), day(9)),
        ("spam", "a.org", day(8), day(20)),
        ("spam", "a.org", day(8), day(20)),
        ("adult", "ok.a.org/caf%C3%A9/x", day(1), None),
        ("spam", "0.0.1", day(1), None),
        ("spam", "b.org", day(9), day(9)),
        ("spam", None, day(1), None),
        (None, "a.org", day(1), None),
        ("spam", "a.org", None, None),
    ]
    captures = [
        (1, "http://x.a.org/p", day(4)),
        (2, "https://u@X.A.org.:80?http://b.org", day(5)),
        (3, "http://www.ok.a.org/caf\u00e9/xy/z", day(19)),
        (4, "http://ok.a.org/caf\u00e9/", day(20)),
        (5, "http://10.0.0.1/", day(9)),
        (6, "http://b.org", day(9)),
        (7, "http://nota.org/" + "a/" * 50_000, day(9)),
        (8, None, day(9)),
        (9, "http://a.org", None),
        (10, "a.org", day(9)),
        (2, "https://u@X.A.org.:80?http://b.org", day(5)),
    ]
    schema = "list_name string, entry string, listed_from timestamp, listed_until timestamp, site string"
    listed = spark.createDataFrame([(*e, "x") for e in entries], schema)
    fetched = spark.createDataFrame([(*c, "x") for c in captures], "fetch_id long, url string, fetched_at timestamp, lists string")
    rows = judge_captures(fetched, listed).collect()
    assert len(rows) == len(captures)
    named = {2: (["spam"], ["a.org"]), 3: (["adult", "spam"], ["a.org", "ok.a.org/caf\u00e9/x"])}
    assert {r["fetch_id"]: (r["lists"], r["entries"]) for r in rows if r["blocked"]} == named
    assert [r["host"] for r in sorted(rows, key=lambda r: r["fetch_id"])[:2]] == ["x.a.org", "x.a.org"]
    assert judge_captures(fetched, listed.limit(0)).where("blocked").count() == 0
    assert judge_captures(fetched.limit(0), listed).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_judged_fetches_match_their_statement(spark, data_dir, folder):
    tables = {name: f"{data_dir}/{folder}/{name}.parquet" for name in ("fetched_pages", "url_list_entries")}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    expected = [tuple(normalise(v) for v in row) for row in con.execute(url_lists.JUDGED_FETCHES_SQL).fetchall()]
    assert any(row[3] for row in expected)
    assert_same_rows(spark_rows(url_lists.judged_fetches(spark, f"{data_dir}/{folder}").drop("entries")), expected)


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr("leaseline.llm.vector_search.SHARD_ROWS", 300)
    rng = np.random.default_rng(1)
    made = rng.normal(size=(1_000, 4)).round(1).tolist()  # rounding makes ties
    odd = [(1_000, None), (1_001, [1.0, None, 1.0, 1.0]), (1_002, [float("nan")] * 4), (1_003, [9.0, 9.0])]
    rows = spark.createDataFrame([*enumerate(made), *odd], "k long, v array<double>")
    vectors = whole_vectors(rows, "k", "v", 1024)
    found = nearest_vectors(vectors, vectors.where("id % 100 = 0 OR id = 1003")).collect()
    whole = np.floor(np.array(made) * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 1_000, 100):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort([np.arange(1_000), -scores]).tolist() if k != q][:10]
        expected |= {(q, r + 1, k, int(scores[k])) for r, k in enumerate(order)}
    assert {tuple(r) for r in found} == expected

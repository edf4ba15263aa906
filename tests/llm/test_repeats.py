"""Removal of repeated strings and passages, and near-duplicate groups, against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from leaseline.llm import near_duplicates
from leaseline.llm.components import connected_components, written
from leaseline.llm.near_duplicates import group_near_duplicates
from leaseline.llm.passages import remove_repeated_passages
from leaseline.llm.substrings import remove_repeated_strings


def made_up_texts(seed: int, joint: str) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7))) for _ in range(60)]
    phrases = [joint.join(rng.choice(words) for _ in range(rng.choice([4, 12, 13, 20, 60]))) for _ in range(10)]
    texts = [joint.join(rng.choice(phrases if rng.random() < 0.6 else words) for _ in range(rng.randrange(9))) for _ in range(60)]
    return [None, "", "  \n ", "A b", "a B", "x " * 400, *texts, *texts[:5]]


def test_first_copies_of_repeated_strings_can_stay(documents):
    texts, length = made_up_texts(4, " "), 50
    seen: set[bytes] = set()
    expected = {}
    for k, d in enumerate((t or "").encode() for t in texts):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if d[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(d[i : i + length])
        expected[k] = (sum(gone), bytes(c for c, g in zip(d, gone) if not g))
    for frequent in (10_000, 1):
        rows = remove_repeated_strings(documents(texts), length, frequent=frequent, keep_first=True).collect()
        assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in rows} == expected
    twice = documents(["".join(map(str, range(60))), "short"])
    rows = remove_repeated_strings(twice.unionAll(twice), length, keep_first=True).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(0, 0), (0, 110), (1, 0), (1, 0)]


def test_repeated_strings_match_brute_force(documents):
    texts, length = made_up_texts(1, " "), 50
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    expected = {}
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        expected[k] = (len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g))
    for frequent in (10_000, 1):
        rows = remove_repeated_strings(documents(texts), length, frequent=frequent).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in rows} == expected


def test_repeated_passages_match_brute_force(documents):
    texts = made_up_texts(2, " ") + ["new a b" + " a b" * 40, "old" + " a b" * 60]  # two windows many times in one text
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple, int] = {}
    for k, w in enumerate(words):
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    expected = {}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(i, i + 13)}
        expected[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone), texts[k], "x")
    rows = remove_repeated_passages(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"], r["text"], r["row"]) for r in rows} == expected


def test_near_duplicate_groups_match_all_pairs(documents):
    rng = random.Random(3)
    texts = made_up_texts(3, " ")
    long = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(50)) for _ in range(80)) for _ in range(4)]
    for text in long:
        for _ in range(25):  # copies with a few words changed link in chains, not all with all
            changed = text.split()
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(80)] = "new"
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = group_near_duplicates(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicate_tasks_need_one_python_worker_each(documents, monkeypatch):
    plans = []

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, *args)

    monkeypatch.setattr(near_duplicates, "written", noted)
    group_near_duplicates(documents(["a b c d e f g", "a b c d e f g", "h"])).collect()
    steps = [re.findall(r"^\W*(?:\(\d+\) )?(\w+)", p, re.M) for p in plans]
    assert any("MapInArrow" in s for s in steps)
    assert not any(("MapInArrow", "MapInArrow") in zip(rest, rest[1:]) for rest in ([x for x in s if x != "Project"] for s in steps))


def test_components_of_a_path_a_star_and_no_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["id"], r["component"]) for r in found} == {(i, 0) for i in range(1, 21)} | {(k, 100) for k in range(101, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_repeated_passages, group_near_duplicates])
def test_empty_tables_and_repeated_rows(documents, operator):
    assert operator(documents([])).count() == 0
    row = documents(["word " * 30])
    assert operator(row.unionAll(row)).where(F.col("doc_id") == 0).count() == 2

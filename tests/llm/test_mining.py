"""Phrases, credentials and conversation tries against brute force.

Texts, credentials and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leaseline.llm import conversation_trie, phrases
from leaseline.llm.conversation_trie import build_prefix_trie
from leaseline.llm.counters import packed
from leaseline.llm.key_counts import Keys
from leaseline.llm.phrases import mine_phrases
from leaseline.llm.secrets import find_secrets

TEXT = "doc_id long, lang string, text string, source string"
TURNS = "conv_id long, turn int, role string, text string, node string"


def brute_force_phrases(rows, least, best):
    counts, words_of = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * n[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, l, r, words_of[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


def test_phrases_match_brute_force(spark):
    rng = random.Random(7)
    words = ["new", "York", "city", "ça", "va", "of", "the", "x-1", "\x01", "a"]
    rows = [
        (i, rng.choice(["en", "fr", None]), "".join(rng.choice(["New york city", *words]) + rng.choice([" ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60))), "s")
        for i in range(60)
    ]
    rows += [(60, "en", None, "s"), (61, "en", "", "s"), (62, "de", " . ", "s"), *rows[:5]]
    got = mine_phrases(spark.createDataFrame(rows, TEXT).repartition(4), least=5, best=40).collect()
    assert sorted(tuple(r) for r in got) == brute_force_phrases(rows, 5, 40)


@pytest.mark.parametrize("held, most_sent", [(20, 1), (8, 50)])
def test_a_task_adds_phrases_up_before_it_sends_them(monkeypatch, held, most_sent):
    monkeypatch.setattr(phrases, "SPELLED_PHRASES", held)
    texts = [pa.RecordBatch.from_pydict({"lang": ["en", "fr"], "text": ["a b c", "a b"]}) for _ in range(50)]
    spell_out = phrases._spell_out(packed(np.ones((2, 1 << 16), bool)), Keys.for_about(0), 2)
    blocks = [row for batch in spell_out(iter(texts)) for row in batch.to_pylist()]
    sent = Counter((r["lang"], p) for r in blocks for p in zlib.decompress(r["phrases"]).decode().split("\n"))
    assert set(sent) == {("en", p) for p in ("a", "b", "c", "a b", "b c")} | {("fr", p) for p in ("a", "b", "a b")}
    assert max(sent.values()) <= most_sent
    total = {}
    for batch in phrases._add_up_blocks(50)(iter([pa.RecordBatch.from_pylist(sorted(blocks, key=lambda r: (r["slice"], r["lang"])))])):
        total |= {(r["lang"], r["phrase"]): r["n"] for r in batch.to_pylist()}
    assert total == dict.fromkeys(sent, 50)


def test_secrets_are_placed_and_told_apart_by_owner(spark):
    key = "AKIA" + "Q7" * 8
    rows = [
        (1, None, f"é token = 'abcDEF123456' then {key}", "a"),
        (2, None, f"copied everywhere {key}", "b"),
        (3, None, "PassWord: short; api-key=none apikey: 0123456789abcdef0123", "a"),
        (4, None, "mixed Zx9Zx9Zx9Zx9Zx9Zx9Zx9 string", None),
        (5, None, None, "a"),
        (6, None, "plain words", "a"),
        (1, None, "the same id again: secret=0123456789abcdef", "a"),
    ]
    found = defaultdict(list)
    for r in find_secrets(spark.createDataFrame(rows, TEXT)).collect():
        found[r["doc_id"]].append([tuple(s) for s in r["secrets"]])
    text = dict((i, t) for i, _, t, _ in rows[:6])
    at = lambda i, kind, part: (kind, text[i].index(part), text[i].index(part) + len(part))
    assert found[2] == [[(*at(2, "access", key), 2, 2, False)]]
    assert [(*at(1, "assign", "token = 'abcDEF123456"), 1, 1, True), (*at(1, "access", key), 2, 2, False)] in found[1]
    assert len(found[1]) == 2
    assert found[3] == [[(*at(3, "assign", "apikey: 0123456789abcdef0123"), 1, 1, True), (*at(3, "hex", "0123456789abcdef0123"), 1, 1, True)]]
    assert found[4] == [[(*at(4, "mixed", "Zx9Zx9Zx9Zx9Zx9Zx9Zx9"), 1, 1, True)]]
    assert found[5] == found[6] == [[]]


@pytest.mark.parametrize("copies", [1, 300])
def test_trie_matches_brute_force(spark, copies):
    rng = random.Random(copies)
    said = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "", "ça va", "no"])) for _ in range(rng.randrange(7))] for c in range(80)}
    said |= {1000 + c: said[3] for c in range(copies)} | {5000: [("user", "hi")] * 400}
    rows = [(c, k, role or None, text or None, "x") for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to nobody", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")

    members = defaultdict(list)
    for c, turns in said.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, who in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += not children[p]
            saved[p[:k]] += (len(who) - 1) * len(p[-1][1].encode()) if p else 0
    expected = []
    for p, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(said[c]) == len(p))
        above = min(members[p[:-1]]) if p else None
        expected.append((min(who), len(p), above, len(who), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    got = build_prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    order = lambda r: (r[0], r[1])
    assert sorted((tuple(r) for r in got), key=order) == sorted(expected, key=order)


def _made_up_turns(spark, conversations: int):
    """Turns made up for the test; few different words, so that many conversations begin alike."""
    rng = random.Random(conversations)
    rows = [(c, k, "user", rng.choice(["hi", "no", "yes"]), "x") for c in range(conversations) for k in range(rng.randrange(1, 12))]
    return spark.createDataFrame(rows, TURNS)


def test_trie_is_the_same_with_a_sketch_that_is_too_small(spark, monkeypatch):
    turns = _made_up_turns(spark, 100)
    expected = sorted(map(tuple, build_prefix_trie(turns).collect()))
    monkeypatch.setattr(conversation_trie, "fitting_bits", lambda hashes: 10)
    assert [tuple(r) for r in build_prefix_trie(turns).orderBy("conv_id", "depth").collect()] == expected


def test_trie_keeps_conversations_whole_whose_turns_come_from_two_tables(spark):
    by_turn = Window.partitionBy("conv_id").orderBy("turn")
    numbered = _made_up_turns(spark, 100).select("conv_id", "role", "text", F.row_number().over(by_turn).alias("turn"))
    both = numbered.where("turn >= 4").unionByName(numbered.where("turn < 4 AND conv_id % 5 = 0"))
    stored = spark.createDataFrame(both.collect(), both.schema)
    expected = sorted(map(tuple, build_prefix_trie(stored).collect()))
    # Partitions of the two tables are put together differently, as they are with large tables.
    small = {"coalescePartitions.enabled": "true", "coalescePartitions.minPartitionSize": "1", "advisoryPartitionSizeInBytes": "3000"}
    before = {key: spark.conf.get(f"spark.sql.adaptive.{key}") for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(f"spark.sql.adaptive.{key}", value)
        assert [tuple(r) for r in build_prefix_trie(both).orderBy("conv_id", "depth").collect()] == expected
    finally:
        for key, value in before.items():
            spark.conf.set(f"spark.sql.adaptive.{key}", value)


def test_empty_tables(spark):
    assert mine_phrases(spark.createDataFrame([], TEXT)).count() == 0
    assert find_secrets(spark.createDataFrame([], TEXT)).count() == 0
    assert build_prefix_trie(spark.createDataFrame([], TURNS)).count() == 0

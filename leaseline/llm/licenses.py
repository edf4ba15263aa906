"""Find licence phrases and notices in texts through their rarest words.

All licence notices together have a small vocabulary. One pass counts in how
many documents each of its words stands. The second pass lists the places of
only these words. The rarest words of a phrase or notice propose where it would
begin, and its other words are compared at their places from there. A phrase
must stand there whole, so only beginnings that all its rarest words propose are
compared. A notice counts when enough of it (weighted by rarity) stands in place
and the phrase it must have is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.arrow_text import LETTER_WORD, LOWER_CODES, Words, find_words, span_hashes, text_slices
from leaseline.sources.tables import read_folder_table

#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and a phrase that must stand in the text."""

    label: str
    text: str
    key_phrase: str


#: Opening or telling sentences of common licences and their usual one-line notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "version 2 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "for any purpose"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)
SHARE_IN_PLACE = 0.8
SEED_WORDS = 3  # rarest words of a phrase or notice that propose its place; in a notice, more wrong ones than this leave under 80 % of the weight


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(LOWER_CODES[data], np.array([0]), np.array([len(data)]))[0])


class _Index:
    """The vocabulary of phrases and notices, and where each notice has its words."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...]):
        texts = [*phrases, *(n.text for n in notices), *(n.key_phrase for n in notices)]
        self.words = sorted({w for t in texts for w in t.split()})
        hashes = np.array([_hash(w) for w in self.words], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        number = {w: i for i, w in enumerate(self.words)}
        self.numbers = lambda text: np.array([number[w] for w in text.split()])

    def look_up(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The vocabulary number of each word, or -1."""
        found = span_hashes(LOWER_CODES[data], words.starts, words.ends)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, self.order[at], -1)


class Postings:
    """The places of each vocabulary word in a slice, from the vocabulary number (or -1) and row of each word."""

    def __init__(self, numbers: np.ndarray, row: np.ndarray, weight: np.ndarray):
        self.numbers, self.row, self.weight = numbers, row, weight
        known = np.flatnonzero(numbers >= 0)
        self.places = known[np.argsort(numbers[known], kind="stable")]
        self.first = np.searchsorted(numbers[self.places], np.arange(len(weight) + 1))

    def proposed(self, own: np.ndarray) -> list[np.ndarray]:
        """Where the words ``own`` would begin, by each of the rarest of them."""
        rarest = np.argsort(-self.weight[own], kind="stable")[:SEED_WORDS]
        return [self.places[self.first[own[k]] : self.first[own[k] + 1]] - k for k in rarest]

    def within(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The starts from which ``size`` words lie in one row."""
        starts = starts[(starts >= 0) & (starts + size <= len(self.numbers))]
        return starts[self.row[starts] == self.row[starts + size - 1]]

    def phrase(self, own: np.ndarray) -> np.ndarray:
        """Where the words of a phrase stand consecutively in one row."""
        at = self.within(reduce(np.intersect1d, self.proposed(own)), len(own))
        for k, word in enumerate(own):
            at = at[self.numbers[at + k] == word]
        return at


def word_rarity(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(phrases, notices)
        seen, rows = np.zeros(len(index.words), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for part in text_slices(batch, "text"):
                words = find_words(part, LETTER_WORD)
                numbers = index.look_up(part.data, words)
                known = numbers >= 0
                pairs = np.unique(words.row[known] * len(seen) + numbers[known])
                seen += np.bincount(pairs % len(seen), minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array([*index.words, None]), pa.array([*seen, rows])], names=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in counted.collect()}  # one row for each word of the notices
    total = found.pop(None, 0)
    return {w: float(np.log((total + 1) / (n + 1)) + 1) for w, n in found.items()}


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns ``key``, ``n_words``, ``places`` (start words of phrases, from 0, in
    order), ``phrase_labels``, ``notice_labels`` (distinct, sorted) and ``score``
    (largest share of a phrase or notice found in place). A null or empty text
    has none of them and score 0. Repeated rows stay; other columns are not
    carried. Phrases and notices are lower-case words with single spaces.
    """
    rarity = word_rarity(docs, text, phrases, notices)
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(phrases, notices)
        weight = np.array([rarity.get(w, 1.0) for w in index.words])
        for batch in batches:
            for part in text_slices(batch, "text"):
                n = len(part.rows)
                words = find_words(part, LETTER_WORD)
                numbers = index.look_up(part.data, words)
                postings = Postings(numbers, words.row, weight)
                score = np.zeros(n)
                places: list[list[int]] = [[] for _ in range(n)]
                named: list[set[str]] = [set() for _ in range(n)]
                noticed: list[set[str]] = [set() for _ in range(n)]
                for phrase, label in phrases.items():
                    for at in postings.phrase(index.numbers(phrase)):
                        row = words.row[at]
                        places[row].append(int(at - words.first[row]))
                        named[row].add(label)
                        score[row] = 1.0
                for notice in notices:
                    own = index.numbers(notice.text)
                    starts = postings.within(np.unique(np.concatenate(postings.proposed(own))), len(own))
                    if not len(starts):
                        continue
                    in_place = numbers[starts[:, None] + np.arange(len(own))] == own
                    share = in_place @ weight[own] / weight[own].sum()
                    has_key = np.zeros(n, bool)
                    has_key[words.row[postings.phrase(index.numbers(notice.key_phrase))]] = True
                    row = words.row[starts]
                    np.maximum.at(score, row, np.minimum(share, 1.0))
                    for r in row[(share >= SHARE_IN_PLACE) & has_key[row]]:
                        noticed[r].add(notice.label)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.rows.column("key"),
                        pa.array(words.counts, pa.int64()),
                        pa.array([sorted(p) for p in places], pa.list_(pa.int64())),
                        pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                        pa.array([sorted(x) for x in noticed], pa.list_(pa.string())),
                        pa.array(score),
                    ],
                    names=["key", "n_words", "places", "phrase_labels", "notice_labels", "score"],
                )

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, f"key {kind}, n_words long, places array<long>, phrase_labels array<string>, notice_labels array<string>, score double"
    )
    return found.withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = scan_licenses(read_folder_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"),
        "score",
    )

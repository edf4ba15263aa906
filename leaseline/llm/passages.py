"""Remove passages that an earlier document already has.

Seed and extend. Each run of words long enough to count as a repeat contains a
seed: the word group of lowest hash in it, which every copy of the run picks
too. Documents meet on the seeds they share. Around each shared seed the match
is extended both ways to every window of the full length that the seed stands
for, and windows that an earlier document has, joined where they overlap, are
the maximal repeats.

A seed or window that many documents share is first settled among the texts of
one batch, which sends on only its first holder, so no task receives a row for
each copy. No pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaseline.llm.arrow_text import BYTE_CODES, SPACED_WORD, TextSlice, Words, find_words, mix, rolling_hashes, span_hashes, text_slices, window_hashes
from leaseline.sources.tables import read_folder_table

WINDOW_WORDS = 13
SEED_WORDS = 6  # fewer are often shared by chance, more make more seeds
SETTLE_ROWS = 1_000_000  # seeds or windows of one batch that are settled together
_FIRST = -(1 << 63)  # stands for a null id, which counts as the smallest


def _word_hashes(part: TextSlice, words: Words) -> np.ndarray:
    return span_hashes(BYTE_CODES[part.data], words.starts, words.ends)


def _seeded_windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` words within one row: (first word, hash, hash of its seed)."""
    starts, whole = window_hashes(hashes, row, size)
    if not len(starts):
        return starts, whole, whole
    width = min(SEED_WORDS, size)
    groups = mix(rolling_hashes(hashes, width))
    seed = groups[starts]
    for k in range(1, size - width + 1):
        np.minimum(seed, groups[starts + k], out=seed)
    return starts, whole, seed


def _settle(keys: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by keys, then id: (order, whether a smaller id has the same key, whether several ids have it)."""
    order = np.lexsort([ids, *keys])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    group = np.cumsum(new) - 1
    smallest = ids[order][new]
    later = ids[order] != smallest[group]
    return order, later, np.bincount(group, later, len(smallest))[group] > 0 if len(order) else later


def _by_text(some: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Places of ``some`` in the order of their texts, whose equal ids then compress well in a shuffle."""
    places = np.flatnonzero(some)
    return places[np.argsort(of[places], kind="stable")]


def _rows(keys: list[np.ndarray], ids: np.ndarray, rows: np.ndarray, known: np.ndarray, found: pa.Array) -> pa.RecordBatch:
    names = [*(f"k{i}" for i in range(len(keys))), "id", "row", "known", "found"]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(k.view(np.int64)) for k in keys), pa.array(ids), pa.array(rows), pa.array(known), found], names=names
    )


def _listed(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Values by the row they are of: (the rows, their lists)."""
    order = np.argsort(of, kind="stable")
    rows, first = np.unique(of[order], return_index=True)
    return rows, pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(values[order]))


def _shared_seeds(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (k0 seed): ``found`` holds seeds known to be shared; a null ``found`` asks whether k0 is."""

    def settle(seeds: list, ids: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, at = (np.concatenate(x) for x in zip(*seeds))
        order, later, shared = _settle([key], ids[at])
        key, at = key[order], at[order]
        if later.any():
            own, lists = _listed(key[later].view(np.int64), at[later])
            yield _rows([rows[own]], ids[own], rows[own], np.ones(len(own), bool), lists)
        asks = _by_text(~later, at)
        yield _rows([key[asks]], ids[at[asks]], rows[at[asks]], shared[asks], pa.nulls(len(asks), pa.list_(pa.int64())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), batch.column("row").to_numpy()
            seeds, first, held = [], 0, 0
            for part in text_slices(batch, "text"):
                words = find_words(part, SPACED_WORD)
                starts, _, seed = _seeded_windows(_word_hashes(part, words), words.row, size)
                row = words.row[starts]
                new = np.ones(len(seed), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
                seeds.append((seed[new], row[new] + first))
                first, held = first + len(part.rows), held + int(new.sum())
                if held > SETTLE_ROWS:
                    yield from settle(seeds, ids, rows)
                    seeds, held = [], 0
            if seeds:
                yield from settle(seeds, ids, rows)

    return run


def _repeated_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (k0 window, k1 its seed): ``found`` holds starts of windows, known to be repeats or asked about."""

    def settle(windows: list, ids: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        whole, seed, start, at = (np.concatenate(x) for x in zip(*windows))
        order, later, _ = _settle([whole, seed], ids[at])
        whole, seed, start, at = whole[order], seed[order], start[order], at[order]
        if later.any():
            own, lists = _listed(start[later], at[later])
            yield _rows([rows[own], rows[own]], ids[own], rows[own], np.ones(len(own), bool), lists)
        # A text asks once about a window that it repeats, however often.
        unsettled = np.flatnonzero(~later)
        new = np.ones(len(unsettled), bool)
        new[1:] = np.logical_or.reduce([x[unsettled][1:] != x[unsettled][:-1] for x in (whole, seed, at)])
        first = np.flatnonzero(new)
        starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(unsettled)), pa.int32()), pa.array(start[unsettled]))
        by_text = _by_text(new, at[unsettled])
        asks, starts = unsettled[by_text], starts.take(pa.array(np.searchsorted(first, by_text)))
        yield _rows([whole[asks], seed[asks]], ids[at[asks]], rows[at[asks]], np.zeros(len(asks), bool), starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), batch.column("row").to_numpy()
            windows, first, held = [], 0, 0
            for part in text_slices(batch, "text"):
                words = find_words(part, SPACED_WORD)
                starts, whole, seed = _seeded_windows(_word_hashes(part, words), words.row, size)
                row = words.row[starts]
                lists = part.rows.column("found")
                shared = lists.flatten().to_numpy().view(np.uint64)
                of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                salt = np.uint64(0x9E3779B97F4A7C15)
                kept = np.isin(mix(seed ^ row.astype(np.uint64) * salt), mix(shared ^ of.astype(np.uint64) * salt))
                start = (starts - words.first[row])[kept].astype(np.int64)
                windows.append((whole[kept], seed[kept], start, row[kept] + first))
                first, held = first + len(part.rows), held + len(start)
                if held > SETTLE_ROWS:
                    yield from settle(windows, ids, rows)
                    windows, held = [], 0
            if windows:
                yield from settle(windows, ids, rows)

    return run


def _kept_text(part: TextSlice, words: Words, removed: np.ndarray) -> pa.Array:
    """The words of each row that are not removed, joined by single spaces."""
    data, kept = part.data.copy(), np.flatnonzero(~removed)
    data[words.ends[kept]] = 32  # the byte after a word becomes its separator
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept] + 1] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    row = words.row[kept]
    last = kept[np.append(row[1:] != row[:-1], True)] if len(kept) else kept
    taken[words.ends[last]] = False
    ends = np.concatenate([[0], np.cumsum(taken)])[part.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(part.rows), pa.py_buffer(ends), pa.py_buffer(data[taken]))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of ``size`` words that also starts in a document with a smaller ``key``.

    Returns every row and column of ``docs`` with ``n_words``, ``n_removed`` and
    ``kept`` (the words left, joined by single spaces); these replace columns of
    the same names. Words are separated by ASCII white space and compared as
    they are. Repeats are judged on the input, not on what is left. ``key`` is a
    whole number; null counts as the smallest. Rows of one key do not remove
    each other's words. A null text has no words.
    """
    added = ("n_words", "n_removed", "kept")
    fields = [f for f in docs.schema.fields if f.name not in added]
    at = [f.name for f in fields].index(text)
    names = [f"c{i}" for i in range(len(fields))]
    base = docs.select(
        *[F.col(f"`{f.name}`").alias(c) for f, c in zip(fields, names)],
        F.coalesce(F.col(key).cast("long"), F.lit(_FIRST)).alias("id"),
        F.xxhash64(key, text).alias("row"),
    )

    asked = base.select("id", "row", F.col(names[at]).alias("text")).mapInArrow(
        _shared_seeds(size), "k0 long, id long, row long, known boolean, found array<long>"
    )
    holders = Window.partitionBy("k0")
    shared = (
        asked.withColumns({"low": F.min("id").over(holders), "high": F.max("id").over(holders)})
        .where("known OR low < high")
        .groupBy("row")
        .agg(F.flatten(F.collect_list(F.coalesce("found", F.array("k0")))).alias("found"))
    )
    # A text that an earlier document has as a whole needs no windows.
    digests = base.select("id", "row", F.md5(F.col(names[at]).cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = digests.join(first, "digest").where("id > first").select("row").distinct()
    windows = (
        base.join(shared.join(copies, "row", "left_anti"), "row")
        .withColumnRenamed(names[at], "text")
        .mapInArrow(_repeated_windows(size), "k0 long, k1 long, id long, row long, known boolean, found array<long>")
    )
    repeats = (
        windows.withColumn("low", F.min("id").over(Window.partitionBy("k0", "k1")))
        .where("known OR id > low")
        .groupBy("row")
        .agg(F.flatten(F.collect_list("found")).alias("found"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, names[at]):
                words = find_words(part, SPACED_WORD)
                lists = part.rows.column("found").fill_null([])
                of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                start = lists.flatten().to_numpy() + words.first[of]
                n = len(words.starts)
                removed = np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(start + size, minlength=n + 1))[:n] > 0
                whole = part.rows.column("copy").is_valid().to_numpy(zero_copy_only=False) & (words.counts >= size)
                removed |= whole[words.row]
                n_removed = np.bincount(words.row[removed], minlength=len(part.rows))
                yield pa.RecordBatch.from_arrays(
                    [*(part.rows.column(c) for c in names), pa.array(words.counts), pa.array(n_removed), _kept_text(part, words, removed)],
                    names=[*(f.name for f in fields), *added],
                )

    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
    found = repeats.join(copies.withColumn("copy", F.lit(True)), "row", "full")
    return base.join(found, "row", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages of earlier documents are removed."""
    docs = read_folder_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

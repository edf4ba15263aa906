"""Find byte strings that occur more than once, with suffix arrays over the places that can repeat.

A suffix array of all texts would not fit anywhere, and most text never
repeats. Every string of the wanted length contains a seed: the short byte
group of lowest hash in it, which an equal string elsewhere picks too. Only
stretches around seeds that occur more than once go on, and all stretches of a
seed go to one task, so equal strings always meet.

There, a suffix array over the stretches gives the longest-previous-factor
test: among the suffixes with smaller positions, the nearest ones before and
after a suffix in suffix order share the most with it. If neither shares the
wanted length, nothing earlier does. The mirrored test finds later matches.

Equal stretches of a batch are settled there and sent once. The strings of very
frequent seeds are sent one by one, each to its own group, and settle the same
way, so no group grows with the number of documents.

To keep the first copy of each string, stretches are compared in the order of
their texts and only the test for earlier matches counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from leaseline.llm.arrow_text import BYTE_CODES, TextSlice, mix, rolling_hashes, span_hashes, text_slices
from leaseline.sources.tables import read_folder_table

LENGTH = 200
SEED_BYTES = 32
FREQUENT = 10_000  # times that a seed occurs, above which its strings are sent singly
ARRAY_BYTES = 2_000_000  # text in one suffix array, which takes about 100 bytes for each
_FIRST = -(1 << 63)  # stands for a null id, which counts as the smallest


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :])


def _seeds(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the byte group at each place, seed of the string starting there, whether one starts there)."""
    n = len(part.data)
    width = min(SEED_BYTES, length)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    groups = rolling_hashes(BYTE_CODES[part.data], width)
    seed = _slide(groups, length - width + 1, np.minimum)
    inside = np.zeros(n + 1, np.int32)  # a string starts where it ends within its text
    first, last = part.offsets[:-1], part.offsets[1:] - length
    some = last > first
    np.add.at(inside, first[some], 1)
    np.add.at(inside, last[some], -1)
    return groups, seed, np.cumsum(inside)[: len(seed)] > 0


def _text_seeds(length: int):
    """The distinct seeds of each text and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                groups, seed, starts = _seeds(part, length)
                if not len(seed):
                    continue
                reach = length - min(SEED_BYTES, length)
                padded = np.concatenate([np.zeros(reach, np.uint64), np.where(starts, seed, 0), np.zeros(reach, np.uint64)])
                at = np.flatnonzero(_slide(padded, reach + 1, np.maximum) == groups)
                row, key = np.searchsorted(part.offsets, at, side="right") - 1, groups[at].view(np.int64)
                order = np.lexsort([key, row])
                row, key = row[order], key[order]
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[: len(key)])
                ids = part.rows.column("row").to_numpy()
                times = np.diff(np.append(new, len(key)))
                yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(ids[row[new]]), pa.array(times)], names=["seed", "row", "times"])

    return run


def _among(keys: np.ndarray, row: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each key is in the list of its row."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    listed = lists.flatten().to_numpy().view(np.uint64)
    return np.isin(mix(keys ^ row.astype(np.uint64) * salt), mix(listed ^ of.astype(np.uint64) * salt))


def _stretches(length: int, keep_first: bool):
    """Stretches of text whose strings have a shared seed; a null ``piece`` is known to repeat (earlier, to keep the first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, seed, starts = _seeds(part, length)
                if not len(seed):
                    continue
                cuts = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (starts[1:] != starts[:-1]), [True]]))
                first, n = cuts[:-1], np.diff(cuts)
                first, n = first[starts[first]], n[starts[first]]
                row = np.searchsorted(part.offsets, first, side="right") - 1
                shared, hot = (_among(seed[first], row, part.rows.column(name)) for name in ("found", "hot"))
                first, n, hot = first[shared], n[shared], hot[shared]
                times = np.where(hot, n, 1)  # each string of a frequent seed is a stretch of its own
                first = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                n, hot = np.repeat(np.where(hot, 1, n), times), np.repeat(hot, times)
                if not len(first):
                    continue
                row = np.searchsorted(part.offsets, first, side="right") - 1
                whole = span_hashes(BYTE_CODES[part.data], first, first + n + length - 1)
                key = np.where(hot, whole, seed[first])
                ids, rank = (part.rows.column(name).to_numpy()[row] for name in ("row", "id"))
                order = np.lexsort([first, ids, rank, whole]) if keep_first else np.argsort(whole, kind="stable")
                copy, twin = np.zeros(len(first), bool), np.zeros(len(first), bool)
                data = part.data.tobytes()
                pieces = [data[a : a + k + length - 1] for a, k in zip(first.tolist(), n.tolist())]
                for a, b in zip(order[:-1], order[1:]):
                    if whole[a] == whole[b] and pieces[a] == pieces[b]:
                        copy[b], twin[a] = True, not keep_first
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(copy, ids, key.view(np.int64))),
                        pa.array(rank),
                        pa.array(ids),
                        pa.array(first - part.offsets[row]),
                        pa.array(n),
                        pa.array(copy | twin),
                        pa.array([None if c else p for p, c in zip(pieces, copy)], pa.binary()),
                    ],
                    names=["seed", "id", "row", "start", "n", "known", "piece"],
                )

    return run


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array by the first ``length`` bytes, ties by position, and each suffix's rank (equal for equal prefixes)."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    have = min(7, length)
    key = np.zeros(n, np.int64)
    for k in range(have):
        key = key << 8 | padded[k : n + k].astype(np.int64)
    rank = _ranks(key)
    while have < length:
        step = min(have, length - have)
        key = rank << 32
        key[: n - step] |= rank[step:]
        rank = _ranks(key)
        have += step
    return np.sort(rank << 32 | np.arange(n)) & 0xFFFFFFFF, rank


def _ranks(key: np.ndarray) -> np.ndarray:
    """Dense ranks from 1, equal for equal keys."""
    order = np.argsort(key)
    ordered = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[: len(key)])
    return rank


def _nearest_smaller(positions: np.ndarray) -> np.ndarray:
    """For each place in suffix order, the nearest earlier place whose position is smaller, or -1."""
    found = np.arange(len(positions)) - 1
    open_ = np.flatnonzero((found >= 0) & (positions[found] > positions))
    while len(open_):
        found[open_] = found[found[open_]]  # what is not smaller than its own answer is skipped with it
        open_ = open_[(found[open_] >= 0) & (positions[found[open_]] > positions[open_])]
    return found


def has_previous_factor(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Whether the string at each position also starts at a smaller position (longest previous factor is long enough)."""
    back = len(order) - 1
    same = np.zeros(len(order), bool)
    for near in (_nearest_smaller(order), back - _nearest_smaller(order[::-1])[::-1]):
        some = (near >= 0) & (near <= back)
        same[some] |= rank[order[some]] == rank[order[near[some]]]
    out = np.empty(len(order), bool)
    out[order] = same
    return out


def repeated_starts(pieces: list[bytes], length: int, earlier_only: bool = False) -> np.ndarray:
    """For every string start of the pieces (in order), whether its string starts elsewhere in them too."""
    if not pieces:
        return np.zeros(0, bool)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    order, rank = suffix_order(data, length)
    inside = np.ones(len(data), bool)
    ends = np.cumsum(sizes)
    for k in range(1, length):
        inside[ends - k] = False
    order = order[inside[order]]
    place = np.cumsum(inside) - 1  # string starts only, numbered by position
    order, rank = place[order], rank[inside]
    found = has_previous_factor(order, rank)
    if not earlier_only:
        # the mirror: positions counted from the end, so that "smaller" means later
        last = len(order) - 1
        found |= has_previous_factor(last - order, rank[::-1])[::-1]
    return found


def _repeats(length: int, keep_first: bool):
    """Runs of string starts that repeat, from stretches sorted by seed."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        groups: dict[int, dict[bytes, list[tuple]]] = {}
        if keep_first:
            rows = sorted(rows, key=lambda r: (r[6], r[1], r[2]))
        for r in rows:
            groups.setdefault(r[0], {}).setdefault(r[5], []).append(r)
        out, compared = [], []
        for pieces in groups.values():
            for piece, own in pieces.items():
                if keep_first:
                    out += [(r[1], r[2], r[3]) for r in own[1:]]
                elif len(own) > 1 or own[0][4]:
                    out += [(r[1], r[2], r[3]) for r in own]
                    if len(pieces) == 1:
                        continue  # nothing else could repeat with it
                compared.append((piece, own))
        starts, at = repeated_starts([p for p, _ in compared], length, earlier_only=keep_first), 0
        for piece, own in compared:
            n = own[0][3]
            if (keep_first or len(own) == 1 and not own[0][4]) and starts[at : at + n].any():
                edges = np.flatnonzero(np.diff(starts[at : at + n].view(np.int8), prepend=0, append=0)).tolist()
                out += [(own[0][1], own[0][2] + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
            at += n
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], names=["row", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        ready: list[tuple] = []
        held = 0
        for batch in batches:
            passed = batch.filter(batch.column("piece").is_null())
            yield passed.select(["row", "start", "n"])
            rest = batch.filter(batch.column("piece").is_valid())
            for r in zip(*(rest.column(c).to_pylist() for c in ("seed", "row", "start", "n", "known", "piece", "id"))):
                if group and group[0][0] != r[0]:
                    # a stretch alone with its seed can only repeat within itself
                    ready += group
                    held += sum(len(g[5]) for g in group)
                    group = []
                    if held > ARRAY_BYTES:
                        yield settle(ready)
                        ready, held = [], 0
                group.append(r)
        if ready or group:
            yield settle(ready + group)

    return run


def remove_repeated_strings(
    docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT, keep_first: bool = False
) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else, in any text.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``spans`` (removed runs as start
    and end byte) and ``kept`` (binary: the bytes left). Texts are read as UTF-8
    bytes; null is empty. All copies go, the first one too, and repeats are
    judged on the input. Repeated rows count as texts of their own. Other
    columns are not carried.

    With ``keep_first``, a string only counts as repeated where it also starts
    earlier: in a text with a smaller ``key``, or further ahead in the same text.
    ``key`` must then be a whole number; null counts as the smallest.
    """
    base = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Equal rows share a number, so each learns of the others' repeats; they have the same ones.
    base = base.withColumn("row", F.xxhash64("key", "text"))
    # Of equal rows, the first stands for all when the first copy stays; the others go as a whole further down.
    texts = base.dropDuplicates(["row"]) if keep_first else base
    texts = texts.withColumn("id", F.coalesce(F.col("key").cast("long"), F.lit(_FIRST)) if keep_first else F.lit(0).cast("long"))
    seeds = texts.select("row", "text").mapInArrow(_text_seeds(length), "seed long, row long, times long")
    repeated = seeds.groupBy("seed").agg(F.sum("times").alias("n")).where("n > 1")
    shared = (
        seeds.join(repeated, "seed")
        .groupBy("row")
        .agg(F.collect_list("seed").alias("found"), F.collect_list(F.when(F.col("n") > frequent, F.col("seed"))).alias("hot"))
    )
    stretches = texts.join(shared, "row").mapInArrow(
        _stretches(length, keep_first), "seed long, id long, row long, start long, n long, known boolean, piece binary"
    )
    repeats = (
        stretches.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(_repeats(length, keep_first), "row long, start long, n long")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
        .select("row", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"))
    )

    found = base.join(repeats, "row", "left")
    if keep_first:
        strings = F.octet_length("text").cast("long") - (length - 1)
        again = (F.row_number().over(Window.partitionBy("row").orderBy("row")) > 1) & (strings > 0)
        found = found.withColumn("again", again).withColumns(
            {
                "starts": F.when(F.col("again"), F.array(F.lit(0).cast("long"))).otherwise(F.col("starts")),
                "counts": F.when(F.col("again"), F.array(strings)).otherwise(F.col("counts")),
            }
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                starts, counts = (part.rows.column(c).fill_null([]) for c in ("starts", "counts"))
                of = np.repeat(np.arange(len(starts)), np.diff(starts.offsets.to_numpy()))
                first = starts.flatten().to_numpy() + part.offsets[of]
                after = first + counts.flatten().to_numpy() + length - 1
                n = len(part.data)
                gone = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(after, minlength=n + 1))[:n] > 0
                own = np.ones(n, bool)
                own[part.offsets[1:] - 1] = False  # the space after each text
                edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0))
                row = np.searchsorted(part.offsets, edges[::2], side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(e - part.offsets[row]) for e in (edges[::2], edges[1::2])], names=["start", "end"]
                )
                taken = own & ~gone
                ends = np.concatenate([[0], np.cumsum(taken)])[part.offsets]
                sizes = np.diff(part.offsets) - 1
                kept = pa.Array.from_buffers(
                    pa.binary(), len(part.rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(part.data[taken])]
                )
                span_ends = np.searchsorted(row, np.arange(len(part.rows) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column("key"), pa.array(sizes), pa.array(sizes - np.diff(ends)), pa.ListArray.from_arrays(pa.array(span_ends), spans), kept],
                    names=["key", "n_bytes", "n_removed", "spans", "kept"],
                )

    schema = StructType(
        [
            StructField("key", docs.schema[key].dataType),
            StructField("n_bytes", LongType()),
            StructField("n_removed", LongType()),
            StructField("spans", _SPANS),
            StructField("kept", BinaryType()),
        ]
    )
    return found.mapInArrow(cut, schema).withColumnRenamed("key", key)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when long strings that occur more than once are removed."""
    left = remove_repeated_strings(read_folder_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

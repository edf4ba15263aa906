"""Mine phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts are dealt to shards, which are scanned in turn, over and over. Words
are counted from the first scan on. A longer phrase is counted as soon as the
phrase without its last word and the one without its first have both been seen
often enough, from whichever shard comes next, until every shard has been
scanned once for it. Phrases of all lengths are therefore counted in the same
scans, and most long ones never are.

While they are counted, phrases are known by short keys, which take a few bytes
each on their way between tasks. What has been seen often enough, and since
which scan, is held in a table of fixed size that every task receives. Phrases
that share a key or a place in it are counted without need; none is missed. The
phrases found in this way are then counted as text, so the results are exact.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseline.llm.arrow_text import BYTE_CODES, TextSlice, Words, find_words, mix, rolling_hashes, span_hashes, text_slices
from leaseline.llm.components import written
from leaseline.llm.counters import counted, fitting_bits, packed, places, unpacked
from leaseline.llm.key_counts import COUNT_SCHEMA, Keys, add_up, counted_keys
from leaseline.operators.joins import lookup_join
from leaseline.session import scratch_path
from leaseline.sources.tables import read_folder_table

MAX_WORDS = 4
LEAST_COUNT = 30
PART_OF_LONGER = 80  # percent of a phrase's places at which a longer one makes it superfluous
BEST = 2000
SHARDS = 2
MOST_PLACES = 25  # of the table of frequent phrases, as a power of two: 64 MB
HELD_PHRASES = 8_000_000  # that a task counts before it sends them on
SPELLED_PHRASES = 2_000_000  # that a task holds as text before it sends them on
_NEVER = 255

_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x09, 0x20]] = False
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def _tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in lower case, with one space between words and one line break between pieces, dealt to shards."""
    done = 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = find_words(part, _WORD_BYTES)
            breaks = np.append(0, np.cumsum(_BREAKS[part.data]))
            data = _SMALL[part.data]
            after = np.append(words.starts[1:], len(data))
            data[words.ends] = np.where(breaks[after] > breaks[words.ends], 10, 32)  # the byte after a word becomes its separator
            edge = np.zeros(len(data) + 2, np.int8)
            edge[words.starts] += 1
            edge[words.ends + 1] -= 1
            taken = np.cumsum(edge[: len(data)], dtype=np.int8).view(bool)
            ends = np.append(0, np.cumsum(taken))[part.offsets]
            texts = pa.LargeStringArray.from_buffers(len(part.rows), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())
            shard = (np.arange(done, done + len(part.rows)) % SHARDS).astype(np.int32)
            done += len(part.rows)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("lang"), texts, pa.array(words.counts.astype(np.int64)), pa.array(shard)], names=["lang", "text", "n_words", "shard"]
            )


def _phrase_hashes(part: TextSlice, words: Words, lang: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: (first words of all phrases within one piece, hash of each phrase and its language)."""
    hashes = mix(span_hashes(BYTE_CODES[part.data], words.starts, words.ends) ^ lang[words.row])
    breaks = np.append(0, np.cumsum(part.data == 10))[words.starts]
    piece = breaks + words.row  # differs between rows and between pieces
    found = []
    for k in range(1, size + 1):
        whole = rolling_hashes(hashes, k)
        found.append((np.flatnonzero(piece[: len(whole)] == piece[k - 1 :]) if len(whole) else np.zeros(0, np.int64), whole))
    return found


def _texts_of(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    edges = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(part.data[at]))


def _code(lang: str) -> bytes:
    return hashlib.blake2b(lang.encode(), digest_size=8).digest()


def _scan(batches: Iterator[pa.RecordBatch], size: int):
    """(texts, words, languages, phrases as :func:`_phrase_hashes` gives them) for slices of all texts."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            langs = part.rows.column("lang").dictionary_encode()
            words = find_words(part, _WORD_BYTES)
            codes = np.frombuffer(b"".join(map(_code, langs.dictionary.to_pylist())), np.uint64)[langs.indices.to_numpy()]
            yield part, words, langs, _phrase_hashes(part, words, codes, size)


def _short_keys(keys: Keys, hashes: np.ndarray) -> np.ndarray:
    """Keys of 24 bits beside their slice; the lowest byte stays zero."""
    return keys.of(hashes) & ~np.uint64(0xFF)


def _slim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the sorted keys of each row as the steps between them, byte by byte, and compress keys and counts."""
    for batch in batches:
        steps = (np.diff(np.frombuffer(k, "<u4"), prepend=np.uint32(0)) for k in batch.column("keys").to_pylist())
        keys = [zlib.compress(s.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for s in steps]
        counts = [zlib.compress(c, 1) for c in batch.column("counts").to_pylist()]
        yield _with_keys(batch, keys, counts)


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo :func:`_slim`."""
    for batch in batches:
        steps = (np.frombuffer(zlib.decompress(k), np.uint8).reshape(4, -1) for k in batch.column("keys").to_pylist())
        keys = [np.cumsum(np.ascontiguousarray(s.T).view("<u4").ravel(), dtype="<u4").tobytes() for s in steps]
        yield _with_keys(batch, keys, [zlib.decompress(c) for c in batch.column("counts").to_pylist()])


def _with_keys(batch: pa.RecordBatch, keys: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
    new = {"keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())}
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names=names)


def _add_up_slim(least: int):
    return lambda batches: _slim(add_up(least)(_full(batches)))


def _count_active(scan: int, sent: bytes | None, keys: Keys, size: int, least: int):
    """Count the phrases that are due in this scan, in groups of (words, since)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        n_held = 0
        since = unpacked(sent, np.uint8) if sent else None
        for *_, phrases in _scan(batches, 1 if since is None else size):
            phrases = [(first, _short_keys(keys, whole)) for first, whole in phrases]
            for k, (first, key) in enumerate(phrases, 1):
                if k == 1:
                    began = np.zeros(len(first), np.uint8)
                else:
                    shorter = _often_since(since, phrases[k - 2][1])
                    began = np.maximum(shorter[first], shorter[first + 1])
                for b in range(max(scan - SHARDS, 0), scan):
                    due = key[first[began == b]]
                    if len(due):
                        held.setdefault((k, b), []).append(due)
                        n_held += len(due)
            if n_held > HELD_PHRASES:
                yield from _slim(counted_keys(held, least))
                held, n_held = {}, 0
        yield from _slim(counted_keys(held, least))

    return run


def _often_since(since: np.ndarray, keys: np.ndarray) -> np.ndarray:
    a, b = places(keys, since.shape[1].bit_length() - 1)
    return np.maximum(since[0, a], since[1, b])


def _spell_out(sent: bytes, keys: Keys, size: int):
    """Count the phrases whose keys have been seen often: rows (slice, lang, phrases, counts), compressed.

    A task adds up what it holds before it sends anything, so a phrase that
    stands in many of its texts is sent once, unless too many others are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = unpacked(sent, bool)
        held: list[pa.Table] = []
        for part, words, langs, phrases in _scan(batches, size):
            for k, (first, whole) in enumerate(phrases, 1):
                a, b = places(_short_keys(keys, whole[first]), often.shape[1].bit_length() - 1)
                first = first[often[0, a] & often[1, b]]
                hashes, one, n = np.unique(whole[first], return_index=True, return_counts=True)
                first = first[one]
                lang = langs.dictionary.take(langs.indices.take(pa.array(words.row[first])))
                held.append(pa.table({"hash": hashes, "lang": lang, "phrase": _texts_of(part, words.starts[first], words.ends[first + k - 1]), "n": n}))
            if sum(map(len, held)) > SPELLED_PHRASES:
                held = [_added_up(held)]
                if len(held[0]) > SPELLED_PHRASES // 2:
                    yield _as_blocks(held.pop(), keys)
        if held:
            yield _as_blocks(_added_up(held), keys)

    return run


def _added_up(held: list[pa.Table]) -> pa.Table:
    """One row for each phrase and language, with the sum of its counts."""
    found = pa.concat_tables(held)
    hashes, one, where = np.unique(found["hash"].to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(where, found["n"].to_numpy(), len(one)).astype("<i8")
    return pa.table({"hash": hashes, "lang": found["lang"].take(one), "phrase": found["phrase"].take(one), "n": n})


def _as_blocks(found: pa.Table, keys: Keys) -> pa.RecordBatch:
    """One row for each slice and language, with its phrases in order, one to a line; no phrase comes twice in ``found``."""
    slices = (keys.of(found["hash"].to_numpy()) >> np.uint64(32)).astype(np.int32)
    rows = pa.table({"slice": slices, "lang": found["lang"], "phrase": found["phrase"], "n": found["n"]})
    rows = rows.sort_by([("slice", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
    lang = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    slices, n = rows["slice"].to_numpy(), rows["n"].to_numpy()
    starts = np.flatnonzero(np.append(True, (slices[1:] != slices[:-1]) | (lang[1:] != lang[:-1]))[: len(rows)])
    ends = np.append(starts[1:], len(rows))[: len(starts)]
    phrases = rows["phrase"].combine_chunks()
    lines = (pc.binary_join(pa.ListArray.from_arrays([0, j - i], phrases.slice(i, j - i)), "\n")[0].as_py().encode() for i, j in zip(starts, ends))
    columns = [
        pa.array(slices[starts]),
        rows["lang"].take(starts).combine_chunks(),
        pa.array([zlib.compress(block, 6) for block in lines], pa.binary()),
        pa.array([zlib.compress(n[i:j].view(np.uint8).reshape(-1, 8).T.tobytes(), 1) for i, j in zip(starts, ends)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["slice", "lang", "phrases", "counts"])


def _add_up_blocks(least: int):
    """Rows (lang, phrase, n) for phrases that occur often enough; blocks come sorted by slice and language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for row in batch.to_pylist())
        for (_, lang), rows in groupby(blocks, lambda row: (row["slice"], row["lang"])):
            tables = []
            for row in rows:
                phrases = pc.split_pattern(pa.array([zlib.decompress(row["phrases"]).decode()]), "\n").flatten()
                n = np.frombuffer(zlib.decompress(row["counts"]), np.uint8).reshape(8, -1)
                tables.append(pa.table({"phrase": phrases, "n": np.ascontiguousarray(n.T).view("<i8").ravel()}))
            total = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
            total = total.filter(pc.greater_equal(total["n_sum"], least)).combine_chunks()
            for batch in total.to_batches():
                langs = pa.array([lang] * len(batch), pa.string())
                yield pa.RecordBatch.from_arrays([langs, batch.column("phrase"), batch.column("n_sum")], names=["lang", "phrase", "n"])

    return run


def count_phrases(docs: DataFrame, size: int = MAX_WORDS, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``size`` words in ``docs`` (``lang`` and ``text``, not null).

    Returns (lang, words, phrase, n) for phrases that occur at least ``least``
    times in their language, and (lang, n), the number of all words of each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shards")
    docs.mapInArrow(_tidy, "lang string, text string, n_words long, shard int").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    tidy = spark.read.schema("lang string, text string, n_words long, shard int").parquet(path)
    totals = written(tidy.groupBy("lang").agg(F.sum("n_words").alias("n")), "words")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    keys = Keys.for_about(n_words)

    counting: DataFrame | None = None
    longest = []
    since, scan, last_new = None, 1, 0
    while scan <= last_new + SHARDS:
        texts = tidy.where(F.col("shard") == scan % SHARDS).select("lang", "text")
        seen = texts.mapInArrow(_count_active(scan, None if since is None else packed(since), keys, size, least), COUNT_SCHEMA).drop("often")
        if counting is not None:
            seen = seen.unionByName(counting.drop("often"))
        counts = written(seen.repartition("slice").sortWithinPartitions("slice").mapInArrow(_add_up_slim(least), COUNT_SCHEMA), "phrases")

        often = counts.select(F.col("group")[0].alias("words"), F.explode("often").alias("key"))
        if since is None:
            since = np.full((2, 1 << min(fitting_bits(64 * often.count()), MOST_PLACES)), _NEVER, np.uint8)
        new = counted(often.where(F.col("words") < size), F.col("key"), since.shape[1].bit_length() - 1, 1) & (since == _NEVER)
        if new.any():
            since[new] = scan
            last_new = scan
        whole_cycle = F.col("group")[1] + SHARDS == scan
        longest.append(counts.where(whole_cycle & (F.col("group")[0] == size)).select(F.explode("often").alias("key")))
        counting = counts.where(~whole_cycle)
        scan += 1

    # Keys stand for phrases up to rare coincidences, so the few that are left are counted as text.
    often = (since != _NEVER) | counted(reduce(DataFrame.unionAll, longest), F.col("key"), since.shape[1].bit_length() - 1, 1)
    blocks = tidy.select("lang", "text").mapInArrow(_spell_out(packed(often), keys, size), "slice int, lang string, phrases binary, counts binary")
    together = blocks.repartition("slice").sortWithinPartitions("slice", "lang")
    phrases = together.mapInArrow(_add_up_blocks(least), "lang string, phrase string, n long")
    return written(phrases.select("lang", F.size(F.split("phrase", " ")).alias("words"), "phrase", "n"), "phrases"), totals


def mine_phrases(
    docs: DataFrame,
    size: int = MAX_WORDS,
    least: int = LEAST_COUNT,
    part_of_longer: int = PART_OF_LONGER,
    best: int = BEST,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """The phrases of 2 to ``size`` words in each language whose parts most often stand together.

    Texts are read in lower case (A-Z) and cut into pieces at ``. , ; : ! ?`` and
    line breaks; words are separated by spaces and tabs, and phrases stay within
    a piece. A phrase must occur ``least`` times. Its score compares its count
    ``a`` with those of its two parts, ``l`` and ``r``, where it is cut so that
    the score, 2,000,000 a / (l + r) rounded down, is lowest (ties: the shortest
    first part). Phrases that stand inside one longer phrase in at least
    ``part_of_longer`` % of their places are left out.

    Returns the ``best`` phrases of each language by score, count and phrase:
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. A null language is ``und``; null texts have no
    words; repeated rows count each time; other columns are not used.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent, totals = count_phrases(texts, size, least)
    n_frequent = frequent.count()

    words = F.split("phrase", " ")
    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda k: F.transform(F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " ")),
        )
    )
    longer = frequent.where("words > 2").select("lang", "n", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = (
        frequent.where("words > 1")
        .join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < part_of_longer * F.col("n")))
        .select("lang", "phrase", F.col("n").alias("a"), F.posexplode(F.sequence(F.lit(1), F.col("words") - 1)).alias("place", "cut"))
        .select(
            "lang", "phrase", "a", "cut", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"), F.array_join(F.slice(words, F.col("cut") + 1, size), " ").alias("right")
        )
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        phrases = lookup_join(phrases, parts, ["lang", side], "inner", lookup_rows=n_frequent)
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (l + r) AS BIGINT)")
    scored = phrases.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_phrases(read_folder_table(spark, tables_dir, "documents"))

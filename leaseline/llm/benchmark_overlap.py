"""Find documents that contain passages of benchmark items.

Every item is cut into windows of consecutive words. A document that contains a
window contains its rarest word, so that one word is the prefix to join on:
rarity is counted over all documents, the join compares each document word with
the windows it is rarest in, and a match counts only when the whole window
stands around that word. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.components import written
from leaseline.sources.tables import read_folder_table

WINDOW_WORDS = 10
#: Windows (of about 300 bytes) that a join broadcasts at most; more go in several joins, each over all documents.
BROADCAST_WINDOWS = 200_000
#: Runs of ASCII letters (in lower case) and digits and of all non-ASCII characters. Java matches a class of
#: characters that words have several times faster than one that excludes all others.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD_PATTERN), F.lit(0)), F.array())


def item_windows(items: DataFrame, size: int = WINDOW_WORDS, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items (``window``: its words) with the sorted ids, as text, of the items they occur in.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    words = items.select(F.col(key).cast("string").alias("item"), plain_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _in_slices(df: DataFrame, rows: int, column: str) -> list[DataFrame]:
    """``df`` in parts of about ``BROADCAST_WINDOWS`` rows."""
    n = ceil(rows / BROADCAST_WINDOWS)
    return [df] if n <= 1 else [df.where(F.pmod(F.xxhash64(column), F.lit(n)) == k) for k in range(n)]


def find_benchmark_overlap(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For every row of ``docs``: its words inside any occurrence of an item's window.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``spans`` (occurrences as start and end word, from 0, in order) and
    ``items`` (ids of the items, as sorted text). Texts that are null or without
    words have no hits. Repeated rows stay, each with its own result; other
    columns are not carried.
    """
    windows = written(item_windows(items, size), "windows")
    n_windows = windows.count()
    # Texts are cut into words once; the row number of the written table tells repeated rows apart.
    texts = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), plain_words(F.col(text)).alias("words")), "words")

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    doc_words = texts.select(F.explode("words").alias("word"))
    counts = reduce(
        DataFrame.unionAll,
        (
            doc_words.join(F.broadcast(part), "word").groupBy("word").agg(F.count("*").alias("n"))
            for part in _in_slices(vocabulary, n_windows, "word")
        ),
    )
    # Words in no document have no count; a window with one of them occurs nowhere.
    rarest = written(
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(
            F.min_by(F.struct("offset", "word"), F.struct(F.coalesce("n", F.lit(0)), "word", "offset")).alias("rarest"),
            F.first("items").alias("items"),
        )
        .select("window", "items", "rarest.*"),
        "windows",
    )

    start = F.col("position") - F.col("offset")
    stands = (start >= 0) & (start + F.size("window") <= F.size("words"))
    placed = texts.select("row", "words", F.posexplode("words").alias("position", "word"))
    hits = reduce(
        DataFrame.unionAll,
        (
            placed.join(F.broadcast(part), "word")
            .where(stands)
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("row", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "items")
            for part in _in_slices(rarest, n_windows, "window")
        ),
    )
    by_text = hits.groupBy("row").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")
        ),
    )["n"]
    joined = texts.select("row", "key", F.size("words").cast("long").alias("n_words")).join(by_text, "row", "left")
    return joined.select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark_overlap(read_folder_table(spark, tables_dir, "documents"), read_folder_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

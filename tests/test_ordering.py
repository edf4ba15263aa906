"""Distributed numbering: gap-free, ordered, independent of partitioning, and able to split hot keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leaseline.operators.ordering import assign_ordered_id, assign_position, assign_running_total


def test_ids_are_gap_free_and_follow_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["b", "a", None, "c"]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, u int")
    got = assign_ordered_id(df, ["k", "v", "u"], "id").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    by_id = sorted(got, key=lambda r: r["id"])
    assert [r["id"] for r in by_id] == list(range(1, 2001))
    assert [(r["k"], r["v"], r["u"]) for r in by_id] == expected


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 17).alias("k"), F.col("id").alias("u"))
    one = {(r["k"], r["u"]): r["n"] for r in assign_ordered_id(df.coalesce(1), ["k", "u"], "n").collect()}
    many = {(r["k"], r["u"]): r["n"] for r in assign_ordered_id(df.repartition(13), ["k", "u"], "n").collect()}
    assert one == many


def test_hot_key_is_spread_over_partitions(spark):
    # A third of the rows share one key; the unique tiebreak lets range partitioning split them.
    df = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    numbered = assign_ordered_id(df, ["k", "id"], "n")
    assert numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 6000, 6000)
    sorted_partitions = df.orderBy("k", "id").select(F.spark_partition_id().alias("p"), "k").filter(F.col("k") == "hot")
    assert sorted_partitions.select("p").distinct().count() > 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_ordered_id(df, ["k"], "n").count() == 0


def test_nan_sorts_after_numbers(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,), (float("inf"),)], "x double")
    order = [r["x"] for r in sorted(assign_ordered_id(df, ["x"], "n").collect(), key=lambda r: r["n"])]
    assert order[0] is None and order[1] == 1.0 and order[2] == float("inf") and order[3] != order[3]


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, (i * 7) % 5 + 1) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, w long").repartition(7)
    got = {r["k"]: r["t"] for r in assign_running_total(df, ["k"], "w", "t").collect()}
    total = 0
    for k, w in rows:
        total += w
        assert got[k] == total


def test_position_keeps_wide_rows_and_numbers_by_position(spark):
    df = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], "pos long, text string")
    got = sorted((r["n"], r["text"]) for r in assign_position(df, "pos", "n").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_names_with_dots_are_kept(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "`a.b` int, `c d` string")
    got = sorted(tuple(r) for r in assign_ordered_id(df, ["a.b"], "n").collect())
    assert got == [(1, "a", 1), (2, "b", 2)]


def test_odd_names_in_running_totals_and_positions(spark):
    df = spark.createDataFrame([(2, 5, "b"), (1, 3, "a")], "`k.a` int, `w.x` long, `t``q` string")
    totals = sorted(tuple(r) for r in assign_running_total(df, ["k.a"], "w.x", "t").collect())
    assert totals == [(1, 3, "a", 3), (2, 5, "b", 8)]
    numbered = sorted((r["t`q"], r["n"]) for r in assign_position(df, "k.a", "n").collect())
    assert numbered == [("a", 1), ("b", 2)]
    ids = sorted((r["t`q"], r["n"]) for r in assign_ordered_id(df, ["t`q"], "n").collect())
    assert ids == [("a", 1), ("b", 2)]

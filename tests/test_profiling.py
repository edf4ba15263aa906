"""Profiles against brute-force answers computed in Python on small made-up tables."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from leaseline.operators import profiling


def interpolated(values, p):
    s = sorted(values)
    pos = (len(s) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long")
    row = profiling.describe_numeric(df, ["x"]).collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and row["min"] == 1.0 and row["max"] == 4.0


def test_describe_numeric_matches_brute_force(spark):
    rng = random.Random(3)
    xs = [rng.choice([None, float("nan")] + [float(rng.randint(0, 9)) for _ in range(8)]) for _ in range(700)]
    ys = [rng.gauss(0, 1) for _ in range(700)]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double").repartition(5)
    got = {r["column_name"]: r for r in profiling.describe_numeric(df, ["x", "y"]).collect()}
    for name, values in (("x", xs), ("y", ys)):
        present = [v for v in values if v is not None and not math.isnan(v)]
        row = got[name]
        assert row["count"] == len(present)
        assert row["mean"] == pytest.approx(statistics.fmean(present))
        assert row["std"] == pytest.approx(statistics.stdev(present))
        for label, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert row[label] == pytest.approx(interpolated(present, p))


def test_describe_numeric_all_missing_and_single(spark):
    df = spark.createDataFrame([(None, 5.0), (float("nan"), None)], "a double, b double")
    got = {r["column_name"]: r for r in profiling.describe_numeric(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 0 and got["a"]["mean"] is None and got["a"]["p50"] is None
    assert got["b"]["count"] == 1 and got["b"]["std"] is None and got["b"]["p75"] == 5.0


def test_describe_text_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("",)], "t string")
    row = profiling.describe_text(df, ["t"]).collect()[0]
    assert (row["count"], row["distinct"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_null_counts_keep_text_tokens(spark):
    df = spark.createDataFrame([("NaN", None), ("  ", "x")], "a string, b string")
    got = {r["column_name"]: r["missing"] for r in profiling.null_counts(df).collect()}
    assert got == {"a": 0, "b": 1}


def test_approx_quantiles_within_one_percent_of_rank(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["A", "B"]), rng.randint(1, 3000)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, v long")
    for r in profiling.approx_quantiles_per_group(df, "g", "v").collect():
        values = sorted(v for g, v in rows if g == r["g"])
        n = len(values)
        tolerance = math.ceil(0.01 * n)
        for label, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[label]]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_approx_distinct_within_five_percent(spark):
    rows = [("A", f"s{i % 4000}") for i in range(30000)] + [("B", "x"), ("B", ""), ("B", None)]
    df = spark.createDataFrame(rows, "g string, s string")
    got = {r["g"]: r for r in profiling.approx_distinct_per_group(df, "g", "s").collect()}
    assert abs(got["A"]["suburbs"] - 4000) <= 0.05 * 4000
    assert got["B"]["suburbs"] == 2 and got["B"]["listings"] == 3


def test_grouped_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 3 == 0 else f"g{i % 40}", float(rng.randint(100, 2000))) for i in range(6000)]
    rows += [(None, 5.0), (None, 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in profiling.exact_quantiles(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for label, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert got[g][label] == pytest.approx(interpolated(values, p))


def test_quantiles_keep_infinities_and_whole_table_groups(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("inf"),)], "v double")
    row = profiling.exact_quantiles(df, [], "v").collect()[0]
    assert row["p25"] == float("inf") and row["p50"] == float("inf") and row["p75"] == float("inf")
    plain = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    row = profiling.exact_quantiles(plain, [], "v").collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)


def test_quantile_labels_are_distinct():
    assert profiling.quantile_labels([0.25, 0.5, 0.995]) == ["p25", "p50", "p99_5"]
    with pytest.raises(ValueError):
        profiling.quantile_labels([0.25, 0.25])

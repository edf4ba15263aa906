"""Quality gates pass and fail on hand-built tables (all rows made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import quality
from leaseline.operators.loading import conform_schema
from leaseline.schemas import CLEAN_SCHEMA

CLEAN_ROW = (1, 650, "House", "North Park", "VIC", "3000", -37.8, 144.9, 2, 1, 1, "Acme", "Pool", "Home")


def clean_df(spark, *rows):
    return spark.createDataFrame(list(rows), CLEAN_SCHEMA)


def test_non_empty_fails_on_no_rows(spark):
    report = quality.check_non_empty(clean_df(spark)).collect()[0]
    assert report["rows"] == 0 and report["columns"] == 14 and not report["passed"]
    with pytest.raises(quality.GateFailure):
        quality.enforce(quality.check_non_empty(clean_df(spark)), "rows")


def test_columns_gate_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "title string, extra string")
    report = {r["column_name"]: r["present"] for r in quality.check_columns(df).collect()}
    assert report["title"] and not report["postcode"] and not report["state"]
    with pytest.raises(quality.GateFailure) as gate:
        quality.enforce(quality.check_columns(df), "column_name", passed_column="present", name_all=True, what="columns")
    assert "'postcode'" in str(gate.value) and "'state'" in str(gate.value)
    with pytest.raises(quality.GateFailure) as failure:
        quality.require_columns(df, settings.FEED_ADVERT_COLUMNS)
    assert "postcode" in str(failure.value) and "state" in str(failure.value)


def test_business_rules_count_each_violation(spark):
    nan = float("nan")
    rows = [
        (1, 0, *CLEAN_ROW[2:]),
        (2, 650, "House", "A", "VIC", "3000", -37.8, 144.9, 9, 1, 1, "Acme", "Pool", "Home"),
        (3, 650, "House", "A", "VIC", "3000", -37.8, 144.9, 2, 1, 6, "Acme", "Pool", "Home"),
        (4, 650, "House", "A", "VIC", "3000", None, 144.9, 2, 1, 1, "Acme", "Pool", "Home"),
        (5, 650, "House", "A", "VIC", "3000", -37.8, nan, 2, 1, 1, "Acme", "Pool", "Home"),
    ]
    report = quality.check_business_rules(clean_df(spark, *rows))
    counts = {r["rule"]: r["violations"] for r in report.collect()}
    assert counts == {"price_not_positive": 1, "bedrooms_over_8": 1, "parking_over_5": 1, "missing_coordinates": 2}
    with pytest.raises(quality.GateFailure, match="price_not_positive"):
        quality.enforce(report, "rule", quality.BUSINESS_RULE_ORDER)


def test_null_comparison_is_no_violation(spark):
    row = (1, 650, "House", "A", "VIC", "3000", 999.0, 144.9, None, 1, 1, "Acme", "Pool", "Home")
    report = quality.check_business_rules(clean_df(spark, row))
    quality.enforce(report, "rule", quality.BUSINESS_RULE_ORDER)


@pytest.mark.parametrize(
    "raw,clean,passed,pct",
    [(100, 80, True, 20.0), (100, 110, True, -10.0), (100, 79, False, 21.0), (100, 0, False, 100.0), (0, 0, False, None)],
)
def test_volume_gate(spark, raw, clean, passed, pct):
    report = quality.check_volume(spark.range(raw), spark.range(clean)).collect()[0]
    assert report["passed"] == passed
    assert report["pct_removed"] == pct


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id bigint")
    report = quality.check_unique(df, ["id"]).collect()[0]
    assert report["duplicate_values"] == 1 and not report["passed"]


def test_not_null_counts_nulls_but_not_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (1.0, 2.0)], "a double, b double")
    report = {r["column_name"]: r["null_rows"] for r in quality.check_not_null(df, ["a", "b"]).collect()}
    assert report == {"a": 1, "b": 0}


def test_conform_fails_on_null_integer_and_missing_columns(spark):
    row = (1, 650, "House", "A", "VIC", "3000", -37.8, 144.9, 2, None, 1, "Acme", "Pool", "Home")
    with pytest.raises(quality.GateFailure, match="bathrooms"):
        conform_schema(clean_df(spark, row))
    with pytest.raises(quality.GateFailure, match="postcode"):
        conform_schema(clean_df(spark, CLEAN_ROW).drop("postcode", "state"))


def test_conform_widens_integers(spark):
    conformed = conform_schema(clean_df(spark, CLEAN_ROW).withColumn("extra", F.col("listing_id")))
    types = dict(conformed.dtypes)
    assert list(types) == list(settings.CLEAN_COLUMNS)
    assert types["price_aud"] == "bigint" and types["bedrooms"] == "bigint" and types["latitude"] == "double"


def test_conform_fails_on_values_that_cannot_be_integers(spark):
    df = clean_df(spark, CLEAN_ROW).withColumn("bedrooms", F.lit(float("nan")))
    with pytest.raises(quality.GateFailure, match="bedrooms"):
        conform_schema(df)

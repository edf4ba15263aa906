"""Jobs: reruns replace output, a failed gate stops the flow before the load, files round-trip exactly.

Feed lines here are made up for the tests, including awkward text.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import quality, star
from leaseline.plans import jobs
from leaseline.schemas import FEED_TEXT_SCHEMA
from leaseline.session import scratch_path
from leaseline.sources.feed import read_feed_csv
from leaseline.sources.files import read_csv, write_csv
from leaseline.sources.tables import read_folder_table

GOOD = {
    "title": "Listing", "locality": "Area", "price_display": "$650 per week", "propertyType": "house",
    "suburb": "north park", "state": "VIC", "postcode": "0800", "latitude": "-37.8", "longitude": "144.9",
    "bedrooms": "2", "bathrooms": "1", "parking_spaces": "1", "agency_name": "acme realty",
    "amenities": "Pool", "description": "Home",
}


def feed_of(spark, *changes):
    rows = [(i, *[{**GOOD, **c}[col] for col in settings.FEED_ADVERT_COLUMNS]) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, FEED_TEXT_SCHEMA)


def test_csv_round_trip_is_exact(spark):
    awkward = [
        {"description": 'Bright, "quiet"\nnear shops', "suburb": "  padded  ", "amenities": None},
        {"description": "tab\there, no-break space, café, 東京", "title": "#not a comment"},
        {"description": "line\r\nbreaks\rand \\ backslash", "locality": '"', "state": " , "},
        {"description": "trailing space ", "price_display": "$1,200 pw"},
    ]
    feed = feed_of(spark, *awkward)
    path = scratch_path(spark, "test_csv")
    write_csv(feed, path)
    back = read_csv(spark, path, FEED_TEXT_SCHEMA)
    assert sorted(back.collect()) == sorted(feed.collect())
    by_header = read_feed_csv(spark, path)
    assert dict(by_header.dtypes)["postcode"] == "string"
    assert sorted(by_header.collect()) == sorted(feed.collect())


def test_inferred_csv_loses_postcode_zero(spark):
    path = scratch_path(spark, "test_csv_infer")
    write_csv(feed_of(spark, {}), path)
    assert read_feed_csv(spark, path, infer=True).first()["postcode"] == 800


def test_clean_job_rerun_replaces_output(spark):
    feed = feed_of(spark, {}, {"suburb": "b"}, {"propertyType": "acreage"})
    path = scratch_path(spark, "test_clean")
    first = jobs.clean_rentals_job(feed, path)
    second = jobs.clean_rentals_job(feed, path)
    assert (first.raw_rows, first.clean_rows) == (3, 2)
    assert second.clean.count() == 2 and second.rows_per_type == [("House", 2)]


def test_load_rerun_does_not_append_and_failed_load_keeps_rows(spark):
    database = f"test_load_{uuid.uuid4().hex[:8]}"
    location = scratch_path(spark, "test_db")
    feed = feed_of(spark, {}, {"suburb": "b"})
    from leaseline.plans.cleaning import clean_listings

    clean = clean_listings(feed)
    jobs.load_rentals_job(clean, database, location=location)
    stored = jobs.load_rentals_job(clean, database, location=location)
    assert stored.count() == 2
    assert stored.select("loaded_at").distinct().count() == 1
    broken = clean.withColumn("bathrooms", F.lit(None).cast("int"))
    with pytest.raises(quality.GateFailure, match="bathrooms"):
        jobs.load_rentals_job(broken, database, location=location)
    assert spark.table(f"{database}.{settings.LOADED_TABLE}").count() == 2


def test_full_refresh_stops_at_failed_rule_gate(spark):
    database = f"test_refresh_{uuid.uuid4().hex[:8]}"
    feed = feed_of(spark, {}, {"price_display": "$0"})
    outcome = jobs.full_refresh(feed, scratch_path(spark, "test_refresh"), database, location=scratch_path(spark, "db"))
    stages = [(stage, check, passed) for stage, check, _, passed in outcome.report]
    assert not outcome.succeeded
    assert stages[0] == ("schema", "non_empty", True)
    assert ("rules", "price_not_positive", False) in stages
    assert all(stage in ("schema", "rules") for stage, _, _ in stages)
    assert not spark.catalog.tableExists(f"{database}.{settings.LOADED_TABLE}")


def test_full_refresh_runs_every_stage_on_good_data(spark):
    database = f"test_refresh_{uuid.uuid4().hex[:8]}"
    feed = feed_of(spark, {}, {"suburb": "b", "state": "nsw"}, {"propertyType": "unit"})
    outcome = jobs.full_refresh(feed, scratch_path(spark, "test_refresh"), database, location=scratch_path(spark, "db"))
    assert outcome.succeeded, outcome.report
    checks = [check for _, check, _, _ in outcome.report]
    assert "stored_rows" in checks and len([c for c in checks if c.count(".") == 2]) == 19
    mart = spark.table(f"{database}.{settings.MART_MODEL}")
    assert mart.agg(F.sum("total_listings")).first()[0] == 3
    published = {t.name: t.tableType for t in spark.catalog.listTables(database)}
    for view in (settings.STAGING_MODEL, settings.TYPE_DIMENSION_MODEL, settings.SUBURB_DIMENSION_MODEL):
        assert published[view] == "VIEW"
    for table in (settings.FACT_MODEL, settings.MART_MODEL, settings.LOADED_TABLE):
        assert published[table] != "VIEW"
    keys = spark.table(f"{database}.{settings.FACT_MODEL}").join(spark.table(f"{database}.{settings.SUBURB_DIMENSION_MODEL}"), "suburb_id")
    assert keys.count() == 3


def test_model_tests_flag_a_null_suburb(spark, data_dir):
    loaded = read_folder_table(spark, f"{data_dir}/sf0.001", "rentals_loaded")
    broken = loaded.withColumn("suburb", F.when(F.col("listing_id") == loaded.agg(F.min("listing_id")).first()[0], None).otherwise(F.col("suburb")))
    report = {(r["model"], r["column_name"], r["test"]): r["failures"] for r in jobs.model_tests(star.build_models(broken)).collect()}
    assert len(report) == 19
    assert report[(settings.STAGING_MODEL, "suburb", "not_null")] == 1
    assert report[(settings.SUBURB_DIMENSION_MODEL, "suburb", "not_null")] == 1
    assert report[(settings.FACT_MODEL, "suburb_id", "not_null")] == 1
    assert report[(settings.MART_MODEL, "suburb", "not_null")] == 0


def test_mart_counts_reconcile_with_fact(spark, data_dir):
    loaded = read_folder_table(spark, f"{data_dir}/odd", "rentals_loaded")
    models = star.build_models(loaded)
    fact_rows = models.fact.count()
    keyed = models.fact.filter(F.col("suburb_id").isNotNull()).count()
    assert fact_rows == loaded.count()
    assert models.mart.agg(F.sum("total_listings")).first()[0] == keyed


def test_salted_join_matches_broadcast_join(spark, data_dir):
    loaded = read_folder_table(spark, f"{data_dir}/odd", "rentals_loaded")
    staged = star.stage_listings(loaded)
    suburbs = star.suburb_dimension(staged)
    broadcast = star.attach_suburb_key(staged, suburbs).select("listing_id", "suburb_id")
    salted = star.attach_suburb_key(staged, suburbs, suburb_rows=10**12).select("listing_id", "suburb_id")
    assert sorted(broadcast.collect()) == sorted(salted.collect())


def test_dashboard_refresh_stacks_five_views(spark, data_dir):
    loaded = read_folder_table(spark, f"{data_dir}/sf0.001", "rentals_loaded")
    views = {r["view"] for r in jobs.dashboard_refresh(loaded).select("view").distinct().collect()}
    assert views == {"avg_rent_by_state", "property_type_distribution", "top_suburbs", "avg_rent_by_bedrooms", "scorecards"}


def test_single_line_csv_reads_with_splittable_option(spark):
    feed = feed_of(spark, {}, {"suburb": "  padded  ", "description": 'say "hi", then go'})
    path = scratch_path(spark, "test_csv_lines")
    write_csv(feed, path)
    back = read_feed_csv(spark, path, multiline=False)
    assert sorted(back.collect()) == sorted(feed.collect())


def test_empty_feed_stops_at_schema_gate(spark):
    database = f"test_refresh_{uuid.uuid4().hex[:8]}"
    empty = spark.createDataFrame([], FEED_TEXT_SCHEMA)
    outcome = jobs.full_refresh(empty, scratch_path(spark, "test_refresh"), database, location=scratch_path(spark, "db"))
    assert outcome.report == [("schema", "non_empty", 0.0, False)]
    assert not outcome.succeeded


def test_one_pass_gates_on_empty_feed(spark):
    empty = spark.createDataFrame([], FEED_TEXT_SCHEMA)
    report = {r["check"]: (r["value"], r["passed"]) for r in jobs.validation_report_one_scan(empty).collect()}
    assert report["non_empty"] == (0.0, False)
    assert report["removal_pct"] == (None, False)
    assert report["price_not_positive"] == (0.0, True)


def test_one_pass_gates_equal_two_pass_gates(spark):
    from leaseline.plans.cleaning import clean_rows

    feed = feed_of(spark, {}, {"price_display": "$0"}, {"latitude": "NaN"}, {"propertyType": "land"}, {"bedrooms": None})
    one = sorted(tuple(r) for r in jobs.validation_report_one_scan(feed).collect())
    two = sorted(tuple(r) for r in jobs.validation_report(clean_rows(feed, keep=()), feed).collect())
    assert one == two


def test_refresh_reports_a_load_stopped_by_null_integers(spark):
    database = f"test_refresh_{uuid.uuid4().hex[:8]}"
    feed = feed_of(spark, {}, {"bathrooms": None, "suburb": "b"})
    outcome = jobs.full_refresh(feed, scratch_path(spark, "test_refresh"), database, location=scratch_path(spark, "db"))
    assert outcome.report[-1] == ("load", "stored_rows", None, False)
    assert not outcome.succeeded
    assert not spark.catalog.tableExists(f"{database}.{settings.LOADED_TABLE}")


def test_failed_table_write_keeps_earlier_rows(spark):
    from leaseline.sources.catalog import ensure_database, replace_table

    database = f"test_replace_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, scratch_path(spark, "db"))
    replace_table(spark.range(3), database, "t")
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, database, "t")
    assert spark.table(f"{database}.t").count() == 3
    assert replace_table(spark.range(5), database, "t").count() == 5


def test_csv_folder_with_a_reordered_header_fails(spark, tmp_path):
    # Two made-up delivered files whose columns come in different orders.
    (tmp_path / "a.csv").write_text("source_row,suburb,state\n1,Ash,VIC\n")
    (tmp_path / "b.csv").write_text("source_row,state,suburb\n2,NSW,Elm\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, str(tmp_path)).collect()


def test_wide_lookup_is_not_broadcast(spark):
    from leaseline.operators.joins import lookup_join

    large = spark.range(100).select((F.col("id") % 10).alias("k"), "id")
    lookup = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    broadcast = lookup_join(large, lookup, ["k"], "left", lookup_rows=10)
    salted = lookup_join(large, lookup, ["k"], "left", lookup_rows=10, byte_limit=10)
    assert sorted(broadcast.collect()) == sorted(salted.collect())
    assert "__salt" not in str(broadcast.columns) and salted.count() == 100

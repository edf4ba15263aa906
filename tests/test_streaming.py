"""Streaming jobs: arriving files are cleaned and summarised exactly once across stops and restarts.

Feed files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F


from leaseline import settings
from leaseline.plans.cleaning import clean_rows
from leaseline.schemas import FEED_TABLE_SCHEMA
from leaseline.session import scratch_path
from leaseline.sources.catalog import ensure_database, replace_table
from leaseline.sources.files import write_csv
from leaseline.streaming import current_listings
from leaseline.streaming.current_listings import advert_versions, kept_batches, update_current_listings
from leaseline.streaming.feed_stream import (
    price_summary_from_totals,
    start_clean_feed_stream,
    start_on_arrival,
    start_suburb_price_stream,
    suburb_price_totals,
)
from leaseline.streaming.weekly_rents import late_lines, start_weekly_rent_stream, weekly_rents

GOOD = {
    "title": "Listing", "locality": "Area", "price_display": "$650 per week", "propertyType": "house",
    "suburb": "north park", "state": "VIC", "postcode": "3000", "latitude": "-37.8", "longitude": "144.9",
    "bedrooms": "2", "bathrooms": "1", "parking_spaces": "1", "agency_name": "acme realty",
    "amenities": "Pool", "description": "Home",
}


def lines(spark, start, changes):
    rows = [
        (start + i, f"raw/2026/{1 + i:03d}/listings.csv", None, *[{**GOOD, **c}[col] for col in settings.FEED_ADVERT_COLUMNS])
        for i, c in enumerate(changes)
    ]
    return spark.createDataFrame(rows, FEED_TABLE_SCHEMA)


def test_clean_stream_survives_restarts_without_repeats(spark):
    landing, output, checkpoint = (scratch_path(spark, n) for n in ("landing", "out", "ckpt"))
    first = lines(spark, 0, [{}, {"price_display": "Contact agent"}, {}, {"suburb": "b"}])
    second = lines(spark, 100, [{"price_display": "$900"}, {}, {"propertyType": "acreage"}])
    first.write.parquet(f"{landing}/a")
    start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint, max_files_per_trigger=1).awaitTermination()
    second.write.parquet(f"{landing}/b")
    start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint).awaitTermination()
    start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(output).drop("batch").collect())
    expected = sorted(tuple(r) for r in clean_rows(first.unionByName(second)).select("source_row", *settings.CLEAN_VALUE_COLUMNS).collect())
    assert got == expected and len(got) == 5


def test_suburb_stream_equals_batch_grouping(spark):
    landing, checkpoint = (scratch_path(spark, n) for n in ("landing", "ckpt"))
    database = f"test_stream_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, scratch_path(spark, "db"))
    first = lines(spark, 0, [{}, {"price_display": "$700"}, {"suburb": "b", "price_display": "100"}])
    second = lines(spark, 100, [{"price_display": "$900"}, {"suburb": "b"}])
    first.write.parquet(f"{landing}/a")
    start_suburb_price_stream(spark, f"{landing}/*", database, "prices", checkpoint).awaitTermination()
    second.write.parquet(f"{landing}/b")
    start_suburb_price_stream(spark, f"{landing}/*", database, "prices", checkpoint).awaitTermination()
    start_suburb_price_stream(spark, f"{landing}/*", database, "prices", checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.table(f"{database}.prices").collect())
    batch = price_summary_from_totals(suburb_price_totals(clean_rows(first.unionByName(second))))
    assert got == sorted(tuple(r) for r in batch.collect())
    north = [r for r in got if r[0] == "North Park"][0]
    assert north[2] == 3 and north[3] == (650 + 700 + 900) / 3


def test_clean_stream_reads_arriving_csv_files(spark):
    landing, output, checkpoint = (scratch_path(spark, n) for n in ("landing", "out", "ckpt"))
    lines_csv = lines(spark, 0, [{}, {"description": 'Bright, "quiet"\nnear shops'}, {"propertyType": "acreage"}])
    write_csv(lines_csv.select("source_row", *settings.FEED_ADVERT_COLUMNS), f"{landing}/a")
    start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint, file_format="csv").awaitTermination()
    write_csv(lines(spark, 100, [{"description": "Later"}]).select("source_row", *settings.FEED_ADVERT_COLUMNS), f"{landing}/b")
    start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint, file_format="csv").awaitTermination()
    got = sorted(r["listing_description"] for r in spark.read.parquet(output).collect())
    assert got == ["Bright, \"quiet\"\nnear shops", "Home", "Later"]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_columns_stop_the_stream_and_leave_the_file_unread(spark, file_format):
    landing, output, checkpoint = (scratch_path(spark, n) for n in ("landing", "out", "ckpt"))

    def deliver(df, name):
        df.coalesce(1).write.mode("overwrite").option("header", True).format(file_format).save(f"{landing}/{name}")

    start = lambda: start_clean_feed_stream(spark, f"{landing}/*", output, checkpoint, file_format=file_format).awaitTermination()
    deliver(lines(spark, 0, [{}]), "a")
    start()
    deliver(lines(spark, 100, [{}, {}]).drop("bedrooms", "postcode"), "b")
    with pytest.raises(Exception, match=r"\['postcode', 'bedrooms'\]"):
        start()
    assert spark.read.parquet(output).count() == 1
    # The next delivery is read together with a corrected one; columns may be in another order and have company.
    whole = lines(spark, 100, [{}, {}])
    (path,) = spark.read.format(file_format).load(f"{landing}/b").inputFiles()
    deliver(whole.select(*reversed(whole.columns), F.lit("x").alias("extra")), "c")
    (fixed,) = spark.read.format(file_format).load(f"{landing}/c").inputFiles()
    for name in (lambda p: p, lambda p: os.path.join(os.path.dirname(p), f".{os.path.basename(p)}.crc")):
        os.replace(*(name(p.removeprefix("file://")) for p in (fixed, path)))
    start()
    assert sorted(r["source_row"] for r in spark.read.parquet(output).collect()) == [0, 100, 101]


def test_an_interrupted_batch_counts_once(spark):
    landing, checkpoint = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    lines(spark, 0, [{}, {}]).write.parquet(f"{landing}/a")
    seen = []

    def fail_once(batch, number):
        seen.append((number, batch.count()))
        if len(seen) == 1:
            raise RuntimeError("made up for the test")

    with pytest.raises(Exception, match="made up"):
        start_on_arrival(spark, f"{landing}/*", checkpoint, fail_once).awaitTermination()
    start_on_arrival(spark, f"{landing}/*", checkpoint, fail_once).awaitTermination()
    assert seen == [(0, 2), (0, 2)]


def test_current_listings_follow_new_versions_and_withdrawals(spark):
    database = f"test_current_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, scratch_path(spark, "db"))
    landing, store = scratch_path(spark, "landing"), scratch_path(spark, "store")

    def deliver(name, rows):
        columns = ["source_row", "scraped_at", *settings.FEED_ADVERT_COLUMNS]
        made = [(row, seen, *[{**GOOD, **changes}[c] for c in settings.FEED_ADVERT_COLUMNS]) for row, seen, changes in rows]
        schema = ", ".join(f"{c} {'BIGINT' if c == 'source_row' else 'STRING'}" for c in columns)
        write_csv(spark.createDataFrame(made, schema), f"{landing}/{name}")
        current = update_current_listings(spark, f"{landing}/*", database, "current", store)
        return {r["source_row"]: r["price_aud"] for r in current.collect()}

    loft = {"title": "Loft"}
    assert deliver("b", [(5, "2026-03-01 10:00:00", {"price_display": "$1,200"}), (6, None, loft)]) == {5: 1200, 6: 650}
    # An older version that arrives later changes nothing; any dated version replaces an undated one.
    assert deliver("a", [(9, "2026-02-01 10:00:00", {}), (1, "2025-01-01 00:00:00", {**loft, "price_display": "$700"})]) == {5: 1200, 1: 700}
    # Withdrawn, and the same time decided by position.
    assert deliver("c", [(7, "2026-03-01 10:00:00", {"price_display": "Under application"})]) == {1: 700}
    assert update_current_listings(spark, f"{landing}/*", database, "current", store).count() == 1


def test_weekly_figures_are_published_once_and_late_lines_kept(spark):
    landing, store = scratch_path(spark, "landing"), scratch_path(spark, "weekly")

    def deliver(start, day, *lines_of_day):
        """Captured on a day of January 2026; the week from Monday the 5th is open until Tuesday the 13th."""
        rows = [
            (start + i, f"raw/2026/{day:03d}/listings.csv", at and dt.datetime(2026, 1, at, 23), *[{**GOOD, "price_display": price}[c] for c in settings.FEED_ADVERT_COLUMNS])
            for i, (at, price) in enumerate(lines_of_day)
        ]
        spark.createDataFrame(rows, FEED_TABLE_SCHEMA).write.parquet(f"{landing}/{start}")
        for _ in range(2):  # a restart with nothing new changes nothing
            start_weekly_rent_stream(spark, f"{landing}/*", store).awaitTermination()
        rents = lambda **o: sorted((r["week_start"] and r["week_start"].day, r["listings"], r["avg_price"], r["late_listings"]) for r in weekly_rents(spark, store, **o).fillna({"late_listings": 0}).collect() if r["week_start"])
        return rents(), rents(include_open=True)

    assert deliver(0, 12, (5, "$100"), (11, "$1,300"), (12, "$50")) == ([], [(5, 2, 700.0, 0), (12, 1, 50.0, 0)])
    assert deliver(10, 13, (7, "$400")) == ([], [(5, 3, 600.0, 0), (12, 1, 50.0, 0)])
    published = (5, 3, 600.0, 1)
    assert deliver(20, 14, (11, "$9"), (12, "$70"), (None, "$5")) == ([published], [published, (12, 2, 60.0, 0)])
    # A file of an earlier day arrives after its week was published.
    assert deliver(30, 13, (6, "$9"))[0] == [(5, 3, 600.0, 2)]
    assert sorted(r["source_row"] for r in late_lines(spark, store).collect()) == [20, 22, 30]
    spark.createDataFrame([(1, "x")], "source_row long, title string").write.parquet(f"{landing}/bad")
    with pytest.raises(Exception, match="'source_file', 'scraped_at'.*'bedrooms'"):
        start_weekly_rent_stream(spark, f"{landing}/*", store).awaitTermination()


def test_versions_of_a_batch_are_kept_without_a_shuffle(spark, capsys):
    versions = advert_versions(lines(spark, 0, [{}, {"price_display": "$700"}]))
    versions.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len({r["advert"] for r in versions.select("advert").collect()}) == 1


def test_kept_versions_are_read_only_to_be_folded(spark, monkeypatch, capsys):
    database = f"test_current_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, scratch_path(spark, "db"))
    landing, store = scratch_path(spark, "landing"), scratch_path(spark, "store")
    update = lambda: sorted(r["source_row"] for r in update_current_listings(spark, f"{landing}/*", database, "current", store).collect())
    folds = []

    def fold(df, *names):
        folds.append(names)
        if len(folds) == 2:
            raise RuntimeError("made up for the test")
        return replace_table(df, *names)

    monkeypatch.setattr(current_listings, "replace_table", fold)
    write_csv(lines(spark, 0, [{}, {"title": "Loft"}]), f"{landing}/a")
    assert update() == [0, 1]
    write_csv(lines(spark, 5, [{"title": "Attic"}]), f"{landing}/b")
    with pytest.raises(RuntimeError, match="made up"):
        update()
    # The versions kept before the stop are folded by the next run, though no file arrived since.
    assert update() == [0, 1, 5] and len(folds) == 3
    # A delivery without lines, or none at all, leaves the stored table alone.
    write_csv(lines(spark, 9, [{}]).limit(0), f"{landing}/c")
    assert update() == update() == [0, 1, 5] and len(folds) == 3

    batches = kept_batches(spark, f"{store}/log")
    assert {r["batch"] for r in batches.collect()} == {0, 1, 2}
    batches.explain()
    assert "parquet" not in capsys.readouterr().out.lower().replace(store.lower(), "")

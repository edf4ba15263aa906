"""Feeds that arrive late, lack columns or hold near-numbers; the rows are made up for the tests."""

from __future__ import annotations

import os
import time

import pytest

from leaseline import settings
from leaseline.operators.quality import GateFailure
from leaseline.plans import jobs
from leaseline.plans.cleaning import clean_listings, clean_semantic
from leaseline.queries import flows
from leaseline.sources.tables import read_folder_table
from leaseline.streaming.feed_stream import start_clean_feed_stream


def test_stream_reads_files_much_older_than_the_newest(spark, data_dir, tmp_path):
    feed = read_folder_table(spark, f"{data_dir}/sf0.001", "listing_feed")
    landing, output = tmp_path / "landing", f"file://{tmp_path}/clean"
    counts = []
    for k, days in enumerate((0, 3, 10)):
        feed.where(f"source_row % 3 = {k}").coalesce(1).write.parquet(f"file://{landing}/{k}")
        for name in os.listdir(landing / str(k)):
            then = time.time() - days * 86_400
            os.utime(landing / str(k) / name, (then, then))
        start_clean_feed_stream(spark, f"file://{landing}/*", output, f"file://{tmp_path}/checkpoint").awaitTermination()
        counts.append(spark.read.parquet(output).count())
    assert 0 < counts[0] < counts[1] < counts[2]


def test_missing_feed_columns_are_all_named(spark, data_dir):
    feed = read_folder_table(spark, f"{data_dir}/sf0.001", "listing_feed").drop("postcode", "agency_name")
    with pytest.raises(GateFailure, match="postcode.*agency_name|agency_name.*postcode"):
        jobs.require_feed_columns(feed)


def test_room_counts_must_be_decimal_numbers(spark):
    rows = [(i, *(("house" if c == "propertyType" else rooms if c == "bedrooms" else "1") for c in settings.FEED_ADVERT_COLUMNS)) for i, rooms in enumerate(["2", "2d", "0x1p2", None])]
    columns = ", ".join(f"`{c}` string" for c in settings.FEED_ADVERT_COLUMNS)
    kept = clean_semantic(spark.createDataFrame(rows, f"source_row long, {columns}")).collect()
    assert [r["bedrooms"] for r in kept] == ["2"]


def test_load_stops_on_missing_bathrooms(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stored = flows.load_rentals_job(spark, folder)
    earlier = read_folder_table(spark, folder, "rentals_loaded").select(*stored.columns)
    assert stored.count() == earlier.count() > 0
    assert stored.exceptAll(earlier).isEmpty()
    with pytest.raises(GateFailure, match="bathrooms"):
        jobs.load_rentals_job(clean_listings(read_folder_table(spark, folder, "listing_feed")), "leaseline_feed_load")

"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from leaseline.operators.combine import one_row
from leaseline.plans import cleaning
from leaseline.queries import feed, warehouse
from leaseline.sources.tables import read_folder_table


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_is_one_pruned_scan_without_python(spark, data_dir):
    feed = read_folder_table(spark, f"{data_dir}/sf0.001", "listing_feed")
    plan = plan_text(cleaning.clean_rows(feed))
    assert "Exchange" not in plan
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    assert "title" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(bedrooms), IsNotNull(parking_spaces), IsNotNull(price_display)" in plan


def test_flagship_broadcasts_the_dimension_and_aggregates_first(spark, data_dir):
    plan = plan_text(warehouse.suburb_price_summary(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan
    assert "ReadSchema: struct<price_aud:bigint,suburb:string,state:string>" in plan


def test_listing_numbering_has_no_single_partition_exchange_of_rows(spark, data_dir):
    feed = read_folder_table(spark, f"{data_dir}/sf0.001", "listing_feed")
    numbered = cleaning.clean_listings(feed)
    plan = plan_text(numbered)
    # The only single-partition step is the window over one row per partition,
    # which sits under the broadcast of the offsets table.
    main, _, broadcast_side = plan.partition("BroadcastExchange")
    assert "SinglePartition" not in main
    assert "Window" not in main


def test_comparing_adverts_shuffles_no_text(spark, data_dir):
    for query in (feed.drop_duplicate_listings, feed.repeated_advert_price_changes, warehouse.check_unique):
        plan = plan_text(query(spark, f"{data_dir}/sf0.001"))
        assert not re.search(r"hashpartitioning\([^)]*description", plan)


def test_one_row_reads_each_input_once(spark, data_dir):
    loaded = read_folder_table(spark, f"{data_dir}/sf0.001", "rentals_loaded")
    prices = loaded.agg(F.min("price_aud").alias("lowest"), F.max("price_aud").alias("highest"), F.count("*").alias("listings"))
    assert plan_text(one_row(prices)).count("FileScan") == 1

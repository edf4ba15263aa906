"""The refresh that sets bad listings aside, on feed lines made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from leaseline.operators.quality import GateFailure
from leaseline.plans.refresh import market_refresh
from leaseline.session import scratch_path
from leaseline.sources.catalog import ensure_database
from tests.test_streaming import lines


@pytest.fixture
def refresh(spark):
    database = f"test_refresh_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, scratch_path(spark, "db"))
    clean, quarantine = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    return lambda feed: market_refresh(feed, None, clean, quarantine, database), clean, quarantine


def test_bad_listings_are_set_aside_with_every_reason(spark, refresh):
    run, clean, quarantine = refresh
    feed = lines(spark, 0, [{}] * 8 + [{"price_display": "$0", "bathrooms": None}, {"latitude": "NaN"}])
    outcome = run(feed)
    assert (outcome.feed_rows, outcome.cleaned_rows, outcome.quarantined_rows, outcome.loaded_rows) == (10, 10, 2, 8)
    assert outcome.succeeded and outcome.models.mart.first()["total_listings"] == 8
    assert {r["source_row"]: r["reasons"] for r in spark.read.parquet(quarantine).collect()} == {
        8: ["price_not_positive", "bathrooms_missing"], 9: ["latitude_missing"],
    }
    assert sorted(r["listing_id"] for r in spark.read.parquet(clean).collect()) == list(range(1, 9))
    # One more line that cannot be loaded passes the limit of 20 %.
    worse = feed.unionByName(lines(spark, 50, [{"propertyType": "acreage"}]))
    outcome = run(worse)
    assert outcome.loaded_rows == 0 and not outcome.succeeded
    assert outcome.models.mart.first()["total_listings"] == 8


def test_refusals(spark, refresh):
    run, *_ = refresh
    with pytest.raises(GateFailure, match=r"postcode.*bedrooms"):
        run(lines(spark, 0, [{}]).drop("bedrooms", "postcode"))
    with pytest.raises(GateFailure, match="no earlier table"):
        run(lines(spark, 0, [{"price_display": "$0"}]))

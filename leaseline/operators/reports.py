"""Dashboard views over the listing fact.

Averages are taken over listings, never over suburb averages, and every view
aggregates the fact before any join, so joins and windows only ever see one
row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseline.operators.joins import lookup_join


def avg_rent_by_state(fact: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Mean weekly rent and listing count per state over facts resolved through the suburb dimension."""
    per_key = (
        fact.filter(F.col("suburb_id").isNotNull())
        .groupBy("suburb_id")
        .agg(F.sum("price_aud").alias("__sum"), F.count("price_aud").alias("__priced"), F.count(F.lit(1)).alias("__n"))
    )
    named = lookup_join(per_key, suburbs.select("suburb_id", "state"), ["suburb_id"], "inner")
    return named.groupBy("state").agg(
        (F.sum("__sum").cast("double") / F.sum("__priced")).alias("avg_price"),
        F.sum("__n").cast("bigint").alias("listings"),
    )


def property_type_distribution(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Listings and share of all matched listings per property type (facts without a type key drop out)."""
    per_key = (
        fact.filter(F.col("property_type_id").isNotNull())
        .groupBy("property_type_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    named = lookup_join(per_key, types, ["property_type_id"], "inner")
    counted = named.groupBy("property_type").agg(F.sum("__n").cast("bigint").alias("listings"))
    # The window runs over one row per type, a table bounded by the type dimension.
    everything = Window.partitionBy()
    return counted.select(
        "property_type",
        "listings",
        (F.col("listings").cast("double") / F.sum("listings").over(everything)).alias("share"),
    )


def top_suburbs(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suburbs with the highest average rent (ties by state, then suburb), ranked 1..k."""
    order = [F.col("avg_price").desc(), F.col("state").asc_nulls_first(), F.col("suburb").asc_nulls_first()]
    best = mart.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),  # over at most k rows
        "suburb",
        "state",
        "avg_price",
        "total_listings",
    )


def avg_rent_by_bedrooms(fact: DataFrame) -> DataFrame:
    """Mean weekly rent and listing count per bedroom count (NULL and negative counts included)."""
    return fact.groupBy("bedrooms").agg(
        F.avg("price_aud").alias("avg_price"),
        F.count(F.lit(1)).alias("listings"),
    )


def scorecards(fact: DataFrame) -> DataFrame:
    """One row: mean rent, highest rent and number of listings."""
    return fact.agg(
        F.avg("price_aud").alias("avg_price"),
        F.max("price_aud").cast("bigint").alias("max_price"),
        F.count(F.lit(1)).alias("total_listings"),
    )


def utc_month(instant: Column) -> Column:
    """First day of the UTC calendar month of an instant, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    return F.trunc(day, "month")


def rent_by_month(lines: DataFrame, time_column: str = "scraped_at") -> DataFrame:
    """Mean weekly rent and listings per state and capture month (UTC); lines without a capture time form their own month."""
    return lines.groupBy("state", utc_month(F.col(time_column)).alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_aud").alias("avg_price"),
    )


def agency_share(listings: DataFrame) -> DataFrame:
    """Listings per (state, agency) and their share of the state's listings (NULL state or agency are values).

    Listings are counted per pair first (map-side), and each state's total is
    a window over those counts, so the window holds one row per agency of a
    state, never one per listing.
    """
    per_agency = listings.groupBy("state", "agency_name").agg(F.count(F.lit(1)).alias("listings"))
    state = Window.partitionBy("state")
    return per_agency.select(
        "state",
        "agency_name",
        "listings",
        (F.col("listings").cast("double") / F.sum("listings").over(state)).alias("share"),
    )


def rent_change(lines: DataFrame, time_column: str = "scraped_at") -> DataFrame:
    """Listings and exact median rent per suburb in January to June and July to December (UTC), and the change.

    Lines without a capture time are left out. A half without listings has a
    NULL median. The median is computed from counts per distinct price.
    """
    early = F.month(utc_month(F.col(time_column))) <= 6
    halves = lines.where(F.col(time_column).isNotNull()).select("suburb", "state", "price_aud", early.alias("early"))
    median = lambda half: F.percentile(F.when(half, F.col("price_aud")), 0.5)
    change = F.col("second_half_median") - F.col("first_half_median")
    return (
        halves.groupBy("suburb", "state")
        .agg(
            F.count_if("early").alias("first_half_listings"),
            F.count_if(~F.col("early")).alias("second_half_listings"),
            median(F.col("early")).alias("first_half_median"),
            median(~F.col("early")).alias("second_half_median"),
        )
        .withColumn("change", change)
    )

"""Feed-health reports: late captures, price changes among repeated adverts, suburb names in several states.

All three are groupings with partial aggregation, so a hot delivery day, a
large group of copies or a hot suburb is reduced map-side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.functions import dollar_amount
from leaseline.operators.dedup import row_digest

# Delivery files carry their year and day of year as whole path segments: .../YYYY/DDD/...
DELIVERY_PATH_PATTERN = r"(^|/)([0-9]{4})/([0-9]{3})/"


def delivery_date(source_file: Column) -> Column:
    """Delivery date taken from a feed file path.

    NULL when the path has no year/day segments or the day does not exist in
    that year (day 000, or 366 in a common year).
    """
    year = F.regexp_extract(source_file, DELIVERY_PATH_PATTERN, 2).try_cast("int")
    day = F.regexp_extract(source_file, DELIVERY_PATH_PATTERN, 3).try_cast("int")
    date = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1)
    return F.when((day >= 1) & (F.year(date) == year), date)


def late_captures(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivery day: lines, lines captured ``late_after_days`` or more days before it, lines without a capture time.

    Days are whole UTC days counted from the epoch, so the report does not
    depend on the session time zone.
    """
    delivered = delivery_date(F.col("source_file"))
    captured_day = F.floor(F.unix_seconds(F.col("scraped_at")) / 86400)
    days_late = (F.unix_date(delivered) - captured_day).cast("int")
    return (
        feed.select(delivered.alias("delivery_date"), days_late.alias("days_late"))
        .groupBy("delivery_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("days_late") >= late_after_days).alias("late_lines"),
            F.count_if(F.col("days_late").isNull()).alias("unknown_capture"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def repeated_price_changes(
    feed: DataFrame,
    compare: Sequence[str] = tuple(c for c in settings.FEED_ADVERT_COLUMNS if c != "price_display") + ("scraped_at",),
    price: str = "price_display",
    position: str = "source_row",
) -> DataFrame:
    """Groups of lines equal in ``compare`` (NULL equals NULL) whose displayed price differs between copies.

    One row per such group: its first line, number of copies and number of
    distinct displayed prices (NULL counts as one). Lines are grouped by a
    digest, so advert texts are not shuffled.
    """
    advert = row_digest(feed, compare).alias("__advert")
    per_price = feed.groupBy(advert, price).agg(F.min(position).alias("__first"), F.count(F.lit(1)).alias("__n"))
    return (
        per_price.groupBy("__advert")
        .agg(
            F.min("__first").alias(position),
            F.sum("__n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("prices"),
        )
        .filter(F.col("prices") > 1)
        .select(position, "copies", "prices")
    )


def names_in_several_groups(df: DataFrame, name: str = "suburb", group: str = "state", *, groups: str = "states", rows: str = "listings") -> DataFrame:
    """Non-NULL names (exact text) that occur under more than one non-NULL group, with group and row counts."""
    pairs = (
        df.filter(F.col(name).isNotNull() & F.col(group).isNotNull())
        .groupBy(name, group)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        pairs.groupBy(name)
        .agg(F.count(F.lit(1)).alias(groups), F.sum("__n").cast("bigint").alias(rows))
        .filter(F.col(groups) > 1)
    )


def price_history(
    feed: DataFrame,
    compare: Sequence[str] = tuple(c for c in settings.FEED_ADVERT_COLUMNS if c != "price_display"),
) -> DataFrame:
    """One row per advert (lines equal in ``compare`` and capture time, NULL equal to NULL) delivered at least twice.

    Lines are grouped by a SHA-256 digest, so advert texts are not shuffled.
    ``displayed_prices`` keeps every line's price text in file order; prices
    that cannot be read are passed over in ``first_price``, ``last_price`` and
    ``price_moves``.
    """
    advert = row_digest(feed, (*compare, "scraped_at"))
    delivery = F.struct("source_row", "price_display", dollar_amount("price_display").alias("price"))
    grouped = feed.groupBy(advert.alias("advert")).agg(F.sort_array(F.collect_list(delivery)).alias("lines")).where(F.size("lines") > 1)
    read = F.filter(F.col("lines.price"), lambda p: p.isNotNull())
    moves = F.aggregate(
        "read",
        F.struct(F.try_element_at("read", F.lit(1)).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + (p != a["last"]).cast("bigint")).alias("n")),
    )["n"]
    return grouped.withColumn("read", read).select(
        F.col("lines")[0]["source_row"].alias("source_row"),
        F.size("lines").cast("bigint").alias("deliveries"),
        F.col("lines.price_display").alias("displayed_prices"),
        F.try_element_at("read", F.lit(1)).alias("first_price"),
        F.try_element_at("read", F.lit(-1)).alias("last_price"),
        moves.alias("price_moves"),
    )

"""Weekly rent figures per suburb, published once, from feed files that arrive day by day.

A line belongs to the week, Monday to Sunday in UTC, in which it was captured.
The week stays open for deliveries until the Tuesday after it. It closes with
the first later delivery; its figures are then published and never change.
Lines that are delivered later, and lines without a capture time, are kept in a
table of their own.

Each batch writes folders that carry its number, so a repeated batch replaces
its earlier attempt and no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaseline.operators.feed_health import delivery_date
from leaseline.plans.cleaning import clean_rows
from leaseline.streaming.feed_stream import start_on_arrival

OPEN_DAYS = 8  # from a week's Monday to the last day on which its lines are in time
WEEK = ("suburb", "state", "week_start")


def start_weekly_rent_stream(spark: SparkSession, landing: str, store: str, aliases: DataFrame | None = None, **options) -> StreamingQuery:
    """Start adding feed files from ``landing`` to the weekly figures kept under the folder ``store``.

    Files come in the order of their delivery days; within a day any order will
    do. A file of an earlier day that turns up after its week was published is
    late too. Lines without a delivery day in ``source_file`` are late. Files that
    lack feed columns, ``source_file`` and ``scraped_at`` included, stop the stream.
    ``options`` are those of :func:`leaseline.streaming.feed_stream.start_on_arrival`.
    """

    def take(lines: DataFrame, number: int) -> None:
        before = _latest_delivery(spark, store, number - 1) if number else None
        day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
        delivered = delivery_date(F.col("source_file"))
        clean = clean_rows(lines, aliases, price_mode="amount", keep=("source_row", "source_file", "scraped_at"))
        known = clean.select(
            "source_row", "suburb", "state", "price_aud", delivered.alias("delivered"), F.date_sub(F.next_day(day, "Mon"), 7).alias("week_start")
        ).persist()
        try:
            now = max((d for d in (before, known.agg(F.max("delivered")).first()[0]) if d), default=None)
            seen = F.greatest("delivered", F.lit(before).cast("date"))
            in_time = F.coalesce(F.col("delivered").isNotNull() & (seen <= _last_day()), F.lit(False))
            known.where(~in_time).write.mode("overwrite").parquet(f"{store}/late/batch={number}")
            known.where(in_time).groupBy(*WEEK).agg(
                F.count(F.lit(1)).alias("listings"), F.count("price_aud").alias("priced"), F.sum("price_aud").alias("price_sum")
            ).write.mode("overwrite").parquet(f"{store}/in_time/batch={number}")
        finally:
            known.unpersist()
        closed = (_last_day() < F.lit(now).cast("date")) & F.coalesce(_last_day() >= F.lit(before).cast("date"), F.lit(True))
        _figures(spark.read.parquet(f"{store}/in_time").where(closed)).write.mode("overwrite").parquet(f"{store}/published/batch={number}")
        spark.createDataFrame([(now,)], "delivered date").write.mode("overwrite").parquet(f"{store}/clock/batch={number}")

    return start_on_arrival(spark, landing, f"{store}/checkpoint", take, optional=(), **options)


def _last_day():
    return F.date_add("week_start", OPEN_DAYS)


def _latest_delivery(spark: SparkSession, store: str, number: int):
    return spark.read.parquet(f"{store}/clock/batch={number}").first()[0]


def _figures(totals: DataFrame) -> DataFrame:
    summed = totals.groupBy(*WEEK).agg(*(F.sum(c).alias(c) for c in ("listings", "priced", "price_sum")))
    return summed.select(*WEEK, "listings", (F.col("price_sum").cast("double") / F.nullif("priced", F.lit(0))).alias("avg_price"))


def late_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that came too late for their week, with ``source_row``, delivery day and price."""
    return spark.read.parquet(f"{store}/late").drop("batch")


def weekly_rents(spark: SparkSession, store: str, include_open: bool = False) -> DataFrame:
    """Published weekly figures per suburb and state, with the number of late lines beside them.

    ``include_open`` adds the weeks that are still open with what has arrived so
    far. Lines without a capture time have a NULL ``week_start``.
    """
    figures = spark.read.parquet(f"{store}/published").drop("batch")
    if include_open:
        now = spark.read.parquet(f"{store}/clock").agg(F.max("delivered")).first()[0]
        still_open = F.coalesce(_last_day() >= F.lit(now).cast("date"), F.lit(True))
        figures = figures.unionByName(_figures(spark.read.parquet(f"{store}/in_time").where(still_open)))
    late = late_lines(spark, store).groupBy(*WEEK).agg(F.count(F.lit(1)).alias("late_listings"))
    return (
        figures.unionByName(late, allowMissingColumns=True)
        .groupBy(*WEEK)
        .agg(
            F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"),
            F.max("avg_price").alias("avg_price"),
            F.coalesce(F.sum("late_listings"), F.lit(0)).alias("late_listings"),
        )
    )

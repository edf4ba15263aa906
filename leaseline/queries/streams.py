"""Streaming queries run over a table folder: the feed is staged as files arriving in two waves.

The feed table is one file; to give the streaming jobs arriving files, its
lines are written to a landing folder in two waves (first and second half of
the year by delivery file), with a stop between them. The library jobs then
do all the work; these functions only stage input and drive start/stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.operators.feed_health import delivery_date
from leaseline.queries import _sql
from leaseline.session import scratch_path, stable_path
from leaseline.sources.catalog import ensure_database
from leaseline.sources.tables import ALIAS_TABLE, FEED_TABLE, read_folder_table
from leaseline.sources.files import write_csv
from leaseline.streaming.current_listings import IDENTITY, update_current_listings
from leaseline.streaming.feed_stream import STREAM_COLUMNS, start_clean_feed_stream, start_suburb_price_stream
from leaseline.streaming.weekly_rents import start_weekly_rent_stream, weekly_rents

# Delivery day (from the file path) that ends the first wave.
FIRST_WAVE_LAST_DAY = 182


def _delivery_day():
    return F.regexp_extract(F.col("source_file"), r"/([0-9]{3})/", 1).try_cast("int")


def stage_wave(spark: SparkSession, tables_dir: str, landing: str, wave: int) -> None:
    """Write one wave of feed lines into its own folder under ``landing``."""
    feed = read_folder_table(spark, tables_dir, FEED_TABLE)
    day = _delivery_day()
    part = feed.filter(day <= FIRST_WAVE_LAST_DAY) if wave == 1 else feed.filter(~(day <= FIRST_WAVE_LAST_DAY) | day.isNull())
    part.write.parquet(f"{landing}/wave_{wave}")


def _run_waves(spark: SparkSession, tables_dir: str, start) -> None:
    landing = scratch_path(spark, "landing")
    # Wave 1 arrives; the job catches up and stops.
    stage_wave(spark, tables_dir, landing, 1)
    start(f"{landing}/*").awaitTermination()
    # Wave 2 arrives; a restarted job (same checkpoint) takes only the new files.
    stage_wave(spark, tables_dir, landing, 2)
    start(f"{landing}/*").awaitTermination()
    # A restart with nothing new changes nothing.
    start(f"{landing}/*").awaitTermination()


def clean_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines appended by the streaming job across two arrivals and restarts, read back."""
    output = scratch_path(spark, "stream_clean")
    checkpoint = scratch_path(spark, "stream_clean_checkpoint")
    _run_waves(
        spark,
        tables_dir,
        lambda landing: start_clean_feed_stream(spark, landing, output, checkpoint, max_files_per_trigger=2),
    )
    return spark.read.parquet(output).select(*STREAM_COLUMNS)


def suburb_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-suburb rent statistics kept by the streaming job across two arrivals and restarts."""
    database = "leaseline_streams"
    ensure_database(spark, database, stable_path(spark, "warehouse", f"{database}.db"))
    table = f"suburb_prices_{uuid.uuid4().hex[:8]}"
    checkpoint = scratch_path(spark, "stream_suburb_prices_checkpoint")
    _run_waves(
        spark,
        tables_dir,
        lambda landing: start_suburb_price_stream(spark, landing, database, table, checkpoint, max_files_per_trigger=2),
    )
    return spark.table(f"{database}.{table}")


def current_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listing of every advert after its CSV feed files arrived, the later half of the year first."""
    feed = read_folder_table(spark, tables_dir, FEED_TABLE).withColumn("scraped_at", F.col("scraped_at").cast("string"))
    landing, store = scratch_path(spark, "landing"), scratch_path(spark, "current_listings")
    database, table = "leaseline_streams", f"current_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, stable_path(spark, "warehouse", f"{database}.db"))
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    early = F.coalesce(_delivery_day() <= FIRST_WAVE_LAST_DAY, F.lit(False))
    for wave, lines in enumerate((feed.where(~early), feed.where(early))):
        write_csv(lines.repartition("source_file"), f"{landing}/wave_{wave}")
        current = update_current_listings(spark, f"{landing}/*", database, table, store, aliases, max_files_per_trigger=5)
    return current


CURRENT_LISTINGS_STREAM_SQL = f"""
WITH versions AS (
  SELECT source_row, row_number() OVER (
           PARTITION BY {', '.join(IDENTITY)} ORDER BY scraped_at DESC NULLS LAST, source_row DESC) AS age
  FROM listing_feed)
SELECT c.* FROM ({_sql.clean_rows(state=_sql.ALIASED_STATE, price=_sql.DOLLAR_AMOUNT)}) c
JOIN versions v ON v.source_row = c.source_row AND v.age = 1
"""


def late_rent_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rent figures per suburb after four quarters of feed files arrived, with a stop after each."""
    feed = read_folder_table(spark, tables_dir, FEED_TABLE)
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    landing, store = scratch_path(spark, "landing"), scratch_path(spark, "weekly_rents")
    quarter = F.coalesce(F.quarter(delivery_date(F.col("source_file"))), F.lit(4))
    for wave in (1, 2, 3, 4):
        feed.where(quarter == wave).write.parquet(f"{landing}/quarter_{wave}")
        # One batch for all files of a quarter: within a batch their order does not matter.
        start_weekly_rent_stream(spark, f"{landing}/*", store, aliases, max_files_per_trigger=None).awaitTermination()
    return weekly_rents(spark, store, include_open=True)


LATE_RENT_STREAM_SQL = f"""
WITH days AS (
  SELECT suburb, state, price_aud, DATE '1970-01-01' + CAST(floor(epoch(scraped_at) / 86400) AS INTEGER) AS day,
         DATE '2026-01-01' + CAST(regexp_extract(source_file, '/([0-9]{{3}})/', 1) AS INTEGER) - 1 AS delivered
  FROM ({_sql.clean_rows(("source_file", "scraped_at"), _sql.ALIASED_STATE, _sql.DOLLAR_AMOUNT)})),
weeks AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM days),
judged AS (SELECT *, coalesce(delivered <= week_start + 8, false) AS in_time FROM weeks)
SELECT suburb, state, week_start, count(*) FILTER (in_time) AS listings, avg(price_aud) FILTER (in_time) AS avg_price,
       count(*) FILTER (NOT in_time) AS late_listings
FROM judged GROUP BY suburb, state, week_start
"""


# The streamed result equals the row rules of production cleaning over the whole feed.
CLEAN_FEED_STREAM_SQL = _sql.CLEAN_ROWS

SUBURB_PRICE_STREAM_SQL = f"""
SELECT suburb, state, count(*) AS total_listings, avg(price_aud) AS avg_price,
       CAST(min(price_aud) AS BIGINT) AS min_price, CAST(max(price_aud) AS BIGINT) AS max_price
FROM ({CLEAN_FEED_STREAM_SQL}) c
GROUP BY suburb, state
"""

"""Queries that follow the market: suburbs through repeated loads, rents over time and rents on a map.

Each function takes a session and a table folder and returns a DataFrame over
the whole table. The ``*_SQL`` constant beside a query states the same result in
DuckDB SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.operators import places, rent_history, suburbs
from leaseline.operators.cleaning import map_state_aliases
from leaseline.operators.feed_health import delivery_date
from leaseline.plans.cleaning import clean_rows
from leaseline.queries import _sql
from leaseline.session import scratch_path, stable_path
from leaseline.sources.catalog import ensure_database
from leaseline.sources.tables import ALIAS_TABLE, FEED_TABLE, LOADED_TABLE, read_folder_table


def _clean_lines(spark: SparkSession, tables_dir: str, *keep: str, price_mode: str = "first_digits") -> DataFrame:
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    return clean_rows(read_folder_table(spark, tables_dir, FEED_TABLE), aliases, price_mode=price_mode, keep=keep)


def _warehouse_suburbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = read_folder_table(spark, tables_dir, LOADED_TABLE).select("suburb", "state").distinct()
    return map_state_aliases(pairs, read_folder_table(spark, tables_dir, ALIAS_TABLE)).distinct()


def _new_table(spark: SparkSession, name: str) -> tuple[str, str]:
    database = "leaseline_market"
    ensure_database(spark, database, stable_path(spark, "warehouse", f"{database}.db"))
    return database, f"{name}_{uuid.uuid4().hex[:8]}"


def suburb_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suburb dimension after the warehouse's own suburbs and twelve monthly deliveries, with each suburb's time on the market."""
    table = _new_table(spark, "suburb_history")
    history = suburbs.apply_suburb_load(_warehouse_suburbs(spark, tables_dir), 0, *table)
    path = scratch_path(spark, "monthly_suburbs")
    delivered = F.month(delivery_date(F.col("source_file"))).alias("month")
    _clean_lines(spark, tables_dir, "source_file").select(delivered, "suburb", "state").distinct().write.parquet(path)
    monthly = spark.read.parquet(path)
    for month in range(1, 13):
        history = suburbs.apply_suburb_load(monthly.where(F.col("month") == month), month, *table)
    return history.select(*suburbs.HISTORY_COLUMNS)


SUBURB_DIMENSION_HISTORY_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT 0 AS load, suburb, coalesce(a.state_code, state) AS state FROM rentals_loaded LEFT JOIN state_aliases a ON a.alias = state
  UNION
  SELECT month(DATE '2026-01-01' + CAST(regexp_extract(source_file, '/([0-9]{{3}})/', 1) AS INTEGER) - 1), suburb, state
  FROM ({_sql.clean_rows(("source_file",), _sql.ALIASED_STATE)})),
held AS (SELECT * FROM pairs WHERE suburb IS NOT NULL AND state IS NOT NULL),
loads AS (SELECT load, row_number() OVER (ORDER BY load) AS place, lead(load) OVER (ORDER BY load) AS next FROM (SELECT DISTINCT load FROM held)),
ids AS (
  SELECT suburb, state, row_number() OVER (ORDER BY min(load), state, suburb) AS suburb_id FROM held GROUP BY suburb, state),
runs AS (
  SELECT suburb, state, load, next, place - row_number() OVER (PARTITION BY suburb, state ORDER BY load) AS run
  FROM held JOIN loads USING (load))
SELECT suburb_id, suburb, state, CAST(min(load) AS INTEGER) AS valid_from, CAST(arg_max(coalesce(next, -1), load) AS INTEGER) AS valid_until
FROM runs JOIN ids USING (suburb, state) GROUP BY suburb_id, suburb, state, run
"""
SUBURB_DIMENSION_HISTORY_SQL = f"SELECT * REPLACE (nullif(valid_until, -1) AS valid_until) FROM ({SUBURB_DIMENSION_HISTORY_SQL})"


def misspelt_suburbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed suburbs that the warehouse does not know, with the known suburbs that they may be misspellings of."""
    return suburbs.misspelt_suburbs(_clean_lines(spark, tables_dir), _warehouse_suburbs(spark, tables_dir))


def rent_sketches_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent quartiles per state, month and year, answered from one small stored summary per state and day."""
    lines = _clean_lines(spark, tables_dir, "scraped_at", price_mode="amount")
    return rent_history.rent_quartiles(rent_history.store_rent_summaries(lines, *_new_table(spark, "rent_summaries")))


# The lines behind the quartiles; tests compare ranks, since the summaries are approximate.
RENTS_BY_MONTH = f"""
SELECT state, strftime(DATE '1970-01-01' + CAST(floor(epoch(scraped_at) / 86400) AS INTEGER), '%Y-%m') AS month, price_aud
FROM ({_sql.clean_rows(("scraped_at",), _sql.ALIASED_STATE, _sql.DOLLAR_AMOUNT)})
WHERE scraped_at IS NOT NULL
"""


def like_for_like_rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent index per state for homes of the same suburb, type and size."""
    return rent_history.like_for_like_index(_clean_lines(spark, tables_dir, "scraped_at", price_mode="amount"))


def rent_map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and median weekly rent per map cell on eleven zoom levels."""
    return places.rent_map_cells(read_folder_table(spark, tables_dir, LOADED_TABLE))


RENT_MAP_CELLS_SQL = """
SELECT CAST(level AS INTEGER) AS level, CAST(floor(latitude * pow(2, level)) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * pow(2, level)) AS BIGINT) AS lon_cell, count(*) AS listings,
       CAST(median(price_aud) AS DOUBLE) AS median_price, min(price_aud) AS min_price, max(price_aud) AS max_price
FROM rentals_loaded, range(11) levels(level)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
"""

"""Whole jobs run over a table folder: cleaning, gates, loading, models, tests, dashboard and file round trips.

Jobs that write do so under the shared scratch folder named by
``spark.checkpoint.dir``: Parquet and CSV folders get a fresh path per run,
and each job's catalog database has a fixed folder there, so a rerun
replaces its tables instead of adding to them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import star
from leaseline.operators.quality import GateFailure
from leaseline.plans import cleaning, jobs
from leaseline.plans.refresh import market_refresh
from leaseline.queries import _sql, warehouse
from leaseline.schemas import FEED_TEXT_SCHEMA, LOADED_SCHEMA
from leaseline.session import scratch_path, stable_path
from leaseline.sources.catalog import ensure_database, replace_table
from leaseline.sources.feed import read_raw_listings
from leaseline.sources.files import read_csv, write_csv, write_parquet
from leaseline.sources.tables import ALIAS_TABLE, FEED_TABLE, LOADED_TABLE, read_folder_table

log = logging.getLogger(__name__)


def _database(spark: SparkSession, name: str) -> str:
    """Create (if missing) a catalog database with a fixed folder under the shared root."""
    ensure_database(spark, name, stable_path(spark, "warehouse", f"{name}.db"))
    return name


def clean_rentals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole feed, write the clean listings as Parquet and return the written table."""
    feed = read_raw_listings(read_folder_table(spark, tables_dir, FEED_TABLE))
    return jobs.clean_rentals_job(feed, scratch_path(spark, "clean_rentals")).clean


CLEAN_RENTALS_JOB_SQL = _sql.CLEAN_LISTINGS


def run_validation_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the schema, rule and volume gates on the cleaned feed (one row per check).

    Gate counts do not depend on listing ids, so clean lines are counted
    without numbering them, in the same single pass that counts raw lines.
    """
    return jobs.validation_report_one_scan(read_folder_table(spark, tables_dir, FEED_TABLE))


RUN_VALIDATION_GATES_SQL = f"""
WITH n AS (
  SELECT count(*) AS clean_rows,
         count(*) FILTER (WHERE price_aud <= 0) AS price_not_positive,
         count(*) FILTER (WHERE bedrooms > 8) AS bedrooms_over_8,
         count(*) FILTER (WHERE parking_spaces > 5) AS parking_over_5,
         count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude))
           AS missing_coordinates,
         (SELECT count(*) FROM listing_feed) AS raw_rows
  FROM ({_sql.CLEAN_ROWS}) c)
SELECT 'non_empty' AS "check", CAST(clean_rows AS DOUBLE) AS value, clean_rows > 0 AS passed FROM n
UNION ALL SELECT 'price_not_positive', CAST(price_not_positive AS DOUBLE), price_not_positive = 0 FROM n
UNION ALL SELECT 'bedrooms_over_8', CAST(bedrooms_over_8 AS DOUBLE), bedrooms_over_8 = 0 FROM n
UNION ALL SELECT 'parking_over_5', CAST(parking_over_5 AS DOUBLE), parking_over_5 = 0 FROM n
UNION ALL SELECT 'missing_coordinates', CAST(missing_coordinates AS DOUBLE), missing_coordinates = 0 FROM n
UNION ALL SELECT 'removal_pct',
       CASE WHEN raw_rows = 0 THEN NULL ELSE CAST(raw_rows - clean_rows AS DOUBLE) / raw_rows * 100 END,
       coalesce(clean_rows > 0 AND raw_rows > 0 AND CAST(raw_rows - clean_rows AS DOUBLE) / raw_rows * 100 <= 20, false)
FROM n
"""


def load_rentals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the clean feed into a warehouse table that holds the earlier load; return the stored table afterwards.

    A feed that cannot be loaded leaves the earlier rows as they are.
    """
    database = _database(spark, "leaseline_feed_load")
    earlier = read_folder_table(spark, tables_dir, LOADED_TABLE)
    stored = replace_table(earlier.select(*(F.col(f.name).cast(f.dataType) for f in LOADED_SCHEMA.fields)), database, settings.LOADED_TABLE)
    try:
        return jobs.load_rentals_job(cleaning.clean_listings(read_folder_table(spark, tables_dir, FEED_TABLE)), database)
    except GateFailure as failure:
        log.warning("load stopped, the table keeps its rows: %s", failure)
        return stored


def load_listings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse rows into a catalog table (replacing its rows) and report the stored count."""
    loaded = read_folder_table(spark, tables_dir, LOADED_TABLE).drop("loaded_at")
    return jobs.load_listings_table(loaded, _database(spark, "leaseline_table_load"))


LOAD_LISTINGS_TABLE_SQL = "SELECT count(*) AS stored_rows FROM rentals_loaded"


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish staging, dimensions, fact and mart from the warehouse table; return the mart table."""
    loaded = read_folder_table(spark, tables_dir, LOADED_TABLE)
    return jobs.build_star_schema(loaded, _database(spark, "leaseline_models")).mart


BUILD_STAR_SCHEMA_SQL = _sql.MART


def model_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen column tests over the models built from the warehouse table."""
    loaded = read_folder_table(spark, tables_dir, LOADED_TABLE)
    return jobs.model_tests(star.build_models(loaded))


def _model_tests_sql() -> str:
    models = {
        settings.STAGING_MODEL: "rentals_loaded",
        settings.TYPE_DIMENSION_MODEL: f"({_sql.TYPE_DIMENSION})",
        settings.SUBURB_DIMENSION_MODEL: f"({_sql.SUBURB_DIMENSION})",
        settings.FACT_MODEL: f"({_sql.FACT})",
        settings.MART_MODEL: f"({_sql.MART})",
    }
    parts = []
    for model, column, test in settings.MODEL_TESTS:
        source = models[model]
        if test == "not_null":
            failures = f"SELECT count(*) FILTER (WHERE {column} IS NULL) AS n FROM {source} m"
        else:
            failures = f"SELECT count(*) AS n FROM (SELECT {column} FROM {source} m WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
        parts.append(
            f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, CAST(n AS BIGINT) AS failures, "
            f"n = 0 AS passed FROM ({failures})"
        )
    return "\nUNION ALL\n".join(parts)


MODEL_TESTS_SQL = _model_tests_sql()


def full_refresh_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh on the feed and return the report of every check that ran."""
    feed = read_raw_listings(read_folder_table(spark, tables_dir, FEED_TABLE))
    outcome = jobs.full_refresh(feed, scratch_path(spark, "refresh_clean"), _database(spark, "leaseline_refresh"))
    return jobs.refresh_report(spark, outcome)


def market_refresh_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a warehouse that holds the earlier load from the feed; return the suburb price mart afterwards."""
    database = _database(spark, "leaseline_market")
    replace_table(read_folder_table(spark, tables_dir, LOADED_TABLE), database, settings.LOADED_TABLE)
    outcome = market_refresh(
        read_folder_table(spark, tables_dir, FEED_TABLE),
        read_folder_table(spark, tables_dir, ALIAS_TABLE),
        scratch_path(spark, "market_clean"),
        scratch_path(spark, "market_quarantine"),
        database,
    )
    return outcome.models.mart


MARKET_REFRESH_FLOW_SQL = f"""
WITH loadable AS (
  SELECT suburb, state, CAST(price_aud AS BIGINT) AS price_aud
  FROM ({_sql.clean_rows(state=_sql.ALIASED_STATE, price=_sql.DOLLAR_AMOUNT)}) c
  WHERE price_aud > 0 AND bathrooms IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
n AS (SELECT (SELECT count(*) FROM loadable) AS good, (SELECT count(*) FROM listing_feed) AS lines),
stored AS (
  SELECT l.* FROM loadable l, n WHERE good > 0 AND 100 * (lines - good) <= 20 * lines
  UNION ALL
  SELECT suburb, state, price_aud FROM rentals_loaded, n WHERE good = 0 OR 100 * (lines - good) > 20 * lines)
SELECT suburb, state, count(*) AS total_listings, avg(price_aud) AS avg_price,
       min(price_aud) AS min_price, max(price_aud) AS max_price
FROM stored GROUP BY suburb, state
"""


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dashboard views recomputed from the warehouse table, stacked in one table."""
    return jobs.dashboard_refresh(read_folder_table(spark, tables_dir, LOADED_TABLE))


DASHBOARD_REFRESH_SQL = f"""
SELECT 'avg_rent_by_state' AS view, state AS item, CAST(NULL AS INTEGER) AS rank, avg_price, listings,
       CAST(NULL AS DOUBLE) AS share, CAST(NULL AS BIGINT) AS max_price
FROM ({warehouse.AVG_RENT_BY_STATE_SQL})
UNION ALL
SELECT 'property_type_distribution', property_type, NULL, NULL, listings, share, NULL
FROM ({warehouse.PROPERTY_TYPE_DISTRIBUTION_SQL})
UNION ALL
SELECT 'top_suburbs', concat_ws(', ', suburb, state), rank, avg_price, total_listings, NULL, NULL
FROM ({warehouse.TOP_SUBURBS_SQL})
UNION ALL
SELECT 'avg_rent_by_bedrooms', CAST(bedrooms AS VARCHAR), NULL, avg_price, listings, NULL, NULL
FROM ({warehouse.AVG_RENT_BY_BEDROOMS_SQL})
UNION ALL
SELECT 'scorecards', NULL, NULL, avg_price, total_listings, NULL, max_price
FROM ({warehouse.SCORECARDS_SQL})
"""


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every feed line to a headered CSV folder and read it back under the all-text schema."""
    lines = read_raw_listings(read_folder_table(spark, tables_dir, FEED_TABLE))
    path = scratch_path(spark, "feed_csv")
    write_csv(lines, path)
    return read_csv(spark, path, FEED_TEXT_SCHEMA)


CSV_EXPORT_ROUNDTRIP_SQL = f"SELECT source_row, {', '.join(settings.FEED_ADVERT_COLUMNS)} FROM listing_feed"


PARQUET_OVERWRITE_ROUNDTRIP_SQL = _sql.CLEAN_LISTINGS


def parquet_overwrite_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean listings to one Parquet folder twice and read it back: the second write replaces the first."""
    clean = cleaning.clean_listings(read_folder_table(spark, tables_dir, FEED_TABLE))
    path = scratch_path(spark, "clean_parquet")
    write_parquet(clean, path)
    write_parquet(clean, path)
    return spark.read.parquet(path)

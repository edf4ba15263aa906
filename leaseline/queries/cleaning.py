"""Cleaning queries over a table folder holding ``listing_feed`` (and ``state_aliases``).

Each function takes a session and the folder and returns a lazy DataFrame.
The ``*_SQL`` constant beside a query states the same result in DuckDB SQL
over tables registered under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseline.operators.ordering import assign_ordered_id
from leaseline.plans import cleaning as plans
from leaseline.queries import _sql
from leaseline.sources.tables import ALIAS_TABLE, FEED_TABLE, read_folder_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_folder_table(spark, tables_dir, FEED_TABLE)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production cleaning of the whole feed: typed, filtered, normalised listings numbered 1..N."""
    return plans.clean_listings(_feed(spark, tables_dir))


CLEAN_LISTINGS_SQL = _sql.CLEAN_LISTINGS


def clean_with_state_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production cleaning with state spellings recoded through the alias table before filtering."""
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    return plans.clean_listings(_feed(spark, tables_dir), aliases)


CLEAN_WITH_STATE_ALIASES_SQL = _sql.clean_listings(state=_sql.ALIASED_STATE)


def dedup_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production cleaning, then one row per group of identical listings, keeping the smallest id."""
    return plans.dedup_clean_listings(_feed(spark, tables_dir))


DEDUP_CLEAN_LISTINGS_SQL = f"""
SELECT min(listing_id) AS listing_id, price_aud, property_type, suburb, state, postcode, latitude,
       longitude, bedrooms, bathrooms, parking_spaces, agency_name, amenities, listing_description
FROM ({_sql.CLEAN_LISTINGS}) c
GROUP BY ALL
"""


def removal_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines counted by the first cleaning rule that removes them (or ``kept``)."""
    return plans.removal_reasons(_feed(spark, tables_dir))


REMOVAL_REASONS_SQL = f"""
SELECT CASE
         WHEN property_type IS NULL OR property_type NOT IN ({_sql.ACCEPTED_TYPES}) THEN 'property_type'
         WHEN bedrooms IS NULL OR bedrooms > 8 THEN 'bedrooms'
         WHEN parking_spaces IS NULL OR parking_spaces > 5 THEN 'parking_spaces'
         WHEN price_aud IS NULL THEN 'price'
         WHEN suburb IS NULL THEN 'suburb'
         WHEN state IS NULL THEN 'state'
         ELSE 'kept' END AS reason,
       count(*) AS lines
FROM ({_sql.STANDARDISED_FEED}) s
GROUP BY 1
"""


def clean_minimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First experimental cleaning: positions, drop/rename, fill NULL amenities, require a price, drop repeats."""
    return plans.clean_minimal(_feed(spark, tables_dir))


_POSITIONED = f"""
SELECT CAST(row_number() OVER (ORDER BY source_row) AS BIGINT) AS listing_id,
       price_display AS price_aud, propertyType AS property_type, suburb, state, postcode,
       latitude, longitude, bedrooms, bathrooms, parking_spaces, agency_name,
       coalesce(amenities, 'unknown') AS amenities, description AS listing_description
FROM listing_feed
"""

CLEAN_MINIMAL_SQL = f"""
SELECT min(listing_id) AS listing_id, price_aud, property_type, suburb, state, postcode, latitude,
       longitude, bedrooms, bathrooms, parking_spaces, agency_name, amenities, listing_description
FROM ({_POSITIONED}) p
WHERE price_aud IS NOT NULL
GROUP BY ALL
"""


def clean_semantic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second experimental cleaning: exact type filter and untruncated room limits, then drop repeats."""
    return plans.clean_semantic(_feed(spark, tables_dir))


CLEAN_SEMANTIC_SQL = f"""
SELECT min(listing_id) AS listing_id, price_aud, property_type, suburb, state, postcode, latitude,
       longitude, bedrooms, bathrooms, parking_spaces, agency_name, amenities, listing_description
FROM ({_POSITIONED}) p
WHERE property_type IN ({_sql.ACCEPTED_TYPES})
  AND TRY_CAST(bedrooms AS DOUBLE) <= 8 AND TRY_CAST(parking_spaces AS DOUBLE) <= 5
GROUP BY ALL
"""


def assign_source_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line numbered 1..N in file order (source_row order), before any filtering."""
    lines = _feed(spark, tables_dir).select("source_row")
    return assign_ordered_id(lines, ["source_row"], "position", label="position")


ASSIGN_SOURCE_ORDER_ID_SQL = """
SELECT source_row, CAST(row_number() OVER (ORDER BY source_row) AS BIGINT) AS position
FROM listing_feed
"""

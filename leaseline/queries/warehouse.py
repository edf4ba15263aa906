"""Queries over the warehouse table (``rentals_loaded``): profiles, gates, keys, star schema and dashboard.

Each function takes a session and a table folder and returns a lazy
DataFrame over the whole table. The ``*_SQL`` constant beside a query states
the same result in DuckDB SQL; tests compare the two. Queries without one
(approximate sketches, a load instant) are tested against exact answers or
invariants instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import feed_health, profiling, quality, reports, star
from leaseline.operators.cleaning import map_state_aliases
from leaseline.operators.combine import one_row
from leaseline.operators.loading import conform_schema, stamp_loaded_at as stamp
from leaseline.operators.ordering import assign_ordered_id
from leaseline.queries import _sql
from leaseline.plans.cleaning import RANGE_KEYS
from leaseline.sources.tables import ALIAS_TABLE, LOADED_TABLE, read_folder_table

NUMERIC_PROFILE_COLUMNS = ("price_aud", "latitude", "longitude", "bedrooms", "bathrooms", "parking_spaces")
TEXT_PROFILE_COLUMNS = ("property_type", "suburb", "state", "postcode", "agency_name", "amenities")
UNIQUE_TEST_COLUMNS = ("listing_id", "suburb", "postcode", "listing_description")


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_folder_table(spark, tables_dir, LOADED_TABLE)


def stage_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view: warehouse rows without the listing description."""
    return star.stage_listings(_loaded(spark, tables_dir))


STAGE_LISTINGS_SQL = """
SELECT listing_id, price_aud, property_type, suburb, state, postcode, latitude, longitude, bedrooms,
       bathrooms, parking_spaces, agency_name, amenities, loaded_at
FROM rentals_loaded
"""


def conform_loaded_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen warehouse columns cast to warehouse types (fails on missing columns or NULL integers)."""
    return conform_schema(_loaded(spark, tables_dir))


CONFORM_LOADED_SCHEMA_SQL = """
SELECT CAST(listing_id AS BIGINT) AS listing_id, CAST(price_aud AS BIGINT) AS price_aud, property_type, suburb,
       state, postcode, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       CAST(bedrooms AS BIGINT) AS bedrooms, CAST(bathrooms AS BIGINT) AS bathrooms,
       CAST(parking_spaces AS BIGINT) AS parking_spaces, agency_name, amenities, listing_description
FROM rentals_loaded
"""


def stamp_loaded_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse listing with one new load instant shared by all rows."""
    return stamp(_loaded(spark, tables_dir).select("listing_id"))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each warehouse column's position, SQL type and missing count (NULL, or NaN for doubles)."""
    return profiling.schema_report(_loaded(spark, tables_dir))


_LOADED_TYPES = (
    ("listing_id", "bigint"), ("price_aud", "bigint"), ("property_type", "string"), ("suburb", "string"),
    ("state", "string"), ("postcode", "string"), ("latitude", "double"), ("longitude", "double"),
    ("bedrooms", "bigint"), ("bathrooms", "bigint"), ("parking_spaces", "bigint"), ("agency_name", "string"),
    ("amenities", "string"), ("listing_description", "string"), ("loaded_at", "timestamp"),
)

SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS BIGINT) AS missing "
    f"FROM rentals_loaded"
    for i, (c, t) in enumerate(_LOADED_TYPES)
)


def check_business_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: violations per business rule (price, bedrooms, parking, coordinates)."""
    return quality.check_business_rules(_loaded(spark, tables_dir))


CHECK_BUSINESS_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM rentals_loaded"
    for rule, cond in (
        ("price_not_positive", "price_aud <= 0"),
        ("bedrooms_over_8", "bedrooms > 8"),
        ("parking_over_5", "parking_spaces > 5"),
        ("missing_coordinates", "latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)"),
    )
)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test report: NULL rows in each of the fifteen warehouse columns."""
    loaded = _loaded(spark, tables_dir)
    return quality.check_not_null(loaded, loaded.columns)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM rentals_loaded"
    for c, _ in _LOADED_TYPES
)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test report: distinct non-NULL values occurring more than once in listing_id, suburb, postcode, description."""
    return quality.check_unique(_loaded(spark, tables_dir), UNIQUE_TEST_COLUMNS)


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS duplicate_values, count(*) = 0 AS passed "
    f"FROM (SELECT {c} FROM rentals_loaded WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for c in UNIQUE_TEST_COLUMNS
)


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per exact state value, largest first."""
    return profiling.value_counts(_loaded(spark, tables_dir), "state")


STATE_COUNTS_SQL = """
SELECT state, count(*) AS listings FROM rentals_loaded WHERE state IS NOT NULL
GROUP BY state ORDER BY listings DESC, state
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of the numeric columns."""
    return profiling.describe_numeric(_loaded(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM rentals_loaded)"""
    for c in NUMERIC_PROFILE_COLUMNS
)


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled count, distinct count, most frequent value and its frequency of the text columns."""
    return profiling.describe_text(_loaded(spark, tables_dir), TEXT_PROFILE_COLUMNS)


DESCRIBE_TEXT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST((SELECT count({c}) FROM rentals_loaded) AS BIGINT) AS count,
       CAST((SELECT count(DISTINCT {c}) FROM rentals_loaded) AS BIGINT) AS "distinct",
       (SELECT {c} FROM rentals_loaded WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT CAST(count(*) AS BIGINT) FROM rentals_loaded WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in TEXT_PROFILE_COLUMNS
)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five warehouse rows with the smallest listing_id."""
    return profiling.preview(_loaded(spark, tables_dir), ["listing_id"], 5)


PREVIEW_ROWS_SQL = "SELECT * FROM rentals_loaded ORDER BY listing_id LIMIT 5"


_LISTING_ORDER = (
    "state", "suburb", "property_type", "price_aud", "postcode", "latitude", "longitude", "bedrooms",
    "bathrooms", "parking_spaces", "agency_name", "amenities", "listing_description", "listing_id",
)


def assign_listing_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New gap-free ids 1..N for warehouse listings in state, suburb, type, price order, ties broken by every column."""
    loaded = _loaded(spark, tables_dir).select(*settings.CLEAN_COLUMNS)
    numbered = assign_ordered_id(
        loaded, list(_LISTING_ORDER), "new_id", label="listing_id", range_keys=RANGE_KEYS, keep=["listing_id"]
    )
    return numbered.select("listing_id", "new_id")


ASSIGN_LISTING_ID_SQL = f"""
SELECT listing_id,
       CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _LISTING_ORDER)}) AS BIGINT) AS new_id
FROM rentals_loaded
"""


def property_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct property types numbered 1..n in ascending order."""
    return star.property_type_dimension(star.stage_listings(_loaded(spark, tables_dir)))


PROPERTY_TYPE_DIMENSION_SQL = _sql.TYPE_DIMENSION


def suburb_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (suburb, state) pairs numbered 1..n by state then suburb."""
    return star.suburb_dimension(star.stage_listings(_loaded(spark, tables_dir)))


SUBURB_DIMENSION_SQL = _sql.SUBURB_DIMENSION


def attach_suburb_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's suburb key (NULL when suburb or state is NULL)."""
    return star.suburb_models(_loaded(spark, tables_dir))[1].select("listing_id", "suburb_id")


ATTACH_SUBURB_KEY_SQL = f"""
SELECT l.listing_id, s.suburb_id FROM rentals_loaded l
LEFT JOIN ({_sql.SUBURB_DIMENSION}) s ON l.suburb = s.suburb AND l.state = s.state
"""


def attach_property_type_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's property type key (NULL when its type is NULL)."""
    return star.type_models(_loaded(spark, tables_dir))[1].select("listing_id", "property_type_id")


ATTACH_PROPERTY_TYPE_KEY_SQL = f"""
SELECT l.listing_id, t.property_type_id FROM rentals_loaded l
LEFT JOIN ({_sql.TYPE_DIMENSION}) t ON l.property_type = t.property_type
"""


def listing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing fact: attributes with suburb and type replaced by dimension keys; every listing kept."""
    return star.build_models(_loaded(spark, tables_dir)).fact


LISTING_FACT_SQL = _sql.FACT


def resolve_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a suburb key, given suburb and state back through the dimension."""
    models = star.build_models(_loaded(spark, tables_dir))
    return star.resolve_suburb(models.fact, models.suburbs)


RESOLVE_SUBURB_SQL = _sql.RESOLVED


def suburb_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship mart: listings and mean, lowest and highest weekly rent per (suburb, state)."""
    return star.suburb_models(_loaded(spark, tables_dir))[2]


SUBURB_PRICE_SUMMARY_SQL = _sql.MART


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling fact, dimension and mart row counts with the warehouse table."""
    loaded = _loaded(spark, tables_dir)
    models = star.build_models(loaded)
    fact_counts = models.fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("suburb_id").isNull()).alias("null_suburb_keys"),
    )
    used_keys = models.fact.filter(F.col("suburb_id").isNotNull()).select("suburb_id").distinct()
    counts = one_row(
        loaded.agg(F.count(F.lit(1)).alias("source_rows")),
        fact_counts,
        models.suburbs.agg(F.count(F.lit(1)).alias("suburb_rows")),
        models.mart.agg(
            F.count(F.lit(1)).alias("mart_rows"), F.coalesce(F.sum("total_listings"), F.lit(0)).alias("mart_listings")
        ),
        used_keys.agg(F.count(F.lit(1)).alias("used_keys")),
    )
    return counts.select(
        "source_rows",
        "fact_rows",
        "suburb_rows",
        "mart_rows",
        "mart_listings",
        "null_suburb_keys",
        (
            (F.col("fact_rows") == F.col("source_rows"))
            & (F.col("mart_listings") == F.col("fact_rows") - F.col("null_suburb_keys"))
            & (F.col("mart_rows") == F.col("used_keys"))
        ).alias("passed"),
    )


MART_RECONCILIATION_SQL = f"""
WITH f AS ({_sql.FACT}), m AS ({_sql.MART}),
c AS (
  SELECT (SELECT count(*) FROM rentals_loaded) AS source_rows,
         (SELECT count(*) FROM f) AS fact_rows,
         (SELECT count(*) FROM ({_sql.SUBURB_DIMENSION})) AS suburb_rows,
         (SELECT count(*) FROM m) AS mart_rows,
         (SELECT CAST(coalesce(sum(total_listings), 0) AS BIGINT) FROM m) AS mart_listings,
         (SELECT count(*) FROM f WHERE suburb_id IS NULL) AS null_suburb_keys,
         (SELECT count(DISTINCT suburb_id) FROM f) AS used_keys)
SELECT source_rows, fact_rows, suburb_rows, mart_rows, mart_listings, null_suburb_keys,
       fact_rows = source_rows AND mart_listings = fact_rows - null_suburb_keys AND mart_rows = used_keys AS passed
FROM c
"""


def avg_rent_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: mean weekly rent and listings per state over resolved facts."""
    suburbs, keyed, _ = star.suburb_models(_loaded(spark, tables_dir))
    return reports.avg_rent_by_state(keyed, suburbs)


AVG_RENT_BY_STATE_SQL = f"""
SELECT state, avg(price_aud) AS avg_price, count(*) AS listings FROM ({_sql.RESOLVED}) r GROUP BY state
"""


def property_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: listings and share of listings per property type."""
    types, keyed = star.type_models(_loaded(spark, tables_dir))
    return reports.property_type_distribution(keyed, types)


PROPERTY_TYPE_DISTRIBUTION_SQL = f"""
SELECT t.property_type, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM ({_sql.FACT}) f JOIN ({_sql.TYPE_DIMENSION}) t ON f.property_type_id = t.property_type_id
GROUP BY t.property_type
"""


def top_suburbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: the ten suburbs with the highest average weekly rent."""
    return reports.top_suburbs(star.suburb_models(_loaded(spark, tables_dir))[2], 10)


TOP_SUBURBS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, state, suburb) AS INTEGER) AS rank,
       suburb, state, avg_price, total_listings
FROM ({_sql.MART}) m
ORDER BY avg_price DESC, state, suburb LIMIT 10
"""


def avg_rent_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: mean weekly rent and listings per bedroom count.

    Fact rows correspond one to one to staged rows with the same price and
    bedrooms (the fact only adds keys through left joins on unique
    dimension keys), so the staged rows answer it without building keys.
    """
    return reports.avg_rent_by_bedrooms(star.stage_listings(_loaded(spark, tables_dir)))


AVG_RENT_BY_BEDROOMS_SQL = """
SELECT bedrooms, avg(price_aud) AS avg_price, count(*) AS listings FROM rentals_loaded GROUP BY bedrooms
"""


def scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard scorecards: mean rent, highest rent and listings over all fact rows (one per staged row)."""
    return reports.scorecards(star.stage_listings(_loaded(spark, tables_dir)))


SCORECARDS_SQL = """
SELECT avg(price_aud) AS avg_price, max(price_aud) AS max_price, count(*) AS total_listings FROM rentals_loaded
"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of weekly rent per state (bounded sketch per state)."""
    return profiling.approx_quantiles_per_group(_loaded(spark, tables_dir), "state", "price_aud")


def approx_distinct_suburbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and an approximate count of distinct suburbs per state (HyperLogLog++)."""
    return profiling.approx_distinct_per_group(_loaded(spark, tables_dir), "state", "suburb")


def _loaded_by_state_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse listings with state spellings recoded, so that VICTORIA and VIC are one state."""
    return map_state_aliases(_loaded(spark, tables_dir), read_folder_table(spark, tables_dir, ALIAS_TABLE))


_LOADED_BY_STATE_CODE = """(
  SELECT r.* REPLACE (coalesce(a.state_code, r.state) AS state)
  FROM rentals_loaded r LEFT JOIN state_aliases a ON r.state = a.alias)"""


def suburb_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suburb names that occur in more than one state (after recoding state spellings), with listings."""
    return feed_health.names_in_several_groups(_loaded_by_state_code(spark, tables_dir))


SUBURB_NAME_COLLISIONS_SQL = f"""
SELECT suburb, count(*) AS states, CAST(sum(n) AS BIGINT) AS listings
FROM (SELECT suburb, state, count(*) AS n FROM {_LOADED_BY_STATE_CODE}
      WHERE suburb IS NOT NULL AND state IS NOT NULL GROUP BY suburb, state)
GROUP BY suburb HAVING count(*) > 1
"""


def agency_listing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per agency within each state (spellings recoded), and the agency's share of that state's listings."""
    return reports.agency_share(_loaded_by_state_code(spark, tables_dir))


AGENCY_LISTING_SHARE_SQL = f"""
SELECT state, agency_name, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM {_LOADED_BY_STATE_CODE}
GROUP BY state, agency_name
"""


def suburb_rent_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower quartile, median and upper quartile of weekly rent per (suburb, state), beside the mart.

    Covers the listings the mart resolves (suburb and state present); a hot
    suburb is reduced to its distinct prices before any sort.
    """
    staged = star.stage_listings(_loaded(spark, tables_dir))
    resolved = staged.filter(F.col("suburb").isNotNull() & F.col("state").isNotNull())
    return profiling.exact_quantiles(resolved, ["suburb", "state"], "price_aud", label="suburb_quartiles")


SUBURB_RENT_QUARTILES_SQL = """
SELECT suburb, state, quantile_cont(CAST(price_aud AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(price_aud AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(price_aud AS DOUBLE), 0.75) AS p75
FROM rentals_loaded
WHERE suburb IS NOT NULL AND state IS NOT NULL AND price_aud IS NOT NULL
GROUP BY suburb, state
"""

"""Queries over the raw feed (``listing_feed``): reading, column rules, profiles and gates.

Each function takes a session and a table folder and returns a lazy
DataFrame over the whole feed. The ``*_SQL`` constant beside a query states
the same result in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.functions import dollar_amount, first_digit_run
from leaseline.operators import cleaning as ops
from leaseline.operators import feed_health, profiling, quality, reports
from leaseline.operators.dedup import collapse_copies
from leaseline.plans import cleaning as plans
from leaseline.queries import _sql
from leaseline.sources.feed import read_raw_listings as read_listing_columns
from leaseline.sources.tables import ALIAS_TABLE, FEED_TABLE, read_folder_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_folder_table(spark, tables_dir, FEED_TABLE)


def read_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with source_row and the fifteen advert columns selected by name, all text, values as stored."""
    return read_listing_columns(_feed(spark, tables_dir))


READ_RAW_LISTINGS_SQL = f"SELECT source_row, {_sql.ADVERT_COLUMNS} FROM listing_feed"


def select_rename_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen advert columns cleaning uses, renamed to clean names, in clean order."""
    return ops.select_rename(_feed(spark, tables_dir))


SELECT_RENAME_RAW_SQL = """
SELECT price_display AS price_aud, propertyType AS property_type, suburb, state, postcode, latitude,
       longitude, bedrooms, bathrooms, parking_spaces, agency_name, amenities,
       description AS listing_description
FROM listing_feed
"""


def drop_rename_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed column except title and locality, with three advert columns renamed."""
    return ops.drop_rename(_feed(spark, tables_dir))


DROP_RENAME_RAW_SQL = """
SELECT source_row, source_file, scraped_at, price_display AS price_aud, propertyType AS property_type,
       suburb, state, postcode, latitude, longitude, bedrooms, bathrooms, parking_spaces, agency_name,
       amenities, description AS listing_description
FROM listing_feed
"""


def filter_allowed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose trimmed, lower-cased type is one of the nine accepted types."""
    typed = _feed(spark, tables_dir).select(
        "source_row", F.lower(F.trim(F.col("propertyType"))).alias("property_type")
    )
    return ops.filter_allowed(typed)


FILTER_ALLOWED_TYPES_SQL = f"""
SELECT source_row, lower(trim(propertyType, ' ')) AS property_type FROM listing_feed
WHERE lower(trim(propertyType, ' ')) IN ({_sql.ACCEPTED_TYPES})
"""


def filter_room_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with at most eight bedrooms and five parking spaces (counts truncated; NULL dropped)."""
    counts = ops.cast_numeric(
        _feed(spark, tables_dir).select("source_row", "bedrooms", "parking_spaces"),
        {"bedrooms": "count", "parking_spaces": "count"},
    )
    return ops.filter_upper_bounds(counts)


FILTER_ROOM_LIMITS_SQL = f"""
SELECT source_row, bedrooms, parking_spaces FROM (
  SELECT source_row, {_sql.count_text('bedrooms')} AS bedrooms, {_sql.count_text('parking_spaces')} AS parking_spaces
  FROM listing_feed)
WHERE bedrooms <= 8 AND parking_spaces <= 5
"""


def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with a non-NULL price, property type, suburb and state (blank text counts as present)."""
    feed = _feed(spark, tables_dir)
    return ops.filter_required(feed, ["price_display", "propertyType", "suburb", "state"]).select("source_row")


FILTER_REQUIRED_FIELDS_SQL = """
SELECT source_row FROM listing_feed
WHERE price_display IS NOT NULL AND propertyType IS NOT NULL AND suburb IS NOT NULL AND state IS NOT NULL
"""


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed and re-cased text columns of every feed line (type lower, suburb/agency word-capitalised, state upper)."""
    renamed = ops.select_rename(
        _feed(spark, tables_dir),
        ["propertyType", "suburb", "state", "agency_name", "amenities", "description"],
        keep=("source_row",),
    )
    return ops.normalize_text(renamed)


NORMALIZE_TEXT_SQL = f"""
SELECT source_row, lower({_sql.trim('propertyType')}) AS property_type,
       {_sql.initcap(_sql.trim('suburb'))} AS suburb, upper({_sql.trim('state')}) AS state,
       {_sql.initcap(_sql.trim('agency_name'))} AS agency_name, {_sql.trim('amenities')} AS amenities,
       {_sql.trim('description')} AS listing_description
FROM listing_feed
"""


def map_state_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every feed line, upper-cased and trimmed, recoded to a code through the alias table."""
    feed = _feed(spark, tables_dir).select("source_row", F.upper(F.trim(F.col("state"))).alias("state"))
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    return ops.map_state_aliases(feed, aliases)


MAP_STATE_ALIASES_SQL = """
SELECT f.source_row, coalesce(a.state_code, upper(trim(f.state, ' '))) AS state
FROM listing_feed f LEFT JOIN state_aliases a ON a.alias = upper(trim(f.state, ' '))
"""


def fill_blank_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenities trimmed, with NULL or blank text replaced by 'unknown'."""
    rows = _feed(spark, tables_dir).select("source_row", F.trim(F.col("amenities")).alias("amenities"))
    return ops.fill_blank(rows)


FILL_BLANK_AMENITIES_SQL = """
SELECT source_row, coalesce(nullif(trim(amenities, ' '), ''), 'unknown') AS amenities FROM listing_feed
"""


def fill_null_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenities with only NULL replaced by 'unknown'."""
    return ops.fill_null(_feed(spark, tables_dir).select("source_row", "amenities"))


FILL_NULL_AMENITIES_SQL = "SELECT source_row, coalesce(amenities, 'unknown') AS amenities FROM listing_feed"


def parse_price_first_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rent as the first run of digits of the displayed price (production rule)."""
    return _feed(spark, tables_dir).select("source_row", first_digit_run("price_display").alias("price_aud"))


PARSE_PRICE_FIRST_DIGITS_SQL = """
SELECT source_row, TRY_CAST(regexp_extract(price_display, '([0-9]+)', 1) AS INTEGER) AS price_aud
FROM listing_feed
"""


def parse_price_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rent as the first dollar amount with thousands commas, else the first digit run."""
    return _feed(spark, tables_dir).select("source_row", dollar_amount("price_display").alias("price_aud"))


PARSE_PRICE_AMOUNT_SQL = f"SELECT source_row, {_sql.DOLLAR_AMOUNT} AS price_aud FROM listing_feed"


def cast_numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates as DOUBLE and room/parking counts as truncated INT; unreadable text is NULL."""
    rows = _feed(spark, tables_dir).select(
        "source_row", "latitude", "longitude", "bedrooms", "bathrooms", "parking_spaces"
    )
    return ops.cast_numeric(rows)


CAST_NUMERIC_FIELDS_SQL = f"""
SELECT source_row, TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
       {_sql.count_text('bedrooms')} AS bedrooms, {_sql.count_text('bathrooms')} AS bathrooms,
       {_sql.count_text('parking_spaces')} AS parking_spaces
FROM listing_feed
"""


def display_case_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display case of each non-NULL normalised property type (e.g. 'Duplex/semi-detached')."""
    rows = _feed(spark, tables_dir).filter(F.col("propertyType").isNotNull()).select(
        "source_row", F.lower(F.trim(F.col("propertyType"))).alias("property_type")
    )
    return ops.display_case(rows)


DISPLAY_CASE_TYPE_SQL = f"""
SELECT source_row, {_sql.initcap("lower(trim(propertyType, ' '))")} AS property_type
FROM listing_feed WHERE propertyType IS NOT NULL
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the feed as stored."""
    return profiling.table_shape(_feed(spark, tables_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE listing_feed)) AS INTEGER) AS columns
FROM listing_feed
"""


def property_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each exact raw property type text, largest first; NULL left out."""
    return profiling.value_counts(_feed(spark, tables_dir), "propertyType", name="property_type")


PROPERTY_TYPE_COUNTS_SQL = """
SELECT propertyType AS property_type, count(*) AS listings FROM listing_feed
WHERE propertyType IS NOT NULL GROUP BY 1 ORDER BY listings DESC, property_type
"""


def distinct_suburb_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw (suburb, state) text pairs, NULL included as a value."""
    return profiling.distinct_values(_feed(spark, tables_dir), ["suburb", "state"])


DISTINCT_SUBURB_STATES_SQL = "SELECT DISTINCT suburb, state FROM listing_feed"


def drop_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of lines with identical advert columns: its earliest source_row and its size."""
    return collapse_copies(_feed(spark, tables_dir), settings.FEED_ADVERT_COLUMNS, "source_row")


DROP_DUPLICATE_LISTINGS_SQL = f"""
SELECT min(source_row) AS source_row, count(*) AS copies FROM listing_feed GROUP BY {_sql.ADVERT_COLUMNS}
"""


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (NULL) values per feed column; text such as 'NaN' or spaces is a value."""
    return profiling.null_counts(_feed(spark, tables_dir))


def _null_counts_sql() -> str:
    columns = ["source_row", "source_file", "scraped_at", *settings.FEED_ADVERT_COLUMNS]
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing FROM listing_feed"
        for c in columns
    )


NULL_COUNTS_SQL = _null_counts_sql()


def check_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: feed line and column counts, passed when both are above zero."""
    return quality.check_non_empty(_feed(spark, tables_dir))


CHECK_NON_EMPTY_SQL = """
SELECT count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE listing_feed)) AS INTEGER) AS columns,
       count(*) > 0 AS passed
FROM listing_feed
"""


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: whether each expected advert column is present (exact name)."""
    return quality.check_columns(_feed(spark, tables_dir))


CHECK_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, EXISTS (SELECT 1 FROM (DESCRIBE listing_feed) "
    f"WHERE column_name = '{c}') AS present"
    for c in settings.FEED_ADVERT_COLUMNS
)


def check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: raw lines against clean rows and the percent removed (limit 20, inclusive)."""
    rows = plans.standardise_rows(_feed(spark, tables_dir), keep=())
    counts = rows.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(plans.accepted()).alias("clean_rows"))
    return quality.volume_report(counts)


CHECK_VOLUME_SQL = f"""
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS removed_rows,
       CASE WHEN raw_rows = 0 THEN NULL ELSE CAST(raw_rows - clean_rows AS DOUBLE) / raw_rows * 100 END AS pct_removed,
       coalesce(clean_rows > 0 AND raw_rows > 0 AND CAST(raw_rows - clean_rows AS DOUBLE) / raw_rows * 100 <= 20, false) AS passed
FROM (SELECT (SELECT count(*) FROM listing_feed) AS raw_rows, (SELECT count(*) FROM ({_sql.CLEAN_ROWS})) AS clean_rows)
"""


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: feed lines, lines captured two or more days before delivery, and lines without a capture time."""
    return feed_health.late_captures(_feed(spark, tables_dir))


LATE_CAPTURE_REPORT_SQL = r"""
WITH p AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{3})/', 2) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{3})/', 3) AS INTEGER) AS d,
         scraped_at
  FROM listing_feed),
d AS (
  SELECT CASE WHEN d >= 1 AND year(make_date(y, 1, 1) + (d - 1)) = y THEN make_date(y, 1, 1) + (d - 1) END
           AS delivery_date,
         scraped_at
  FROM p),
l AS (
  SELECT delivery_date,
         CAST((delivery_date - DATE '1970-01-01') - floor(epoch(scraped_at) / 86400) AS INTEGER) AS days_late
  FROM d)
SELECT delivery_date, count(*) AS lines, count(*) FILTER (WHERE days_late >= 2) AS late_lines,
       count(*) FILTER (WHERE days_late IS NULL) AS unknown_capture, max(days_late) AS max_days_late
FROM l GROUP BY delivery_date
"""


def repeated_advert_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated adverts (same advert text and capture time) whose displayed price changed between copies."""
    return feed_health.repeated_price_changes(_feed(spark, tables_dir))


_REPEAT_KEYS = ", ".join([c for c in settings.FEED_ADVERT_COLUMNS if c != "price_display"] + ["scraped_at"])

REPEATED_ADVERT_PRICE_CHANGES_SQL = f"""
SELECT min(first_row) AS source_row, CAST(sum(n) AS BIGINT) AS copies, count(*) AS prices
FROM (SELECT {_REPEAT_KEYS}, price_display, min(source_row) AS first_row, count(*) AS n
      FROM listing_feed GROUP BY ALL)
GROUP BY {_REPEAT_KEYS}
HAVING count(*) > 1
"""


def monthly_rent_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly rent and listings per state (recoded through the alias table) and UTC capture month of clean lines."""
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    lines = plans.clean_rows(_feed(spark, tables_dir), aliases, price_mode="amount", keep=("scraped_at",))
    return reports.rent_by_month(lines)


MONTHLY_RENT_BY_STATE_SQL = f"""
SELECT state, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(scraped_at) / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS listings, avg(price_aud) AS avg_price
FROM ({_sql.clean_rows(("scraped_at",), _sql.ALIASED_STATE, _sql.DOLLAR_AMOUNT)}) c
GROUP BY ALL
"""


def advert_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed prices of every repeated advert in delivery order, with its first and last price and its price moves."""
    return feed_health.price_history(_feed(spark, tables_dir))


ADVERT_PRICE_HISTORY_SQL = f"""
WITH d AS (
  SELECT {_REPEAT_KEYS}, source_row, price_display, {_sql.DOLLAR_AMOUNT} AS price FROM listing_feed),
g AS (
  SELECT min(source_row) AS source_row, count(*) AS deliveries, list(price_display ORDER BY source_row) AS displayed_prices,
         coalesce(list(price ORDER BY source_row) FILTER (WHERE price IS NOT NULL), []) AS p
  FROM d GROUP BY {_REPEAT_KEYS} HAVING count(*) > 1)
SELECT source_row, deliveries, displayed_prices, p[1] AS first_price, p[len(p)] AS last_price,
       CAST(len(list_filter(range(2, len(p) + 1), lambda i: p[i] <> p[i - 1])) AS BIGINT) AS price_moves
FROM g
"""


def suburb_rent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median weekly rent of each suburb in the first and second half of the year (by capture time), and the change."""
    aliases = read_folder_table(spark, tables_dir, ALIAS_TABLE)
    return reports.rent_change(plans.clean_rows(_feed(spark, tables_dir), aliases, price_mode="amount", keep=("scraped_at",)))


SUBURB_RENT_CHANGE_SQL = f"""
WITH h AS (
  SELECT suburb, state, price_aud,
         month(DATE '1970-01-01' + CAST(floor(epoch(scraped_at) / 86400) AS INTEGER)) <= 6 AS early
  FROM ({_sql.clean_rows(("scraped_at",), _sql.ALIASED_STATE, _sql.DOLLAR_AMOUNT)}) c WHERE scraped_at IS NOT NULL),
m AS (
  SELECT suburb, state, count(*) FILTER (WHERE early) AS first_half_listings, count(*) FILTER (WHERE NOT early) AS second_half_listings,
         median(CAST(price_aud AS DOUBLE)) FILTER (WHERE early) AS first_half_median,
         median(CAST(price_aud AS DOUBLE)) FILTER (WHERE NOT early) AS second_half_median
  FROM h GROUP BY suburb, state)
SELECT *, second_half_median - first_half_median AS change FROM m
"""

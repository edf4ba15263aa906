"""Building blocks for the DuckDB statements that restate queries for tests.

DuckDB lacks Spark's ``initcap`` and trims more than U+0020 by default, so
these fragments spell out the same rules. They exist only to write the
DuckDB statements kept beside each query.
"""

from __future__ import annotations

from leaseline import settings


def initcap(expr: str) -> str:
    """First character of each space-separated word upper-case, the rest lower-case."""
    return (
        f"array_to_string(list_transform(string_split({expr}, ' '), "
        f"lambda w: concat(upper(left(w, 1)), lower(substr(w, 2)))), ' ')"
    )


def trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


def count_text(expr: str) -> str:
    """Text read as DOUBLE, truncated toward zero to INT, NULL when unreadable."""
    return f"TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"


# DuckDB's upper, lower and word capitalisation use simple Unicode case mapping,
# while Spark's follow Java's full mapping: 'ß' upper-cases to 'SS' in Spark only,
# and final sigma, dotted capital I and ligatures differ too. These statements
# agree with the product on text without such letters.


ACCEPTED_TYPES = ", ".join(f"'{t}'" for t in settings.ACCEPTED_PROPERTY_TYPES)
ROOM_LIMITS = " AND ".join(f"{c} <= {limit}" for c, limit in settings.ROOM_LIMITS.items())
REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in settings.REQUIRED_COLUMNS)

ADVERT_COLUMNS = ", ".join(settings.FEED_ADVERT_COLUMNS)

UPPER_STATE = f"upper({trim('state')})"

# State recoded through the alias table; spellings without an alias pass through.
ALIASED_STATE = (
    f"coalesce((SELECT a.state_code FROM state_aliases a WHERE a.alias = {UPPER_STATE}), {UPPER_STATE})"
)


FIRST_DIGITS = "TRY_CAST(regexp_extract(price_display, '([0-9]+)', 1) AS INTEGER)"
# The first amount with a dollar sign, thousands commas accepted; else the first digits.
DOLLAR_AMOUNT = rf"""CASE WHEN regexp_extract(price_display, '\$([0-9]+(,[0-9]{{3}})*)([^0-9]|$)', 1) <> ''
            THEN TRY_CAST(replace(regexp_extract(price_display, '\$([0-9]+(,[0-9]{{3}})*)([^0-9]|$)', 1), ',', '') AS INTEGER)
            ELSE {FIRST_DIGITS} END"""


def standardised_feed(carry: tuple[str, ...] = ("source_row",), state: str = UPPER_STATE, price: str = FIRST_DIGITS) -> str:
    """Per-line rules of production cleaning over listing_feed, before filtering."""
    front = "".join(f"{c}, " for c in carry)
    return f"""
SELECT
  {front}{price} AS price_aud,
  lower({trim('propertyType')}) AS property_type,
  {initcap(trim('suburb'))} AS suburb,
  {state} AS state,
  postcode,
  TRY_CAST(latitude AS DOUBLE) AS latitude,
  TRY_CAST(longitude AS DOUBLE) AS longitude,
  {count_text('bedrooms')} AS bedrooms,
  {count_text('bathrooms')} AS bathrooms,
  {count_text('parking_spaces')} AS parking_spaces,
  {initcap(trim('agency_name'))} AS agency_name,
  coalesce(nullif({trim('amenities')}, ''), 'unknown') AS amenities,
  {trim('description')} AS listing_description
FROM listing_feed
"""


def clean_rows(carry: tuple[str, ...] = ("source_row",), state: str = UPPER_STATE, price: str = FIRST_DIGITS) -> str:
    """Lines surviving production filters, with the type in display case (no ids)."""
    front = "".join(f"{c}, " for c in carry)
    return f"""
SELECT {front}price_aud, {initcap('property_type')} AS property_type, suburb, state, postcode,
       latitude, longitude, bedrooms, bathrooms, parking_spaces, agency_name, amenities,
       listing_description
FROM ({standardised_feed(carry, state, price)}) s
WHERE property_type IN ({ACCEPTED_TYPES})
  AND {ROOM_LIMITS}
  AND {REQUIRED}
"""


STANDARDISED_FEED = standardised_feed()
CLEAN_ROWS = clean_rows()

CLEAN_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "state", "suburb", "property_type", "price_aud", "postcode", "latitude", "longitude",
        "bedrooms", "bathrooms", "parking_spaces", "agency_name", "amenities", "listing_description",
    )
)

def clean_listings(state: str = UPPER_STATE) -> str:
    """Production cleaning with listing ids."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {CLEAN_ORDER}) AS BIGINT) AS listing_id,
       price_aud, property_type, suburb, state, postcode, latitude, longitude,
       bedrooms, bathrooms, parking_spaces, agency_name, amenities, listing_description
FROM ({clean_rows(state=state)}) c
"""


CLEAN_LISTINGS = clean_listings()

# Star schema over rentals_loaded.
TYPE_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY property_type) AS BIGINT) AS property_type_id, property_type
FROM (SELECT DISTINCT property_type FROM rentals_loaded WHERE property_type IS NOT NULL)
"""

SUBURB_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS FIRST, suburb ASC NULLS FIRST) AS BIGINT) AS suburb_id,
       suburb, state
FROM (SELECT DISTINCT suburb, state FROM rentals_loaded)
"""

FACT = f"""
SELECT l.listing_id, s.suburb_id, t.property_type_id, l.postcode, l.latitude, l.longitude, l.price_aud,
       l.bedrooms, l.bathrooms, l.parking_spaces, l.agency_name, l.amenities, l.loaded_at
FROM rentals_loaded l
LEFT JOIN ({SUBURB_DIMENSION}) s ON l.suburb = s.suburb AND l.state = s.state
LEFT JOIN ({TYPE_DIMENSION}) t ON l.property_type = t.property_type
"""

RESOLVED = f"""
SELECT f.listing_id, s.suburb, s.state, f.price_aud
FROM ({FACT}) f JOIN ({SUBURB_DIMENSION}) s ON f.suburb_id = s.suburb_id
"""

MART = f"""
SELECT suburb, state, count(*) AS total_listings, avg(price_aud) AS avg_price,
       min(price_aud) AS min_price, max(price_aud) AS max_price
FROM ({RESOLVED}) r
GROUP BY suburb, state
"""

"""Fixed business values of the rental-listings warehouse.

Everything here is a plain value; operators take their columns and limits as
arguments and only default to these.
"""

from __future__ import annotations

# Property types that production cleaning accepts, in lower case, as the feed
# is matched after trimming and lower-casing.
ACCEPTED_PROPERTY_TYPES: tuple[str, ...] = (
    "house",
    "apartment",
    "unit",
    "townhouse",
    "duplex/semi-detached",
    "studio",
    "flat",
    "villa",
    "terrace",
)

# Upper bounds on room counts kept by cleaning (inclusive); NULL fails them.
ROOM_LIMITS: dict[str, int] = {"bedrooms": 8, "parking_spaces": 5}

# Columns that must be present after cleaning (NULL fails).
REQUIRED_COLUMNS: tuple[str, ...] = ("price_aud", "property_type", "suburb", "state")

# Default fill for missing amenities.
UNKNOWN_AMENITIES = "unknown"

# Largest share of raw feed lines cleaning may remove before the volume gate fails.
MAX_REMOVAL_PCT = 20.0

# The fifteen advert columns of a feed line, in feed order.
FEED_ADVERT_COLUMNS: tuple[str, ...] = (
    "title",
    "locality",
    "price_display",
    "propertyType",
    "suburb",
    "state",
    "postcode",
    "latitude",
    "longitude",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "agency_name",
    "amenities",
    "description",
)

# Feed columns dropped by cleaning.
DROPPED_FEED_COLUMNS: tuple[str, ...] = ("title", "locality")

# Feed names that cleaning renames.
FEED_RENAMES: dict[str, str] = {
    "price_display": "price_aud",
    "propertyType": "property_type",
    "description": "listing_description",
}

# The thirteen clean columns cleaning keeps, in clean order (before listing_id).
CLEAN_VALUE_COLUMNS: tuple[str, ...] = (
    "price_aud",
    "property_type",
    "suburb",
    "state",
    "postcode",
    "latitude",
    "longitude",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "agency_name",
    "amenities",
    "listing_description",
)

# The fourteen columns of a clean listing, in order.
CLEAN_COLUMNS: tuple[str, ...] = ("listing_id",) + CLEAN_VALUE_COLUMNS

# Sort keys that production cleaning numbers listings by; ties are broken by
# the remaining clean columns in output order.
LISTING_ORDER: tuple[str, ...] = ("state", "suburb", "property_type", "price_aud")

# Integer columns of the warehouse table; a NULL in any of them stops a load.
INTEGER_COLUMNS: tuple[str, ...] = (
    "listing_id",
    "price_aud",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
)

# Name of the warehouse table the load job replaces.
LOADED_TABLE = "rentals_clean"

# Model names of the star schema.
STAGING_MODEL = "stg_rentals_clean"
TYPE_DIMENSION_MODEL = "dim_property_types"
SUBURB_DIMENSION_MODEL = "dim_suburbs"
FACT_MODEL = "fct_rental_listings"
MART_MODEL = "mart_suburb_price_summary"

# The nineteen declared column tests of the star schema: (model, column, test).
MODEL_TESTS: tuple[tuple[str, str, str], ...] = (
    (STAGING_MODEL, "listing_id", "not_null"),
    (STAGING_MODEL, "listing_id", "unique"),
    (STAGING_MODEL, "price_aud", "not_null"),
    (STAGING_MODEL, "suburb", "not_null"),
    (TYPE_DIMENSION_MODEL, "property_type_id", "not_null"),
    (TYPE_DIMENSION_MODEL, "property_type_id", "unique"),
    (TYPE_DIMENSION_MODEL, "property_type", "not_null"),
    (TYPE_DIMENSION_MODEL, "property_type", "unique"),
    (SUBURB_DIMENSION_MODEL, "suburb_id", "not_null"),
    (SUBURB_DIMENSION_MODEL, "suburb_id", "unique"),
    (SUBURB_DIMENSION_MODEL, "suburb", "not_null"),
    (SUBURB_DIMENSION_MODEL, "state", "not_null"),
    (FACT_MODEL, "listing_id", "not_null"),
    (FACT_MODEL, "listing_id", "unique"),
    (FACT_MODEL, "suburb_id", "not_null"),
    (FACT_MODEL, "property_type_id", "not_null"),
    (FACT_MODEL, "price_aud", "not_null"),
    (MART_MODEL, "suburb", "not_null"),
    (MART_MODEL, "state", "not_null"),
)

# Dimension tables up to this many rows, and this many estimated bytes, are
# broadcast to the fact join; larger ones are joined by a salted shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Copies of each dimension row used when a join cannot broadcast, so that one
# hot key spreads over this many tasks.
JOIN_SALTS = 32

"""Schemas of the feed, the clean listings, the warehouse table and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leaseline import settings


def _struct(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in ddl])


# A feed line as delivered: its file position and the fifteen advert columns as text.
FEED_TEXT_SCHEMA = _struct(
    [("source_row", LongType())] + [(c, StringType()) for c in settings.FEED_ADVERT_COLUMNS]
)

# A feed line with its delivery metadata, as the feed table stores it.
FEED_TABLE_SCHEMA = _struct(
    [("source_row", LongType()), ("source_file", StringType()), ("scraped_at", TimestampType())]
    + [(c, StringType()) for c in settings.FEED_ADVERT_COLUMNS]
)

# Output of production cleaning.
CLEAN_SCHEMA = _struct(
    [
        ("listing_id", LongType()),
        ("price_aud", IntegerType()),
        ("property_type", StringType()),
        ("suburb", StringType()),
        ("state", StringType()),
        ("postcode", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("bedrooms", IntegerType()),
        ("bathrooms", IntegerType()),
        ("parking_spaces", IntegerType()),
        ("agency_name", StringType()),
        ("amenities", StringType()),
        ("listing_description", StringType()),
    ]
)

# The fourteen warehouse columns: integers widened to BIGINT.
CONFORMED_SCHEMA = _struct(
    [
        (f.name, LongType() if isinstance(f.dataType, IntegerType) else f.dataType)
        for f in CLEAN_SCHEMA.fields
    ]
)

# The warehouse table: the conformed columns plus the load instant.
LOADED_SCHEMA = _struct(
    [(f.name, f.dataType) for f in CONFORMED_SCHEMA.fields] + [("loaded_at", TimestampType())]
)

# Staging drops the free-text description.
STAGING_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in LOADED_SCHEMA.fields if f.name != "listing_description"
)

# Fact columns in order.
FACT_COLUMNS: tuple[str, ...] = (
    "listing_id",
    "suburb_id",
    "property_type_id",
    "postcode",
    "latitude",
    "longitude",
    "price_aud",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "agency_name",
    "amenities",
    "loaded_at",
)

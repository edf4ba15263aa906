"""Star schema of the warehouse table: staging, two dimensions, the listing fact and the suburb price mart.

Dimension keys are gap-free ranks computed by the distributed numbering in
:mod:`leaseline.operators.ordering`, so each dimension is written once and
every model built from it sees the same keys. Dimensions are joined to the
fact after their size is counted: broadcast when small (the usual case, a
few thousand suburbs), a salted shuffle otherwise. The mart aggregates the
fact by key before it touches the dimension, so the join sees one row per
suburb instead of one per listing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.operators.joins import lookup_join, row_count
from leaseline.operators.ordering import assign_ordered_id
from leaseline.schemas import FACT_COLUMNS, STAGING_COLUMNS


def stage_listings(loaded: DataFrame) -> DataFrame:
    """Warehouse rows without the free-text description, values unchanged."""
    return loaded.select(*STAGING_COLUMNS)


def property_type_dimension(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL property types numbered 1..n in ascending (UTF-8 byte) order."""
    types = staged.select("property_type").filter(F.col("property_type").isNotNull()).distinct()
    return assign_ordered_id(
        types, ["property_type"], "property_type_id", label="dim_property_types", materialize=True
    ).select(
        "property_type_id", "property_type"
    )


def suburb_dimension(staged: DataFrame) -> DataFrame:
    """Distinct (suburb, state) pairs, NULLs included, numbered 1..n by state then suburb (NULLs first)."""
    pairs = staged.select("suburb", "state").distinct()
    return assign_ordered_id(
        pairs, ["state", "suburb"], "suburb_id", label="dim_suburbs", materialize=True
    ).select(
        "suburb_id", "suburb", "state"
    )


def attach_suburb_key(listings: DataFrame, suburbs: DataFrame, *, suburb_rows: int | None = None) -> DataFrame:
    """Left join on equal suburb and state (plain equality: a NULL never matches, giving a NULL key)."""
    return lookup_join(listings, suburbs, ["suburb", "state"], "left", lookup_rows=suburb_rows, salt_from=["listing_id"])


def attach_property_type_key(listings: DataFrame, types: DataFrame, *, type_rows: int | None = None) -> DataFrame:
    """Left join on equal property type; unmatched or NULL types get a NULL key."""
    return lookup_join(listings, types, ["property_type"], "left", lookup_rows=type_rows, salt_from=["listing_id"])


def listing_fact(staged: DataFrame, suburbs: DataFrame, types: DataFrame) -> DataFrame:
    """One row per staged listing with suburb, state and type replaced by dimension keys; none dropped."""
    keyed = attach_property_type_key(attach_suburb_key(staged, suburbs), types)
    return keyed.select(*FACT_COLUMNS)


def resolve_suburb(fact: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Facts with a suburb key, given their suburb and state back; facts without a key drop out."""
    return lookup_join(
        fact.select("listing_id", "suburb_id", "price_aud"), suburbs, ["suburb_id"], "inner", salt_from=["listing_id"]
    ).select("listing_id", "suburb", "state", "price_aud")


def _per_suburb_key(fact: DataFrame) -> DataFrame:
    """Fact prices aggregated per suburb key (partial aggregation absorbs a hot suburb map-side)."""
    return (
        fact.filter(F.col("suburb_id").isNotNull())
        .groupBy("suburb_id")
        .agg(
            F.count(F.lit(1)).alias("total_listings"),
            F.sum("price_aud").alias("__sum"),
            F.count("price_aud").alias("__priced"),
            F.min("price_aud").alias("min_price"),
            F.max("price_aud").alias("max_price"),
        )
    )


def suburb_price_summary(fact: DataFrame, suburbs: DataFrame, *, suburb_rows: int | None = None) -> DataFrame:
    """The mart: per (suburb, state) of resolved facts, count, unrounded mean, min and max weekly rent."""
    per_key = _per_suburb_key(fact)
    named = lookup_join(per_key, suburbs, ["suburb_id"], "inner", lookup_rows=suburb_rows)
    return named.select(
        "suburb",
        "state",
        F.col("total_listings").cast("bigint").alias("total_listings"),
        (F.col("__sum").cast("double") / F.col("__priced")).alias("avg_price"),
        F.col("min_price").cast("bigint").alias("min_price"),
        F.col("max_price").cast("bigint").alias("max_price"),
    )


@dataclass
class StarSchema:
    """The models built from one warehouse table; dimensions are already numbered and written."""

    staged: DataFrame
    property_types: DataFrame
    suburbs: DataFrame
    fact: DataFrame
    mart: DataFrame


def build_models(loaded: DataFrame) -> StarSchema:
    """Build staging, both dimensions, the fact and the mart from one warehouse table.

    Dimension sizes are counted once (metadata reads of their written tables)
    and passed to the joins, which broadcast them when they are small. The
    mart is aggregated from the suburb-keyed rows: the fact's type key comes
    from a left join on a unique key, which neither adds nor drops rows, and
    the mart never reads it, so that join is left out of the mart's plan.
    """
    staged = stage_listings(loaded)
    types = property_type_dimension(staged)
    suburbs = suburb_dimension(staged)
    n_types, n_suburbs = row_count(types), row_count(suburbs)
    keyed = attach_suburb_key(staged, suburbs, suburb_rows=n_suburbs)
    fact = attach_property_type_key(keyed, types, type_rows=n_types).select(*FACT_COLUMNS)
    mart = suburb_price_summary(keyed, suburbs, suburb_rows=n_suburbs)
    return StarSchema(staged, types, suburbs, fact, mart)


def suburb_models(loaded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Suburb dimension, suburb-keyed staged rows and the mart, without the type dimension.

    For questions that only need suburb keys (the mart, rent by state), this
    skips numbering and joining property types.
    """
    staged = stage_listings(loaded)
    suburbs = suburb_dimension(staged)
    n_suburbs = row_count(suburbs)
    keyed = attach_suburb_key(staged, suburbs, suburb_rows=n_suburbs)
    return suburbs, keyed, suburb_price_summary(keyed, suburbs, suburb_rows=n_suburbs)


def type_models(loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Property type dimension and type-keyed staged rows, without the suburb dimension."""
    staged = stage_listings(loaded)
    types = property_type_dimension(staged)
    return types, attach_property_type_key(staged, types, type_rows=row_count(types))

"""Conforming listings to the warehouse schema and stamping the load instant."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaseline import settings
from leaseline.operators.quality import GateFailure, require_columns
from leaseline.schemas import CONFORMED_SCHEMA


def conform_schema(
    df: DataFrame,
    schema: StructType = CONFORMED_SCHEMA,
    not_null: tuple[str, ...] = settings.INTEGER_COLUMNS,
) -> DataFrame:
    """Project the warehouse columns in order and cast them; other columns are dropped.

    Fails, naming every missing column, when a warehouse column is absent
    (names are case-sensitive), and fails when a ``not_null`` column holds a
    NULL or a value its warehouse type cannot hold (NaN, infinity or an
    out-of-range number in a floating column). The check is one pruned
    aggregate over those columns, run before anything is written, so a failed
    load leaves earlier output intact.
    """
    require_columns(df, [f.name for f in schema.fields])
    types = {f.name: f.dataType for f in schema.fields}
    row = df.agg(*[F.count_if(F.col(c).try_cast(types[c]).isNull()).alias(c) for c in not_null]).collect()[0]
    bad = {c: row[c] for c in not_null if row[c]}
    if bad:
        raise GateFailure(f"NULL values in integer columns: {bad}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stamp_loaded_at(df: DataFrame, at: datetime | None = None, column: str = "loaded_at") -> DataFrame:
    """Add one UTC instant, taken once on the driver, to every row of a load.

    A literal (rather than ``current_timestamp()``) keeps the value identical
    across every action and every recomputation of the DataFrame.
    """
    instant = at or datetime.now(timezone.utc)
    return df.withColumn(column, F.lit(instant).cast("timestamp"))

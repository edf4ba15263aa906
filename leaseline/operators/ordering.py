"""Gap-free row numbers and running totals in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here the
rows are range-partitioned and sorted by the order keys instead; every row
records its partition and its position inside that partition; that tagging is
written once as a table in the shared scratch folder, which fixes it against
recomputation after a lost executor; then a table with one row per partition
turns partition sizes into offsets. Its size is bounded by the number of
partitions, so broadcasting it is safe at any data size.

Range partitioning splits a hot key only if the keys distinguish its rows, so
callers should end the order with a unique column when one exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseline.session import scratch_path

_PART = "__part"
_LOCAL = "__local"
_OFFSET = "__offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in its low 33 bits


def _named(c: str) -> Column:
    """A column by its exact name, even when the name holds dots or backticks."""
    escaped = c.replace("`", "``")
    return F.col(f"`{escaped}`")


def _order_column(c: Column | str) -> Column:
    # Ascending with NULLs first is Spark's default ascending order.
    return _named(c).asc_nulls_first() if isinstance(c, str) else c


def _freeze_in_order(
    df: DataFrame, order_by: Sequence[Column | str], columns: list[str], label: str, range_keys: int | None = None
) -> DataFrame:
    """Sort, tag each row with (partition, index inside partition) and write the result once."""
    spark = df.sparkSession
    keys = [_order_column(c) for c in order_by]
    tagged = df.repartitionByRange(*keys[:range_keys]).sortWithinPartitions(*keys).select(
        *[_named(c) for c in columns],
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias(_LOCAL),
    )
    path = scratch_path(spark, label)
    tagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _partition_offsets(frozen: DataFrame, amount: Column) -> DataFrame:
    """One row per partition: the total ``amount`` of all partitions before it."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return (
        frozen.groupBy(_PART)
        .agg(amount.alias("__total"))
        .select(_PART, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias(_OFFSET))
    )


def assign_ordered_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    label: str = "ordered_id",
    materialize: bool = False,
    range_keys: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N (BIGINT, no gaps) following ``order_by`` ascending, NULLs first.

    Strings compare by UTF-8 bytes and NaN sorts after every number, as in any
    Spark sort. Rows tied on every key receive consecutive numbers in an
    arbitrary order, so the keys should make rows unique unless tied rows are
    identical. The result does not depend on how the input is partitioned.

    ``range_keys`` limits how many leading keys deal rows to tasks; those keys
    are sampled on the driver, so long text should come after them. Rows equal
    in all of them share a task. ``keep`` names the columns to return (default: all).

    With ``materialize`` the numbered rows are written too, so tables read
    many times (dimensions) are plain scans whose size is known from metadata.
    """
    columns = [c for c in (keep or df.columns) if c != name]
    frozen = _freeze_in_order(df, order_by, columns, label, range_keys)
    offsets = _partition_offsets(frozen, F.count(F.lit(1)))
    numbered = frozen.join(F.broadcast(offsets), _PART).select(
        *[_named(c) for c in columns], (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("bigint").alias(name)
    )
    return _written(numbered, f"{label}_numbered") if materialize else numbered


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new scratch folder and return a scan of it."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def assign_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: str,
    name: str,
    *,
    label: str = "running_total",
    materialize: bool = False,
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one in ``order_by`` order.

    Used on aggregated tables (a value and its multiplicity), where it turns
    multiplicities into rank ranges. The order should be unique. The running
    sum inside a partition is a window over partitions that range
    partitioning has already balanced. With ``materialize`` the result is
    written once, for callers that read it several times.
    """
    columns = [c for c in df.columns if c != name]
    frozen = _freeze_in_order(df, order_by, columns, label)
    offsets = _partition_offsets(frozen, F.sum(_named(weight)))
    inside = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        frozen.withColumn("__inside", F.sum(_named(weight)).over(inside))
        .join(F.broadcast(offsets), _PART)
        .select(*[_named(c) for c in columns], (F.col(_OFFSET) + F.col("__inside")).alias(name))
    )
    return _written(totals, f"{label}_totals") if materialize else totals


def assign_position(df: DataFrame, position: str, name: str) -> DataFrame:
    """Number rows 1..N in ascending order of a unique position column (file order).

    A DataFrame has no row order of its own; ``position`` (a line number or
    byte offset recorded at the scan) stands for it and must be unique and
    non-NULL. Only the position column is sorted and written, so wide rows
    are not moved by the numbering; the numbers are joined back on the position.
    """
    positions = assign_ordered_id(df.select(_named(position)), [position], name, label="position")
    return df.join(positions.withColumnRenamed(position, "__position"), _named(position) == F.col("__position"), "inner").drop(
        "__position"
    )

"""Combining one-row aggregates into one row without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*aggregates: DataFrame, value_type: str = "bigint") -> DataFrame:
    """One row holding every column of the given one-row aggregates (names must be distinct).

    Each aggregate becomes one row of a union, with NULL in the others' columns,
    and a global aggregate folds the rows, so no input is computed twice.
    """
    names = [c for df in aggregates for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat across aggregates: {names}")
    rows = [df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(value_type).alias(n) for n in names]) for df in aggregates]
    return reduce(DataFrame.unionAll, rows).agg(*[F.max(n).alias(n) for n in names])

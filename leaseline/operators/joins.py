"""Joins of a large table to a lookup table whose size is measured first.

A lookup side is broadcast only after its row count is known to be under a
limit and its estimated size (rows times a width taken from its schema) is
under a byte limit. Above either limit the join shuffles: the lookup rows are
copied once per salt value while each large-side row picks one salt from a
hash of its own columns, so a key that holds a third of the large table
spreads over ``salts`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline import settings

_SALT = "__salt"


def row_count(df: DataFrame) -> int:
    """Exact row count (a metadata read for Parquet tables that were just written)."""
    return df.count()


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough in-memory width of one row from its schema (text counted at 32 bytes)."""
    widths = {"string": 32, "binary": 32, "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4}
    return sum(widths.get(f.dataType.simpleString(), 8) for f in df.schema.fields) + 16


def lookup_join(
    large: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    lookup_rows: int | None = None,
    broadcast_limit: int = settings.BROADCAST_ROW_LIMIT,
    byte_limit: int = settings.BROADCAST_BYTE_LIMIT,
    salts: int = settings.JOIN_SALTS,
    salt_from: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``lookup`` on columns of equal names with plain equality.

    NULL keys never match. ``lookup_rows`` may pass a count already known;
    otherwise it is counted. ``salt_from`` names large-side columns hashed to
    choose a salt (default: all join keys plus every other column).
    """
    if how not in ("left", "inner"):
        raise ValueError(f"lookup_join supports left and inner joins, not {how!r}")
    n = row_count(lookup) if lookup_rows is None else lookup_rows
    if n <= broadcast_limit and n * estimated_row_bytes(lookup) <= byte_limit:
        return large.join(F.broadcast(lookup), list(on), how)
    hashed: list[Column] = [F.col(c) for c in (salt_from or large.columns)]
    salted_large = large.withColumn(_SALT, F.pmod(F.xxhash64(*hashed), F.lit(salts)))
    salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_lookup, [*on, _SALT], how).drop(_SALT)

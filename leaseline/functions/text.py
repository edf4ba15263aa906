"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_words(c: Column | str) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    Words are delimited by single spaces only, so ``duplex/semi-detached``
    becomes ``Duplex/semi-detached`` and ``o'neil`` becomes ``O'neil``.
    """
    return F.initcap(_col(c))


def missing(c: Column | str, dtype: DataType | None = None) -> Column:
    """True where a value is missing: NULL, or NaN for floating columns."""
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()

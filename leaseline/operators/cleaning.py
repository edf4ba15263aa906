"""Row-level cleaning operators: projections, renames, text normalisation, parsing and filters.

All of them are narrow: each row is transformed or kept on its own, so they
fuse into one code-generated stage with the scan and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.functions import (
    dollar_amount,
    first_digit_run,
    text_to_count,
    text_to_double,
    title_words,
    trim_spaces,
)
from leaseline.operators.joins import lookup_join


def select_rename(
    df: DataFrame,
    columns: Sequence[str] = tuple(settings.FEED_ADVERT_COLUMNS[2:]),
    mapping: Mapping[str, str] = settings.FEED_RENAMES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep ``columns`` in the given order, renaming those in ``mapping``; drop all others.

    The thirteen advert columns cleaning uses are the default. Columns named
    in ``keep`` (such as the file position) are carried unchanged in front.
    """
    return df.select(*keep, *[F.col(c).alias(mapping.get(c, c)) for c in columns])


def drop_rename(
    df: DataFrame,
    drop: Sequence[str] = settings.DROPPED_FEED_COLUMNS,
    mapping: Mapping[str, str] = settings.FEED_RENAMES,
) -> DataFrame:
    """Drop ``drop`` and rename per ``mapping``, keeping every other column in place.

    Fails when a column to drop is absent, so a changed feed layout is noticed.
    """
    absent = [c for c in drop if c not in df.columns]
    if absent:
        raise ValueError(f"columns to drop are missing: {absent}")
    kept = [c for c in df.columns if c not in set(drop)]
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in kept])


# How production cleaning re-cases each text column.
DEFAULT_TEXT_STYLES: dict[str, str] = {
    "property_type": "lower",
    "suburb": "title",
    "state": "upper",
    "agency_name": "title",
    "amenities": "keep",
    "listing_description": "keep",
}

_STYLES = {
    "lower": F.lower,
    "upper": F.upper,
    "title": title_words,
    "keep": lambda c: c,
}


def normalize_text(df: DataFrame, styles: Mapping[str, str] = DEFAULT_TEXT_STYLES) -> DataFrame:
    """Trim U+0020 from both ends of each column, then re-case it by its style.

    Styles: ``lower``, ``upper``, ``title`` (first character of each
    space-separated word upper-case, the rest lower-case) or ``keep``.
    NULL stays NULL; all-space text becomes the empty string.
    """
    return df.withColumns({c: _STYLES[style](trim_spaces(c)) for c, style in styles.items()})


def map_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values found in ``mapping``; other values (and NULL) pass through.

    Pairs that map a value to itself change nothing and are left out of the
    expression, so the identity mapping adds no work to the plan.
    """
    pairs = [(k, v) for k, v in mapping.items() if k != v]
    if not pairs:
        return df
    expr = None
    for key, value in pairs:
        cond = F.col(column) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(column, expr.otherwise(F.col(column)))


def map_state_aliases(
    df: DataFrame,
    aliases: DataFrame,
    column: str = "state",
    *,
    alias_column: str = "alias",
    code_column: str = "state_code",
) -> DataFrame:
    """Recode ``column`` to the code of the alias row equal to it; unknown values pass through.

    The alias table is joined by exact equality after its size is measured;
    it is broadcast when small, as a table of spellings always is.
    """
    # An alias listed twice keeps its smallest code, so the result never depends on partitioning.
    lookup = aliases.groupBy(F.col(alias_column).alias("__alias")).agg(F.min(code_column).alias("__code"))
    keyed = df.withColumn("__alias", F.col(column))
    joined = lookup_join(keyed, lookup, ["__alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("__code"), F.col(column))).select(*df.columns)


def fill_blank(df: DataFrame, column: str = "amenities", default: str = settings.UNKNOWN_AMENITIES) -> DataFrame:
    """Replace NULL or empty text with ``default``; run after trimming so all-space text counts as empty."""
    return df.withColumn(column, F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(default)))


def fill_null(df: DataFrame, column: str = "amenities", default: str = settings.UNKNOWN_AMENITIES) -> DataFrame:
    """Replace only NULL with ``default``; blank and padded text stay as they are."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))


def parse_price(df: DataFrame, column: str = "price_aud", mode: str = "first_digits") -> DataFrame:
    """Parse displayed weekly rent text into an INT.

    ``first_digits`` (production): the first run of digits, so ``$1,200 pw``
    gives 1. ``amount``: the first ``$`` amount with thousands commas, falling
    back to the first digit run. Text without digits, or beyond INT, is NULL.
    """
    parsers = {"first_digits": first_digit_run, "amount": dollar_amount}
    if mode not in parsers:
        raise ValueError(f"unknown price mode {mode!r}; expected one of {sorted(parsers)}")
    return df.withColumn(column, parsers[mode](F.col(column)))


# Production numeric conversions: counts truncate toward zero, coordinates stay decimal.
DEFAULT_NUMERIC_TYPES: dict[str, str] = {
    "bedrooms": "count",
    "bathrooms": "count",
    "parking_spaces": "count",
    "latitude": "double",
    "longitude": "double",
}


def cast_numeric(df: DataFrame, types: Mapping[str, str] = DEFAULT_NUMERIC_TYPES) -> DataFrame:
    """Convert text columns to numbers without raising: ``count`` to INT via DOUBLE, ``double`` to DOUBLE."""
    converters = {"count": text_to_count, "double": text_to_double}
    return df.withColumns({c: converters[kind](F.col(c)) for c, kind in types.items()})


def filter_allowed(
    df: DataFrame, column: str = "property_type", values: Iterable[str] = settings.ACCEPTED_PROPERTY_TYPES
) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; NULL is dropped."""
    return df.filter(F.col(column).isin(list(values)))


def filter_upper_bounds(df: DataFrame, limits: Mapping[str, float] = settings.ROOM_LIMITS) -> DataFrame:
    """Keep rows with each column at most its limit; NULL fails the comparison and is dropped."""
    cond = None
    for c, limit in limits.items():
        term = F.col(c) <= F.lit(limit)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def filter_required(df: DataFrame, columns: Sequence[str] = settings.REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every column is non-NULL; blank text counts as present."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def display_case(df: DataFrame, column: str = "property_type") -> DataFrame:
    """Give a lower-case type its display case: first character of each space-separated word upper-case."""
    return df.withColumn(column, title_words(F.col(column)))

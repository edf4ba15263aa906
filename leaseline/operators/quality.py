"""Quality gates and column tests.

Each check returns a small report DataFrame with a ``passed`` column; one
aggregate over the table computes all counts of a check. :func:`enforce`
turns a report into a gate: it raises :class:`GateFailure`, naming the first
failed check in declared order, after the report has been computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from leaseline import settings
from leaseline.operators.combine import one_row


class GateFailure(ValueError):
    """A quality gate failed; ``report`` holds the collected report rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def enforce(
    report: DataFrame,
    name_column: str,
    order: Sequence[str] | None = None,
    what: str = "check",
    passed_column: str = "passed",
    name_all: bool = False,
) -> list:
    """Collect a (small) report and raise on the first failed row (or on all, with ``name_all``).

    ``order`` lists check names in the order they are declared; without it
    the report's own row order is used. Returns the collected rows when all pass.
    """
    rows = report.collect()
    if order is not None:
        rank = {name: i for i, name in enumerate(order)}
        rows = sorted(rows, key=lambda r: rank.get(r[name_column], len(rank)))
    failed = [r[name_column] for r in rows if not r[passed_column]]
    if failed:
        raise GateFailure(f"{what} failed: {failed if name_all else failed[0]}", rows)
    return rows


def check_non_empty(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns`` and ``passed`` = both above zero."""
    n_columns = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(n_columns).cast("int").alias("columns"),
        ((F.col("rows") > 0) & F.lit(n_columns > 0)).alias("passed"),
    )


def check_columns(df: DataFrame, expected: Sequence[str] = settings.FEED_ADVERT_COLUMNS) -> DataFrame:
    """One row per expected column: ``column_name`` and ``present`` (exact, case-sensitive name match).

    Extra columns are ignored. The report comes from the table's schema, so
    it costs no scan. ``enforce(report, "column_name", passed_column="present",
    name_all=True)`` fails naming every missing column.
    """
    have = set(df.columns)
    spark = df.sparkSession
    return spark.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(c in have).alias("present"),
                        F.lit(i).alias("__i"),
                    )
                    for i, c in enumerate(expected)
                ]
            )
        )
    ).select("column_name", "present")


def missing_columns(df: DataFrame, expected: Sequence[str]) -> list[str]:
    return [c for c in expected if c not in df.columns]


def require_columns(df: DataFrame, expected: Sequence[str]) -> None:
    """Raise, naming every missing column, when any expected column is absent."""
    absent = missing_columns(df, expected)
    if absent:
        raise GateFailure(f"missing expected columns: {absent}")


# Business rules of the warehouse rows, in the order they are checked:
# (rule name, condition of a violating row). A NULL comparison is no violation.
def business_rules() -> list[tuple[str, Column]]:
    def nan_or_null(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    return [
        ("price_not_positive", F.col("price_aud") <= 0),
        ("bedrooms_over_8", F.col("bedrooms") > settings.ROOM_LIMITS["bedrooms"]),
        ("parking_over_5", F.col("parking_spaces") > settings.ROOM_LIMITS["parking_spaces"]),
        ("missing_coordinates", nan_or_null("latitude") | nan_or_null("longitude")),
    ]


BUSINESS_RULE_ORDER = ("price_not_positive", "bedrooms_over_8", "parking_over_5", "missing_coordinates")


def check_business_rules(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` (rows violating it) and ``passed``."""
    rules = list(rules or business_rules())
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__v{i}") for i, (_, cond) in enumerate(rules)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(f"__v{i}").alias("violations"),
                        (F.col(f"__v{i}") == 0).alias("passed"),
                    )
                    for i, (name, _) in enumerate(rules)
                ]
            )
        )
    )


def check_volume(raw: DataFrame, clean: DataFrame, max_removal_pct: float = settings.MAX_REMOVAL_PCT) -> DataFrame:
    """One row comparing raw lines with clean rows.

    ``pct_removed`` = removed / raw x 100, unrounded, NULL when raw is 0.
    ``passed`` needs clean rows and a percent not above the limit (the limit itself passes).
    """
    both = one_row(raw.agg(F.count(F.lit(1)).alias("raw_rows")), clean.agg(F.count(F.lit(1)).alias("clean_rows")))
    return volume_report(both, max_removal_pct)


def volume_report(both: DataFrame, max_removal_pct: float = settings.MAX_REMOVAL_PCT) -> DataFrame:
    """The volume gate row from one row of ``raw_rows`` and ``clean_rows`` counts."""
    pct = F.try_divide((F.col("raw_rows") - F.col("clean_rows")).cast("double"), F.col("raw_rows").cast("double")) * 100
    return both.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        pct.alias("pct_removed"),
    ).withColumn(
        "passed",
        F.coalesce(
            (F.col("clean_rows") > 0) & F.col("pct_removed").isNotNull() & (F.col("pct_removed") <= F.lit(max_removal_pct)),
            F.lit(False),
        ),
    )


def check_not_null(df: DataFrame, columns: Sequence[str], *, count: str = "null_rows") -> DataFrame:
    """One row per column: ``column_name``, rows where it is NULL (NaN is a value) and ``passed``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"__n{i}").alias(count),
                        (F.col(f"__n{i}") == 0).alias("passed"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def _exact_text(df: DataFrame, c: str) -> Column:
    """A value as text that is equal exactly when the values are equal (used to test several columns at once).

    Text becomes its SHA-256 digest, so long descriptions are not shuffled.
    """
    col = F.col(c)
    if isinstance(df.schema[c].dataType, StringType):
        return F.sha2(col.cast("binary"), 256)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 equals 0.0
    return col.cast("string")


def check_unique(df: DataFrame, columns: Sequence[str], *, count: str = "duplicate_values") -> DataFrame:
    """One row per column: distinct non-NULL values that occur in two or more rows, and ``passed``.

    All columns are tested in one shuffle: the table is unpivoted to
    (column, value) and counted with partial aggregation, so a value held by
    a third of the rows is reduced map-side.
    """
    columns = list(columns)
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _exact_text(df, c).alias("value")) for c in columns]))
    ).filter(F.col("value").isNotNull())
    repeated = (
        values.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("__d"))
    )
    names = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("__i")) for i, c in enumerate(columns)]))
    )
    # One row per tested column on each side.
    return names.join(F.broadcast(repeated), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("__d"), F.lit(0)).cast("bigint").alias(count),
        (F.coalesce(F.col("__d"), F.lit(0)) == 0).alias("passed"),
    )

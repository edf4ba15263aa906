"""Profiles of a table: shape, frequencies, missing values and summary statistics.

Each profile is one lazy DataFrame. Per-column results are computed by a
single aggregate over the table whose one-row result is turned into one row
per column, so a profile of many columns costs one scan. Frequencies group
with partial aggregation, so a hot value is counted map-side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.functions import missing
from leaseline.operators.ordering import assign_running_total


def _rows_per_column(agg_row: DataFrame, fields: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per column, in the given order."""
    structs = [F.struct(*[expr.alias(name) for name, expr in values]) for _, values in fields]
    return agg_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (BIGINT) and ``columns`` (INT) of the table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns")
    )


def value_counts(df: DataFrame, column: str, name: str | None = None, count: str = "listings", drop_null: bool = True) -> DataFrame:
    """Frequency of each exact value of ``column``, largest first, then by value (UTF-8 byte order)."""
    values = df.filter(F.col(column).isNotNull()) if drop_null else df
    out = name or column
    return (
        values.groupBy(F.col(column).alias(out))
        .agg(F.count(F.lit(1)).alias(count))
        .orderBy(F.col(count).desc(), F.col(out).asc_nulls_first())
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values or tuples of ``columns``; NULL is a value like any other."""
    return df.select(*columns).distinct()


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, *, nan_is_missing: bool = False, name: str = "missing") -> DataFrame:
    """One row per column: ``column_name`` and the number of missing values.

    Missing means NULL, plus NaN for floating columns when ``nan_is_missing``.
    Text such as 'NaN' or all spaces is a value.
    """
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    counts = df.agg(
        *[
            F.count_if(missing(c, types[c] if nan_is_missing else None)).alias(f"__m{i}")
            for i, c in enumerate(columns)
        ]
    )
    return _rows_per_column(
        counts,
        [(c, [("column_name", F.lit(c)), (name, F.col(f"__m{i}"))]) for i, c in enumerate(columns)],
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name``, lower-case SQL ``data_type`` and ``missing``.

    Missing counts NULL, and NaN for floating columns. Informational: it never fails.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(missing(f.name, f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)])
    return _rows_per_column(
        counts,
        [
            (
                f.name,
                [
                    ("position", F.lit(i + 1).cast("int")),
                    ("column_name", F.lit(f.name)),
                    ("data_type", F.lit(f.dataType.simpleString().lower())),
                    ("missing", F.col(f"__m{i}")),
                ],
            )
            for i, f in enumerate(fields)
        ],
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def _as_double(df: DataFrame, c: str) -> Column:
    """A numeric column as DOUBLE with NaN turned into NULL, so NaN counts as missing."""
    value = F.col(c).cast("double")
    return F.when(~F.isnan(value), value)


def _null_safe_on(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """Null-safe equality of ``columns`` with the renamed group ``keys`` of the other side."""
    cond = F.lit(True)
    for c, k in zip(columns, keys):
        cond = cond & F.col(c).eqNullSafe(F.col(k))
    return cond


def quantile_labels(probabilities: Sequence[float]) -> list[str]:
    """Column names for probabilities (0.25 gives p25, 0.995 gives p99_5); they must be distinct."""
    labels = []
    for p in probabilities:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability out of range: {p}")
        text = f"{p * 100:.6f}".rstrip("0").rstrip(".")
        labels.append("p" + text.replace(".", "_"))
    if len(set(labels)) != len(labels):
        raise ValueError(f"probabilities repeat: {list(probabilities)}")
    return labels


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    *,
    label: str = "quantiles",
    weight: str | None = None,
) -> DataFrame:
    """Per group: exact quantiles of ``value`` with linear interpolation between order statistics.

    NULL and NaN values are ignored; groups with no value are absent. On
    1, 2, 3, 4 the quartiles are 1.75, 2.5, 3.25. Nothing holds a group in
    one task: values are counted per distinct value (map-side, so a group
    holding a third of the rows shrinks to its distinct values), the counts
    become rank ranges through a distributed running total, and each group's
    needed ranks (two per probability) are picked by a join on the group.
    Group keys match NULL to NULL. With ``weight``, a row stands for that many
    equal ones.
    """
    groups = list(groups)
    labels = quantile_labels(probabilities)
    rows = F.col(weight) if weight else F.lit(1)
    values = df.select(*groups, _as_double(df, value).alias("__v"), rows.alias("__w")).filter(F.col("__v").isNotNull())
    histogram = values.groupBy(*groups, "__v").agg(F.sum("__w").alias("__w"))
    cumulative = assign_running_total(histogram, [*groups, "__v"], "__w", "__through", label=label, materialize=True)
    # Per group: where its ranks start in the running total, and how many values it has.
    # Group keys are renamed on the derived side so each join names its columns unambiguously.
    keys = [f"__key{i}" for i in range(len(groups))]
    spans = cumulative.groupBy(*groups).agg(
        F.min(F.col("__through") - F.col("__w")).alias("__start"), F.sum("__w").alias("__n")
    ).select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], "__start", "__n")
    # One row per group: broadcast when the count is within the lookup limit, so
    # a group's values never have to meet in one task; otherwise join by key.
    small = spans.count() <= settings.BROADCAST_ROW_LIMIT // (2 * len(labels) or 1)
    spans_side = F.broadcast(spans) if small else spans
    ranked = cumulative.join(spans_side, _null_safe_on(groups, keys)).select(
        *groups,
        "__v",
        (F.col("__through") - F.col("__w") - F.col("__start")).alias("__first"),
        (F.col("__through") - F.col("__start") - 1).alias("__last"),
    )
    needed = spans.select(
        *keys,
        F.inline(
            F.array(*[F.struct(F.lit(q).alias("__q"), ((F.col("__n") - 1) * F.lit(p)).alias("__pos")) for q, p in zip(labels, probabilities)])
        ),
    ).select(
        *keys,
        "__q",
        (F.col("__pos") - F.floor("__pos")).alias("__frac"),
        F.inline(F.array(
            F.struct(F.lit("lo").alias("__side"), F.floor("__pos").alias("__rank")),
            F.struct(F.lit("hi").alias("__side"), F.ceil("__pos").alias("__rank")),
        )),
    )
    picked = ranked.join(
        F.broadcast(needed) if small else needed,
        _null_safe_on(groups, keys) & F.col("__rank").between(F.col("__first"), F.col("__last")),
    ).select(*groups, "__q", "__frac", "__side", "__v")
    interpolated = (
        picked.groupBy(*groups, "__q")
        .agg(
            F.max(F.when(F.col("__side") == "lo", F.col("__v"))).alias("__lo"),
            F.max(F.when(F.col("__side") == "hi", F.col("__v"))).alias("__hi"),
            F.max("__frac").alias("__frac"),
        )
        .select(
            *groups,
            "__q",
            # At an exact rank (or equal neighbours) the value itself, so infinities stay infinite.
            F.when((F.col("__frac") == 0) | (F.col("__lo") == F.col("__hi")), F.col("__lo"))
            .otherwise(F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__frac"))
            .alias("__x"),
        )
    )
    return interpolated.groupBy(*groups).agg(
        *[F.max(F.when(F.col("__q") == q, F.col("__x"))).alias(q) for q in labels]
    )


def describe_numeric(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: count, mean, sample std, min, exact interpolated quantiles, max.

    NULL and NaN are missing. Moments come from one aggregate over the table;
    quantiles from :func:`exact_quantiles` over the table unpivoted to
    (column, value), so every column shares one histogram and one sort.
    """
    columns = list(columns)
    labels = quantile_labels(probabilities)
    moments = df.agg(
        *[
            expr.alias(f"__{stat}{i}")
            for i, c in enumerate(columns)
            for stat, expr in (
                ("count", F.count(_as_double(df, c))),
                ("mean", F.avg(_as_double(df, c))),
                ("std", F.stddev_samp(_as_double(df, c))),
                ("min", F.min(_as_double(df, c))),
                ("max", F.max(_as_double(df, c))),
            )
        ]
    )
    stats = _rows_per_column(
        moments,
        [
            (
                c,
                [("column_name", F.lit(c))]
                + [(stat, F.col(f"__{stat}{i}")) for stat in ("count", "mean", "std", "min", "max")],
            )
            for i, c in enumerate(columns)
        ],
    )
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    )
    quantiles = exact_quantiles(values, ["column_name"], "value", probabilities)
    # One row per profiled column on each side.
    return stats.join(F.broadcast(quantiles), "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        *labels,
        "max",
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL ``count``, ``distinct`` values (exact text), most frequent value ``top`` and its ``freq``.

    Ties for the most frequent value go to the smallest value in UTF-8 byte
    order. Every aggregate is partial, so a hot value costs one row per task.
    """
    columns = list(columns)
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    ).filter(F.col("value").isNotNull())
    frequencies = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = frequencies.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    names = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("__i")) for i, c in enumerate(columns)]))
    )
    # One row per profiled column on each side.
    return names.join(F.broadcast(summary), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.col("top.value").alias("top"),
        (-F.col("top.neg")).cast("bigint").alias("freq"),
    )


def approx_distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.01, *, rows: str = "listings", estimate: str = "suburbs") -> DataFrame:
    """Per group: exact row count and a HyperLogLog++ estimate of distinct non-NULL values.

    ``rsd`` is the relative standard deviation of the estimate; the sketch
    state is a few kilobytes per group whatever the group's size.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(rows),
        F.approx_count_distinct(column, rsd).cast("bigint").alias(estimate),
    )


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    column: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
    *,
    rows: str = "rows",
) -> DataFrame:
    """Per group: row count and approximate quantiles (values that occur in the group).

    The rank error is at most rows / ``accuracy``; the sketch is bounded by
    ``accuracy`` whatever the group's size, so a hot group is cheap.
    """
    labels = quantile_labels(probabilities)
    summary = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(rows),
        F.percentile_approx(column, list(probabilities), accuracy).alias("__q"),
    )
    return summary.select(
        group,
        rows,
        *[F.col("__q")[i].cast("bigint").alias(label) for i, label in enumerate(labels)],
    )

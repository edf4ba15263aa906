"""Rents over time: stored daily summaries for quartiles of any period, and an index of comparable homes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.operators.reports import utc_month
from leaseline.session import scratch_path
from leaseline.sources.catalog import replace_table

# Prices that a summary keeps at its widest level: ranks are then off by about 0.3 % at most in 99 of 100 cases.
SUMMARY_SIZE = 1000
KIND = ("state", "suburb", "property_type", "bedrooms")


def store_rent_summaries(lines: DataFrame, database: str, table: str) -> DataFrame:
    """Store one summary of ``price_aud`` for each state and UTC day of ``scraped_at``; return the table.

    Columns: ``state``, ``day``, ``listings`` and ``prices``, a quantile sketch that
    stays under a fixed size however many lines a day has. All states of a day are
    stored together: days found in ``lines`` replace their earlier summaries, other
    days stay. Lines without a price or capture time take no part.
    """
    spark = lines.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    path = scratch_path(spark, "rent_summaries")
    lines.where("price_aud IS NOT NULL AND scraped_at IS NOT NULL").groupBy("state", day.alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_bigint(F.col("price_aud").cast("bigint"), SUMMARY_SIZE).alias("prices")
    ).write.parquet(path)
    summaries = new = spark.read.parquet(path)
    if spark.catalog.tableExists(f"{database}.{table}"):
        summaries = new.unionByName(spark.table(f"{database}.{table}").join(new.select("day").distinct(), "day", "left_anti"))
    return replace_table(summaries, database, table)


def rent_quartiles(summaries: DataFrame, *periods: Column) -> DataFrame:
    """Listings and rent quartiles per state and period, from stored summaries alone.

    ``periods`` name the periods that a ``day`` belongs to; by default its month
    (``2026-03``) and its year (``2026``). Quartiles are prices that occur.
    """
    periods = periods or (F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"))
    merged = summaries.select("*", F.explode(F.array(*periods)).alias("period")).groupBy("state", "period").agg(
        F.sum("listings").alias("listings"), F.kll_merge_agg_bigint("prices", SUMMARY_SIZE).alias("prices")
    )
    quartile = lambda p: F.kll_sketch_get_quantile_bigint("prices", F.lit(p)).cast("int")
    return merged.select("state", "period", "listings", *(quartile(p / 100).alias(f"p{p}") for p in (25, 50, 75)))


def like_for_like_index(lines: DataFrame, kind: Sequence[str] = KIND) -> DataFrame:
    """Rent level of each state and month against the state's first month (100), for homes of the same kind.

    ln(price) is explained by an effect of the kind and one of the month, by
    least squares over all lines of a state. Returns ``state``, ``month``,
    ``listings`` and ``rent_index``, NULL for months that no chain of kinds links
    with the first one. Lines without a positive price or a capture time take no
    part; NULL is a value of a kind like any other.

    Taking out the kinds leaves one small system of equations per state, with a
    row for each month. Spark sums its entries over all kinds; each state's system
    is then solved in one call.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "rent_index")
    priced = lines.where("price_aud > 0 AND scraped_at IS NOT NULL").withColumn("month", F.unix_date(utc_month(F.col("scraped_at"))))
    priced.groupBy(*kind, "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price_aud")).alias("total")).write.parquet(path)
    cells = spark.read.parquet(path)

    # A kind seen in one month only says nothing about changes.
    kinds = cells.groupBy(*kind).agg(
        F.collect_list(F.struct("month", "n", "total")).alias("months"), F.sum("n").alias("lines"), (F.sum("total") / F.sum("n")).alias("mean")
    ).where(F.size("months") > 1)
    per_month = kinds.select("state", "months", "lines", "mean", F.inline("months"))
    right = per_month.select("state", "month", F.col("month").alias("other"), F.col("n").cast("double").alias("weight"), (F.col("total") - F.col("n") * F.col("mean")).alias("excess"))
    shared = per_month.select("state", "month", "n", "lines", F.explode("months").alias("o")).select(
        "state", "month", F.col("o.month").alias("other"), (-F.col("n") * F.col("o.n") / F.col("lines")).alias("weight"), F.lit(0.0).alias("excess")
    )
    counted = cells.select("state", "month", F.col("month").alias("other"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("excess"), "n")
    entries = right.unionByName(shared).withColumn("n", F.lit(0).cast("bigint")).unionByName(counted)
    system = entries.groupBy("state", "month", "other").agg(*(F.sum(c).alias(c) for c in ("weight", "excess", "n")))
    solved = system.groupBy("state").applyInPandas(_solve_months, "state string, month int, listings bigint, rent_index double")
    return solved.withColumns({"month": F.date_from_unix_date("month"), "rent_index": F.nanvl("rent_index", F.lit(None).cast("double"))})


def _solve_months(system: pd.DataFrame) -> pd.DataFrame:
    """Index of each month of one state from the summed entries of its equations."""
    own = system[system.month == system.other].sort_values("month")
    months = own.month.to_numpy()
    weights = np.zeros((len(months), len(months)))
    weights[np.searchsorted(months, system.month), np.searchsorted(months, system.other)] = system.weight
    linked = np.arange(len(months)) == 0
    while (more := linked | (weights[linked] < 0).any(axis=0)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked)[1:]
    index = np.where(np.arange(len(months)) == 0, 100.0, np.nan)
    index[free] = 100 * np.exp(np.linalg.solve(weights[np.ix_(free, free)], own.excess.to_numpy()[free]))
    return pd.DataFrame({"state": own.state, "month": months, "listings": own.n, "rent_index": index})

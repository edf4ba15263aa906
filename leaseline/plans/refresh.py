"""A refresh of the warehouse that finishes on dirty feeds.

Listings that would break a gate or the load are set aside with their reasons
instead of stopping the run. The rest replaces the warehouse table, but only if
nearly all of the feed can be loaded; otherwise the table stays as it is.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import star
from leaseline.operators.quality import GateFailure
from leaseline.plans import jobs
from leaseline.plans.cleaning import clean_rows, number_listings
from leaseline.session import scratch_path
from leaseline.sources.files import write_parquet

log = logging.getLogger(__name__)


def _no_number(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def quarantine_reasons() -> Column:
    """Why a clean listing cannot be loaded, as a list of names; empty for good ones."""
    rules = {
        "price_not_positive": F.col("price_aud") <= 0,
        "bathrooms_missing": F.col("bathrooms").isNull(),
        "latitude_missing": _no_number("latitude"),
        "longitude_missing": _no_number("longitude"),
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))


@dataclass
class MarketRefresh:
    """Row counts of a refresh, whether it replaced the table, the failed model tests and the models."""

    feed_rows: int
    cleaned_rows: int
    quarantined_rows: int
    loaded_rows: int
    models: star.StarSchema
    failed_tests: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.loaded_rows > 0 and not self.failed_tests


def market_refresh(
    feed: DataFrame,
    aliases: DataFrame | None,
    clean_path: str,
    quarantine_path: str,
    database: str,
    *,
    max_unloadable_pct: float = settings.MAX_REMOVAL_PCT,
) -> MarketRefresh:
    """Clean the feed, set bad listings aside, load the rest and rebuild the models.

    Stops before cleaning when feed columns are missing, naming all of them.
    States are recoded through ``aliases`` and prices read as dollar amounts. The
    folders are replaced: ``clean_path`` gets the loadable listings, numbered
    1..N, and ``quarantine_path`` the others with ``source_row`` and ``reasons``.
    The warehouse table keeps its earlier rows if nothing can be loaded or more
    than ``max_unloadable_pct`` % of all feed lines cannot; then ``loaded_rows`` is
    0. The models are built from the table as it is after the run, and tested.
    """
    spark = feed.sparkSession
    jobs.require_feed_columns(feed)
    staged = scratch_path(spark, "refresh")
    clean_rows(feed, aliases, price_mode="amount").withColumn("reasons", quarantine_reasons()).write.parquet(staged)
    cleaned = spark.read.parquet(staged)
    good = F.size("reasons") == 0
    write_parquet(cleaned.where(~good), quarantine_path)
    write_parquet(number_listings(cleaned.where(good)), clean_path)

    feed_rows, cleaned_rows, loadable = feed.count(), cleaned.count(), spark.read.parquet(clean_path).count()
    log.info("feed rows: %d, clean: %d, quarantined: %d", feed_rows, cleaned_rows, cleaned_rows - loadable)
    table = f"{database}.{settings.LOADED_TABLE}"
    replaces = loadable > 0 and 100 * (feed_rows - loadable) <= max_unloadable_pct * feed_rows
    if replaces:
        jobs.load_rentals_job(spark.read.parquet(clean_path), database)
    elif not spark.catalog.tableExists(table):
        raise GateFailure(f"{feed_rows - loadable} of {feed_rows} feed lines cannot be loaded, and there is no earlier table")
    else:
        log.warning("%d of %d feed lines cannot be loaded; the table keeps its rows", feed_rows - loadable, feed_rows)
    models = jobs.build_star_schema(spark.table(table), database, source_table=table)
    failed = [f"{t['model']}.{t['column_name']}.{t['test']}" for t in jobs.model_tests(models).collect() if not t["passed"]]
    return MarketRefresh(feed_rows, cleaned_rows, cleaned_rows - loadable, loadable if replaces else 0, models, failed)

"""A table of the listings that are on the market now, kept up to date from arriving feed files.

Adverts change: a line that equals an earlier one in everything but the
displayed price is a newer version of the same advert. The newest version
counts. If cleaning rejects it (the price became 'Under application', say), the
advert has no current listing.

Each batch of files leaves its versions in a log, without a shuffle. A run ends
by folding the log into the stored versions. Choosing the newest version
gives the same answer in any order and however often a line is taken in, so
neither the order of files nor a repeated batch matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators.dedup import row_digest
from leaseline.plans.cleaning import accepted, standardise_rows
from leaseline.functions import title_words
from leaseline.sources.catalog import publish_view, replace_table
from leaseline.streaming.feed_stream import start_on_arrival

# The columns that make lines versions of one advert.
IDENTITY: tuple[str, ...] = tuple(c for c in settings.FEED_ADVERT_COLUMNS if c != "price_display")
_BEFORE_ALL = "0001-01-01 00:00:00"


def advert_versions(lines: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Every line as a version of its advert.

    Columns: ``advert`` (a digest of its identity), ``seen_at`` (capture time; a
    missing one is the earliest), ``source_row`` and ``listing``, the clean values,
    or NULL where cleaning rejects the line. Prices are read as dollar amounts.
    """
    known = lines.withColumns(
        {"advert": row_digest(lines, IDENTITY), "seen_at": F.coalesce("scraped_at", F.lit(_BEFORE_ALL).cast("timestamp"))}
    )
    rows = standardise_rows(known, aliases, price_mode="amount", keep=("advert", "seen_at", "source_row"))
    values = F.struct(*((title_words(c) if c == "property_type" else F.col(c)).alias(c) for c in settings.CLEAN_VALUE_COLUMNS))
    return rows.select("advert", "seen_at", "source_row", F.when(accepted(), values).alias("listing"))


def newest(versions: DataFrame) -> DataFrame:
    """The latest version of each advert, of equal times the one with the greatest ``source_row``.

    Copies of one advert shrink in each task before they are shuffled.
    """
    latest = F.max_by(F.struct("seen_at", "source_row", "listing"), F.struct("seen_at", "source_row"))
    return versions.groupBy("advert").agg(latest.alias("latest")).select("advert", "latest.*")


def kept_batches(spark: SparkSession, log: str) -> DataFrame:
    """The number (``batch``) of every file in a log of versions, told by its folder; no version is read."""
    return spark.read.format("binaryFile").load(log).select("batch")


def update_current_listings(
    spark: SparkSession,
    landing: str,
    database: str,
    table: str,
    store: str,
    aliases: DataFrame | None = None,
    *,
    file_format: str = "csv",
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Take in the feed files that arrived under ``landing`` since the last run and bring ``database.table`` up to date.

    ``store`` is a folder on shared storage that belongs to this table: it holds
    the stream's checkpoint and the log of versions. The newest version of every
    advert is kept in the table ``<table>_versions``; ``table`` is a view of those
    that cleaning accepts, with ``source_row`` and the clean values. Files that
    lack feed columns stop the run before it changes the table.
    """
    log, versions = f"{store}/log", f"{table}_versions"

    def keep(lines: DataFrame, number: int) -> None:
        advert_versions(lines, aliases).write.mode("overwrite").parquet(f"{log}/batch={number}")

    start_on_arrival(
        spark, landing, f"{store}/checkpoint", keep, file_format=file_format, max_files_per_trigger=max_files_per_trigger
    ).awaitTermination()
    stored = f"{database}.{versions}"
    known = spark.table(stored) if spark.catalog.tableExists(stored) else None
    folded = None if known is None else known.select("through").first()  # the same in every row
    done = -1 if folded is None else folded["through"]
    last = kept_batches(spark, log).where(F.col("batch") > done).agg(F.max("batch")).first()[0]
    arrived = spark.read.parquet(log).where(F.col("batch") > done).drop("batch")
    if known is None or (last is not None and not arrived.isEmpty()):
        both = arrived if known is None else arrived.unionByName(known.drop("through"))
        replace_table(newest(both).withColumn("through", F.lit(last).cast("int")), database, versions)
    return publish_view(spark, database, table, f"SELECT source_row, listing.* FROM `{database}`.`{versions}` WHERE listing IS NOT NULL")

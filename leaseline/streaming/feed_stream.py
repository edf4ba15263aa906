"""Streaming cleaning and running suburb statistics over arriving feed files.

Both jobs follow a landing folder with Spark's file source, which records in
its checkpoint which files each micro-batch took. After a stop, a restart
with the same checkpoint continues with the files not yet committed, so no
line is lost or counted twice.

The columns of every arriving file are checked before its lines are read. A
file that lacks feed columns stops the stream, which names them; its batch is
not committed, so a corrected file is read by the next run.

* :func:`start_clean_feed_stream` writes the cleaned lines of each batch to a
  folder of their own, which a repeated batch replaces.
* :func:`start_suburb_price_stream` adds each batch to stored totals per suburb
  and state, and publishes the summary as a new version of a catalog table.

Results belong to one checkpoint: start over with new folders for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaseline import settings
from leaseline.plans.cleaning import clean_rows
from leaseline.sources.catalog import replace_table
from leaseline.sources.feed import OPTIONAL_COLUMNS, read_feed_files

# Columns of a streamed clean line: the file position and the thirteen clean values.
STREAM_COLUMNS: tuple[str, ...] = ("source_row",) + settings.CLEAN_VALUE_COLUMNS

# What Spark tells of a file; the content is never read from it.
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def start_on_arrival(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    apply: Callable[[DataFrame, int], None],
    *,
    file_format: str = "parquet",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = 1000,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> StreamingQuery:
    """Call ``apply(lines, batch number)`` with the feed lines of each batch of files arriving under ``landing``.

    ``landing`` is a folder or glob, ``file_format`` is ``parquet`` or ``csv``.
    ``available_now`` takes every file present at start and stops (a scheduled
    catch-up run); otherwise the query polls every ``interval``. After a failure
    a batch is repeated with the same number and files, so ``apply`` must
    replace what it wrote for that number. Lines have the feed table's columns, of
    which files may lack those that are ``optional``.
    """
    # By default Spark silently ignores files a week older than the newest one, which backfills and copies can be.
    files = spark.readStream.schema(_FILE_SCHEMA).format("binaryFile").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def take(batch: DataFrame, number: int) -> None:
        paths = sorted(row["path"] for row in batch.collect())  # names of files, not lines
        apply(read_feed_files(batch.sparkSession, paths, file_format, optional), number)

    writer = files.load(landing).select("path").writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def clean_stream(lines: DataFrame) -> DataFrame:
    """The per-line rules and filters of production cleaning on a stream (no ids: they rank the whole table)."""
    return clean_rows(lines).select(*STREAM_COLUMNS)


def start_clean_feed_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Start adding cleaned feed lines from ``landing`` to the Parquet folder ``output``.

    Each batch has a folder of its own there, so readers also see its number, as
    the column ``batch``. ``options`` are those of :func:`start_on_arrival`.
    """

    def write(lines: DataFrame, number: int) -> None:
        clean_stream(lines).write.mode("overwrite").parquet(f"{output}/batch={number}")

    return start_on_arrival(spark, landing, checkpoint, write, **options)


def suburb_price_totals(clean: DataFrame) -> DataFrame:
    """Running totals per (suburb, state): listings, priced listings, rent sum, min and max."""
    return clean.groupBy("suburb", "state").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count("price_aud").alias("priced_listings"),
        F.sum("price_aud").alias("price_sum"),
        F.min("price_aud").cast("bigint").alias("min_price"),
        F.max("price_aud").cast("bigint").alias("max_price"),
    )


def price_summary_from_totals(totals: DataFrame) -> DataFrame:
    """The suburb price summary from running totals: mean = rent sum / priced listings."""
    return totals.select(
        "suburb",
        "state",
        F.col("total_listings").cast("bigint").alias("total_listings"),
        (F.col("price_sum").cast("double") / F.col("priced_listings")).alias("avg_price"),
        "min_price",
        "max_price",
    )


def start_suburb_price_stream(
    spark: SparkSession, landing: str, database: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Start keeping per-suburb rent statistics of arriving lines in the catalog table ``database.table``.

    The totals after each batch (one row per suburb) are kept beside the
    checkpoint under the batch's number and made from those of the batch before,
    so a repeated batch counts once. The table is switched to a new version
    after each batch, so readers always see a whole snapshot. ``options`` are
    those of :func:`start_on_arrival`.
    """
    totals_after = lambda number: f"{checkpoint}/totals/{number}"

    def publish(lines: DataFrame, number: int) -> None:
        totals = suburb_price_totals(clean_stream(lines))
        if number:
            totals = totals.unionByName(lines.sparkSession.read.parquet(totals_after(number - 1))).groupBy("suburb", "state").agg(
                *(F.sum(c).alias(c) for c in ("total_listings", "priced_listings", "price_sum")),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
            )
        totals.write.mode("overwrite").parquet(totals_after(number))
        replace_table(price_summary_from_totals(lines.sparkSession.read.parquet(totals_after(number))), database, table)

    return start_on_arrival(spark, landing, checkpoint, publish, **options)

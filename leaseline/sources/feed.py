"""Reading feed lines: from a feed table or from delivered CSV files.

The feed is read by column name with every advert column as text. Nothing
is inferred: postcode '0800' keeps its zero, 'NA' and 'NaN' stay text, and
only an empty CSV field becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators.quality import GateFailure
from leaseline.schemas import FEED_TABLE_SCHEMA

# Columns that a delivered file may lack; lines of such a file have NULL there.
OPTIONAL_COLUMNS: tuple[str, ...] = ("source_file", "scraped_at")
HEADER_READERS = 16

# CSV options that round-trip text exactly: RFC 4180 quoting with doubled
# quotes, records spanning lines, and no trimming of padded fields.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_raw_listings(feed: DataFrame, position: str | None = "source_row") -> DataFrame:
    """Select the position and the fifteen advert columns by name, as text, in feed order.

    Other columns are ignored; a missing advert column raises an analysis error.
    """
    front = [F.col(position).cast("bigint").alias(position)] if position else []
    return feed.select(*front, *[F.col(c).cast("string").alias(c) for c in settings.FEED_ADVERT_COLUMNS])


def read_feed_csv(spark: SparkSession, path: str, *, infer: bool = False, multiline: bool = True) -> DataFrame:
    """Read headered feed CSV files (a file, folder or glob) with every advert column as text.

    ``infer=True`` lets Spark guess types instead, which turns postcode '0800'
    into 800. ``multiline=False`` makes large single-record-per-line files
    splittable; with quoted line breaks each file is read by one task, so
    parallelism then comes from the number of files.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multiline).lower()})
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    text_schema = ", ".join(
        f"`{c}` {'BIGINT' if c == 'source_row' else 'STRING'}" for c in header
    )
    # Every file's header must name the same columns in the same order;
    # otherwise the read fails instead of moving values between columns.
    return reader.option("enforceSchema", "false").schema(text_schema).csv(path)


def read_feed_files(
    spark: SparkSession, paths: Sequence[str], file_format: str = "parquet", optional: Sequence[str] = OPTIONAL_COLUMNS
) -> DataFrame:
    """Lines of delivered feed files (Parquet or headered CSV) in the feed table's columns.

    The columns of every file are looked at first. If any file lacks some that
    are not ``optional``, this raises, naming all of them: Spark would read them
    as NULL, and cleaning would then drop every line of the file. Files may
    order their columns differently and have more. A file without any column
    (an empty CSV file) has no lines.
    """
    reader = spark.read.options(**CSV_OPTIONS) if file_format == "csv" else spark.read

    def columns_of(path: str) -> tuple[str, ...]:
        return tuple(reader.format(file_format).load(path).columns)

    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for path, columns in zip(paths, pool.map(columns_of, paths)):
            if columns:
                layouts.setdefault(columns, []).append(path)
    missing = {c: files[0] for columns, files in layouts.items() for c in FEED_TABLE_SCHEMA.names if c not in columns and c not in optional}
    if missing:
        raise GateFailure(f"feed columns missing: {[c for c in FEED_TABLE_SCHEMA.names if c in missing]}, for example in {min(missing.values())}")

    def lines(columns: tuple[str, ...], files: list[str]) -> DataFrame:
        text = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in columns)
        found = (reader.schema(text) if file_format == "csv" else reader).format(file_format).load(files)
        return found.select(
            *((F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_TABLE_SCHEMA.fields)
        )

    return reduce(DataFrame.unionAll, (lines(*layout) for layout in layouts.items()), spark.createDataFrame([], FEED_TABLE_SCHEMA))

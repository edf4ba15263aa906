"""Reading the named tables of a table folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLE = "listing_feed"
LOADED_TABLE = "rentals_loaded"
ALIAS_TABLE = "state_aliases"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_folder_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as Parquet.

    Parquet keeps filters and column pruning at the scan, so a query that
    needs two columns of the feed reads only those two.
    """
    return spark.read.parquet(table_path(tables_dir, name))

"""Parquet and CSV folders: writing with replacement and reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaseline.sources.feed import CSV_OPTIONS


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder as one table."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held before."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder (one file per partition), replacing earlier output.

    Quotes are doubled, padded text keeps its spaces, NULL is written as an
    empty field and the empty string as a quoted empty field.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headered CSV folder written by :func:`write_csv` under an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)

"""Catalog tables and views: loading the warehouse table and publishing models.

Tables are Parquet with an explicit location inside their database's folder.
Each replacement writes a new version folder and then points the table at it,
so a rerun never appends, a failed write never empties the table, and a rerun
from a new session does not trip over folders left by an earlier one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if missing (at ``location`` when given); return its folder."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{clause}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a named catalog table or view."""
    return spark.table(name)


def _shape(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability (Parquet files read back as nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def replace_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace the rows of ``database.table`` with ``df``; return the stored table.

    The rows are written in full to a new version folder inside the table's
    folder first; only then does the catalog switch the table to it. A write
    that fails part way (a lost executor, a bad value) leaves the table on its
    earlier rows, and readers never see a half-written table. When the
    columns change, the table is dropped and created again over the new
    folder, so for that moment it is absent. Earlier version folders stay for
    the storage's retention policy.
    """
    spark = df.sparkSession
    folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    name = f"{_quote(database)}.{_quote(table)}"
    version = f"{folder}/{table}/v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(f"{database}.{table}") and _shape(spark.table(name)) == _shape(df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(f"{database}.{table}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return spark.table(name)


def load_table(df: DataFrame, database: str, table: str, location: str | None = None) -> int:
    """Create the database if missing, replace the table's rows with ``df`` and return the stored count.

    A rerun replaces rows; it never appends. The count is read back from the
    stored table (a metadata read for Parquet).
    """
    ensure_database(df.sparkSession, database, location)
    return replace_table(df, database, table).count()


def publish_view(spark: SparkSession, database: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace the persistent view ``database.name`` defined by ``select_sql``."""
    qualified = f"{_quote(database)}.{_quote(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
    return spark.table(qualified)


def materialize(df: DataFrame, name: str, kind: str = "view", database: str | None = None) -> DataFrame:
    """Publish a model as a session view (``view``) or a rebuilt table (``table``) and return it.

    Views are computed on read and last for the session; tables are written
    once and outlive it.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if not database:
            raise ValueError("a table model needs a database")
        return replace_table(df, database, name)
    raise ValueError(f"unknown model kind {kind!r}; expected 'view' or 'table'")

"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from leaseline.session import build_session

TABLES = ("listing_feed", "rentals_loaded", "state_aliases")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the odd-row copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "leaseline-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leaseline-tests-"))
    yield session
    session.stop()


def normalise(value):
    """Make values from Spark and DuckDB comparable: doubles rounded, NaN named, instants naive UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Order-insensitive equality of two row lists, with a readable difference."""
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a != e:
        only_a = [r for r in a if r not in e][:3]
        only_e = [r for r in e if r not in a][:3]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; only in Spark: {only_a}; only in DuckDB: {only_e}")

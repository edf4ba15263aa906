"""Every query with a DuckDB statement returns the same rows as that statement.

Runs over the smallest scale and over the copy of the tables with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import statistics

import pytest

from leaseline.queries import feed, warehouse
from tests.conftest import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_suburbs_within_five_percent(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    got = {r["state"]: (r["listings"], r["suburbs"]) for r in warehouse.approx_distinct_suburbs(spark, tables_dir).collect()}
    exact = duck_rows(tables_dir, "SELECT state, count(*), count(DISTINCT suburb) FROM rentals_loaded GROUP BY state")
    assert len(got) == len(exact)
    for state, listings, suburbs in exact:
        assert got[state][0] == listings
        assert abs(got[state][1] - suburbs) <= 0.05 * suburbs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_price_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    import math

    tables_dir = f"{data_dir}/{folder}"
    prices = {}
    for state, price in duck_rows(tables_dir, "SELECT state, price_aud FROM rentals_loaded"):
        prices.setdefault(state, []).append(price)
    for row in warehouse.approx_price_quantiles(spark, tables_dir).collect():
        values = sorted(prices[row["state"]])
        n = len(values)
        assert row["rows"] == n and row["p25"] <= row["p50"] <= row["p75"]
        for label, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[label]]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_stamp_loaded_at_is_one_instant_within_the_run(spark, data_dir):
    import datetime as dt

    start = dt.datetime.now(dt.timezone.utc)
    df = warehouse.stamp_loaded_at(spark, f"{data_dir}/sf0.001")
    end = dt.datetime.now(dt.timezone.utc)
    instants = {r["loaded_at"] for r in df.select("loaded_at").distinct().collect()}
    assert len(instants) == 1
    (instant,) = instants
    # Collected timestamps are naive local times of this Python process.
    assert start <= instant.astimezone(dt.timezone.utc) <= end
    assert df.count() == duck_rows(f"{data_dir}/sf0.001", "SELECT count(*) FROM rentals_loaded")[0][0]

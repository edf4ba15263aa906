"""Suburb history, misspelt suburbs, stored rent summaries, the rent index and map cells, on made-up listings."""

from __future__ import annotations

import datetime as dt
import math
import random
import uuid

import numpy as np
import pytest
from leaseline.operators.rent_history import like_for_like_index, rent_quartiles, store_rent_summaries
from leaseline.operators.suburbs import HISTORY_COLUMNS, apply_suburb_load, misspelt_suburbs
from leaseline.queries import market
from leaseline.session import scratch_path
from leaseline.sources.catalog import ensure_database
from tests.conftest import duck_rows

PAIRS = "suburb string, state string"


@pytest.fixture
def database(spark):
    name = f"test_market_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, scratch_path(spark, "db"))
    return name


def test_suburbs_keep_their_keys_through_absences_and_repeated_loads(spark, database):
    def load(number, *pairs):
        table = apply_suburb_load(spark.createDataFrame(list(pairs), PAIRS), number, database, "suburbs")
        return sorted(tuple(r) for r in table.select(*HISTORY_COLUMNS).collect())

    b, a, c, d = ("B", "VIC"), ("A", "VIC"), ("C", "NSW"), ("D", "ACT")
    assert load(0, b, a, b, (None, "VIC")) == [(1, *a, 0, None), (2, *b, 0, None)]
    second = [(1, *a, 0, 2), (2, *b, 0, None), (3, *d, 2, None), (4, *c, 2, None)]
    assert load(2, b, c, d) == second
    assert load(2, b, c, d) == second
    assert load(3) == second
    assert load(4, a, b) == [(1, *a, 0, 2), (1, *a, 4, None), (2, *b, 0, None), (3, *d, 2, 4), (4, *c, 2, 4)]
    with pytest.raises(ValueError, match="load 3 comes after load 4"):
        load(3, a)


def edits(a, b):
    """Edit distance in which a swap of two neighbours is one edit."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_suggestions_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    names = lambda n: {("".join(rng.choice("ab é 😀") for _ in range(rng.randint(0, 5))), rng.choice(["VIC", "NSW"])) for _ in range(n)}
    known, asked = names(150), sorted(names(250))
    rows = asked + asked[:20]
    got = {(r["suburb"], r["state"]): (r["listings"], r["suggestions"]) for r in misspelt_suburbs(spark.createDataFrame(rows + [(None, "VIC")], PAIRS), spark.createDataFrame(sorted(known), PAIRS)).collect()}
    expected = {
        pair: (rows.count(pair), sorted((k for k, state in known if state == pair[1] and edits(pair[0], k) == 1), key=str.encode))
        for pair in asked
        if pair not in known
    }
    assert got == expected and any(not s for _, s in got.values()) and any(len(s) > 2 for _, s in got.values())


def within_one_percent(prices, row):
    prices = sorted(prices)
    n = len(prices)
    for p, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
        ranks = [i + 1 for i in (np.searchsorted(prices, got), np.searchsorted(prices, got, "right") - 1)]
        target = math.ceil(p * n)
        assert got in prices and ranks[0] - math.ceil(0.01 * n) <= target <= ranks[1] + math.ceil(0.01 * n)
    assert row["listings"] == n and row["p25"] <= row["p50"] <= row["p75"]


def test_merged_summaries_stay_close_to_exact_quartiles_and_replace_their_day(spark, database):
    rng = random.Random(5)
    at = lambda day: dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=day)
    schema = "state string, scraped_at timestamp, price_aud int"
    rows = [("VIC", at(i % 90), int(rng.lognormvariate(6, 1) * 100)) for i in range(60_000)]
    rows += [("NSW", at(3), 500), ("VIC", None, 1), ("VIC", at(3), None)]
    store_rent_summaries(spark.createDataFrame(rows, schema), database, "rents")
    again = [("VIC", at(3), 100), ("VIC", at(3), 300)]
    stored = store_rent_summaries(spark.createDataFrame(again, schema), database, "rents")
    assert max(len(r["prices"]) for r in stored.collect()) < 40_000
    got = {(r["state"], r["period"]): r for r in rent_quartiles(stored).collect()}
    now = [r for r in rows if r[1] and r[2] and r[1] != at(3)] + again
    assert set(got) == {("VIC", "2026"), *(("VIC", f"2026-0{m}") for m in (1, 2, 3))}
    within_one_percent([r[2] for r in now], got["VIC", "2026"])
    for month in (1, 2, 3):
        within_one_percent([r[2] for r in now if r[1].month == month], got["VIC", f"2026-0{month}"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_summaries_answer_for_the_whole_feed(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    prices = {}
    for state, month, price in duck_rows(tables_dir, market.RENTS_BY_MONTH):
        for period in (month, month[:4]):
            prices.setdefault((state, period), []).append(price)
    got = {(r["state"], r["period"]): r for r in market.rent_sketches_by_day(spark, tables_dir).collect()}
    assert set(got) == set(prices)
    for key, row in got.items():
        within_one_percent(prices[key], row)


def test_rent_index_equals_least_squares_with_an_effect_for_every_kind(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        month, suburb = rng.randint(1, 6), rng.choice("ABCDE")
        rows.append(("VIC", suburb, "House", 2, dt.datetime(2026, month, 5), int(400 * (1 + ord(suburb) - 64) * 1.02**month * rng.uniform(0.9, 1.1))))
    apart = [("VIC", "Z", "Unit", None, dt.datetime(2026, 9, 1), 500), ("VIC", "Z", "Unit", None, dt.datetime(2026, 10, 1), 600)]
    other = [("NSW", "A", "House", 2, dt.datetime(2026, 3, 31, 23, 59), 100), ("NSW", "A", "House", 2, dt.datetime(2026, 4, 1), 150)]
    no_part = [("NSW", "A", "House", 2, dt.datetime(2026, 4, 1), 0), ("NSW", "A", "House", 2, None, 5), ("NSW", "A", "House", 2, dt.datetime(2026, 5, 1), None)]
    schema = "state string, suburb string, property_type string, bedrooms int, scraped_at timestamp, price_aud int"
    index = lambda rows: {(r["state"], r["month"].month): (r["listings"], r["rent_index"]) for r in like_for_like_index(spark.createDataFrame(rows, schema)).collect()}
    got = index(rows + apart + other + no_part)

    design = np.zeros((len(rows), 11))
    for line, (_, suburb, _, _, at, _) in zip(design, rows):
        line[ord(suburb) - 65] = 1
        line[4 + at.month] = at.month > 1
    design = np.delete(design, 5, axis=1)  # the first month has no effect of its own
    effects = np.linalg.lstsq(design, np.log([r[5] for r in rows]), rcond=None)[0][5:]
    for month, effect in enumerate([0.0, *effects], 1):
        listings, value = got.pop(("VIC", month))
        assert listings == sum(r[4].month == month for r in rows) and value == pytest.approx(100 * math.exp(effect), rel=1e-9)
    assert got.pop(("NSW", 4)) == (1, pytest.approx(150))
    assert got == {("VIC", 9): (1, None), ("VIC", 10): (1, None), ("NSW", 3): (1, 100.0)}
    doubled = index([(*r[:5], r[5] * (1 + (r[1] == "A"))) for r in rows])
    assert all(v == pytest.approx(index_of, rel=1e-9) for (_, v), index_of in zip((doubled["VIC", m] for m in range(2, 7)), 100 * np.exp(effects)))

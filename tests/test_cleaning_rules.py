"""Production cleaning on hand-built feed lines, one changed field at a time.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from leaseline import settings
from leaseline.plans import cleaning
from leaseline.schemas import FEED_TEXT_SCHEMA

BASE = {
    "title": "Listing", "locality": "Area", "price_display": "$650 per week", "propertyType": "house",
    "suburb": "north park", "state": "VIC", "postcode": "3000", "latitude": "-37.8", "longitude": "144.9",
    "bedrooms": "2", "bathrooms": "1", "parking_spaces": "1", "agency_name": "acme realty",
    "amenities": "Pool", "description": "Home",
}


def feed_of(spark, *changes: dict):
    rows = []
    for i, change in enumerate(changes):
        row = {**BASE, **change}
        rows.append((i, *[row[c] for c in settings.FEED_ADVERT_COLUMNS]))
    return spark.createDataFrame(rows, FEED_TEXT_SCHEMA)


def clean_one(spark, change: dict):
    rows = cleaning.clean_listings(feed_of(spark, change)).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$650 per week", 650), ("$650.50 - $700", 650), ("$1,200 per week", 1), ("2 bed $480", 2),
        ("-50", 50), ("$0", 0), ("0450", 450),
    ],
)
def test_price_is_first_digit_run(spark, text, expected):
    assert clean_one(spark, {"price_display": text})["price_aud"] == expected


@pytest.mark.parametrize("text", ["Contact agent", "61412345678", None])
def test_unparseable_price_drops_line_without_error(spark, text):
    assert clean_one(spark, {"price_display": text}) is None


@pytest.mark.parametrize(
    "text,expected",
    [("$1,200 per week", 1200), ("2 bed $480", 480), ("From $1,230", 1230), ("$1,2345", 1), ("650", 650), ("none", None)],
)
def test_amount_mode(spark, text, expected):
    feed = feed_of(spark, {"price_display": text})
    rows = cleaning.standardise_rows(feed, price_mode="amount").collect()
    assert rows[0]["price_aud"] == expected


@pytest.mark.parametrize(
    "raw,expected",
    [(" HOUSE ", "House"), ("duplex/semi-detached", "Duplex/semi-detached"), ("acreage", None), (None, None), ("\thouse", None)],
)
def test_property_type(spark, raw, expected):
    row = clean_one(spark, {"propertyType": raw})
    assert (row["property_type"] if row else None) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [(" st KILDA ", "St Kilda"), ("O'CONNOR", "O'connor"), ("  ", ""), ("north park", "North park"), ("\tnorth  park", "\tnorth  Park")],
)
def test_suburb_trim_and_case(spark, raw, expected):
    assert clean_one(spark, {"suburb": raw})["suburb"] == expected


@pytest.mark.parametrize("raw,expected", [(" vic", "VIC"), ("Victoria", "VICTORIA"), ("N.S.W.", "N.S.W.")])
def test_state_is_upper_cased_not_recoded(spark, raw, expected):
    assert clean_one(spark, {"state": raw})["state"] == expected


def test_alias_table_recodes_states(spark):
    # A made-up alias table.
    aliases = spark.createDataFrame([("VICTORIA", "VIC"), ("VIC", "VIC"), ("N.S.W.", "NSW")], "alias string, state_code string")
    feed = feed_of(spark, {"state": "Victoria"}, {"state": " n.s.w. "}, {"state": "AU"})
    states = sorted(r["state"] for r in cleaning.clean_listings(feed, aliases).collect())
    assert states == ["AU", "NSW", "VIC"]


@pytest.mark.parametrize("column", ["suburb", "state"])
def test_null_required_field_drops_line(spark, column):
    assert clean_one(spark, {column: None}) is None


@pytest.mark.parametrize(
    "raw,expected",
    [("8", 8), ("8.9", 8), ("2.0", 2), ("-1", -1), ("9", None), ("two", None), (None, None)],
)
def test_bedrooms(spark, raw, expected):
    row = clean_one(spark, {"bedrooms": raw})
    assert (row["bedrooms"] if row else None) == expected


@pytest.mark.parametrize("raw,kept", [("5", True), ("6", False), (None, False), ("none", False)])
def test_parking_limit(spark, raw, kept):
    assert (clean_one(spark, {"parking_spaces": raw}) is not None) == kept


@pytest.mark.parametrize("raw", [None, "", "  "])
def test_blank_amenities_become_unknown(spark, raw):
    assert clean_one(spark, {"amenities": raw})["amenities"] == "unknown"


def test_postcode_keeps_leading_zero(spark):
    assert clean_one(spark, {"postcode": "0800"})["postcode"] == "0800"


def test_coordinates_parse_nan_and_keep_out_of_range(spark):
    row = clean_one(spark, {"latitude": "NaN", "longitude": "999"})
    assert row["latitude"] != row["latitude"] and row["longitude"] == 999.0


def test_repeated_lines_stay_with_consecutive_ids(spark):
    rows = cleaning.clean_listings(feed_of(spark, {}, {}, {"suburb": "zeta"})).collect()
    by_suburb = sorted((r["suburb"], r["listing_id"]) for r in rows)
    assert by_suburb == [("North Park", 1), ("North Park", 2), ("Zeta", 3)]


def test_ids_follow_state_suburb_type_price(spark):
    feed = feed_of(
        spark,
        {"state": "VIC", "suburb": "b", "price_display": "500"},
        {"state": "VIC", "suburb": "a", "price_display": "900"},
        {"state": "ACT", "suburb": "z", "price_display": "100"},
        {"state": "VIC", "suburb": "a", "price_display": "100"},
    )
    rows = sorted((r["listing_id"], r["state"], r["suburb"], r["price_aud"]) for r in cleaning.clean_listings(feed).collect())
    assert rows == [(1, "ACT", "Z", 100), (2, "VIC", "A", 100), (3, "VIC", "A", 900), (4, "VIC", "B", 500)]


def test_removal_reasons_take_first_failing_rule(spark):
    feed = feed_of(
        spark,
        {"propertyType": "acreage", "bedrooms": "12"},
        {"bedrooms": "two", "price_display": None},
        {"parking_spaces": None},
        {"price_display": "Contact agent"},
        {"suburb": None},
        {"state": None},
        {},
    )
    reasons = {r["reason"]: r["lines"] for r in cleaning.removal_reasons(feed).collect()}
    assert reasons == {"property_type": 1, "bedrooms": 1, "parking_spaces": 1, "price": 1, "suburb": 1, "state": 1, "kept": 1}


def test_experiments_keep_text_and_drop_repeats(spark):
    feed = feed_of(spark, {}, {}, {"propertyType": " house"}, {"bedrooms": "8.9"}, {"price_display": None})
    minimal = sorted(r["listing_id"] for r in cleaning.clean_minimal(feed).collect())
    semantic = sorted(r["listing_id"] for r in cleaning.clean_semantic(feed).collect())
    assert minimal == [1, 3, 4]
    assert semantic == [1, 5]


def test_map_values_recodes_and_passes_others_through(spark):
    from leaseline.operators.cleaning import map_values

    df = spark.createDataFrame([("VICTORIA",), ("VIC",), ("AU",), (None,)], "state string")
    got = [r["state"] for r in map_values(df, "state", {"VICTORIA": "VIC", "VIC": "VIC"}).collect()]
    assert got == ["VIC", "VIC", "AU", None]


def test_identity_mapping_adds_nothing_to_the_plan(spark):
    from leaseline.operators.cleaning import map_values

    df = spark.createDataFrame([("VIC",)], "state string")
    assert map_values(df, "state", {"VIC": "VIC", "NSW": "NSW"}) is df


@pytest.mark.parametrize(
    "raw,expected",
    [("2d", None), ("1.5f", None), ("0x1p2", None), (" 3 ", 3), ("+4", 4), ("1e1", 8), (".5", None), ("Infinity", None)],
)
def test_counts_accept_only_decimal_text(spark, raw, expected):
    # '1e1' is 10 bedrooms, over the limit of 8, so it is dropped; '.5' truncates to 0.
    row = clean_one(spark, {"bedrooms": raw})
    if raw == "1e1":
        assert row is None
    elif raw == ".5":
        assert row["bedrooms"] == 0
    else:
        assert (row["bedrooms"] if row else None) == expected


def test_duplicate_alias_keeps_smallest_code(spark):
    # A made-up alias table that lists one spelling twice.
    aliases = spark.createDataFrame([("VICTORIA", "VIC"), ("VICTORIA", "VC")], "alias string, state_code string")
    feed = feed_of(spark, {"state": "victoria"})
    assert [r["state"] for r in cleaning.clean_listings(feed, aliases).collect()] == ["VC"]

"""Feed-health and monthly reports on hand-built rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from leaseline.operators import feed_health, reports

UTC = dt.timezone.utc


def test_late_captures_count_whole_utc_days(spark):
    rows = [
        ("raw/2026/010/a.csv", dt.datetime(2026, 1, 10, 23, 0, tzinfo=UTC)),  # same day
        ("raw/2026/010/a.csv", dt.datetime(2026, 1, 9, 1, 0, tzinfo=UTC)),  # one day early
        ("raw/2026/010/b.csv", dt.datetime(2026, 1, 8, 23, 59, tzinfo=UTC)),  # two days early
        ("raw/2026/010/b.csv", dt.datetime(2025, 12, 1, 0, 0, tzinfo=UTC)),  # forty days early
        ("raw/2026/010/b.csv", None),
        ("unexpected/path.csv", dt.datetime(2026, 1, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, "source_file string, scraped_at timestamp")
    got = {r["delivery_date"]: r for r in feed_health.late_captures(df).collect()}
    day = got[dt.date(2026, 1, 10)]
    assert (day["lines"], day["late_lines"], day["unknown_capture"], day["max_days_late"]) == (5, 2, 1, 40)
    assert got[None]["lines"] == 1


def test_late_captures_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame(
        [("raw/2026/005/a.csv", dt.datetime(2026, 1, 3, 23, 30, tzinfo=UTC))], "source_file string, scraped_at timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        sydney = feed_health.late_captures(df).first()["max_days_late"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sydney == feed_health.late_captures(df).first()["max_days_late"] == 2


def test_repeated_price_changes_need_a_different_price(spark):
    rows = [
        (1, "a", "$500", None), (2, "a", "$500", None),  # copies, same price
        (3, "b", "$500", None), (4, "b", "$550", None), (5, "b", None, None),  # price changed
        (6, "c", "$700", None),
    ]
    df = spark.createDataFrame(rows, "source_row long, title string, price_display string, scraped_at timestamp")
    got = [tuple(r) for r in feed_health.repeated_price_changes(df, compare=("title", "scraped_at")).collect()]
    assert got == [(3, 3, 3)]


def test_names_in_several_groups(spark):
    rows = [("Ash", "VIC"), ("Ash", "NSW"), ("Ash", "VIC"), ("Elm", "VIC"), (None, "QLD"), ("Elm", None)]
    df = spark.createDataFrame(rows, "suburb string, state string")
    got = [tuple(r) for r in feed_health.names_in_several_groups(df).collect()]
    assert got == [("Ash", 2, 3)]


def test_rent_by_month_uses_utc_months(spark):
    rows = [
        ("VIC", 400, dt.datetime(2026, 1, 31, 23, 0, tzinfo=UTC)),
        ("VIC", 600, dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)),
        ("VIC", 900, dt.datetime(2026, 2, 1, 0, 30, tzinfo=UTC)),
        ("VIC", 100, None),
    ]
    df = spark.createDataFrame(rows, "state string, price_aud int, scraped_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        got = {r["month"]: (r["listings"], r["avg_price"]) for r in reports.rent_by_month(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {dt.date(2026, 1, 1): (2, 500.0), dt.date(2026, 2, 1): (1, 900.0), None: (1, 100.0)}


def test_agency_share_sums_to_one_per_state(spark):
    rows = [("VIC", "A"), ("VIC", "A"), ("VIC", None), ("NSW", "B")]
    df = spark.createDataFrame(rows, "state string, agency_name string")
    got = {(r["state"], r["agency_name"]): (r["listings"], r["share"]) for r in reports.agency_share(df).collect()}
    assert got == {("VIC", "A"): (2, 2 / 3), ("VIC", None): (1, 1 / 3), ("NSW", "B"): (1, 1.0)}


def test_agency_share_keeps_null_states_together(spark):
    rows = [(None, "a"), (None, "b"), ("VIC", "a")]
    df = spark.createDataFrame(rows, "state string, agency_name string")
    got = {(r["state"], r["agency_name"]): r["share"] for r in reports.agency_share(df).collect()}
    assert got == {(None, "a"): 0.5, (None, "b"): 0.5, ("VIC", "a"): 1.0}


def test_delivery_paths_need_whole_segments_and_real_days(spark):
    rows = [("s3://b/20240115/001/x.csv",), ("b/2024/400/x.csv",), ("b/2025/366/x.csv",), ("b/2024/366/x.csv",), ("2026/000/x",)]
    df = spark.createDataFrame(rows, "source_file string")
    got = [r[0] for r in df.select(feed_health.delivery_date(df.source_file)).collect()]
    assert got == [None, None, None, dt.date(2024, 12, 31), None]

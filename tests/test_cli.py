"""The command line, run in its own process as spark-submit would run it.

Feed files here are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import uuid

from leaseline import settings
from leaseline.schemas import FEED_TEXT_SCHEMA
from leaseline.sources.files import write_csv

GOOD = {
    "title": "Listing", "locality": "Area", "price_display": "$650 per week", "propertyType": "house",
    "suburb": "north park", "state": "VIC", "postcode": "0800", "latitude": "-37.8", "longitude": "144.9",
    "bedrooms": "2", "bathrooms": "1", "parking_spaces": "1", "agency_name": "acme realty",
    "amenities": "Pool", "description": 'Bright, "quiet"\nnear shops',
}

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write_feed(spark, folder, *changes):
    rows = [(i, *[{**GOOD, **c}[col] for col in settings.FEED_ADVERT_COLUMNS]) for i, c in enumerate(changes)]
    write_csv(spark.createDataFrame(rows, FEED_TEXT_SCHEMA), folder)


def run_cli(*args, checkpoint_dir):
    env = {**os.environ, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    command = [
        sys.executable, "-m", "leaseline", *args,
    ]
    return subprocess.run(command, env=env, capture_output=True, text=True, timeout=600, cwd=checkpoint_dir)


def test_refresh_from_csv_succeeds_on_good_lines(spark):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    write_feed(spark, f"{work}/feed", {}, {"suburb": "b", "state": "nsw"}, {"propertyType": "UNIT"})
    result = run_cli(
        "refresh", "--csv", "--feed", f"{work}/feed", "--output", f"{work}/clean", "--database", f"cli_{uuid.uuid4().hex[:8]}",
        checkpoint_dir=work,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "stored_rows = 3.0 (pass)" in result.stderr


def test_gates_exit_non_zero_naming_the_failed_rule(spark):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    write_feed(spark, f"{work}/feed", {}, {"price_display": "$0"})
    clean = run_cli("clean", "--csv", "--feed", f"{work}/feed", "--output", f"{work}/clean", checkpoint_dir=work)
    assert clean.returncode == 0, clean.stderr[-2000:]
    gates = run_cli("gates", "--csv", "--feed", f"{work}/feed", "--clean", f"{work}/clean", checkpoint_dir=work)
    assert gates.returncode == 1
    assert "validation gate failed: price_not_positive" in gates.stderr


def test_dashboard_job_publishes_views_from_the_warehouse_table(data_dir):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    script = f"""
import sys
sys.path.insert(0, {REPO!r})
from leaseline.session import build_session
from leaseline.plans import jobs
from leaseline.sources.tables import read_folder_table
spark = build_session(master="local[2]")
loaded = read_folder_table(spark, {data_dir + '/sf0.001'!r}, "rentals_loaded").drop("loaded_at")
jobs.load_listings_table(loaded, "dash_db").collect()
from leaseline.__main__ import main
sys.exit(main(["dashboard", "--database", "dash_db"]))
"""
    result = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600, cwd=work)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "dashboard rows: " in result.stderr


def test_stream_cleans_files_that_arrived_since_its_last_run(spark):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    write_feed(spark, f"{work}/feed", {}, {"propertyType": "acreage"})
    for _ in range(2):
        result = run_cli(
            "stream", "--csv", "--feed", f"{work}/feed", "--output", f"{work}/clean", "--checkpoint", f"{work}/checkpoint", checkpoint_dir=work
        )
        assert result.returncode == 0, result.stderr[-2000:]
    assert spark.read.parquet(f"{work}/clean").count() == 1


def test_a_csv_feed_without_columns_is_refused_naming_them(spark):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    lines = spark.createDataFrame([(0, *[GOOD[c] for c in settings.FEED_ADVERT_COLUMNS])], FEED_TEXT_SCHEMA)
    write_csv(lines.drop("bedrooms", "postcode"), f"{work}/feed")
    result = run_cli("clean", "--csv", "--feed", f"{work}/feed", "--output", f"{work}/clean", checkpoint_dir=work)
    assert result.returncode == 1 and "['postcode', 'bedrooms']" in result.stderr
    assert not os.path.exists(f"{work}/clean")


def test_market_reads_dollar_amounts_recodes_states_and_sets_bad_listings_aside(spark):
    work = tempfile.mkdtemp(prefix="leaseline-cli-")
    write_feed(spark, f"{work}/feed", *[{"price_display": "$1,200", "state": "Victoria"}] * 5, {"bathrooms": "none"})
    spark.createDataFrame([("VICTORIA", "VIC")], "alias string, state_code string").write.parquet(f"{work}/aliases")
    result = run_cli(
        "market", "--csv", "--feed", f"{work}/feed", "--output", f"{work}/clean", "--quarantine", f"{work}/aside",
        "--state-aliases", f"{work}/aliases", "--database", f"cli_{uuid.uuid4().hex[:8]}", checkpoint_dir=work,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert {(r["price_aud"], r["state"]) for r in spark.read.parquet(f"{work}/clean").collect()} == {(1200, "VIC")}
    assert [r["reasons"] for r in spark.read.parquet(f"{work}/aside").collect()] == [["bathrooms_missing"]]

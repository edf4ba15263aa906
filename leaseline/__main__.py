"""Command line: run one job of the rental warehouse.

    python -m leaseline clean   --feed FEED --output CLEAN_DIR [--csv]
    python -m leaseline gates   --feed FEED --clean CLEAN_DIR
    python -m leaseline load    --clean CLEAN_DIR --database DB
    python -m leaseline models  --database DB
    python -m leaseline dashboard --database DB
    python -m leaseline refresh --feed FEED --output CLEAN_DIR --database DB [--csv]
    python -m leaseline market  --feed FEED --output CLEAN_DIR --quarantine DIR --database DB [--state-aliases TABLE] [--csv]
    python -m leaseline stream  --feed LANDING_DIR --output CLEAN_DIR --checkpoint DIR [--csv]

On a cluster, ship the package with ``--py-files`` and pass this file to
``spark-submit`` followed by the same arguments.

FEED is a Parquet table of feed lines, or headered CSV files with ``--csv``.
``market`` is a refresh that sets bad listings aside instead of stopping at them.
``stream`` cleans the files that arrived since its last run and stops.
Exit status is non-zero when a gate or a test fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

from leaseline import settings
from leaseline.operators.quality import GateFailure
from leaseline.plans import jobs
from leaseline.plans.refresh import market_refresh
from leaseline.session import build_session
from leaseline.sources.catalog import ensure_database
from leaseline.sources.feed import read_feed_csv, read_raw_listings
from leaseline.streaming.feed_stream import start_clean_feed_stream


def _feed(spark, path: str, csv: bool):
    return read_raw_listings(jobs.require_feed_columns(read_feed_csv(spark, path) if csv else spark.read.parquet(path)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leaseline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["clean", "gates", "load", "models", "dashboard", "refresh", "market", "stream"])
    parser.add_argument("--feed")
    parser.add_argument("--csv", action="store_true", help="the feed is headered CSV files")
    parser.add_argument("--output", help="clean Parquet folder to write")
    parser.add_argument("--quarantine", help="Parquet folder for the listings that market sets aside")
    parser.add_argument("--checkpoint", help="folder in which stream keeps what it has read")
    parser.add_argument("--clean", help="clean Parquet folder to read")
    parser.add_argument("--database", help="catalog database of the warehouse table and models")
    parser.add_argument("--max-removal-pct", type=float, default=settings.MAX_REMOVAL_PCT)
    parser.add_argument("--state-aliases", help="Parquet table (alias, state_code) that recodes state spellings in clean and refresh")
    parser.add_argument("--dollar-amounts", action="store_true", help="read $1,200 as 1200 in clean and refresh, not as 1")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"leaseline-{args.job}")
    try:
        cleaning = {
            "aliases": spark.read.parquet(args.state_aliases) if args.state_aliases else None,
            "price_mode": "amount" if args.dollar_amounts else "first_digits",
        }
        if args.job == "clean":
            jobs.clean_rentals_job(_feed(spark, args.feed, args.csv), args.output, **cleaning)
        elif args.job == "gates":
            clean = spark.read.parquet(args.clean)
            report = jobs.validation_report(clean, _feed(spark, args.feed, args.csv), args.max_removal_pct).collect()
            for row in report:
                logging.info("%s = %s (%s)", row["check"], row["value"], "pass" if row["passed"] else "FAIL")
            jobs.enforce_gates(report)
        elif args.job == "load":
            stored = jobs.load_rentals_job(spark.read.parquet(args.clean), args.database)
            logging.info("stored rows: %d", stored.count())
        elif args.job == "models":
            source = f"{args.database}.{settings.LOADED_TABLE}"
            models = jobs.build_star_schema(spark.table(source), args.database, source_table=source)
            failed = [r for r in jobs.model_tests(models).collect() if not r["passed"]]
            if failed:
                raise GateFailure(f"model tests failed: {[(r['model'], r['column_name'], r['test']) for r in failed]}")
        elif args.job == "dashboard":
            views = jobs.dashboard_refresh(spark.table(f"{args.database}.{settings.LOADED_TABLE}"), args.database)
            logging.info("dashboard rows: %d", views.count())
        elif args.job == "refresh":
            outcome = jobs.full_refresh(_feed(spark, args.feed, args.csv), args.output, args.database, max_removal_pct=args.max_removal_pct, **cleaning)
            for stage, check, value, passed in outcome.report:
                logging.info("%s %s = %s (%s)", stage, check, value, "pass" if passed else "FAIL")
            if not outcome.succeeded:
                return 1
        elif args.job == "market":
            ensure_database(spark, args.database)
            outcome = market_refresh(_feed(spark, args.feed, args.csv), cleaning["aliases"], args.output, args.quarantine, args.database)
            if not outcome.succeeded:
                logging.error("rows loaded: %d, failed tests: %s", outcome.loaded_rows, outcome.failed_tests)
                return 1
        elif args.job == "stream":
            file_format = "csv" if args.csv else "parquet"
            start_clean_feed_stream(spark, args.feed, args.output, args.checkpoint, file_format=file_format).awaitTermination()
    except GateFailure as failure:
        logging.error("%s", failure)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

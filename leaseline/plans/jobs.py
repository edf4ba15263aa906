"""Batch jobs of the rental warehouse: clean, gate, load, model, test and report.

Each job is a function over DataFrames and paths; jobs share data only
through what they write (Parquet folders and catalog tables), so each can
run on its own with ``spark-submit`` and a rerun replaces earlier output.
Only small reports (one row per check or per property type) are collected
to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.operators import profiling, reports, star
from leaseline.operators.combine import one_row
from leaseline.operators.loading import conform_schema, stamp_loaded_at
from leaseline.operators.quality import GateFailure, business_rules, check_columns, check_not_null, check_unique, enforce
from leaseline.plans.cleaning import accepted, clean_listings, standardise_rows
from leaseline.schemas import STAGING_COLUMNS
from leaseline.sources.catalog import ensure_database, materialize, publish_view, replace_table
from leaseline.sources.files import write_parquet

log = logging.getLogger(__name__)


# ----------------------------------------------------------------------------- clean


@dataclass
class CleanRun:
    """Outcome of the cleaning job: the written table (read back) and its counts."""

    clean: DataFrame
    raw_rows: int
    clean_rows: int
    rows_per_type: list[tuple[str, int]]


def require_feed_columns(feed: DataFrame) -> DataFrame:
    """The feed itself; raises, naming every one, when advert columns are missing."""
    enforce(check_columns(feed), "column_name", what="feed columns", passed_column="present", name_all=True)
    return feed


def clean_rentals_job(
    feed: DataFrame, output_path: str, aliases: DataFrame | None = None, *, price_mode: str = "first_digits"
) -> CleanRun:
    """Clean the whole feed, replace the Parquet folder at ``output_path`` and report counts.

    Counts come from the written table and the feed's metadata, so the
    cleaning plan runs once (the write) and is not repeated by the reports.
    """
    spark = feed.sparkSession
    write_parquet(clean_listings(feed, aliases, price_mode=price_mode), output_path)
    written = spark.read.parquet(output_path)
    raw_rows = feed.count()
    clean_rows = written.count()
    per_type = [
        (r["property_type"], r["count"])
        for r in profiling.value_counts(written, "property_type", count="count").collect()
    ]
    log.info("raw rows: %d, clean rows: %d", raw_rows, clean_rows)
    for kind, n in per_type:
        log.info("  %s: %d", kind, n)
    return CleanRun(written, raw_rows, clean_rows, per_type)


# ----------------------------------------------------------------------------- gates

# Gate checks in declared order, with the stage each belongs to.
GATE_STAGES: tuple[tuple[str, str], ...] = (
    ("schema", "non_empty"),
    ("rules", "price_not_positive"),
    ("rules", "bedrooms_over_8"),
    ("rules", "parking_over_5"),
    ("rules", "missing_coordinates"),
    ("volume", "removal_pct"),
)


def validation_report(clean: DataFrame, raw: DataFrame | int, max_removal_pct: float = settings.MAX_REMOVAL_PCT) -> DataFrame:
    """One row per gate check: ``check``, ``value`` (DOUBLE count or percent) and ``passed``.

    The clean table is scanned once for its row count and all four rule
    counts; the raw table only for its row count, or not at all when ``raw``
    is a count already taken (a raw CSV feed is costly to parse twice).
    """
    rules = business_rules()
    clean_counts = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules],
    )
    if isinstance(raw, int):
        counts = clean_counts.withColumn("raw_rows", F.lit(raw).cast("bigint"))
    else:
        counts = one_row(clean_counts, raw.agg(F.count(F.lit(1)).alias("raw_rows")))
    return _gate_rows(counts, max_removal_pct)


def _gate_rows(counts: DataFrame, max_removal_pct: float) -> DataFrame:
    """Unfold one row of (clean_rows, rule counts, raw_rows) into one row per gate check."""
    rules = business_rules()
    pct = F.try_divide((F.col("raw_rows") - F.col("clean_rows")).cast("double"), F.col("raw_rows").cast("double")) * 100
    entries = [
        F.struct(F.lit("non_empty").alias("check"), F.col("clean_rows").cast("double").alias("value"), (F.col("clean_rows") > 0).alias("passed"))
    ]
    entries += [
        F.struct(F.lit(name).alias("check"), F.col(name).cast("double").alias("value"), (F.col(name) == 0).alias("passed"))
        for name, _ in rules
    ]
    entries.append(
        F.struct(
            F.lit("removal_pct").alias("check"),
            pct.alias("value"),
            F.coalesce((F.col("clean_rows") > 0) & (pct <= F.lit(max_removal_pct)), F.lit(False)).alias("passed"),
        )
    )
    return counts.select(F.inline(F.array(*entries)))


def validation_report_one_scan(feed: DataFrame, max_removal_pct: float = settings.MAX_REMOVAL_PCT) -> DataFrame:
    """The gate report computed in one pass over the feed: raw lines, clean lines and rule counts together.

    Clean lines are the standardised lines that pass the production filters,
    so the raw feed (costly to parse when it is CSV) is read once.
    """
    rows = standardise_rows(feed, keep=())
    kept = accepted()
    rules = business_rules()
    counts = rows.agg(
        F.count_if(kept).alias("clean_rows"),
        *[F.count_if(kept & F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules],
        F.count(F.lit(1)).alias("raw_rows"),
    )
    return _gate_rows(counts, max_removal_pct)


def enforce_gates(report_rows: list) -> None:
    """Raise naming the first failed check in declared order."""
    order = {check: i for i, (_, check) in enumerate(GATE_STAGES)}
    for row in sorted(report_rows, key=lambda r: order.get(r["check"], len(order))):
        if not row["passed"]:
            raise GateFailure(f"validation gate failed: {row['check']}", report_rows)


# ----------------------------------------------------------------------------- load


def load_rentals_job(clean: DataFrame, database: str, table: str = settings.LOADED_TABLE, *, location: str | None = None, at: datetime | None = None) -> DataFrame:
    """Conform clean listings to the warehouse schema, stamp one load instant and replace the table.

    Fails before writing (so the table keeps its earlier rows) when a
    warehouse column is missing or an integer column holds NULL. Returns the
    stored table.
    """
    conformed = conform_schema(clean)
    ensure_database(clean.sparkSession, database, location)
    return replace_table(stamp_loaded_at(conformed, at), database, table)


def load_listings_table(loaded: DataFrame, database: str, table: str = settings.LOADED_TABLE, *, location: str | None = None) -> DataFrame:
    """Load warehouse rows (their fourteen warehouse columns) under a fixed schema; one row ``stored_rows``."""
    stored = load_rentals_job(loaded, database, table, location=location)
    return stored.agg(F.count(F.lit(1)).alias("stored_rows"))


# ----------------------------------------------------------------------------- models


def build_star_schema(loaded: DataFrame, database: str, source_table: str | None = None) -> star.StarSchema:
    """Build and publish the models: staging and dimensions as views, fact and mart as tables.

    Dimension keys are ranks, so each dimension's rows are stored once (as a
    ``<name>_rows`` table) and its view selects from them; every later read
    sees the same keys. Staging is a persistent view over ``source_table``
    when the warehouse table is named, else a session view. The mart is
    computed from the stored fact table, so the fact's joins run once.
    Returns the published models.
    """
    spark = loaded.sparkSession
    models = star.build_models(loaded)
    if source_table:
        columns = ", ".join(f"`{c}`" for c in STAGING_COLUMNS)
        staged = publish_view(spark, database, settings.STAGING_MODEL, f"SELECT {columns} FROM {source_table}")
    else:
        staged = materialize(models.staged, settings.STAGING_MODEL, "view")
    dimensions = {}
    for name, rows in ((settings.TYPE_DIMENSION_MODEL, models.property_types), (settings.SUBURB_DIMENSION_MODEL, models.suburbs)):
        replace_table(rows, database, f"{name}_rows")
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        dimensions[name] = publish_view(spark, database, name, f"SELECT {columns} FROM `{database}`.`{name}_rows`")
    types, suburbs = dimensions[settings.TYPE_DIMENSION_MODEL], dimensions[settings.SUBURB_DIMENSION_MODEL]
    fact = materialize(models.fact, settings.FACT_MODEL, "table", database)
    mart = materialize(
        star.suburb_price_summary(fact, suburbs, suburb_rows=suburbs.count()),
        settings.MART_MODEL,
        "table",
        database,
    )
    return star.StarSchema(staged, types, suburbs, fact, mart)


def model_tests(models: star.StarSchema) -> DataFrame:
    """The nineteen declared column tests: (model, column_name, test, failures, passed).

    All not-NULL tests of one model are one aggregate; all unique tests of
    one model are one partially aggregated shuffle.
    """
    frames = {
        settings.STAGING_MODEL: models.staged,
        settings.TYPE_DIMENSION_MODEL: models.property_types,
        settings.SUBURB_DIMENSION_MODEL: models.suburbs,
        settings.FACT_MODEL: models.fact,
        settings.MART_MODEL: models.mart,
    }
    parts = []
    for model, df in frames.items():
        not_null = [c for m, c, t in settings.MODEL_TESTS if m == model and t == "not_null"]
        unique = [c for m, c, t in settings.MODEL_TESTS if m == model and t == "unique"]
        if not_null:
            parts.append(
                check_not_null(df, not_null, count="failures").select(
                    F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "failures"
                )
            )
        if unique:
            parts.append(
                check_unique(df, unique, count="failures").select(
                    F.lit(model).alias("model"), "column_name", F.lit("unique").alias("test"), "failures"
                )
            )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


# ----------------------------------------------------------------------------- dashboard


def dashboard_views(models: star.StarSchema) -> dict[str, DataFrame]:
    """The five dashboard views from one set of models."""
    return {
        "avg_rent_by_state": reports.avg_rent_by_state(models.fact, models.suburbs),
        "property_type_distribution": reports.property_type_distribution(models.fact, models.property_types),
        "top_suburbs": reports.top_suburbs(models.mart, 10),
        "avg_rent_by_bedrooms": reports.avg_rent_by_bedrooms(models.fact),
        "scorecards": reports.scorecards(models.fact),
    }


def dashboard_refresh(loaded: DataFrame, database: str | None = None) -> DataFrame:
    """Recompute all five dashboard views and return them stacked in one long table.

    Columns: ``view``, ``item`` (the grouping value as text, NULL for the
    scorecards), ``rank`` (top suburbs), ``avg_price``, ``listings``,
    ``share`` (type mix) and ``max_price`` (scorecards). With ``database``
    each view is also published as a table of that name.
    """
    views = dashboard_views(star.build_models(loaded))
    if database:
        views = {name: materialize(df, name, "table", database) for name, df in views.items()}
    shaped = [
        views["avg_rent_by_state"].select(F.lit("avg_rent_by_state").alias("view"), F.col("state").alias("item"), F.lit(None).cast("int").alias("rank"), "avg_price", "listings", F.lit(None).cast("double").alias("share"), F.lit(None).cast("bigint").alias("max_price")),
        views["property_type_distribution"].select(F.lit("property_type_distribution").alias("view"), F.col("property_type").alias("item"), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("avg_price"), "listings", "share", F.lit(None).cast("bigint").alias("max_price")),
        views["top_suburbs"].select(F.lit("top_suburbs").alias("view"), F.concat_ws(", ", "suburb", "state").alias("item"), "rank", "avg_price", F.col("total_listings").alias("listings"), F.lit(None).cast("double").alias("share"), F.lit(None).cast("bigint").alias("max_price")),
        views["avg_rent_by_bedrooms"].select(F.lit("avg_rent_by_bedrooms").alias("view"), F.col("bedrooms").cast("string").alias("item"), F.lit(None).cast("int").alias("rank"), "avg_price", "listings", F.lit(None).cast("double").alias("share"), F.lit(None).cast("bigint").alias("max_price")),
        views["scorecards"].select(F.lit("scorecards").alias("view"), F.lit(None).cast("string").alias("item"), F.lit(None).cast("int").alias("rank"), "avg_price", F.col("total_listings").alias("listings"), F.lit(None).cast("double").alias("share"), "max_price"),
    ]
    stacked = shaped[0]
    for part in shaped[1:]:
        stacked = stacked.unionByName(part)
    return stacked


# ----------------------------------------------------------------------------- whole refresh


@dataclass
class RefreshOutcome:
    """Rows of every check that ran, and whether the flow got through all stages."""

    report: list = field(default_factory=list)
    succeeded: bool = False


REPORT_SCHEMA = "stage STRING, check STRING, value DOUBLE, passed BOOLEAN"


def full_refresh(
    feed: DataFrame,
    clean_path: str,
    database: str,
    *,
    location: str | None = None,
    max_removal_pct: float = settings.MAX_REMOVAL_PCT,
    at: datetime | None = None,
    aliases: DataFrame | None = None,
    price_mode: str = "first_digits",
) -> RefreshOutcome:
    """Clean, write, gate, load, model and test; stop after the first gate group with a failure.

    Gate groups run in order: schema (non_empty), rules (four rule checks),
    volume (removal_pct). A failed group stops the flow before the load, so
    the warehouse table keeps its earlier rows. After the load come the
    stored row count and the nineteen model tests.
    """
    run = clean_rentals_job(feed, clean_path, aliases, price_mode=price_mode)
    gate_rows = {r["check"]: r for r in validation_report(run.clean, run.raw_rows, max_removal_pct).collect()}
    outcome = RefreshOutcome()
    for stage in ("schema", "rules", "volume"):
        checks = [check for s, check in GATE_STAGES if s == stage]
        rows = [gate_rows[c] for c in checks]
        outcome.report += [(stage, r["check"], r["value"], bool(r["passed"])) for r in rows]
        if not all(r["passed"] for r in rows):
            log.warning("gate group %s failed; stopping before the load", stage)
            return outcome
    try:
        stored = load_rentals_job(run.clean, database, location=location, at=at)
    except GateFailure as failure:
        # The load's own check (columns, NULL integers) stopped it; the table keeps its rows.
        log.warning("load stopped: %s", failure)
        outcome.report.append(("load", "stored_rows", None, False))
        return outcome
    stored_rows = stored.count()
    outcome.report.append(("load", "stored_rows", float(stored_rows), stored_rows == run.clean_rows))
    models = build_star_schema(stored, database, source_table=f"{database}.{settings.LOADED_TABLE}")
    tests = model_tests(models).collect()
    outcome.report += [
        ("models", f"{t['model']}.{t['column_name']}.{t['test']}", float(t["failures"]), bool(t["passed"])) for t in tests
    ]
    outcome.succeeded = all(passed for *_, passed in outcome.report)
    return outcome


def refresh_report(spark: SparkSession, outcome: RefreshOutcome) -> DataFrame:
    """The flow's check rows as a DataFrame (at most a few dozen rows)."""
    return spark.createDataFrame(outcome.report, REPORT_SCHEMA)

"""Suburbs over time and suburbs misspelt: a dimension with stable keys, and suggestions for unknown names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.operators.ordering import assign_ordered_id
from leaseline.session import scratch_path
from leaseline.sources.catalog import replace_table

PAIR = ["suburb", "state"]
HISTORY_COLUMNS = ("suburb_id", "suburb", "state", "valid_from", "valid_until")
_STORED = "suburb_id bigint, suburb string, state string, valid_from int, valid_until int, latest_load int"


def apply_suburb_load(pairs: DataFrame, load: int, database: str, table: str) -> DataFrame:
    """Bring the stored suburb history ``database.table`` up to date with load number ``load``; return the table.

    ``pairs`` holds all suburbs and states of the load; rows with a NULL are no
    suburb, and repeats do not matter. The table has one row for each unbroken
    run of loads that hold a pair: ``valid_from`` is the first of them,
    ``valid_until`` the next load, which lacks it (NULL while it lasts).

    A pair keeps its ``suburb_id`` for good, also after an absence. New pairs take
    the next free numbers by state, then suburb. Loads come in ascending order.
    The latest one may be repeated, which changes nothing, as does an empty load.
    """
    spark = pairs.sparkSession
    name = f"{database}.{table}"
    exists = spark.catalog.tableExists(name)
    known = spark.table(name) if exists else spark.createDataFrame([], _STORED)
    latest, highest = known.agg(F.max("latest_load"), F.coalesce(F.max("suburb_id"), F.lit(0))).first()
    if latest is not None and load < latest:
        raise ValueError(f"load {load} comes after load {latest} was applied")
    ids = known.groupBy(*PAIR).agg(F.max("suburb_id").alias("suburb_id"), F.bool_or(F.col("valid_until").isNull()).alias("lasts"))
    path = scratch_path(spark, "suburb_load")
    pairs.select(*PAIR).dropna().distinct().join(ids, PAIR, "left").write.parquet(path)
    held = spark.read.parquet(path)
    if exists and (load == latest or held.isEmpty()):
        return known

    starting = held.where("NOT lasts").select("suburb_id", *PAIR)
    new = held.where("suburb_id IS NULL").select(*PAIR)
    if not new.isEmpty():
        numbered = assign_ordered_id(new, ["state", "suburb"], "number", label="new_suburbs")
        starting = starting.unionByName(numbered.select((F.col("number") + highest).alias("suburb_id"), *PAIR))
    ends = F.col("valid_until").isNull() & F.col("held").isNull()
    earlier = known.join(held.select(*PAIR, F.lit(True).alias("held")), PAIR, "left").withColumn("valid_until", F.when(ends, load).otherwise(F.col("valid_until")))
    runs = earlier.select(*HISTORY_COLUMNS).unionByName(
        starting.withColumns({"valid_from": F.lit(load), "valid_until": F.lit(None).cast("int")})
    )
    return replace_table(runs.withColumn("latest_load", F.lit(load)), database, table)


def misspelt_suburbs(listings: DataFrame, known: DataFrame) -> DataFrame:
    """Suburbs of ``listings`` that ``known`` lacks, with the known ones of the same state that are one edit away.

    One edit inserts, deletes or replaces a character (a code point, spaces
    included) or swaps two neighbours. Returns ``suburb``, ``state``,
    ``listings`` and ``suggestions``, sorted by UTF-8 bytes and empty if there
    are none. Rows without suburb or state take no part.

    Names one edit apart become equal once at most one character is taken out of
    each. So every name is looked up by what is left without each of its
    characters, and no name is compared with all others.
    """
    places = known.select(*PAIR).dropna().distinct()
    unknown = listings.dropna(subset=PAIR).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("listings")).join(places, PAIR, "left_anti")
    asked = _shortened(unknown.select(*PAIR), "suburb", "at", "out")
    found = _shortened(places.withColumnRenamed("suburb", "suggestion"), "suggestion", "known_at", "known_out")
    swapped = (F.abs(F.col("at") - F.col("known_at")) == 1) & (F.col("out") == F.col("known_out"))
    one_edit = (F.col("at") == 0) | (F.col("known_at") == 0) | (F.col("at") == F.col("known_at")) | swapped
    suggestions = asked.join(found, ["state", "rest"]).where(one_edit).groupBy(*PAIR).agg(F.sort_array(F.collect_set("suggestion")).alias("suggestions"))
    none = F.array().cast("array<string>")
    return unknown.join(suggestions, PAIR, "left").select(*PAIR, "listings", F.coalesce("suggestions", none).alias("suggestions"))


def _shortened(names: DataFrame, name: str, at: str, out: str) -> DataFrame:
    """Each name as ``rest`` without its character number ``at``, which is ``out``; 0 takes out nothing."""
    text, position = F.col(name), F.col(at)
    return names.withColumn(at, F.explode(F.sequence(F.lit(0), F.length(text)))).withColumns(
        {
            "rest": F.concat(F.substring(text, F.lit(1), position - 1), F.substring(text, position + 1, F.length(text))),
            out: F.when(position > 0, F.substring(text, position, F.lit(1))),
        }
    )

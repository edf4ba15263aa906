"""What an advert's content says about its weekly rent.

The logarithm of the rent is a sum of effects: of the number of bedrooms, the
type and the suburb. They are learned one after the other from what the others
leave unexplained, a few times over, and small groups count for less. Adverts are
dealt to parts, and each part is judged by a model that has seen only the other
parts. All versions of an advert are in one part, so no estimate draws on the
price of its own advert.

Learning works on the sums of listings that are alike, not on single listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.operators.dedup import row_digest
from leaseline.operators.joins import lookup_join
from leaseline.plans.cleaning import clean_rows
from leaseline.session import scratch_path
from leaseline.streaming.current_listings import IDENTITY

PARTS = 4
ROUNDS = 2
EFFECTS = (("bedrooms",), ("property_type",), ("suburb", "state"))
SMALL_GROUP = 1.0  # listings without an effect that every group is thought to have besides its own
PLAUSIBLE = (50.0, 5000.0)  # weekly rents beyond these are learned as these
NO_OTHERS = 500.0  # estimate where there is nothing to learn from


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "fair_rent")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fair_rent_estimates(feed: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """An estimate of the weekly rent for every clean feed line, and how far the asking rent is above it.

    Returns ``source_row``, ``price_aud`` (read as a dollar amount),
    ``estimated_rent`` (above 0) and ``gap``. Lines that are equal in everything
    but the price are versions of one advert.
    """
    part = F.pmod(F.xxhash64(row_digest(feed, IDENTITY)), F.lit(PARTS)).cast("int")
    alike = ["part", *(c for effect in EFFECTS for c in effect)]
    lines = _written(
        clean_rows(feed.withColumn("part", part), aliases, price_mode="amount", keep=("source_row", "part")).select("source_row", "price_aud", *alike)
    )
    log_rent = F.log(F.greatest(F.least(F.col("price_aud").cast("double"), F.lit(PLAUSIBLE[1])), F.lit(PLAUSIBLE[0])))
    groups = lines.groupBy(*alike).agg(F.sum(log_rent).alias("total"), F.count("*").alias("n"))
    # One model for each part; it learns from the groups of the others.
    groups = _written(groups.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    seen = F.col("part") != F.col("model")
    start = groups.where(seen).groupBy("model").agg((F.sum("total") / F.sum("n")).alias("estimate"))
    learned = groups.join(F.broadcast(start), "model", "left").withColumn("estimate", F.coalesce("estimate", F.log(F.lit(NO_OTHERS))))
    for effect in EFFECTS * ROUNDS:
        learned = _written(learned)
        unexplained = F.sum(F.col("total") - F.col("n") * F.col("estimate")) / (F.sum("n") + SMALL_GROUP)
        effects = learned.where(seen).groupBy("model", *effect).agg(unexplained.alias("effect"))
        learned = lookup_join(learned, effects, ["model", *effect]).withColumn("estimate", F.col("estimate") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    estimates = _written(learned.where(~seen).select(*alike, F.exp("estimate").alias("estimated_rent")))
    return lookup_join(lines, estimates, alike, salt_from=["source_row"]).select(
        "source_row", "price_aud", "estimated_rent", (F.col("price_aud") - F.col("estimated_rent")).alias("gap")
    )

"""Connected components of a large graph, as DataFrame joins that halve distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.session import scratch_path


FILE_ROWS = 1_000_000


def written(df: DataFrame, label: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once under the shared scratch folder and return a scan of it, which survives lost executors.

    ``rows``, where about so many rows are expected at most, keeps a small
    table from being written by more tasks than there are cores.
    """
    if rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // FILE_ROWS))
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hang_on_smallest(links: DataFrame, rows: int | None = None) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest node it sees.

    ``links`` and the result have columns ``u`` and ``v``, with u > v. Both have
    the same connected components, and paths become about half as long.
    """
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    low = hung.groupBy("u").agg(F.min("v").alias("m"))
    moved = hung.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return written(moved.unionAll(low.select("u", F.col("m").alias("v"))).distinct(), "links", rows)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node with a link: ``id`` and ``component``, its smallest reachable id.

    ``links`` has two whole-number columns; order, repeats, null ends and loops do
    not matter. Smallest nodes are not listed as members of themselves. Rounds
    of :func:`hang_on_smallest` go on until all nodes hang on their component's
    smallest one.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    state = F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before = edges.agg(*state).first()
    while True:
        edges = hang_on_smallest(edges, before[0])
        now = edges.agg(*state).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now

"""Exact nearest vectors by inner product, with a ball tree in every shard.

Vectors are dealt to shards of bounded size. A task builds the ball tree of a
shard and answers queries by branch and bound: it opens the node with the
highest possible inner product first and stops when no node can beat the
current k-th score. Every query is first answered by one shard; the k-th score
it finds there goes along to all the others, which open only nodes that can
still add to the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseline.sources.tables import read_folder_table

SHARD_ROWS = 10_000
LEAF_ROWS = 200
_LOWEST = -(1 << 63)


class BallTree:
    """Balls around halves of halves of the vectors, down to ``LEAF_ROWS`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | tuple[int, int]]] = []
        if len(ids):
            self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        radius = float(away.max())
        place = len(self.nodes)
        self.nodes.append((centre, radius, rows))
        if len(rows) > LEAF_ROWS and radius > 0:
            # split at the median along the line between two far points
            far = points[away.argmax()]
            along = points @ (far - points[((points - far) ** 2).sum(axis=1).argmax()])
            halves = np.argsort(along, kind="stable")
            middle = len(rows) // 2
            self.nodes[place] = (centre, radius, (self._add(np.sort(rows[halves[:middle]])), self._add(np.sort(rows[halves[middle:]]))))
        return place

    def search(self, own_id: int, query: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The best ``k`` (score, id) of at least ``floor``, ties to smaller ids, without the query's own id."""
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))

        def bound(node: int) -> float:
            centre, radius, _ = self.nodes[node]
            most = float(centre @ query) + length * radius
            return most + 1e-9 * (abs(most) + length * radius) + 1e-6  # rounding never hides a vector

        best: list[tuple[int, int]] = []
        queue = [(-bound(0), 0)] if self.nodes else []
        while queue and -queue[0][0] >= floor:
            _, node = heappop(queue)
            content = self.nodes[node][2]
            if isinstance(content, tuple):
                for child in content:
                    heappush(queue, (-bound(child), child))
                continue
            scores = self.vectors[content] @ query
            kept = (scores >= floor) & (self.ids[content] != own_id)
            best += zip(scores[kept].tolist(), self.ids[content][kept].tolist())
            best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Vectors as whole numbers, floor(scale * x); those that are null or hold null or non-finite parts are left out."""
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(key).cast("long").alias("id"), parts.alias("parts"), F.coalesce(finite, F.lit(False)).alias("finite"))
    return rows.where("finite AND id IS NOT NULL AND size(parts) > 0").select(
        "id", F.size("parts").alias("width"), F.transform("parts", lambda x: F.floor(x * scale)).alias("vector")
    )


def _answers(k: int):
    """Answer the queries of each shard, whose vectors come first."""

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("width", "shard", "is_query")])
            cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(batch)]):
                part = batch.slice(a, b - a)
                if (keys[0, a], keys[1, a]) != shard:
                    shard, tree, ids, vectors = (keys[0, a], keys[1, a]), None, [], []
                if not keys[2, a]:
                    ids.append(part.column("id").to_numpy())
                    vectors.append(matrix(part))
                    continue
                if tree is None:
                    tree = BallTree(np.concatenate(ids), np.concatenate(vectors)) if ids else BallTree(np.zeros(0, np.int64), np.zeros((0, 0)))
                found = [
                    (own, score, other)
                    for own, query, floor in zip(part.column("id").to_pylist(), matrix(part), part.column("floor").to_pylist())
                    for score, other in tree.search(own, query, k, floor)
                ]
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "score", "vec_id"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own id.

    Both tables have ``id``, ``width`` and ``vector`` (see :func:`whole_vectors`);
    only vectors of one width are compared. Scores are 64-bit whole numbers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer than ``k`` others gets them all.
    """
    n_shards = -(-vectors.count() // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    rows = vectors.select("id", "width", "vector", shard.alias("shard"), F.lit(0).alias("is_query"), F.lit(_LOWEST).alias("floor"))

    def answered(asked: DataFrame) -> DataFrame:
        asked = asked.select("id", "width", "vector", "shard", F.lit(1).alias("is_query"), "floor")
        by_shard = rows.unionAll(asked).repartition("width", "shard").sortWithinPartitions("width", "shard", "is_query")
        return by_shard.mapInArrow(_answers(k), "query_id long, score long, vec_id long")

    queries = queries.select("id", "width", "vector").dropDuplicates(["id"])
    first = answered(queries.withColumns({"shard": shard, "floor": F.lit(_LOWEST)}))
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    everywhere = queries.join(floors, queries["id"] == floors["query_id"], "left").select(
        "id", "width", "vector", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), F.coalesce("floor", F.lit(_LOWEST)).alias("floor")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answered(everywhere).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = whole_vectors(read_folder_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 1024)
    return nearest_vectors(vectors, vectors.where("id % 100 = 0"))

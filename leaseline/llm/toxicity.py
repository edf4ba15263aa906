"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct n-grams of its lower-cased bytes. Each is
scaled by its naive Bayes log-count ratio (how much likelier it is in toxic
texts), and a logistic regression learns weights for the scaled features. The
model is fitted on a bounded sample of labelled texts; scoring reads every
whole text in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.arrow_text import SLICE_BYTES, TextSlice, mix, text_slices
from leaseline.sources.tables import read_folder_table

GRAM = 5  # bytes
BUCKET_BITS = 20
SAMPLE_PER_CLASS = 3_000  # labelled texts of each class that the model learns from at most
MAX_FEATURES = 20_000
FOLDS = 5
SCORED_BYTES = SLICE_BYTES // 4  # of text scored at a time; more takes more memory, not less time

#: Lower-cased bytes; ASCII marks and white space all count as one kind of gap.
_FOLDED = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256)], np.uint64)


@dataclass
class ToxicityModel:
    """Weights of n-gram buckets (sorted) and the score of a text without any of them, as log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _grams(part: TextSlice) -> np.ndarray:
    """The bucket of the n-gram at each byte of a slice (n-grams reach over ends of texts by gaps only)."""
    codes = _FOLDED[np.concatenate([part.data, np.full(GRAM, 32, np.uint8)])]
    n = len(part.data)
    packed = codes[:n].copy()
    for k in range(1, GRAM):
        packed |= codes[k : n + k] << np.uint64(8 * k)
    buckets = (mix(packed) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    for k in range(GRAM - 1):  # n-grams that would take bytes of the next text, from the one at the space between them
        buckets[np.maximum(part.offsets[1:] - 1 - k, 0)] = -1
    return buckets


def _distinct(part: TextSlice, buckets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs among the bytes ``kept``."""
    row = np.searchsorted(part.offsets, kept, side="right") - 1
    pairs = np.unique(row << BUCKET_BITS | buckets[kept])
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            buckets = _grams(part)
            row, bucket = _distinct(part, buckets, np.flatnonzero(buckets >= 0))
            cuts = np.searchsorted(row, np.arange(len(part.rows) + 1))
            data = [bucket[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.rows.column("label"), pa.array(data, pa.binary())], names=["label", "grams"])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label") -> ToxicityModel:
    """Fit the classifier on rows of ``text`` and ``label`` (1 toxic, 0 not; rows with another label are left out).

    The rows come to one machine as n-gram lists, so pass a bounded sample
    (see :func:`labelled_sample`). Without rows of both classes the model gives
    every text the share of toxic rows, or 0.5 without any row.
    """
    rows = (
        labelled.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
        .where("label IN (0, 1)")
        .mapInArrow(_features, "label int, grams binary")
        .toArrow()
    )
    y = rows["label"].to_numpy().astype(np.float64)
    grams = [np.frombuffer(g, "<u4") for g in rows["grams"].to_pylist()]
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    empty = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    if not 0 < y.sum() < len(y):
        return empty
    seen = [np.bincount(np.concatenate([g for g, t in zip(grams, y) if t == c]), minlength=1 << BUCKET_BITS) for c in (0, 1)]
    ratio = np.log((seen[1] + 1) / (y.sum() + 2)) - np.log((seen[0] + 1) / (len(y) - y.sum() + 2))
    common = np.flatnonzero(seen[0] + seen[1] >= 2)
    if not len(common):
        return empty
    # the most telling n-grams: far from even, and in many texts
    telling = np.abs(ratio[common]) * np.sqrt(seen[0][common] + seen[1][common])
    buckets = np.sort(common[np.argsort(-telling, kind="stable")[:MAX_FEATURES]])
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    columns = [place[g][place[g] >= 0] for g in grams]
    row = np.repeat(np.arange(len(y)), [len(c) for c in columns])
    weights, bias = _logistic(row, np.concatenate(columns), ratio[buckets], y)
    return ToxicityModel(buckets, weights, bias)


def _logistic(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge logistic regression over features that are ``scale`` where present, by accelerated gradient steps."""
    n, ridge = len(y), 1e-3
    # an upper bound of the curvature: the largest row sum of squares
    longest = np.bincount(row, scale[column] ** 2, n).max() + 1
    rate = 1 / (0.25 * longest + ridge)
    v = last = np.zeros(len(scale) + 1)
    for k in range(steps):
        ahead = v + k / (k + 3) * (v - last)
        odds = np.bincount(row, (ahead[:-1] * scale)[column], n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y
        slope = np.append(np.bincount(column, error[row], len(scale)) * scale, error.sum()) / n
        slope[:-1] += ridge * ahead[:-1]
        last, v = v, ahead - rate * slope
    return v[:-1] * scale, float(v[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Up to ``per_class`` toxic and as many other texts, chosen by a hash of their id (``text``, ``label``).

    Of several texts with one id, the smallest counts.
    """
    known = labels.select(F.col("doc_id"), F.col("toxic").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(per_class).unionAll(known.where("label = 0").orderBy(*order).limit(per_class))
    # at most 2 * per_class rows of two numbers
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score`` (0 to 1) to every row, replacing a column of that name.

    Null and empty texts get the score of a text without any telling n-gram.
    """
    kept = [f for f in docs.schema.fields if f.name != score]
    at = [f.name for f in kept].index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros((1 << BUCKET_BITS) + 1)  # the last place, also read as -1, stays 0
        weight[model.buckets] = model.weights
        used = weight != 0
        for batch in batches:
            named = batch.rename_columns([str(i) for i in range(len(kept))])
            for part in text_slices(named, str(at), SCORED_BYTES):
                buckets = _grams(part)
                row, bucket = _distinct(part, buckets, np.flatnonzero(used[buckets]))
                odds = np.bincount(row, weight[bucket], len(part.rows)) + model.bias
                values = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.RecordBatch.from_arrays([*part.rows.columns, pa.array(values)], names=[*(f.name for f in kept), score])

    from pyspark.sql.types import DoubleType, StructField, StructType

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(add, StructType([*kept, StructField(score, DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_folder_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = read_folder_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity(labelled_sample(docs, labels))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

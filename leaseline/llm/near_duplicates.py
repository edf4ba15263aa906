"""Link texts that share most of their word shingles, and group them.

Two sets as similar as asked must share a token among the first few of each,
in whatever order all tokens are ranked. The join runs on one order, which
ranks frequent shingles last (by counts over all texts), so that joins happen
on rare ones. Candidates must also share a first token under further orders
before their whole sets are compared.

Large groups of copies never become all their pairs. Equal sets are one set.
The texts that share a token are first compared with the first of them only.
After that, only texts that are still in different groups are compared, until
no shared token joins two groups. The groups are those that all pairs would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseline.llm.arrow_text import LOWER_CODES, SPACED_WORD, TextSlice, find_words, mix, span_hashes, text_slices, window_hashes
from leaseline.llm.components import connected_components, hang_on_smallest, written
from leaseline.llm.counters import counted, fitting_bits, places
from leaseline.llm.key_counts import COUNT_SCHEMA, Keys, add_up, counted_keys, keys_and_counts
from leaseline.sources.tables import read_folder_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
FREQUENT = (16, 256)  # numbers of texts from which on a shingle ranks later; they set the speed, not the result
HELD_SHINGLES = 8_000_000  # that a task counts before it sends them on
OTHER_ORDERS = (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47)
MORE_TEXTS = 16  # how many times more texts of a token the others are compared with in each round
_ID_BUCKETS = 1 << 20
_WHOLE = 1 << 62


def _shingle_sets(part: TextSlice, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each row, sorted."""
    words = find_words(part, SPACED_WORD)
    hashes = span_hashes(LOWER_CODES[part.data], words.starts, words.ends)
    starts, shingles = window_hashes(hashes, words.row, size)
    cuts = np.searchsorted(starts, words.first).tolist()
    sets = []
    for row, n in enumerate(words.counts.tolist()):
        if 0 < n < size:
            first = words.first[row : row + 1]
            own = span_hashes(hashes[first[0] : first[0] + n], np.array([0]), np.array([n]))
        else:
            own = np.sort(shingles[cuts[row] : cuts[row + 1]])
            own = own[np.append(True, own[1:] != own[:-1])[: len(own)]]
        sets.append(own)
    return sets


def _firsts(n: int, percent: int) -> int:
    """How many tokens of a set of ``n`` can miss a similar set's first ones, plus one."""
    return n - -(-n * percent // 100) + 1


def _describe_sets(size: int):
    """The size and two digests of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = _shingle_sets(part, size)
                digests = [[int(mix(s ^ np.uint64(c)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for c in OTHER_ORDERS]
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digests)], names=["id", "n", "h1", "h2"]
                )

    return run


def _count_shingles(size: int, keys: Keys):
    """In how many texts each shingle is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, ...], list[np.ndarray]] = {}
        n_held = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = keys.of(np.concatenate(_shingle_sets(part, size)))
                held.setdefault((), []).append(found)
                n_held += len(found)
                if n_held > HELD_SHINGLES:
                    yield from counted_keys(held, FREQUENT[-1])
                    n_held = 0
        if n_held:
            yield from counted_keys(held, FREQUENT[-1])

    return run


def _frequent_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up counts that come slice by slice: the keys of frequent shingles, and how many of the bounds in ``FREQUENT`` they reach."""
    for batch in add_up(FREQUENT[-1])(batches):
        for row in batch.to_pylist():
            keys, counts = keys_and_counts(row["slice"], row["keys"], row["counts"], FREQUENT[-1])
            level = np.searchsorted(FREQUENT, counts, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(keys[level > 0].view(np.int64)), pa.array(level[level > 0])], names=["key", "level"])


@dataclass
class _Order:
    """An order of all shingles in which frequent ones come last."""

    keys: Keys
    levels: np.ndarray  # of shingles that share a place, in two rows

    def ranked(self, tokens: np.ndarray, other: int = 0) -> np.ndarray:
        """Values that rank tokens; ``other`` gives further orders."""
        a, b = places(self.keys.of(tokens), self.levels.shape[1].bit_length() - 1)
        level = np.minimum(self.levels[0, a], self.levels[1, b]).astype(np.uint64)
        return level << np.uint64(61) | mix(tokens ^ np.uint64(other)) >> np.uint64(3)


def _rarest_first(texts: DataFrame, size: int) -> _Order:
    """Count every shingle of all texts and order them by how frequent they are."""
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = Keys.for_about(length // 6)
    counts = texts.mapInArrow(_count_shingles(size, keys), COUNT_SCHEMA).repartition("slice").sortWithinPartitions("slice")
    # One Python step: a second one would need a worker of its own for each task, and Spark keeps and reuses them all.
    frequent = written(counts.mapInArrow(_frequent_keys, "key long, level int"), "frequent")
    bits = fitting_bits(2 * frequent.count())
    reached = [counted(frequent.where(F.col("level") > k), F.col("key"), bits, 1) for k in range(len(FREQUENT))]
    return _Order(keys, np.sum(reached, axis=0, dtype=np.uint8))


def _first_tokens(size: int, percent: int, order: _Order):
    """Rows (token, its rank in the set, id, n) for the first tokens of each set; a batch sends equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent: set[bytes] = set()
            for part in text_slices(batch, "text"):
                ids = part.rows.column("id").to_pylist()
                tokens, owners, sizes = [], [], []
                for i, own in zip(ids, _shingle_sets(part, size)):
                    if not len(own):
                        continue
                    ranked = np.sort(order.ranked(own))[: _firsts(len(own), percent)]
                    digest = mix(own).sum(dtype=np.uint64).tobytes() + ranked[:1].tobytes()
                    if digest in sent:
                        continue
                    sent.add(digest)
                    tokens.append(ranked)
                    owners.append(i)
                    sizes.append(len(own))
                each = [len(t) for t in tokens]
                flat = np.concatenate(tokens).view(np.int64) if tokens else np.zeros(0, np.int64)
                ranks = np.concatenate([np.arange(k, dtype=np.int32) for k in each]) if each else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat), pa.array(ranks), pa.array(np.repeat(np.array(owners, np.int64), each)), pa.array(np.repeat(np.array(sizes, np.int32), each))],
                    names=["token", "rank", "id", "n"],
                )

    return run


def _compare(size: int, percent: int, order: _Order):
    """Keep pairs whose sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_a"):
                b = part.rows.column("b").to_numpy()
                new = np.append(True, b[1:] != b[:-1])[: len(b)]  # rows of one b stand together
                (other,) = text_slices(part.rows.take(pa.array(np.flatnonzero(new))), "text_b", _WHOLE)
                ranked = [_with_firsts(y, percent, order) for y in _shingle_sets(other, size)]
                similar = []
                for x, k in zip(_shingle_sets(part, size), (np.cumsum(new) - 1).tolist()):
                    y, firsts = ranked[k]
                    similar.append(_share_first_tokens(_with_firsts(x, percent, order)[1], firsts) and _are_similar(x, y, percent))
                yield part.rows.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _with_firsts(own: np.ndarray, percent: int, order: _Order) -> tuple[np.ndarray, list[np.ndarray]]:
    """A set and its first tokens under each further order."""
    k = _firsts(len(own), percent)
    return own, [np.partition(order.ranked(own, other), k - 1)[:k] for other in OTHER_ORDERS]


def _share_first_tokens(x: list[np.ndarray], y: list[np.ndarray]) -> bool:
    for a, b in zip(x, y):
        both = np.sort(np.concatenate([a, b]))
        if not (both[1:] == both[:-1]).any():
            return False
    return True


def _are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def group_near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts linked by similar sets of ``size``-word shingles.

    Texts link when their sets' intersection has at least ``percent`` % of the
    union's size. Words are separated by ASCII white space, with A-Z in lower
    case; a text of fewer words is one shingle. Returns ``key``, ``n_shingles``
    and ``component_id`` (the smallest key reachable by links). Null texts and
    texts without words have no shingles and stay alone. ``key`` is a whole
    number; rows of one key are taken for one document, and a null key stays
    alone. Other columns are not carried.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written(texts.mapInArrow(_describe_sets(size), "id long, n long, h1 long, h2 long"), "sets")
    order = _rarest_first(texts, size)
    equal = sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first"))
    links = written(sets.join(equal, ["n", "h1", "h2"]).where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")), "links")

    sharing = Window.partitionBy("token")
    tokens = written(
        texts.where("id IS NOT NULL")
        .mapInArrow(_first_tokens(size, percent, order), "token long, rank int, id long, n int")
        .withColumn("texts", F.count("*").over(sharing))
        .where("texts > 1")
        .drop("texts"),
        "tokens",
    )
    # Between rounds, texts of one group may still have different labels; that costs comparisons, not links.
    links = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    one_each = 1  # the first round compares each text with the first one that has its token
    while True:
        labels = links.groupBy("u").agg(F.min("v").alias("label")).withColumnRenamed("u", "id")
        state = tokens.join(labels, "id", "left").withColumn("group", F.coalesce("label", "id"))
        # Tokens whose texts are all in one group have nothing left to join.
        state = state.withColumns({"low": F.min("group").over(sharing), "high": F.max("group").over(sharing)}).where("low < high")
        place = F.row_number().over(Window.partitionBy("token").orderBy("id"))
        state = written(state.select("token", "rank", "id", "n", "group", place.alias("place")), "tokens", tokens.count())
        left = state.count()
        if not left:
            break
        first = state.where(F.col("place") <= one_each).select("token", *(F.col(c).alias(f"{c}_b") for c in ("rank", "id", "n", "group", "place")))
        pairs = (
            state.join(first, "token")
            .where((F.col("place") > F.col("place_b")) & (F.col("group") != F.col("group_b")))
            .where(100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
            # If this is the first token they share, no more than what follows it can be common.
            .where((100 + percent) * F.least(F.col("n") - F.col("rank"), F.col("n_b") - F.col("rank_b")) >= percent * (F.col("n") + F.col("n_b")))
            .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
            .distinct()
        )
        pairs = written(pairs, "pairs", left * one_each)
        if not pairs.isEmpty():
            similar = _similar_pairs(pairs, texts, _compare(size, percent, order))
            new = similar.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            links = hang_on_smallest(written(new.where("u > v").unionAll(links), "links"))
        tokens = state.where(F.col("place") > one_each).select("token", "rank", "id", "n")
        one_each *= MORE_TEXTS
    groups = connected_components(links)

    return (
        sets.join(groups, "id", "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def _similar_pairs(pairs: DataFrame, texts: DataFrame, compare) -> DataFrame:
    """The pairs whose texts are similar."""
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(_ID_BUCKETS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    # At most 2**20 numbers; they keep most other texts out of the shuffle.
    wanted = F.broadcast(ids.select(bucket("id").alias("bucket")).distinct())
    few = texts.where("id IS NOT NULL").withColumn("bucket", bucket("id")).join(wanted, "bucket", "left_semi").select("id", "text")
    a, b = (few.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_folder_table(spark, tables_dir, "documents"))

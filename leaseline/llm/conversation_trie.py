"""Fold conversations that begin alike into a trie of their turns.

Every conversation is a path of prefixes, each known by a digest that chains
the digests of its turns. A count-min sketch of all prefixes screens them: an
estimate of one proves that a prefix belongs to a single conversation, and
then so does everything after it. Such tails are finished where they are
found. Only prefixes that may be shared, and the first one after them, are
shuffled and grouped exactly. A sketch too small for its input finds fewer
tails; the result stays the same.

Sums over subtrees need no walk from level to level. Each node belongs to its
smallest conversation, so a running sum along every conversation's own path,
added up by prefix, reaches all nodes above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseline.llm.components import written
from leaseline.llm.counters import counted, fitting_bits, places
from leaseline.operators.joins import lookup_join

TIE_CHARACTERS = 32  # of a text, to order turns of one conversation that have the same place
_ROOT = bytes(16)
_NO_ENDS = hashlib.sha256().hexdigest()


def _chain_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv, depth, node, parent, size, continues) for each prefix of conversations that come one after another."""
    names = ["conv", "depth", "node", "parent", "size", "continues"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    held: list[list] = [[] for _ in names]
    conv, depth, node = None, 0, _ROOT

    def add(*row) -> None:
        for column, value in zip(held, row):
            column.append(value)

    for batch in batches:
        for c, digest, size in zip(*(batch.column(n).to_pylist() for n in ("conv", "digest", "size"))):
            if c != conv:
                conv, depth, node = c, 0, _ROOT
                add(conv, 0, _ROOT, None, 0, False)
            if digest is not None:
                held[-1][-1] = True
                parent, node, depth = node, hashlib.blake2b(node + digest, digest_size=16).digest(), depth + 1
                add(conv, depth, node, parent, size, False)
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1], t) for c, t in zip(held, types)], names=names)
        held = [c[-1:] for c in held]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(held, types)], names=names)


def _mark_single(several: np.ndarray, bits: int):
    """Add ``alone`` (proven to belong to one conversation) and ``tail`` (its parent is too)."""

    def alone(hashes: pa.Array) -> np.ndarray:
        a, b = places(hashes.fill_null(0).to_numpy(), bits)
        return ~(several[0, a] & several[1, b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parent = batch.column("h"), batch.column("parent_h")
            single = alone(node)
            tail = single & alone(parent) & parent.is_valid().to_numpy(zero_copy_only=False)
            kept = batch.drop_columns(["h", "parent_h"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(single), pa.array(tail)], names=[*kept.schema.names, "alone", "tail"])

    return run


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversations of each node, which come in order; no list is held."""
    node, running = None, None
    for batch in batches:
        nodes, digests = [], []
        for n, c in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
            if n != node:
                if running is not None:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = n, hashlib.sha256(b"%d" % c)
            else:
                running.update(b",%d" % c)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends"])
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends"])


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has one row per turn, put in order by ``turn`` (null first; then by
    role and text). ``conversations`` may list ids in ``key`` that take part even
    without turns. A null role or text is empty; rows without a conversation are
    left out; repeated rows are turns of their own; other columns are not used.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (in
    turns), ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (bytes
    of text that need not be stored again, over the subtree) and ``ends_sha256``
    (of the ids of the conversations that end here, ascending, comma-joined).
    An empty table has no nodes.
    """
    who, words = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    said = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"),
        F.col(turn).alias("place"),
        who.alias("who"),
        F.substring(words, 1, TIE_CHARACTERS).alias("start"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(who), who, words).cast("binary"))).alias("digest"),
        F.octet_length(words).cast("long").alias("size"),
    )
    if conversations is not None:
        listed = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"))
        said = said.unionByName(listed, allowMissingColumns=True)
    # By a hash of the id: Spark takes a union of tables that are dealt by an id as dealt already and skips a repartition
    # by that id, though later changes to the plan can leave a conversation in several partitions.
    dealt = said.repartition(F.xxhash64("conv"))
    in_order = dealt.sortWithinPartitions("conv", "place", "who", "start", "digest").select("conv", "digest", "size")
    prefixes = written(
        in_order.mapInArrow(_chain_turns, "conv long, depth int, node binary, parent binary, size long, continues boolean"), "prefixes"
    )

    bits = fitting_bits(prefixes.count())
    several = counted(prefixes, F.xxhash64("node"), bits, 2)
    hashed = prefixes.withColumns({"h": F.xxhash64("node"), "parent_h": F.when(F.col("parent").isNotNull(), F.xxhash64("parent"))})
    screened = written(
        hashed.mapInArrow(
            _mark_single(several, bits),
            "conv long, depth int, node binary, parent binary, size long, continues boolean, alone boolean, tail boolean",
        ),
        "prefixes",
    )
    tails = screened.where("tail").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("conv").alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        F.col("continues").cast("int").alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("continues"), F.lit(_NO_ENDS)).otherwise(F.sha2(F.col("conv").cast("string").cast("binary"), 256)).alias("ends_sha256"),
    )
    nodes = _group_shared(screened.where("NOT tail"), screened.where("tail AND NOT continues").select("conv", "depth"))
    numbers = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return nodes.unionByName(tails).select(*(F.col(c).cast("long").alias(c) for c in numbers), "ends_sha256")


def _group_shared(shared: DataFrame, tail_ends: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared, and of the first ones after them; ``tail_ends`` are the last prefixes of tails.

    The sketch can miss that a prefix inside a tail is alone, so there can be tails above such nodes too.
    """
    nodes = written(
        shared.groupBy("node").agg(
            F.min("conv").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.count("*").alias("n_convs"),
            F.max("size").alias("size"),
            F.max("continues").alias("continues"),
            F.max("alone").alias("alone"),
        ),
        "nodes",
    )
    # What each node adds stands on the path of its own conversation; the sums from the end of that path upwards go to every prefix of it.
    own = nodes.select(
        F.col("conv_id").alias("conv"),
        "depth",
        (~F.col("continues")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    own = own.unionByName(tail_ends.select("conv", "depth", F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    upwards = Window.partitionBy("conv").orderBy(F.desc("depth"))
    sums = (
        shared.select("conv", "depth", "node")
        .unionByName(own, allowMissingColumns=True)
        .select("node", F.sum("leaves").over(upwards).alias("n_leaves"), F.sum("saved").over(upwards).alias("saved_tokens"))
        .where("node IS NOT NULL AND (n_leaves > 0 OR saved_tokens > 0)")
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = (
        shared.where("NOT continues")
        .select("node", "conv")
        .repartition("node")
        .sortWithinPartitions("node", "conv")
        .mapInArrow(_digest_ends, "node binary, ends string")
    )
    parts = nodes.drop("size")
    for part in (sums, children, ends):
        parts = parts.unionByName(part, allowMissingColumns=True)
    whole = parts.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent", "n_convs", "continues", "alone", "n_children", "ends")),
        *(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")),
    ).where("conv_id IS NOT NULL")  # children are also counted for tails, which are finished
    above = nodes.where("continues").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return lookup_join(whole, above, ["parent"], lookup_rows=nodes.count(), salt_from=["node"]).select(
        "conv_id",
        "depth",
        # A parent that is no node here is part of a tail, so it belongs to the same conversation.
        F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("alone"), F.col("continues").cast("long")).otherwise(F.coalesce("n_children", F.lit(0))).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )

"""Byte-level BPE encoding and decoding with a rank queue.

The pre-tokens to encode form one linked list of parts, with a stop after each
pre-token. A queue holds, for every merge rank, the positions whose pair merges
at that rank; a two-level bitmap marks the ranks in use, so the next rank is
two find-first-set steps away. Entries are never removed when a neighbour
merges: they are skipped when they come up and their pair has changed.

Short pre-tokens share one queue, whose buckets are worked off as arrays. A
long one gets a queue of its own and takes O(n log n) steps, so a pre-token of
a million characters is no problem.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.arrow_text import release_memory
from leaseline.llm.chunks import GROUP_CHARACTERS, WHITE_SPACE, ChunkEncoder, groups
from leaseline.sources.tables import read_folder_table

#: How text is split before merging: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_PIECE = 64
CACHE_ENTRIES = 250_000  # chunks, and as many pre-tokens, in each Python worker: about 40 MB each
_LEAF_BITS = 8
_MARKS = ".,;:!?"
_NONE = np.int64(1 << 40)  # rank of a pair that never merges


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankBitmap:
    """A set of ranks whose smallest member is found by two find-first-set steps."""

    __slots__ = ("leaves", "summary")

    def __init__(self) -> None:
        self.leaves: dict[int, int] = {}
        self.summary = 0  # bit k: leaf k is not empty

    def add(self, rank: int) -> None:
        leaf = rank >> _LEAF_BITS
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.summary |= 1 << leaf

    def first(self) -> int:
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf << _LEAF_BITS | ((bits & -bits).bit_length() - 1)

    def remove_first(self) -> None:
        leaf = (self.summary & -self.summary).bit_length() - 1
        self.leaves[leaf] &= self.leaves[leaf] - 1
        if not self.leaves[leaf]:
            self.summary &= self.summary - 1


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: merge the lowest-ranked adjacent pair, leftmost first, until none is left."""
    n = len(piece)
    after = list(range(1, n + 2))  # start of the next part
    before = list(range(-1, n))
    pair = [ranks.get(piece[i : i + 2]) for i in range(n - 1)] + [None, None]
    buckets: dict[int, list[int]] = {}
    used = RankBitmap()

    def push(rank: int | None, position: int) -> None:
        pair[position] = rank
        if rank is None:
            return
        bucket = buckets.setdefault(rank, [])
        if not bucket:
            used.add(rank)
        heappush(bucket, position)

    for i in range(n - 1):
        push(pair[i], i)
    while used.summary:
        rank = used.first()
        i = heappop(buckets[rank])
        if not buckets[rank]:
            used.remove_first()
        if pair[i] != rank:
            continue  # stale: this part was merged away or has grown
        gone = after[i]
        end = after[i] = after[gone]
        pair[gone] = None
        before[end] = i
        push(ranks.get(piece[i : after[end]]) if end < n else None, i)
        if i:
            push(ranks.get(piece[before[i] : end]), before[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """Rank of the token that two tokens form together, for arrays of token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (ranks[t[:k]] << 32 | ranks[t[k:]], rank)
            for t, rank in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        self.pairs, self.ranks = np.array(sorted([*found, (1 << 62, int(_NONE))]), np.int64).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_NONE`` where the two form no token; a stop is -1."""
        key = np.where(right < 0, -1, left << 32 | right)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE)


def merge_many(pieces: list[bytes], byte_ids: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """Little-endian 32-bit ids of many short pre-tokens.

    A bucket gives each pre-token's leftmost position at a time, so that every
    pre-token sees its merges in the order it would see alone.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    ends = np.cumsum(sizes)
    token = byte_ids[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
    token[ends - 1] = -1  # stops
    piece = np.repeat(np.arange(len(pieces)), sizes)
    after = np.arange(1, len(token) + 1)
    before = np.arange(-1, len(token) - 1)
    before[ends[:-1]] = ends[:-1] - 1
    pair = np.full(len(token), _NONE)
    buckets: dict[int, list[np.ndarray]] = {}
    used = RankBitmap()

    def push(positions: np.ndarray, new: np.ndarray) -> None:
        pair[positions] = new
        some = np.flatnonzero(new != _NONE)
        if not len(some):
            return
        some = some[np.argsort(new[some], kind="stable")]
        positions, new = positions[some], new[some]
        cuts = np.flatnonzero(np.diff(new)) + 1
        edges = [0, *cuts.tolist(), len(new)]
        for rank, a, b in zip(new[edges[:-1]].tolist(), edges, edges[1:]):
            bucket = buckets.get(rank)
            if bucket is None:
                buckets[rank] = [positions[a:b]]
                used.add(rank)
            else:
                bucket.append(positions[a:b])

    parts = np.flatnonzero(token >= 0)
    push(parts, pair_ranks(token[parts], token[parts + 1]))
    while used.summary:
        rank = used.first()
        bucket = buckets.pop(rank)
        used.remove_first()
        at = bucket[0] if len(bucket) == 1 else np.concatenate(bucket)
        at = at[pair[at] == rank]  # the others are stale
        if not len(at):
            continue
        if len(at) > 1:
            at = np.sort(at)
            leftmost = np.diff(piece[at], prepend=-1) > 0
            if not leftmost.all():
                buckets[rank] = [at[~leftmost]]
                used.add(rank)
                at = at[leftmost]
        gone = after[at]
        end = after[gone]
        token[at], after[at], before[end] = rank, end, at
        token[gone] = -2
        pair[gone] = _NONE
        left = before[at]
        has_left = (left >= 0) & (token[left] >= 0)
        left = left[has_left]
        push(np.concatenate([at, left]), pair_ranks(np.concatenate([token[at], token[left]]), np.concatenate([token[end], token[at[has_left]]])))
    kept = token >= 0
    ids = token[kept].astype("<u4").tobytes()
    cuts = (np.cumsum(kept)[ends - 1] * 4).tolist()
    return [ids[a:b] for a, b in zip([0, *cuts], cuts)]


class BytePairCodec:
    """Encode texts to little-endian 32-bit ids and decode them again."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pair_ranks = PairRanks(ranks)
        # regex's own white space also holds four control characters
        exact = pattern.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
        self.split = regex.compile(exact.replace(r"\S", f"[^{WHITE_SPACE}]")).findall
        self.pieces: dict[str, bytes] = {}
        self.encode = ChunkEncoder(self._encode_chunks, CACHE_ENTRIES)

    def _pieces(self, chunk: str) -> tuple[str, ...] | list[str]:
        word = chunk.rstrip(_MARKS)
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):  # most chunks: a word and its marks
            return (word, chunk[len(word) :]) if len(word) < len(chunk) else (word,)
        return self.split(chunk)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = list(map(self._pieces, chunks))
        wanted = set().union(*cut)
        ids = {p: self.pieces[p] for p in wanted if p in self.pieces}
        short = []
        for piece in wanted.difference(ids):
            data = piece.encode()
            if data in self.ranks:
                ids[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_PIECE:
                ids[piece] = np.array(merge_long(data, self.ranks), "<u4").tobytes()
            else:
                short.append(piece)
        if short:
            ids.update(zip(short, merge_many([p.encode() for p in short], self.byte_ids, self.pair_ranks), strict=True))
        if len(self.pieces) > self.encode.entries:
            self.pieces = {}
        self.pieces.update(ids)
        return [ids[p[0]] if len(p) == 1 else b"".join([ids[q] for q in p]) for p in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_codecs: dict[str, BytePairCodec] = {}


def _codec(name: str) -> BytePairCodec:
    """The codec of a rank file sent to every executor; a worker keeps it for its next tasks."""
    if name not in _codecs:
        _codecs[name] = BytePairCodec(read_ranks(SparkFiles.get(name)))
    return _codecs[name]


def encode_texts(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", together: int = GROUP_CHARACTERS, kept: int = CACHE_ENTRIES
) -> DataFrame:
    """Encode every whole text and decode its ids.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit ids) and
    ``decoded`` (binary: the bytes those ids stand for, equal to the text's
    UTF-8 bytes). A null or empty text has no ids. Repeated rows stay; other
    columns are not carried. ``ranks_path`` is a local file of the session's
    machine, which Spark sends to the executors. Texts of ``together`` characters
    are encoded at a time, and ids of about ``kept`` chunks stay at hand: fewer take
    less memory and more time.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        codec.encode.entries = kept
        for batch in batches:
            first = 0
            for group in groups(batch.column(1), together):
                ids = codec.encode(group)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(group)),
                        pa.array(ids, pa.binary()),
                        pa.array(map(codec.decode, ids), pa.binary()),
                    ],
                    names=["key", "ids", "decoded"],
                )
                first += len(group)
            release_memory()

    kind = docs.schema[key].dataType.simpleString()
    encoded = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"key {kind}, ids binary, decoded binary"
    )
    return encoded.withColumnRenamed("key", key)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(read_folder_table(spark, tables_dir, "documents"), ranks_path)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

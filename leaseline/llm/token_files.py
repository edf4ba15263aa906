"""Token-id files: whole texts encoded, packed into 64-bit words and written in document order.

Each row of the Parquet files is one block of whole documents. Its ids are
packed by the Simple-8b scheme: the top four bits of a word select how many ids
share the other 60 bits. Ids are cut into frames of 1,024 that begin on a new
word, and the block lists the first word of each frame, so a reader can decode
any frame alone, or all words of a block at once. Ids too wide for a packed
slot are listed apart; their slot holds the escape code 0.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseline.llm.chunks import ChunkEncoder, groups
from leaseline.session import scratch_path
from leaseline.sources.tables import read_folder_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
CACHE_ENTRIES = 1_500_000  # chunks kept in each Python worker, about 240 MB
KEPT_WORDS = 500_000  # words and marks kept beside them, about 80 MB
FRAME = 1024
BLOCK_CHARACTERS = 4_000_000  # texts encoded together and written as one block
#: Ids in a word by selector; each gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3)
_ESCAPE_FROM = (1 << 20) - 1  # the widest slot has 20 bits, and codes are ids plus one

_NARROWEST = np.searchsorted([1 << 60 // c for c in COUNTS], np.arange(_ESCAPE_FROM + 1), "right").astype(np.uint8)  # selector by code

_LETTERS = "".join(c for c in map(chr, range(0x500)) if c.isalpha())  # Latin, Greek and Cyrillic
_MARKS = string.punctuation
_WORD_AND_MARKS = re.compile(f"( ?[{_LETTERS}]+)([{re.escape(_MARKS)}]*)")

BLOCK_SCHEMA = (
    "part int, before long, doc_ids array<{key}>, sizes array<int>, words binary, frames array<int>, escapes array<long>"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned ids: (words, first word of each frame, escaped ids in order)."""
    n = len(ids)
    wide = ids >= _ESCAPE_FROM
    codes = np.where(wide, 0, ids.astype(np.uint64) + np.uint64(1))
    frames = -(-n // FRAME)
    need = np.zeros((frames, FRAME + COUNTS[0]), np.uint8)  # the last ids of a frame may leave slots of their word unused
    need[:, :FRAME] = np.pad(_NARROWEST[codes], (0, frames * FRAME - n)).reshape(frames, FRAME)
    most, size = need[:, :FRAME].copy(), 1  # over so many ids from each place on
    selector = np.full((frames, FRAME), len(COUNTS) - 1, np.uint8)
    for s in range(len(COUNTS) - 2, -1, -1):
        for size in range(size, COUNTS[s]):
            np.maximum(most, need[:, size : size + FRAME], out=most)
        size = COUNTS[s]
        fits = most <= s
        if not fits.any():
            break
        selector[fits] = s
    selector = selector.ravel()[:n]
    left = np.minimum(FRAME - np.arange(n) % FRAME, n - np.arange(n))  # ids to the end of the frame
    step = np.minimum(np.array(COUNTS)[selector], left)
    at, ends, starts = np.arange(0, n, FRAME), np.minimum(np.arange(0, n, FRAME) + FRAME, n), []
    while len(at):  # one word of every frame at a time
        starts.append(at)
        at = at + step[at]
        more = at < ends
        at, ends = at[more], ends[more]
    first = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    words = selector[first].astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS):
        own = np.flatnonzero(selector[first] == s)
        for k in range(count):
            used = own[k < step[first[own]]]
            words[used] |= codes[first[used] + k] << np.uint64(k * (60 // count))
    return words, np.searchsorted(first, np.arange(0, n, FRAME)), ids[wide]


def unpack(words: np.ndarray, frames: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block, all words decoded at once."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array(COUNTS)[selector]
    total = np.concatenate([[0], np.cumsum(counts)])
    frame = np.repeat(np.arange(len(frames)), np.diff(np.append(frames, len(words))))
    start = total[:-1] - total[frames][frame] + frame * FRAME
    end = np.minimum((frame + 1) * FRAME, n)
    codes = np.zeros(n, np.uint64)
    for s, count in enumerate(COUNTS):
        own = np.flatnonzero(selector == s)
        width = 60 // count
        for k in range(count):
            used = own[start[own] + k < end[own]]
            codes[start[used] + k] = words[used] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    ids = codes.astype(np.int64) - 1
    ids[ids < 0] = escapes
    return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenizerChunks:
    """Encode chunks of text with a tokenizer of the tokenizers library.

    Most chunks are a word and the marks after it. The usual byte-level splitter
    parts them just there, so they go straight to the tokenizer's model, which
    takes a fraction of the time. All other chunks take the whole way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        splitter = self.tokenizer.pre_tokenizer
        usual = self.tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
        usual = usual and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        self.match = _WORD_AND_MARKS.fullmatch if usual else lambda chunk: None
        self.pieces: dict[str, bytes] = {}
        self.spelling = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in f" {_LETTERS}{_MARKS}"} if usual else {}

    def __call__(self, chunks: list[str]) -> list[bytes]:
        parts = [m and m.groups() for m in map(self.match, chunks)]
        others = [chunk for chunk, part in zip(chunks, parts) if not part]
        if len(self.pieces) > KEPT_WORDS:
            self.pieces = {}
        ids = self.pieces
        for piece in set().union(*filter(None, parts)).difference(ids):
            ids[piece] = _packed([t.id for t in self.model.tokenize(piece.translate(self.spelling))])
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [ids[part[0]] + ids[part[1]] if part else _packed(next(found).ids) for part in parts]


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(name: str) -> ChunkEncoder:
    if name not in _encoders:
        _encoders[name] = ChunkEncoder(TokenizerChunks(SparkFiles.get(name)), CACHE_ENTRIES)
    return _encoders[name]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write blocks in ascending ``key`` order.

    A null or empty text has the end id alone. Repeated rows stay, in any order
    among equal keys; null keys come first. The tokenizer must be a byte-level
    BPE without a prefix space. ``tokenizer_path`` is a local file of the
    session's machine, which Spark sends to the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for group in groups(batch.column(1), BLOCK_CHARACTERS):
                data = [ids + end for ids in encoder(group)]
                ids = np.frombuffer(b"".join(data), "<u4")
                words, frames, escapes = pack(ids)
                keys = batch.column(0).slice(first, len(group))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([before], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                        pa.array([[len(d) // 4 for d in data]], pa.list_(pa.int32())),
                        pa.array([words.astype("<u8").tobytes()], pa.binary()),
                        pa.array([frames.tolist()], pa.list_(pa.int32())),
                        pa.array([escapes.tolist()], pa.list_(pa.int64())),
                    ],
                    names=["part", "before", "doc_ids", "sizes", "words", "frames", "escapes"],
                )
                before += len(ids)
                first += len(group)

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    blocks = ordered.mapInArrow(encode, BLOCK_SCHEMA.format(key=kind))
    blocks.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit)."""
    blocks = spark.read.parquet(path)
    # One row for each file part, so the window and the broadcast stay small at any data size.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                sizes = block["sizes"].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                ids = unpack(
                    np.frombuffer(block["words"].as_py(), "<u8"),
                    block["frames"].values.to_numpy(),
                    block["escapes"].values.to_numpy(),
                    int(ends[-1]),
                )
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_ids"].values,
                        pa.array(block["offset"].as_py() + block["before"].as_py() + ends - sizes, pa.int64()),
                        pa.array([data[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, f"doc_id {kind}, start long, ids binary")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and give each document's place, size and checksum."""
    path = scratch_path(spark, "token_files")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_folder_table(spark, tables_dir, "documents"), tokenizer_path, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

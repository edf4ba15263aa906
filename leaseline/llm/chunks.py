"""Cut text where a byte-level BPE splitter always cuts, so that equal chunks are encoded once.

The splitter puts a boundary before every white-space run, and a lone space
belongs to the word after it. A text without adjacent white space can
therefore be cut before each space and around each line break. Other texts
are cut by a pattern that keeps white-space runs as the splitter does.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_CHARACTERS = 2_000_000  # texts encoded together

#: White space as Unicode defines it, for use inside a character class.
WHITE_SPACE = r"\x09-\x0d\x20\x85\xa0  -     　"

_ADJACENT_SPACE = re.compile(r"\s\s")
_CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]")
_AS_IS = "\n"  # marks a chunk without a space before it; all others have one, which is left out


def cut(texts: list[str]) -> tuple[list[int], pa.ListArray]:
    """The chunks of each text, as keys that :func:`chunk_of` turns back into text, and the order they are in."""
    plain, spaced = [], []
    for i, text in enumerate(texts):
        (spaced if _ADJACENT_SPACE.search(text) else plain).append(i)
    lines = pa.array([_AS_IS + texts[i].replace("\n", " \n\n \n") for i in plain], pa.large_string())
    pieces = pa.array([[_AS_IS + c for c in _CHUNK.findall(texts[i])] for i in spaced], pa.list_(pa.large_string()))
    return plain + spaced, pa.concat_arrays([pc.split_pattern(lines, " "), pieces])


def chunk_of(key: str) -> str:
    return key[1:] if key[:1] == _AS_IS else " " + key


def groups(texts: pa.Array, characters: int = GROUP_CHARACTERS) -> Iterator[list[str]]:
    """Runs of texts of at most so many characters (one text at least); null is empty. Only one run is held as strings."""
    group: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if group and size + len(text) > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class ChunkEncoder:
    """Encode texts through ``encode``, which turns new chunks into the bytes of their ids, many at a time; ``entries`` of them are kept."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], entries: int):
        self.encode = encode
        self.entries = entries
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        order, keys = cut(texts)
        coded = keys.flatten().dictionary_encode()
        wanted = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(wanted) > self.entries:
            self.known = dict(islice(self.known.items(), self.entries // 2))  # frequent chunks came early
        new = [k for k in wanted if k not in self.known]
        self.known.update(zip(new, self.encode([chunk_of(k) for k in new]), strict=True))

        found = [self.known[k] for k in wanted]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        chunk = coded.indices.to_numpy()
        ends = np.cumsum(sizes[chunk])
        shift = (np.cumsum(sizes) - sizes)[chunk] - ends + sizes[chunk]  # from a place in the texts to one in ids
        data = ids[np.repeat(shift, sizes[chunk]) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.append(0, ends)[keys.offsets.to_numpy()]
        out = [b""] * len(texts)
        for i, a, b in zip(order, edges[:-1].tolist(), edges[1:].tolist()):
            out[i] = data[a:b].tobytes()
        return out

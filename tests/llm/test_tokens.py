"""Token codecs against the libraries whose ids they must give."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from leaseline.llm import byte_bpe, chunks, token_files
from leaseline.llm.byte_bpe import BytePairCodec, encode_texts, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def odd_texts() -> list[str]:
    rng = random.Random(5)
    letters = "aaabbeehtnos  \n\t'.,1é漢😀st'll\x1c\x85 　"
    short = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(2_000)]
    return ["", " ", "\n", "a ", " a\n", "<|endoftext|>", "ab" * 5_000, *short]


def test_rank_queue_gives_the_ids_of_tiktoken():
    ranks = read_ranks(RANKS)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, texts = BytePairCodec(ranks), odd_texts()
    for text, ids in zip(texts, codec.encode(texts)):
        assert list(memoryview(ids).cast("I")) == expected.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoding_keeps_null_and_repeated_rows(documents):
    rows = encode_texts(documents([None, "", "two words"]), RANKS).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {0: b"", 1: b"", 2: b"two words"}
    assert encode_texts(documents([]), RANKS).count() == 0


def test_texts_are_taken_only_as_they_are_encoded():
    taken = []

    def column():
        for _ in range(10):
            taken.append(pa.scalar("a" * (chunks.GROUP_CHARACTERS // 2)))
            yield taken[-1]

    assert len(next(chunks.groups(column()))) == 2
    assert len(taken) == 3


def test_only_unusual_chunks_take_the_whole_way_through_the_tokenizer():
    class Watched:
        seen: list[str] = []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return tokenizer.encode_batch_fast(texts, **options)

    encode = token_files.TokenizerChunks(TOKENIZER)
    tokenizer, encode.tokenizer = encode.tokenizer, Watched()
    texts = [" word.", "Été,", "it's", "漢", " мир!)", "a1"]
    assert [list(memoryview(ids).cast("I")) for ids in encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert Watched.seen == ["it's", "漢", "a1"]


def test_a_tokenizer_that_changes_texts_still_does(tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.normalizer = Lowercase()
    tokenizer.save(f"{tmp_path}/lower.json")
    encode = token_files.TokenizerChunks(f"{tmp_path}/lower.json")
    assert encode([" WORD."]) == encode([" word."])


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 30_000])
def test_packed_ids_come_back(n):
    rng = np.random.default_rng(n)
    ids = (2 ** rng.uniform(0, 32, n)).astype(np.uint32)  # some need the escape code
    ids[rng.random(n) < 0.5] %= 50
    assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files_hold_documents_in_order(spark, documents, tmp_path):
    texts = [None, *odd_texts()[:300]]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(documents(texts), TOKENIZER, f"file://{tmp_path}/tokens")
    rows = token_files.read_token_files(spark, f"file://{tmp_path}/tokens").orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], list(memoryview(bytes(row["ids"])).cast("I"))) == (before, ids)
        before += len(ids)

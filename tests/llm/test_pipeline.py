"""The stages of the corpus pipeline on a small made-up collection."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string"


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up texts: clean ones, abusive ones, copies, a benchmark passage and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    plain = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: plain(60) for i in range(40)}
    toxic = {i: plain(10) + " vile hateful scum " + plain(5) + " hateful vile scum" for i in range(40, 60)}
    item = plain(30)
    texts |= toxic | {60: texts[0], 61: texts[1] + " more", 62: f"{plain(40)} {item} {plain(40)}", 63: f"{plain(50)} {texts[2]}", 64: None}
    rows = [(i, t, "en", "s", len(t or ""), f"mine {i}", "many") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5], rows[5]], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts, set(toxic)


def test_stages_keep_clean_documents_and_their_own_columns(spark, tables):
    folder, texts, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        assert docs.where("kept <> concat('mine ', doc_id) OR n_words <> 'many'").count() == 0, name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert docs.count() == len(left)  # one row of each repeat
    assert set(left) == set(texts) - toxic - {60, 61, 62}
    assert all(left[i] == texts[i] for i in left if i != 63)
    assert left[63] == " ".join(texts[63].split()[:50])

    tokens = corpus_pipeline.encode_documents(spark, docs, folder).collect()
    assert {r["doc_id"]: r["text"] for r in tokens} == {i: t or "" for i, t in left.items()}

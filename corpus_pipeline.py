"""Clean a document collection and encode it for training.

Each stage takes what the one before it kept. Its result is written as Parquet
in the shared scratch folder and read again, so a lost executor never costs
more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.benchmark_overlap import find_benchmark_overlap
from leaseline.llm.byte_bpe import RANKS_FILE, encode_texts
from leaseline.llm.components import written
from leaseline.llm.near_duplicates import group_near_duplicates
from leaseline.llm.passages import remove_repeated_passages
from leaseline.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from leaseline.sources.tables import read_folder_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learnt from the labelled ones."""
    model = fit_toxicity(labelled_sample(docs, read_folder_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model, score="__score").where("__score < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates, keep the one with the smallest id; of rows that repeat an id and its text, keep one."""
    groups = group_near_duplicates(docs)
    kept = docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionAll(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents without any stay as they are, and emptied ones go."""
    own = {c: f"own_{c}" for c in docs.columns}  # keeps them apart from the columns that the operator adds
    cut = remove_repeated_passages(docs.withColumnsRenamed(own), key="own_doc_id", text="own_text").where("n_removed = 0 OR kept <> ''")
    changed = F.col("n_removed") > 0
    new = {"own_text": F.when(changed, F.col("kept")).otherwise(F.col("own_text"))}
    if "n_chars" in own:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        new["own_n_chars"] = F.when(changed, length).otherwise(F.col("own_n_chars"))
    return cut.withColumns(new).select(*(F.col(f"`{name}`").alias(c) for c, name in own.items()))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    found = find_benchmark_overlap(docs, read_folder_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(docs, ranks_path, together=1_000_000, kept=100_000)  # workers still hold memory of the stages before
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded ones."""
    docs = read_folder_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs

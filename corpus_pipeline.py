"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before kept, and returns documents with the same
columns; the last returns their places in training sequences. Stages are written
as Parquet in the cluster's shared folder, so a lost executor costs no finished
stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import line_dedup, mixing, near_dedup, packing, quality
from ratelab.llm.tables import DOCUMENT_COLUMNS, read_documents, semi_join, written
from ratelab.llm.tokens import default_tokenizer
from ratelab.session import text_batches


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_row_keys(stage: Stage) -> Stage:
    """``stage`` with a key of its own for each document without an id, above all
    ids, so that decisions reach these documents one by one. They leave the stage
    without an id again."""
    @wraps(stage)
    def keyed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        nameless = docs.where("doc_id IS NULL")
        if nameless.isEmpty():
            return stage(spark, docs, data_dir)
        top = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
        nameless = written(nameless.withColumn("doc_id", F.monotonically_increasing_id() + F.lit(top + 1)), "row-keys")
        found = stage(spark, docs.where("doc_id IS NOT NULL").unionByName(nameless), data_dir)
        return found.withColumn("doc_id", F.when(F.col("doc_id") <= top, F.col("doc_id")))

    return keyed


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with few texts at a time in Python. Its workers serve the later stages
    too and keep the memory that their largest batch took."""
    @wraps(stage)
    def lean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        with text_batches(spark):
            return stage(spark, docs, data_dir)

    return lean


@in_small_batches
@with_row_keys
def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = written(quality.judge_quality(docs).where("NOT kept").select("doc_id").distinct(), "rejected")
    return semi_join(docs.select(DOCUMENT_COLUMNS), rejected, "doc_id", "left_anti")


@with_row_keys
def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones. A document that loses
    all its words that way goes."""
    found = line_dedup.drop_repeated_lines(docs)
    return (found.where("dropped_lines = 0 OR text RLIKE '[^ \\t-\\r]'")
            .withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
            .select(DOCUMENT_COLUMNS))


@in_small_batches
@with_row_keys
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of the smallest id."""
    copies = written(near_dedup.near_duplicates(docs, length=5, percent=80).where("NOT kept").select("doc_id"), "copies")
    return semi_join(docs.select(DOCUMENT_COLUMNS), copies, "doc_id", "left_anti")


@with_row_keys
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of four fifths of the tokens, shared evenly among languages and
    then sources as far as they last. No document is repeated."""
    chosen = written(mixing.mix_sources(docs, share=0.8, epochs=1).select("doc_id").distinct(), "chosen")
    return semi_join(docs.select(DOCUMENT_COLUMNS), chosen, "doc_id")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, default_tokenizer(), end_id=2, capacity=1024)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

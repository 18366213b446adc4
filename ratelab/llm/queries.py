"""Corpus jobs over a folder of tables, each (spark, data_dir) -> DataFrame.

Each applies one operator of this package to its whole table and returns its
full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import language, line_dedup, mixing, near_dedup, packing, pii, quality, scoring, segment_join, token_store, vector_search
from ratelab.llm.tables import read_documents
from ratelab.llm.tokens import default_tokenizer
from ratelab.session import shared_dir
from ratelab.sources.tables import table_path

# Documents are dealt into training and held-out ones by a checksum of their id.
_DEAL = "crc32(cast(doc_id AS string))"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fifths of the corpus's tokens, shared evenly among languages and then
    sources, with up to four passes over small sources."""
    return mixing.mix_sources(read_documents(spark, data_dir), share=0.8, epochs=4)


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token ids, read them back, and give each document's
    place and checksum."""
    path = os.path.join(shared_dir(spark), "corpus", f"token-ids-{uuid.uuid4().hex}")
    token_store.write_token_file(read_documents(spark, data_dir), path, default_tokenizer(), end_id=0)
    return token_store.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), length=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), default_tokenizer(), end_id=2, capacity=1024)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.expr(f"{_DEAL} % 4 = 2"), F.lit(False))
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vector_search.top_inner_products(vector_search.integer_vectors(vectors), "vec_id % 100 = 0", k=10)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths."""
    found = scoring.score_texts(read_documents(spark, data_dir), f"{_DEAL} % 10 <> 0")
    return found.withColumn("held_out", F.coalesce(F.expr(f"{_DEAL} % 10 = 0"), F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality.judge_quality(read_documents(spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(read_documents(spark, data_dir))
    return found.select("doc_id", *(pii.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in pii.PATTERNS),
                        F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles."""
    return segment_join.similar_documents(read_documents(spark, data_dir), length=5, percent=80)

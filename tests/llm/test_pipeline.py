"""The pipeline's stages on the smallest tables and on none."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ratelab.llm.tables import DOCUMENT_COLUMNS, read_documents
from tests.conftest import data_root


def test_stages_keep_columns_and_narrow_the_corpus(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = read_documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, folder)
        kept = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == DOCUMENT_COLUMNS
        assert len(set(kept)) == len(kept) and set(kept) <= before and len(kept) > len(before) / 2
        docs = corpus_pipeline.written(docs, "stage")
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in placed.select("doc_id").collect()} == set(kept)


def test_documents_without_id_are_judged_one_by_one(spark):
    docs = read_documents(spark, os.path.join(data_root(), "sf0.001"))
    nameless = docs.withColumn("doc_id", F.expr("if(doc_id % 3 = 0, null, doc_id)"))
    bad = docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("text", F.lit("too short"))
    good = corpus_pipeline.good_documents(spark, nameless.union(bad), "")
    assert good.where("text = 'too short'").isEmpty()
    assert good.count() == corpus_pipeline.good_documents(spark, docs, "").count()
    n = nameless.where("doc_id IS NULL").count()
    assert n / 2 < corpus_pipeline.mixed_sources(spark, nameless, "").where("doc_id IS NULL").count() < n


def test_empty_corpus(spark):
    docs = read_documents(spark, os.path.join(data_root(), "sf0.001")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").isEmpty()

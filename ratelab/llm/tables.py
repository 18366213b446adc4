"""Shared steps of the corpus operators: typed inputs and written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators.joins import fits_broadcast
from ratelab.session import shared_dir
from ratelab.sources.store import write_table
from ratelab.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back from the cluster's shared folder.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation. Each call gets a folder of its own.
    """
    folder = os.path.join(shared_dir(df.sparkSession), "corpus", f"{name}-{uuid.uuid4().hex}")
    return write_table(df, folder)


def semi_join(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is (or, with ``left_anti``, isn't) in
    ``keys``. The keys are broadcast only if their count fits the budget;
    beyond it both sides are shuffled."""
    small = fits_broadcast(keys.count(), 16)
    return df.join(F.broadcast(keys) if small else keys, column, how)

"""Structured Streaming versions of the parsing, validation and profile jobs.

Common shape: a file stream of new Parquet files is read with a checkpoint
location, and every micro-batch is written by ``foreachBatch`` into a folder
named after its batch id (``.../batch_id=N``) with ``overwrite``. A batch that
is replayed after a stop rewrites exactly its own folder, and the checkpoint
records which batches are done, so a restart neither loses nor duplicates
rows. Readers see the union of all batch folders.

Running aggregates (per-movie counts, weekly means) keep their totals in the
streaming state store, which the checkpoint carries across restarts; each
batch appends the keys it changed with their new totals, and the current
table is the latest total per key. Weekly state is one row per calendar week,
so it stays small however late records arrive and needs no watermark.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelab.functions import columns as C
from ratelab.operators import history as H
from ratelab.operators import validate as V
from ratelab.operators.joins import lookup
from ratelab.sources import text_lines as T

BATCH_COLUMN = "batch_id"



def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear under ``path``.

    ``path`` may also name a single file, which is then one batch.
    """
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        # The file source treats a plain path as a folder; a one-name glob
        # ("{name}") makes it list just that file.
        path = f"{hp.getParent().toString()}/{{{hp.getName()}}}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` as one table, with their ``batch_id``."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if not _has_batches(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def _has_batches(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def _start(df: DataFrame, checkpoint: str, write_batch, available_now: bool = True,
           output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- parsing ----------------------------------------------------------------

PARSED_SCHEMA = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def start_parse_ratings(lines: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Parse arriving rating lines into ``ratings`` and ``quarantine`` batch folders."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = T.parse_rating_lines(batch)
        parsed.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "ratings"), batch_id))
        bad.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "quarantine"), batch_id))

    return _start(lines, os.path.join(out_dir, "_checkpoint"), write, **kw)


def parsed_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "ratings"), PARSED_SCHEMA).drop(BATCH_COLUMN)


# --- validation ---------------------------------------------------------------

RECORD_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, ingested_at timestamp"
REJECTED_SCHEMA = RECORD_SCHEMA + ", problem string, copies bigint"


def start_validate_ratings(records: DataFrame, movies: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Validate arriving records into ``accepted`` and ``quarantine`` batch folders.

    Per-record problems are checked against the catalog as a static lookup.
    Repeats need memory of every earlier batch, and ``accepted`` is that
    memory: it holds each distinct clean record once. So nothing is kept in the
    executors between batches. Each batch counts the copies of its records and
    looks up which of them were accepted before. It appends the new clean ones to
    ``accepted``, and to ``quarantine`` the rejected ones with their problem and
    how many copies the batch had; of a clean record, all copies but the
    first ever are rejected as repeats.
    """
    joined = V.with_known_movies(records, movies)
    tagged = joined.withColumn("problem", V.first_problem(F.col("_known"))).drop("_known")
    accepted, quarantine = os.path.join(out_dir, "accepted"), os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*V.RECORD_COLUMNS, "problem").agg(F.count(F.lit(1)).alias("copies"))
        counted = counted.persist(StorageLevel.DISK_ONLY)
        # A batch that is replayed must not see what it wrote before.
        before = read_batches(batch.sparkSession, accepted, RECORD_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
        groups = _with_seen(counted, before) if batch_id else counted.withColumn("_seen", F.lit(False))
        new = F.col("problem").isNull() & ~F.col("_seen")
        groups.where(new).select(*V.RECORD_COLUMNS).write.mode("overwrite").parquet(_batch_path(accepted, batch_id))
        rejected = F.col("copies") - new.cast("int")
        (groups.select(*V.RECORD_COLUMNS, F.coalesce("problem", F.lit("repeat")).alias("problem"), rejected.alias("copies"))
         .where(F.col("copies") > 0).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id)))
        counted.unpersist()

    return _start(tagged, os.path.join(out_dir, "_checkpoint"), write, **kw)


def _with_seen(counted: DataFrame, before: DataFrame) -> DataFrame:
    """``counted`` records with ``_seen``: whether ``before`` has them. A small batch
    is sent to the earlier records, which then needn't be shuffled."""
    def same(left: DataFrame, right: DataFrame) -> Column:
        return reduce(Column.__and__, (left[c].eqNullSafe(right[f"_{c}"]) for c in V.RECORD_COLUMNS))

    clean = counted.where(F.col("problem").isNull()).select(*(F.col(c).alias(f"_{c}") for c in V.RECORD_COLUMNS))
    known = lookup(before, clean, same(before, clean), how="left_semi").select(
        *(F.col(c).alias(f"_{c}") for c in V.RECORD_COLUMNS), F.lit(True).alias("_found"))
    return (counted.join(known, same(counted, known), "left")
            .select(*counted.columns, F.coalesce("_found", F.lit(False)).alias("_seen")))


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each distinct accepted record once."""
    return read_batches(spark, os.path.join(out_dir, "accepted"), RECORD_SCHEMA).drop(BATCH_COLUMN)


def _rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records with their problem and number of copies."""
    rows = read_batches(spark, os.path.join(out_dir, "quarantine"), REJECTED_SCHEMA)
    return rows.groupBy(*V.RECORD_COLUMNS, "problem").agg(F.sum("copies").alias("copies"))


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected copy with its problem, repeats included."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_one")
    return _rejected(spark, out_dir).select(*V.RECORD_COLUMNS, "problem", copies).drop("_one")


def quarantine_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined copies per problem.

    Summed per distinct record rather than expanded to copies, so a record
    delivered many times costs one row.
    """
    return _rejected(spark, out_dir).groupBy("problem").agg(F.sum("copies").alias("n"))


# --- running aggregates ---------------------------------------------------------

def _start_running(stream: DataFrame, key: F.Column, key_name: str, out_dir: str, **kw) -> StreamingQuery:
    usable = stream.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    totals = usable.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "changes"), batch_id))

    return _start(totals, os.path.join(out_dir, "_checkpoint"), write, output_mode="update", **kw)


def current_totals(spark: SparkSession, out_dir: str, key_name: str, key_type: str) -> DataFrame:
    """Latest running total per key: n and mean rating."""
    changes = read_batches(spark, os.path.join(out_dir, "changes"),
                           f"{key_name} {key_type}, n bigint, rating_sum double")
    latest = changes.groupBy(key_name).agg(
        F.max_by(F.struct("n", "rating_sum"), F.col(BATCH_COLUMN)).alias("_t"))
    return latest.select(key_name, F.col("_t.n").alias("n"),
                         (F.col("_t.rating_sum") / F.col("_t.n")).alias("mean_rating"))


def start_movie_counts(stream: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Running rating count and sum per movie."""
    return _start_running(stream, F.col("movie_id"), "movie_id", out_dir, **kw)


def start_weekly_means(stream: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Running rating count and sum per rounded review week."""
    return _start_running(stream, C.review_week("ts"), "review_week", out_dir, **kw)


# --- sessions ---------------------------------------------------------------------

def start_sessions(ratings: DataFrame, out_dir: str, gap: int = 1800, **kw) -> StreamingQuery:
    """Keep every user's rating sessions up to date.

    Each batch merges its ratings with the present sessions of their users and writes
    those users' sessions anew. A late rating may thus join two old sessions, and
    nothing has to be kept in memory for it.
    """
    spark = ratings.sparkSession
    root = os.path.join(out_dir, "sessions")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = H.single_ratings(batch)
        # A batch that is replayed must not see what it wrote before.
        before = _latest_sessions(spark, root, F.col(BATCH_COLUMN) < batch_id)
        present = before.join(new.select("user_id").distinct(), "user_id", "left_semi")
        H.merge_sessions(new.unionByName(present), gap).write.mode("overwrite").parquet(_batch_path(root, batch_id))

    return _start(ratings, os.path.join(out_dir, "_checkpoint"), write, **kw)


def _latest_sessions(spark: SparkSession, root: str, batches: Column) -> DataFrame:
    """Each user's sessions as the last of ``batches`` with ratings of theirs left them."""
    rows = read_batches(spark, root, H.SESSION_SCHEMA).where(batches)
    last = rows.groupBy("user_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(last, ["user_id", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def rating_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present sessions of all users."""
    return H.session_report(_latest_sessions(spark, os.path.join(out_dir, "sessions"), F.lit(True)))


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


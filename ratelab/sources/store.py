"""Written tables: Parquet in the shared folder, reused when complete.

A table counts as written once Spark's ``_SUCCESS`` marker exists, so a job
stopped half-way rewrites that table on the next run (``overwrite``) instead
of appending to it, and finished tables are read back as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a complete table exists at ``path``."""
    return _marker(spark, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, building and writing it first if needed."""
    if is_written(spark, path):
        return spark.read.parquet(path)
    return write_table(build(), path)

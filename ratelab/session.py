"""Spark session settings and the shared work folder.

Every job in this package runs on an ordinary SparkSession. Results that later
steps reuse are written as Parquet tables under a shared folder, which cuts the
query lineage and lets a rerun pick up finished tables instead of recomputing
them. The folder comes from the session's ``spark.checkpoint.dir`` setting, so a
cluster names one that every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around: UTC time, adaptive execution with
# skew-join splitting (one movie holds a large share of all ratings), and
# Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Generated methods above the JVM's 8000-byte JIT limit run interpreted;
    # at this limit Spark splits such stages instead (wide model jobs).
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state on local disk rather than in executor memory: running
    # counts per movie grow with the catalog.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

JIT_METHOD_LIMIT = 8000

_lock = threading.Lock()
_local_dirs: dict[str, str] = {}


def build_session(app_name: str = "ratelab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local
    session without that setting gets a folder of its own, made once per
    process; a cluster session without it is an error, since a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "intermediate tables are written there")
    with _lock:
        key = sc.applicationId
        if key not in _local_dirs:
            _local_dirs[key] = tempfile.mkdtemp(prefix="ratelab-")
            sc.setCheckpointDir(os.path.join(_local_dirs[key], "rdd"))
        return _local_dirs[key]


SCOPE_CONF = "spark.ratelab.scope"


def work_root(spark: SparkSession) -> str:
    """Folder for this package's written tables inside the shared folder.

    ``spark.ratelab.scope`` names a sub-folder (default ``default``), so
    separate runs, such as timing runs, can keep their tables apart.
    """
    scope = spark.conf.get(SCOPE_CONF, "default")
    return os.path.join(shared_dir(spark), "ratelab", scope)


@contextmanager
def compiled_code_limit(spark: SparkSession):
    """Keep generated methods within the JIT limit for the enclosed jobs.

    Wide aggregates (one column per penalty) can produce a whole-stage
    method larger than the JVM compiles; Spark then runs it in the bytecode
    interpreter. Within the block, such stages fall back to per-operator
    code instead. The caller's setting is restored afterwards.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key, None)
    lowered = before is None or int(before) > JIT_METHOD_LIMIT
    if lowered:
        spark.conf.set(key, str(JIT_METHOD_LIMIT))
    try:
        yield
    finally:
        if lowered:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)


@contextmanager
def enough_tasks(spark: SparkSession, rows: int, task_rows: int = 500_000):
    """Shuffle the enclosed jobs, over ``rows`` rows, into tasks of about ``task_rows``.

    With a fixed number of partitions, what a task sorts grows with the input. A
    higher setting is kept, adaptive execution still joins small partitions, and the
    caller's setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(int(before), rows // task_rows + 1)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000):
    """Hand at most ``rows`` rows at a time to Python in the enclosed jobs.

    Spark's default of 10,000 is meant for numbers. As many whole texts take tens of
    MB, several times over, in each task. The caller's setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    # Zero or less means no limit.
    spark.conf.set(key, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)

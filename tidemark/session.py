"""Session settings and the folders jobs write to.

Jobs never pick a machine-local folder.  Stored tables live under a warehouse
root passed by the caller; the default root is a fresh folder below the
session's ``spark.sql.warehouse.dir``, which on a cluster names shared
storage.  Lineage is cut with ``DataFrame.checkpoint()`` into the folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Settings the jobs are written for.  ANSI mode stays on: raw text is parsed
# with try_cast and friends, never with plain casts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session
    configuration (``spark.checkpoint.dir``) or, when that is unset, from a
    folder below the warehouse directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh warehouse root for one run of a job, below the session warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this process staged rows in, by the DataFrame that reads them.
_staged: WeakKeyDictionary = WeakKeyDictionary()


def discard(*staged) -> None:
    """Remove the files behind DataFrames returned by ``cut_lineage``, once all that reads them has been stored."""
    for df in staged:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_staged.pop(df))
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the reliable checkpoint
    folder and return the rows read back from it.

    Used before a table is overwritten with rows computed from its own files,
    and to keep long streaming lineages short.  The rows are computed once
    and stored columnar on the shared folder named by ``spark.checkpoint.dir``,
    so they survive the loss of executors (unlike local checkpoints) and a
    retried task reads the same rows.  Nothing needs the write's shuffle files
    once it has ended, so Spark removes them then.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    rows = spark.read.schema(df.schema).parquet(path)
    _staged[rows] = path
    return rows

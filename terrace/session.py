"""Session helpers: building a session and locating shared folders for state and stored tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: UTC rendering of timestamps and adaptive execution,
# which coalesces small shuffle partitions, splits skewed join partitions and turns joins with a
# small measured side into broadcast joins at run time. JSON objects that repeat a key are accepted.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.terrace.output.dir"


def build_session(app_name: str = "terrace", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh temporary folder, which is then registered as its checkpoint folder; on a cluster an unset
    value is an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    folder = tempfile.mkdtemp(prefix="terrace-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs store their tables: ``spark.terrace.output.dir``, else the session's warehouse folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Location of a stored table derived from the input folder ``tables_dir``.

    Each input folder gets its own namespace so that runs over different inputs never read each
    other's stored tables.
    """
    folder = os.path.normpath(tables_dir)
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(folder)) or "default"
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{name}-{digest}/{table}"


def fresh_state_location(spark: SparkSession, name: str) -> str:
    """A new, unused checkpoint location for one run of a streaming job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

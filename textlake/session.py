"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# streaming state (a running word count holds the whole vocabulary) lives in
# RocksDB off the JVM heap, checkpointed as change logs; times are UTC; the
# web UI stays off.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "textlake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
    **conf: str,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings plus yours.

    ``settings`` maps Spark keys to values and wins over the defaults.  As a
    shorthand, keyword names may use ``_`` for ``.``:
    ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_CONF)
    merged.update({key.replace("_", "."): value for key, value in conf.items()})
    merged.update(settings or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset
    and Spark runs in local mode (tests, a laptop) is a fresh local folder
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, since a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return os.path.dirname(existing.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="textlake-work-")
    # Spark places checkpoints in a new sub-folder of this one; later calls
    # find the folder again through the context's checkpoint setting.
    spark.sparkContext.setCheckpointDir(local)
    return os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the work folder for one run."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")

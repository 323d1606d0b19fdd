"""A search-index table keyed by document id, kept in id buckets of Parquet files.

A merge writes new files for the buckets whose documents change and leaves all
others as they are.  Only after that is it recorded, in a small commit log that
names the newest files of every bucket.  So readers never see a half-written
merge, and a failed one leaves the table as it was.  Nothing is overwritten or
deleted.  Run one merge into a table at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.operators.indexing import latest_per_id
from textlake.session import work_root

SCHEMA = "doc_id string, path string, payload string"
_FILES = f"{SCHEMA}, digest bigint"
_COMMIT = "version bigint, buckets int, bucket int, folder string"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    """Per merge one row (version, buckets, null, null) and one for every bucket that it wrote."""
    try:
        return spark.read.schema(_COMMIT).parquet(os.path.join(table, "_commits"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def current_version(spark: SparkSession, table: str) -> int | None:
    """The newest committed version of the table, or None for a new table."""
    log = _log(spark, table)
    return None if log is None else log.agg(F.max("version")).first()[0]


def bucket_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder, below the table's, with the current files of each bucket that has documents."""
    log = _log(spark, table)
    if log is None:
        return {}
    newest = log.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    return {r["bucket"]: r["folder"] for r in newest.collect()}


def _read(spark: SparkSession, table: str, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _FILES)
    return spark.read.schema(_FILES).parquet(*[os.path.join(table, f) for f in folders.values()])


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The committed table: one row per doc_id."""
    return _read(spark, table, bucket_folders(spark, table)).drop("digest")


def upsert(spark: SparkSession, table: str, loads: DataFrame, buckets: int | None = None) -> int:
    """Merge ``loads`` into the table; later loads of an id replace it.  Returns the new version number.

    ``buckets`` is fixed when the table is made, by default at the session's
    shuffle partition count; choose it so that a bucket is a file or a few.
    Later merges read the ids of the buckets that the loads fall into, and
    rewrite those in which a document is new or differs.  A repeated merge
    therefore writes no documents at all.
    """
    work_root(spark)
    log = _log(spark, table)
    version, known = (None, None) if log is None else log.agg(F.max("version"), F.max("buckets")).first()
    buckets = known or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket")
    incoming = latest_per_id(loads).select("*", F.xxhash64("path", "payload").alias("digest"), bucket)
    if version is None:
        merged = incoming.repartition("bucket")
    else:
        folders = bucket_folders(spark, table)
        incoming = incoming.checkpoint()
        hit = {r[0] for r in incoming.select("bucket").distinct().collect()}  # at most ``buckets`` numbers
        same = _read(spark, table, {b: f for b, f in folders.items() if b in hit}).select("doc_id", "digest")
        changes = incoming.select("doc_id", "digest", "bucket").join(same, ["doc_id", "digest"], "left_anti")
        changed = [r[0] for r in changes.select("bucket").distinct().collect()]
        before = _read(spark, table, {b: f for b, f in folders.items() if b in changed}).select("*", bucket, F.lit(0).alias("new"))
        rows = before.unionByName(incoming.where(F.col("bucket").isin(changed)).withColumn("new", F.lit(1)))
        # Rows are dealt by bucket once, for the choice of the newest as well as for the files.
        newest = F.row_number().over(Window.partitionBy("bucket", "doc_id").orderBy(F.desc("new")))
        merged = rows.repartition("bucket").withColumn("place", newest).where("place = 1").drop("place", "new")
    version = 0 if version is None else version + 1
    commit = [(version, buckets, None, None)]
    if known is None or changed:
        folder = f"data/merge={uuid.uuid4().hex}"
        written = os.path.join(table, folder)
        merged.write.partitionBy("bucket").mode("errorifexists").parquet(written)
        found = spark.read.schema(f"{_FILES}, bucket int").parquet(written).select("bucket").distinct().collect()
        commit += [(version, buckets, r[0], f"{folder}/bucket={r[0]}") for r in found]
    spark.createDataFrame(commit, _COMMIT).coalesce(1).write.mode("append").parquet(os.path.join(table, "_commits"))
    return version

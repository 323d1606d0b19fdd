"""Exactly-once file sinks for streaming results, and their readers.

Every attempt at a micro-batch writes its rows into a new folder,
``<output>/data/batch_id=<n>/attempt=<uuid>``, and only after that write has
succeeded records a one-row marker under ``<output>/commits``.  Spark replays
a batch only with the same id and the same input, so every committed attempt
of a batch holds the same rows; readers take exactly one committed attempt
per batch and ignore attempts that never committed.  Nothing is ever
overwritten or deleted, and nothing is lost or counted twice across a stop
and restart.  The readers turn the batches back into the current result.
``compact`` folds everything up to a batch into one snapshot, so the readers
of a long-running stream read the snapshot and the batches after it only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _data(output: str) -> str:
    return os.path.join(output, "data")


def _commits(output: str) -> str:
    return os.path.join(output, "commits")


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        where = f"batch_id={batch_id}/attempt={attempt}"
        batch.write.mode("errorifexists").parquet(os.path.join(_data(output), where))
        marker = batch.sparkSession.createDataFrame([(True,)], "committed boolean")
        marker.write.mode("errorifexists").parquet(os.path.join(_commits(output), where))

    return write


def start(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    mode: str,
    query_name: str | None = None,
    transform=None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to its own folder.

    ``mode`` is the output mode: ``update`` for changed aggregate rows,
    ``append`` for new rows.  ``transform`` may reshape each batch before it is
    written.  The query processes everything available now, in as many batches
    as the source's rate limits make, and then stops; starting it again with
    the same checkpoint resumes after the last committed batch.
    """
    write = _write_batch(output)
    if transform is not None:
        inner = write

        def write(batch: DataFrame, batch_id: int) -> None:
            inner(transform(batch), batch_id)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.foreachBatch(write).trigger(availableNow=True).start()


def own_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session for one stream, with the given session's settings and its own partition count.

    A stream splits its running state into as many partitions as its session
    has shuffle partitions when it first starts; its checkpoint keeps the number.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def start_totals(stream: DataFrame, output: str, checkpoint: str, schema: str, count) -> StreamingQuery:
    """Start a query that keeps the totals of ``count`` over all batches, without streaming state.

    ``count`` turns a batch into rows of ``schema``, a key and its number.  A
    batch's keys are written with their new totals: its own numbers plus the
    totals of the batches before it, which the output folder holds.  So
    ``read_latest`` reads the current totals, and a replayed batch writes the
    same rows again.  For jobs whose keys are too many to hold in memory.
    """
    key, value = _names(schema)
    write = _write_batch(output)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch)
        if batch_id > 0:
            before = read_latest(batch.sparkSession, output, schema, [key], batch_id - 1).withColumnRenamed(value, "_before")
            total = F.col(value) + F.coalesce("_before", F.lit(0))
            counts = counts.join(before, key, "left").select(key, total.alias(value))
        write(counts, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start()


def run(query: StreamingQuery) -> None:
    """Wait until a started query has processed all available input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _snapshots(output: str) -> str:
    return os.path.join(output, "snapshots")


def _snapshot_commits(output: str) -> str:
    return os.path.join(output, "snapshot_commits")


def committed_through(spark: SparkSession, output: str) -> int | None:
    """The newest batch id with a committed attempt, or None before the first."""
    commits = _read(spark, _commits(output), "committed boolean, batch_id bigint, attempt string")
    if commits is None:
        return None
    row = commits.agg(F.max("batch_id")).first()
    return None if row is None or row[0] is None else int(row[0])


def _latest_snapshot(spark: SparkSession, output: str, through: int | None) -> tuple[int, str] | None:
    """(upto, attempt) of the newest committed snapshot taken at or before ``through``."""
    commits = _read(spark, _snapshot_commits(output), "committed boolean, upto bigint, attempt string")
    if commits is None:
        return None
    if through is not None:
        commits = commits.where(F.col("upto") <= through)
    row = commits.orderBy(F.col("upto").desc(), F.col("attempt").asc()).select("upto", "attempt").first()
    return None if row is None else (int(row["upto"]), row["attempt"])


def _in_range(frame: DataFrame, after: int | None, through: int | None) -> DataFrame:
    if after is not None:
        frame = frame.where(F.col("batch_id") > after)
    if through is not None:
        frame = frame.where(F.col("batch_id") <= through)
    return frame


def _batches(
    spark: SparkSession, output: str, schema: str, after: int | None = None, through: int | None = None
) -> tuple[DataFrame, DataFrame] | None:
    """Rows of one committed attempt per batch in ``(after, through]``, with ``batch_id``, and the ids of these batches.

    The range is a filter on the partition column, so batches outside it
    are pruned from the listing and never read.
    """
    data = _read(spark, _data(output), f"{schema}, batch_id bigint, attempt string")
    commits = _read(spark, _commits(output), "committed boolean, batch_id bigint, attempt string")
    if data is None or commits is None:
        return None
    data, commits = _in_range(data, after, through), _in_range(commits, after, through)
    # One row per batch: the number of batches, not of result rows.
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return data.join(chosen, ["batch_id", "attempt"]).drop("attempt"), chosen.select("batch_id")


def _rows(spark: SparkSession, output: str, schema: str, through: int | None) -> tuple[DataFrame, DataFrame] | None:
    """Rows of the newest snapshot (as batch ``upto``) and of every committed batch after it, and the ids of all these."""
    snapshot = _latest_snapshot(spark, output, through)
    after = None if snapshot is None else snapshot[0]
    found = _batches(spark, output, schema, after, through)
    if snapshot is None:
        return found
    upto, attempt = snapshot
    path = os.path.join(_snapshots(output), f"upto={upto}", f"attempt={attempt}")
    base = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(upto).cast("bigint"))
    ids = spark.range(upto, upto + 1).toDF("batch_id")
    return (base, ids) if found is None else (base.unionByName(found[0]), ids.union(found[1]))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def read_latest(
    spark: SparkSession, output: str, schema: str, keys: list[str], through: int | None = None
) -> DataFrame:
    """The newest row of every key over an update-mode change log.

    ``through`` limits the result to batches up to that id.  A batch or a
    snapshot has one row per key, so a log of only one is read as it stands.
    """
    found = _rows(spark, output, schema, through)
    if found is None:
        return _empty(spark, schema)
    rows, ids = found
    if ids.count() == 1:
        return rows.select(*_names(schema))
    values = [c for c in _names(schema) if c not in keys]
    # Column by column, so that Spark can group numbers by hashing and need not sort the log.
    latest = rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])
    return latest.select(*_names(schema))


def read_all(spark: SparkSession, output: str, schema: str, through: int | None = None) -> DataFrame:
    """Every row written by an append-mode query (up to batch ``through``)."""
    found = _rows(spark, output, schema, through)
    return _empty(spark, schema) if found is None else found[0].select(*_names(schema))


def compact(spark: SparkSession, output: str, current) -> int | None:
    """Write the result through the newest committed batch as one snapshot.

    ``current(through)`` must return that result in the sink's schema (for
    example ``lambda t: read_latest(spark, out, schema, keys, t)``).  The
    snapshot goes to a new folder and is committed with a marker after it is
    written, so readers switch to it atomically and from then on read only
    the snapshot and later batches.  Nothing is deleted; the stream may keep
    running while this runs.  Returns the batch id the snapshot covers.
    """
    through = committed_through(spark, output)
    if through is None:
        return None
    where = f"upto={through}/attempt={uuid.uuid4().hex}"
    current(through).write.mode("errorifexists").parquet(os.path.join(_snapshots(output), where))
    marker = spark.createDataFrame([(True,)], "committed boolean")
    marker.write.mode("errorifexists").parquet(os.path.join(_snapshot_commits(output), where))
    return through

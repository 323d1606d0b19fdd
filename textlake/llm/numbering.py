"""Gapless row numbers that depend on the rows' content, not on how Spark laid them out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, keys: list[str], within: str | None = None, name: str = "row_no") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows, or over the rows of each value of ``within``.

    Rows go into about ``sqrt(n)`` buckets by a hash of ``keys``.  A bucket's
    first number is the number of rows in earlier buckets, and a window numbers
    the rows inside it, so neither the windows nor the bucket sizes ever hold
    more than about ``sqrt(n)`` rows, even when one ``within`` value has most
    rows.  The order is that of the hashed keys: a rerun, or a task repeated
    after a lost executor, gives every row the same number.  Rows equal in all
    ``keys`` take neighbouring numbers in any order.  A null ``within`` is a
    value of its own.
    """
    buckets = math.isqrt(rows.count()) + 1
    hashed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    group = F.struct(within) if within else F.struct(F.lit(0).alias("all"))
    hashed = hashed.withColumn("_group", F.to_json(group))
    sizes = hashed.groupBy("_group", "_bucket").count()
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_group", "_bucket").orderBy("_hash", *keys)
    return (
        hashed.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts, ["_group", "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_rank"))
        .drop("_group", "_bucket", "_hash", "_start", "_rank")
    )


def number_in_order(rows: DataFrame, slot: str, offset: str, name: str = "row_no") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows in the order of two whole-number columns.

    About ``sqrt(n)`` neighbouring values of ``slot`` share a bucket, so a
    window stays small as long as few rows share a slot.
    """
    width = math.isqrt(rows.count()) + 1
    placed = rows.withColumn("_bucket", F.floor(F.col(slot) / width))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(slot, offset)) - 1
    return placed.withColumn("_rank", rank).join(starts, "_bucket").withColumn(name, F.col("_start") + F.col("_rank")).drop("_bucket", "_start", "_rank")


def number_sorted(rows: DataFrame, keys: list[str], within: str, name: str = "row_no", size: str = "row_count") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over each value of ``within`` in the order of ``keys``, and its row count ``size``.

    The rows are sorted by value ranges over all tasks, so a value with most of
    the rows is spread too, and no window ever holds rows: only their counts per
    value and task are summed up.  The sorted rows are checkpointed, which fixes
    the places that the counts refer to.  Nulls come first, and a null
    ``within`` is a value of its own.
    """
    placed = rows.repartitionByRange(within, *keys).sortWithinPartitions(within, *keys)
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33).alias("_task")
    counts = placed.groupBy(F.col(within).alias("_within"), task).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    group = Window.partitionBy("_within")
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_within", "_task", F.sum("_n").over(group).alias(size),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    joined = placed.join(starts, F.col(within).eqNullSafe(F.col("_within")) & (F.shiftright("_at", 33) == F.col("_task")))
    return joined.withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_within", "_task", "_shift")


def number_as_stored(rows: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order in which Spark wrote the rows to their files.

    ``rows`` must come straight from a folder of files that one job wrote.  A
    file's name holds its number, and the reader knows each row's place in it, so
    nothing is sorted or moved.  Only one count per file is sent to the tasks.
    """
    file = rows.metadataColumn("_metadata")
    placed = rows.select("*", F.split(file["file_name"], "-")[1].cast("int").alias("_part"), file["row_index"].alias("_at"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")

"""Reproducible shuffle into equal shards by a Feistel permutation of row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.llm.numbering import number_in_order, number_rows

ROUNDS = 6
# Steps a row may walk before it must be inside the range.  The chance that a
# number needs one more step is below 1/sqrt(n), and where n is under 600 no
# number ever needs this many.
MAX_WALK = 25
WINDOW_SLOTS = 64  # slots of each shard that are shuffled together when an order is to be kept


def permuted(number: Column, n: int, seed: int | Column) -> Column:
    """Where a Feistel permutation of 0 .. n-1 puts ``number``.

    The numbers are written as (left, right) in a grid of ``ceil(sqrt(n))``
    columns that just covers ``n``.  Each round swaps the halves and adds a
    keyed hash of one to the other, which can be undone, so no two numbers
    collide.  A result outside the range is permuted again (cycle walking)
    until it falls inside.
    """
    if n < 2:
        return number.cast("long")
    columns = math.isqrt(n - 1) + 1
    lines = -(-n // columns)

    def one_round(halves: Column, k: Column) -> Column:
        size = F.when(k % 2 == 0, F.lit(lines)).otherwise(F.lit(columns)).cast("long")
        mixed = F.pmod(halves["left"] + F.pmod(F.xxhash64(F.lit(seed), k, halves["right"]), size), size)
        return F.struct(halves["right"].alias("left"), mixed.alias("right"))

    def permute_once(x: Column) -> Column:
        start = F.struct(
            F.floor(x / F.lit(columns)).cast("long").alias("left"), F.pmod(x, F.lit(columns).cast("long")).alias("right")
        )
        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.aggregate(rounds, start, one_round, lambda h: h["left"] * F.lit(columns) + h["right"])

    steps = F.sequence(F.lit(1), F.lit(MAX_WALK))
    walked = F.aggregate(
        steps, F.lit(-1).cast("long"), lambda at, k: F.when((k > 1) & (at < n), at).otherwise(
            permute_once(F.when(k == 1, number.cast("long")).otherwise(at))
        )
    )
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("a row number left the permutation's range")))


def shard_rows(rows: DataFrame, shards: int, keys: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Every row gets a global number from its content, the numbers are permuted,
    and shard and slot are the remainder and quotient by ``shards``.  So shard
    sizes differ by one row at most, and the place of any row number can be
    computed without the table.  ``keys`` are the columns that tell rows apart
    (default: all); nulls and repeated rows are ordinary values.  Columns of
    the input named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    n = rows.count()
    numbered = number_rows(rows, keys or rows.columns, name="_row")
    return (
        numbered.withColumn("_place", permuted(F.col("_row"), n, seed))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )


def shard_in_order(rows: DataFrame, shards: int, slot: str, offset: str, seed: int = 0, window_slots: int = WINDOW_SLOTS) -> DataFrame:
    """Like ``shard_rows``, but every shard follows the order of the columns ``slot`` and ``offset``.

    Rows are numbered in that order and permuted only inside consecutive windows
    of ``shards * window_slots`` rows.  So the same slots of all shards hold a
    random deal of one window, with the window's mix of rows.
    """
    rows = rows.drop(*({"shard", "slot"} - {slot, offset}))
    return deal_in_windows(number_in_order(rows, slot, offset, "_row"), rows.count(), shards, seed, window_slots).drop("_row")


def deal_in_windows(rows: DataFrame, n: int, shards: int, seed: int = 0, window_slots: int = WINDOW_SLOTS, number: str = "_row") -> DataFrame:
    """Add ``shard`` and ``slot`` to ``n`` rows that have their ``number``, 0 to ``n`` - 1, already."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = shards * window_slots
    window, inside = F.floor(F.col(number) / size), F.col(number) % size
    key = F.xxhash64(F.lit(seed), window)
    place = window * size + F.when(window < n // size, permuted(inside, size, key)).otherwise(permuted(inside, n % size, key))
    return (
        rows.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )

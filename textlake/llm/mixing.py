"""Interleave sources at target weights with a proportionate-fair (Pfair) schedule.

A source with share w of the slots has its block k released at slot
``floor(k / w)`` and due by ``ceil((k + 1) / w)``.  Each slot goes to the released
block that is due first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.llm.numbering import number_rows

BLOCK_ROWS = 16
# Slots scheduled together: more than this only if a source's share asks for it.
MIN_WINDOW = 64


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) proportional to each source's row count to ``power``.

    A power below 1 gives small sources more than their share of rows.
    """
    return docs.groupBy(source).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _blocks_by(slot: Column) -> Column:
    """How many blocks each source in ``s`` has before ``slot``: its share, rounded so that the sum is right.

    The sources with the largest remainders are rounded up.
    """
    exact = F.transform("s", lambda x: x["share"] * slot)
    rest = F.transform(exact, lambda q, i: F.struct((F.floor(q) - q).alias("less"), i.alias("i")))
    missing = slot - F.aggregate(exact, F.lit(0).cast("bigint"), lambda n, q: n + F.floor(q))
    up = F.transform(F.slice(F.array_sort(rest), 1, F.greatest(missing, F.lit(0)).cast("int")), lambda r: r["i"])
    # ``up`` is worked out once, by mapping over a one-element array.
    return F.get(F.transform(F.array(up), lambda up: F.transform(exact, lambda q, i: F.floor(q) + F.array_contains(up, i).cast("bigint"))), F.lit(0))


def slot_table(weights: DataFrame, source: str = "source", slots: int | Column = 1000) -> DataFrame:
    """The schedule: (source, turn, slot) for the first ``slots`` slots and the rest of their last window.

    ``turn`` numbers a source's blocks.  After any slot, every source is less
    than one block away from its exact weight.  Windows of slots are scheduled
    side by side.  At their borders the exact weights say how many blocks each
    source has had, so no rounding adds up.  For that a window must have room for
    a block of each source: the smallest share sets its length, and all sources
    have to fit in one row.  ``slots`` may be an expression over ``s``, the array
    of (source, share, …other columns of ``weights``).
    """
    others = [c for c in weights.columns if c not in (source, "weight")]
    positive = weights.where("weight > 0").select(F.col(source).alias("source"), F.col("weight").cast("double").alias("share"), *others)
    row = positive.agg(F.array_sort(F.collect_list(F.struct(*positive.columns))).alias("s"), F.sum("share").alias("total")).where("total > 0")
    row = row.select(F.transform("s", lambda x: x.withField("share", x["share"] / F.col("total"))).alias("s"))
    least = F.array_min(F.transform("s", lambda x: x["share"]))
    row = row.withColumn("length", F.greatest(F.lit(MIN_WINDOW), F.ceil(1 / least)))
    last = F.floor((F.lit(slots) if isinstance(slots, int) else slots) / F.col("length"))
    windows = row.select("s", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("window")).repartition("window")
    windows = windows.withColumn("start", F.col("window") * F.col("length"))
    windows = windows.withColumn("first", _blocks_by(F.col("start"))).withColumn("end", _blocks_by(F.col("start") + F.col("length")))

    def due_first(turns: Column, slot: Column) -> Column:
        def job(x: Column, i: Column) -> Column:
            k = F.get(turns, i)
            early = F.floor(k / x["share"]) > slot
            candidate = F.struct(early.alias("early"), F.ceil((k + 1) / x["share"]).alias("due"), i.alias("i"), k.alias("turn"))
            return F.when(k < F.get("end", i), candidate)

        return F.array_min(F.transform("s", job))

    def step(state: Column, slot: Column) -> Column:
        return F.get(
            F.transform(
                F.array(due_first(state["turns"], slot)),
                lambda job: F.struct(
                    F.transform(state["turns"], lambda k, i: k + (i == job["i"]).cast("bigint")).alias("turns"),
                    F.concat(state["order"], F.array(F.struct(job["i"].alias("i"), job["turn"].alias("turn")))).alias("order"),
                ),
            ),
            F.lit(0),
        )

    start = F.struct(F.col("first").alias("turns"), F.expr("CAST(array() AS array<struct<i:int,turn:bigint>>)").alias("order"))
    slots_of = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    order = F.aggregate(slots_of, start, step, lambda state: state["order"])
    placed = windows.select("s", "start", F.posexplode(order).alias("at", "job"))
    return placed.select(F.get("s", F.col("job.i"))["source"].alias("source"), "job.turn", (F.col("start") + F.col("at")).alias("slot"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, keys: list[str], source: str = "source", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Give every row its place in the mixed order: add ``block``, ``mix_slot`` and ``mix_offset``.

    ``block`` numbers a source's blocks of ``block_rows`` rows.  Reading rows
    by (``mix_slot``, ``mix_offset``) interleaves the sources; while all have
    rows left, each is less than one block from its target after any slot.
    Slots of a source that has run out are skipped, and the others keep their
    ratio to each other.  Every row is kept.  A null source is a source of its
    own; a source without a positive weight comes after all others.  ``keys``
    tell rows apart.  Input columns with the added names are replaced.
    """
    docs = docs.drop("block", "mix_slot", "mix_offset")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    known = weights.select(source, "weight").join(sizes, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    # The last block of any source is due by this slot.
    needed = F.array_max(F.transform("s", lambda x: F.ceil(x["blocks"] / x["share"])))
    schedule = slot_table(known, source, needed).select(F.col("source").alias("_source"), F.col("turn").alias("_turn"), "slot")
    numbered = number_rows(docs, keys, within=source, name="_row").withColumn("block", F.floor(F.col("_row") / block_rows))
    placed = numbered.join(schedule, F.col(source).eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_turn")), "left")
    return (
        placed.withColumn("mix_slot", F.coalesce("slot", F.lit(2**62) + F.col("block")))
        .withColumn("mix_offset", (F.col("_row") % block_rows).cast("int"))
        .drop("_source", "_turn", "slot", "_row")
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows laid out in mixed order over the output files, without the added columns."""
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        mixed.repartitionByRange(parts, "mix_slot", "mix_offset")
        .sortWithinPartitions("mix_slot", "mix_offset")
        .drop("block", "mix_slot", "mix_offset")
    )

"""One-pass approximate answers: distinct counts and heavy hitters.

``approx_distinct`` is Spark's DataSketches HyperLogLog aggregate.  ``heavy_hitters``
is a mergeable Misra-Gries summary: every task reduces its own rows to at
most ``k`` counters, so the shuffle carries ``k`` rows per task however many
distinct keys the data has, and summing the summaries per key gives
estimates with a guaranteed error bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.session import work_root


def approx_distinct(df: DataFrame, key: Column, lg_config_k: int = 16, name: str = "distinct") -> DataFrame:
    """One row: a HyperLogLog estimate of the number of distinct ``key``.

    The sketch has ``2 ** lg_config_k`` buckets; its relative standard
    error is about ``1.04 / sqrt(2 ** lg_config_k)``, 0.4% at the default 16.
    Repeated values never raise the estimate.  Each task builds one
    fixed-size binary sketch (64 KB at 16) and only the sketches are
    merged, however many rows or distinct values there are.
    """
    if not 4 <= lg_config_k <= 21:
        raise ValueError("lg_config_k must be between 4 and 21")
    # The sketch skips empty strings, so it takes hashes; null stays uncounted.
    sketch = F.hll_sketch_agg(F.when(key.isNotNull(), F.xxhash64(key)), lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def _summarise(k: int):
    """Build the per-task function that turns a partition into a summary.

    Each Arrow batch is first reduced to exact per-key weights and merged
    into the running summary, which is pruned back to ``k`` counters
    whenever it outgrows ``4 * k``.  The task emits its summary and one
    extra row flagged ``is_total`` holding its row count.
    """

    def prune(keys: pa.Array, weights: pa.Array, k: int) -> tuple[pa.Array, pa.Array]:
        """Misra-Gries step: subtract the (k+1)-th largest weight, keep positives.

        The top ``k + 1`` keys each lose the cut and every other key loses all
        its weight, which is at most the cut, so a prune removes at least
        ``(k + 1) * cut`` in total.  The cuts of all prunes therefore add up to
        at most the task's total weight over ``k + 1``, which bounds how much
        any key can be undercounted.
        """
        if len(keys) <= k:
            return keys, weights
        ascending = pc.sort_indices(weights)
        cut = weights[ascending[len(weights) - k - 1].as_py()].as_py()
        left = pc.subtract(weights, pa.scalar(cut, pa.int64()))
        keep = pc.greater(left, 0)
        return keys.filter(keep), left.filter(keep)

    def per_key(keys: pa.Array, weights: pa.Array) -> tuple[pa.Array, pa.Array]:
        grouped = pa.table({"key": keys, "w": weights}).group_by("key").aggregate([("w", "sum")])
        return grouped.column("key").combine_chunks(), grouped.column("w_sum").combine_chunks()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], pa.string())
        weights = pa.array([], pa.int64())
        total = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            column = batch.column(0).cast(pa.string())
            counts = pc.value_counts(column)
            bk, bw = counts.field("values"), counts.field("counts").cast(pa.int64())
            total += int(pc.sum(bw).as_py() or 0)
            keys, weights = per_key(pa.concat_arrays([keys, bk]), pa.concat_arrays([weights, bw]))
            if len(keys) > 4 * k:
                keys, weights = prune(keys, weights, k)
        keys, weights = prune(keys, weights, k)
        out_keys = keys.to_pylist() + [None]
        out_weights = weights.to_pylist() + [total]
        flags = [False] * (len(out_keys) - 1) + [True]
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_keys, pa.string()), pa.array(out_weights, pa.int64()), pa.array(flags, pa.bool_())],
            names=["key", "w", "is_total"],
        )

    return summarise


def heavy_hitters(
    df: DataFrame,
    key: Column,
    name: str,
    support: float,
    error: float,
) -> DataFrame:
    """``(name, n)``: keys holding at least a ``support`` share of the total.

    With ``L`` the row count and
    ``c(x)`` the exact count of key ``x``, each reported estimate ``n``
    satisfies ``c(x) - error * L / 2 <= n <= c(x)``; every key with
    ``c(x) >= support * L`` is reported and none with
    ``c(x) < (support - error / 2) * L``.

    Each task reduces its rows to a Misra-Gries summary of ``k`` counters,
    ``k + 1 >= 2 / error``: the summary undercounts any key by at most the
    task's weight over ``k + 1``, so the per-key sums of all summaries
    undercount by at most ``error * L / 2``.  The summaries are summed per key
    by an ordinary distributed aggregation (``k`` rows per task, whatever the
    key skew), and each task also reports its total weight, so ``L`` comes
    from the same single pass over the input.  The summed summaries are
    checkpointed to the session's shared work folder, which runs that pass
    when this function is called.
    """
    if not 0 < error <= support < 1:
        raise ValueError("need 0 < error <= support < 1")
    k = math.ceil(2.0 / error) - 1
    schema = "key string, w bigint, is_total boolean"
    summaries = df.select(key.cast("string").alias("key")).mapInArrow(_summarise(k), schema)
    # Summed summaries hold at most k rows per task; they are checkpointed so
    # that the input is scanned and summarised once, and the total weight is
    # then read from them as a single number.
    work_root(df.sparkSession)
    sums = summaries.groupBy("is_total", "key").agg(F.sum("w").alias("w")).checkpoint(eager=True)
    total_row = sums.where(F.col("is_total")).select("w").first()
    total = 0 if total_row is None or total_row[0] is None else int(total_row[0])
    threshold = (support - error / 2.0) * total
    keyed = sums.where(~F.col("is_total") & (F.col("w") >= F.lit(threshold)))
    return keyed.select(F.col("key").alias(name), F.col("w").alias("n"))

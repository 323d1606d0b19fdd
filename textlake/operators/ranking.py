"""Top-N selection over count tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.session import work_root


def top_n(counts: DataFrame, key: str, n: int = 10, count_col: str = "n", ascending: bool = True) -> DataFrame:
    """The ``n`` rows with the largest count, listed smallest count first.

    Ties are broken by key ascending (UTF-8 byte order for strings), so the
    selection is deterministic.  Spark plans the ordered limit as a two-phase
    top-k: each task keeps its own best ``n`` rows and only those are merged,
    so at most ``n`` rows per task cross the network.  The winners are then
    listed in the reverse of their rank: smallest count first, the top row
    last; ``ascending=False`` lists them in rank order instead.
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"N must be a positive integer, got {n!r}")
    winners = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    if not ascending:
        return winners.select(key, count_col)
    return winners.orderBy(F.col(count_col).asc(), F.col(key).desc()).select(key, count_col)


def best_of_each(rows: DataFrame, group: str, *order: Column, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each ``group`` in the given order.

    Spark keeps at most ``n`` rows a group and task before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def at_least_share(totals: DataFrame, share: float, count_col: str = "n") -> DataFrame:
    """The rows that hold at least ``share`` of the summed counts, which may be signed."""
    work_root(totals.sparkSession)
    totals = totals.checkpoint()
    whole = totals.agg(F.sum(count_col)).first()[0] or 0
    return totals.where(F.col(count_col) >= F.lit(share * whole))

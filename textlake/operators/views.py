"""Per-item totals and daily growth of hourly view counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.values import parse_count
from textlake.operators.ranking import best_of_each


def view_totals(views: DataFrame, item_col: str = "item", count_col: str = "n") -> DataFrame:
    """``(item, n)``: the sum of every item's counts, keyed exactly as written.

    Counts are read strictly as signed 64-bit integers (``+7`` and ``007``
    are fine, ``1.5`` or `` 7`` fail the job), so a malformed line can never
    be skipped silently.  Repeated and late rows all count; the sum does not
    depend on row order or load time.
    """
    parsed = views.select(F.col(item_col).alias("item"), parse_count(count_col, "view count").alias("v"))
    return parsed.groupBy("item").agg(F.sum("v").alias("n"))


def fastest_growing(views: DataFrame, n: int = 10) -> DataFrame:
    """``(day, item, views, growth)``: for each UTC day the ``n`` items that gained most over the day before.

    Each count is added to its own day and taken off the growth of the next,
    so one sum per item and day gives both.  Days without rows and items that
    did not grow are left out.
    """
    day = F.floor(F.unix_seconds("hour") / 86400).cast("int")
    parsed = views.select("item", day.alias("day"), parse_count("n", "view count").alias("v"))
    daily = parsed.groupBy("item", "day").agg(F.sum("v").alias("v"))
    both = F.explode(F.array(
        F.struct(F.col("day"), F.col("v").alias("views"), F.col("v").alias("growth"), F.lit(True).alias("seen")),
        F.struct((F.col("day") + 1).alias("day"), F.lit(0).cast("bigint").alias("views"), (-F.col("v")).alias("growth"), F.lit(False).alias("seen")),
    ))
    summed = daily.select("item", both.alias("d")).select("item", "d.*").groupBy("day", "item").agg(
        F.sum("views").alias("views"), F.sum("growth").alias("growth"), F.max("seen").alias("seen")
    )
    grown = summed.where("seen AND growth > 0").select(F.date_from_unix_date("day").alias("day"), "item", "views", "growth")
    return best_of_each(grown, "day", F.desc("growth"), F.asc("item"), n=n)

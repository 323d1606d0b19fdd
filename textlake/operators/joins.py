"""The id/title join in its forms: inner join, tagged union, exact pairs, per-title totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import label

# Places that the titles of an id with very many of them are dealt over.
SALTS = 64


def join_titles(
    titles: DataFrame,
    counts: DataFrame,
    key: str,
    count_col: str = "n",
    small_counts: bool = False,
) -> DataFrame:
    """``(label, n)``: one row per matching pair of a title row and a count row.

    Ids match only when exactly equal as text; ``label`` is ``title[id]``.
    Ids found on one side only give nothing, and an id with ``k`` title rows
    gives ``k`` rows per count row.

    The join strategy is left to Spark: a side whose size statistics fall
    under the broadcast threshold is broadcast, otherwise both sides are
    shuffled on the id, and adaptive execution splits a skewed id partition.
    ``small_counts`` declares the counts side bounded (for example a top-N
    result of at most N rows) and broadcasts it.
    """
    right = counts.select(F.col(key).alias("_id"), F.col(count_col).alias("_n"))
    if small_counts:
        right = F.broadcast(right)
    joined = titles.join(right, titles["doc_id"] == right["_id"], "inner")
    return joined.select(label(F.col("title"), F.col("_id")).alias("label"), F.col("_n").alias(count_col))


def tagged_union(
    titles: DataFrame, counts: DataFrame, id_col: str = "item", value_col: str = "n"
) -> DataFrame:
    """``(doc_id, value, side)``: both inputs stacked on one id column.

    Title rows become ``(doc_id, title, 1)`` and count rows
    ``(id, count text, 2)``; nothing is trimmed, parsed or de-duplicated.
    """
    left = titles.select("doc_id", F.col("title").alias("value"), F.lit(1).cast("bigint").alias("side"))
    right = counts.select(
        F.col(id_col).alias("doc_id"),
        F.col(value_col).cast("string").alias("value"),
        F.lit(2).cast("bigint").alias("side"),
    )
    return left.unionByName(right)


def join_exact_pairs(
    titles: DataFrame, counts: DataFrame, id_col: str = "item", value_col: str = "n"
) -> DataFrame:
    """``(label, value)``: the pairing rule of the reduce-side id/title join.

    Only ids with exactly two rows over both inputs together give a row.
    ``label`` is ``title[id]`` from the id's largest title (UTF-8 byte
    order), or '' when it has no title row; ``value`` is its largest count
    text, or '' when it has no count row.  Rows are counted per id first, with
    numbers alone, so a hot id costs one row per task.  Only then the texts of
    ids with two rows are looked up.
    """
    tagged = tagged_union(titles, counts, id_col, value_col)
    twice = tagged.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") == 2).select("doc_id")
    # A hash join: the other ids' rows are dropped without sorting them.
    kept = tagged.join(twice.hint("shuffle_hash"), "doc_id", "left_semi")
    pairs = kept.groupBy("doc_id").agg(
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("title"),
        F.max(F.when(F.col("side") == 2, F.col("value"))).alias("value"),
    )
    return pairs.select(
        F.when(F.col("title").isNull(), F.lit("")).otherwise(label(F.col("title"), F.col("doc_id"))).alias("label"),
        F.coalesce(F.col("value"), F.lit("")).alias("value"),
    )


def _titled_counts(titles: DataFrame, counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """``(title, _n)``: every distinct title of an id with the id's count.

    An id with a thousandth of all title rows or more is hot; there are a
    thousand at most.  Its titles are dealt over ``SALTS`` places, and its
    count goes to each of them.
    """
    per_id = titles.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    hot = per_id.where(F.col("_rows") >= max(2, titles.count() / 1000)).select(F.col("doc_id").alias("_hot"))
    salt = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64("title"), F.lit(SALTS)).cast("int")).otherwise(0)
    places = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(hot), F.col("doc_id") == F.col("_hot"), "left")

    left = marked(titles.select("doc_id", "title").distinct()).select("doc_id", "title", salt.alias("_place"))
    right = marked(counts.select(F.col(key).alias("doc_id"), F.col(count_col).alias("_n")))
    return left.join(right.select("doc_id", "_n", F.explode(places).alias("_place")), ["doc_id", "_place"]).select("title", "_n")


def title_totals(titles: DataFrame, counts: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """``(title, n)``: the counts of every id that carries a title, summed per title.

    Ids match only when exactly equal as text.  An id counts once toward
    each distinct title it carries, however many title rows repeat that
    pair, and ids sharing a title add up.  Ids found on one side only give
    nothing.  ``counts`` must hold one row per id.

    Repeated (id, title) rows are dropped in every task before any shuffle,
    and the sum is combined in every task before the last one, so a title
    shared by many ids costs one row per task.  The titles of an id that has
    very many are spread over several tasks.
    """
    joined = _titled_counts(titles, counts, key, count_col)
    return joined.groupBy("title").agg(F.sum("_n").cast("bigint").alias(count_col))

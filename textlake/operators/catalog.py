"""One row per article id from every table that mentions it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import tokens
from textlake.functions.values import parse_count, reply_succeeded

SUMS = ("records", "tokens", "cites", "cited_by", "views")


def article_catalog(docs: DataFrame, titles: DataFrame, links: DataFrame, views: DataFrame, replies: DataFrame) -> DataFrame:
    """``(doc_id, records, tokens, title, cites, cited_by, views, indexed)`` for every id in any table.

    The tables are stacked and summed in one shuffle, so an id with very many
    rows costs one row per task.  An id that is only referred to has
    ``records = 0``; ``title`` is its least title.
    """

    def part(table: DataFrame, doc_id: Column, **known: Column) -> DataFrame:
        sums = [known.get(name, F.lit(0)).cast("bigint").alias(name) for name in SUMS]
        title = known.get("title", F.lit(None).cast("string"))
        return table.select(doc_id.alias("doc_id"), *sums, title.alias("title"), known.get("indexed", F.lit(False)).alias("indexed"))

    one = F.lit(1)
    parts = [
        part(docs, F.col("doc_id"), records=one, tokens=F.size(tokens("body"))),
        part(titles, F.col("doc_id"), title=F.col("title")),
        part(links, F.col("citing"), cites=one),
        part(links, F.coalesce("cited", F.lit("")), cited_by=one),
        part(views, F.col("item"), views=parse_count("n", "view count")),
        part(replies, F.col("doc_id"), indexed=reply_succeeded("response")),
    ]
    summed = reduce(DataFrame.union, parts).groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in SUMS], F.min("title").alias("title"), F.max("indexed").alias("indexed")
    )
    return summed.select("doc_id", "records", "tokens", "title", "cites", "cited_by", "views", "indexed")

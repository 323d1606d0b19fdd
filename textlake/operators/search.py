"""Literal text search: matching lines and per-document hit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import count_occurrences, lines
from textlake.operators.joins import join_titles
from textlake.operators.ranking import top_n


def grep_lines(docs: DataFrame, needle: str, text_col: str = "body") -> DataFrame:
    """``(line, n)``: the distinct lines that contain ``needle``, ``n = 1``.

    Texts are cut into lines first (CRLF, CR, LF).  Matching is a literal,
    case-sensitive substring test on code points; an empty needle matches
    every line.  The filter runs before the shuffle and the distinct is
    combined map-side, so only distinct matching lines of each task move.
    """
    if needle:
        # A line can only hold the needle if its text does, so texts without
        # it are dropped before they are cut into lines.
        docs = docs.where(F.col(text_col).contains(F.lit(needle)))
    line_rows = docs.select(F.explode(lines(text_col)).alias("line"))
    if needle:
        line_rows = line_rows.where(F.col("line").contains(F.lit(needle)))
    return line_rows.distinct().select("line", F.lit(1).cast("bigint").alias("n"))


def document_hits(
    docs: DataFrame, needle: str, id_col: str = "doc_id", text_col: str = "body"
) -> DataFrame:
    """``(doc_id, n)``: non-overlapping needle matches per id, zeros kept.

    Counts are summed over every row of an id (repeats and continuations).
    An empty needle is rejected with ``ValueError``.
    """
    hits = count_occurrences(text_col, needle)
    per_row = docs.select(F.col(id_col).alias("doc_id"), hits.alias("k"))
    return per_row.groupBy("doc_id").agg(F.sum("k").cast("bigint").alias("n"))


def search_documents(
    docs: DataFrame, titles: DataFrame, needle: str, n: int = 10, id_col: str = "doc_id", text_col: str = "body"
) -> DataFrame:
    """``(label, n)``: ranked search, the ``n`` ids with most hits labelled ``title[id]``.

    Hits are counted and the winners chosen before the join, so an untitled
    winner is dropped and not replaced; an id with several titles gives one
    row per title.  The winners, at most ``n`` rows, are broadcast to the
    title scan.
    """
    winners = top_n(document_hits(docs, needle, id_col, text_col), "doc_id", n)
    return join_titles(titles, winners, "doc_id", small_counts=True)

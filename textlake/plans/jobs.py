"""Batch jobs that read input files and write their results as text or sequence files.

Each job takes input and output paths, writes into an output folder that
must not exist yet (the job fails otherwise), and returns the counters it
reports, such as total tokens or distinct keys.  Counters are gathered with
``observe`` on the rows as they are written, so no second pass over the
data is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textlake.functions.values import key_of, parse_count, value_of
from textlake.operators import graph, indexing, joins, layout, ranking, search, text
from textlake.session import work_root
from textlake.sources import files


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, body)`` from ``docId⇥contents`` text files, one record per line."""
    lines = files.read_lines(spark, path)
    return lines.select(key_of("line").alias("doc_id"), value_of("line").alias("body"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(item, n)`` from ``item⇥count`` text files; counts stay text."""
    return files.read_key_value(spark, path).select(F.col("key").alias("item"), F.col("value").alias("n"))


def _write_counted(df: DataFrame, path: str, key: str, value: str, shards: int | None = None) -> dict[str, int]:
    """Write ``key⇥value`` lines and report the sum of ``value`` and the row count."""
    obs = Observation("totals")
    laid_out = layout.shard_by_key(df, key, shards) if shards else df
    observed = laid_out.observe(obs, F.coalesce(F.sum(value), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("rows"))
    files.write_key_value(observed, path, key, value)
    got = obs.get
    return {"total": int(got["total"]), "rows": int(got["rows"])}


def word_count_job(spark: SparkSession, corpus: str, output: str, shards: int | None = None) -> dict[str, int]:
    """Write ``word⇥count`` for a ``docId⇥contents`` corpus.

    Returns ``total`` (token occurrences) and ``distinct_words``.  With
    ``shards`` the output is that many key-disjoint part files, each sorted
    by word.
    """
    counts = _write_counted(text.word_count(read_corpus(spark, corpus)), output, "word", "n", shards)
    return {"total": counts["total"], "distinct_words": counts["rows"]}


def vocabulary_job(spark: SparkSession, corpus: str, output: str) -> dict[str, int]:
    """Write ``word⇥1`` for every distinct word; returns ``distinct_words``."""
    counts = _write_counted(text.vocabulary(read_corpus(spark, corpus)), output, "word", "n")
    return {"distinct_words": counts["rows"]}


def trigram_job(spark: SparkSession, corpus: str, output: str) -> dict[str, int]:
    """Write ``trigram⇥count``; returns the total trigram count."""
    counts = _write_counted(text.trigram_count(read_corpus(spark, corpus)), output, "trigram", "n")
    return {"total": counts["total"], "distinct_trigrams": counts["rows"]}


def line_search_job(spark: SparkSession, corpus: str, output: str, needle: str, shards: int = 2) -> dict[str, int]:
    """Write ``line⇥1`` for the distinct matching lines as ``shards`` key-disjoint folders of files."""
    obs = Observation("lines")
    matches = search.grep_lines(read_corpus(spark, corpus), needle).observe(obs, F.count(F.lit(1)).alias("rows"))
    files.write_key_value(matches, output, "line", "n", shards)
    return {"distinct_lines": int(obs.get["rows"])}


def inverted_index_job(spark: SparkSession, corpus: str, output: str, shards: int = 10) -> dict[str, int]:
    """Write ``word⇥id, id, …`` as ``shards`` key-disjoint shards sorted by word."""
    index = text.inverted_index(read_corpus(spark, corpus))
    obs = Observation("index")
    laid_out = layout.shard_by_key(index.select("word", "postings"), "word", shards)
    files.write_key_value(laid_out.observe(obs, F.count(F.lit(1)).alias("words")), output, "word", "postings")
    return {"distinct_words": int(obs.get["words"])}


def top_n_job(spark: SparkSession, counts_path: str, output: str, n: int = 10) -> dict[str, int]:
    """Write the ``n`` largest ``item⇥count`` rows in ascending count order.

    Every count is parsed as a signed 64-bit integer and summed per item; a
    malformed count fails the job before anything is written.
    """
    counts = read_counts(spark, counts_path).select("item", parse_count("n").alias("v"))
    totals = counts.groupBy("item").agg(F.sum("v").alias("n"))
    top = ranking.top_n(totals, "item", n)
    files.write_key_value(top.coalesce(1), output, "item", "n")
    return {"rows": files.read_lines(spark, output).count()}


def citation_job(spark: SparkSession, links: str, output: str, n: int = 10) -> dict[str, int]:
    """Write the full ``cited⇥count`` table, then the top ``n`` into ``output/topN``.

    Both come from one checkpointed count, so an id may hold a tab, and the
    top-N is written only after the whole table.
    Returns the total number of citations.
    """
    edges = files.read_key_value(spark, links).select(F.col("key").alias("citing"), F.col("value").alias("cited"))
    work_root(spark)  # sets the checkpoint folder
    counts = graph.citation_count(edges).checkpoint()
    counted = _write_counted(counts, output, "cited", "n")
    top = ranking.top_n(counts, "cited", n)
    files.write_key_value(top.coalesce(1), os.path.join(output, "topN"), "cited", "n")
    return {"citations": counted["total"], "cited_ids": counted["rows"]}


def ranked_search_job(
    spark: SparkSession, corpus: str, work: str, needle: str, titles: str, output: str, n: int = 10
) -> dict[str, int]:
    """Ranked search: hits per article to ``work``, the top ``n`` to ``work/topN``,
    then ``title[id]⇥hits`` for the titled winners to ``output``."""
    hits = search.document_hits(read_corpus(spark, corpus), needle)
    files.write_key_value(hits, work, "doc_id", "n")
    written = read_counts(spark, work).select(F.col("item").alias("doc_id"), F.col("n").cast("bigint").alias("n"))
    top = ranking.top_n(written, "doc_id", n)
    top_path = os.path.join(work, "topN")
    files.write_key_value(top.coalesce(1), top_path, "doc_id", "n")
    winners = read_counts(spark, top_path).select(F.col("item").alias("doc_id"), F.col("n").cast("bigint").alias("n"))
    title_rows = files.read_key_value(spark, titles).select(F.col("key").alias("title"), F.col("value").alias("doc_id"))
    labelled = joins.join_titles(title_rows, winners, "doc_id", small_counts=True)
    files.write_key_value(labelled, output, "label", "n")
    return {"rows": files.read_lines(spark, output).count()}


def title_join_job(spark: SparkSession, titles: str, counts: str, output: str) -> None:
    """Write ``title[id]⇥count`` for ids found in both files; counts stay text."""
    title_rows = files.read_key_value(spark, titles).select(F.col("key").alias("title"), F.col("value").alias("doc_id"))
    files.write_key_value(joins.join_titles(title_rows, read_counts(spark, counts), "item"), output, "label", "n")


def exact_pairs_job(spark: SparkSession, titles: str, counts: str, output: str) -> None:
    """Write ``label⇥value`` for the ids with exactly two lines over both files."""
    title_rows = files.read_key_value(spark, titles).select(F.col("key").alias("title"), F.col("value").alias("doc_id"))
    files.write_key_value(joins.join_exact_pairs(title_rows, read_counts(spark, counts)), output, "label", "value")


def key_sort_job(spark: SparkSession, source: str, output: str, compress: bool = False) -> None:
    """Sort ``key⇥value`` text by key, then value, into sequence files in total order."""
    ordered = layout.sort_by_key(files.read_key_value(spark, source))
    files.write_sequence_file(ordered, output, compress=compress)


def index_load_job(
    spark: SparkSession,
    corpus: str,
    output: str,
    host: str,
    port: int = 9200,
    transport=None,
    concurrency: int = 1,
) -> dict[str, int]:
    """Load every corpus record into a search index, one PUT per document.

    Each task sends its own rows (``HttpTransport`` to ``host:port`` unless
    another transport is given), with ``concurrency`` requests in flight.  The replies are
    written once to ``output``, so counting them never sends a document
    again; the success and failure counts are returned.
    """
    sender = transport if transport is not None else indexing.HttpTransport(host, port)
    replies = indexing.load_documents(indexing.index_requests(read_corpus(spark, corpus)), sender, concurrency)
    replies.write.mode("errorifexists").parquet(output)
    outcomes = dict(indexing.index_outcomes(spark.read.parquet(output)).collect())
    return {"success": int(outcomes.get("success", 0)), "fail": int(outcomes.get("fail", 0))}

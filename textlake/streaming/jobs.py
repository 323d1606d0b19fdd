"""Streaming versions of the counting, search and indexing jobs.

Each job reads its table folder as a file stream and applies the same
operator as the batch job, so the final result equals the batch result once
every file has arrived.  Aggregations keep their running state in the
checkpoint folder (trigram counts: in the output folder), with no watermark: a
row counts however late it arrives.
Results go through the exactly-once folder sinks of ``sinks``.

For each job there is a ``start_*`` function (source folder, checkpoint and
output paths; returns the started query) and a function of
``(spark, data_folder)`` that runs the job over a table to completion in a
fresh work folder and returns the result read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textlake.functions.values import reply_outcome
from textlake.operators import graph, ranking, text, views
from textlake.session import fresh_folder
from textlake.sources.tables import SCHEMAS, table_path
from textlake.streaming import sinks

DEFAULT_NEEDLE = "ea"
DEFAULT_N = 10


def _as_glob(path: str) -> str:
    """The same path written as a glob that matches only itself.

    A file stream takes a plain path as its base folder and refuses a single
    file; a glob path has no base folder, so the stream accepts a file as
    well as a folder of files.
    """
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[]{}\\") or not trimmed:
        return path
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """A file stream over ``source`` (a Parquet file or folder) with a table's schema.

    ``max_files_per_trigger`` caps how many new files one micro-batch takes.
    ``spread_to`` deals each micro-batch's rows round-robin to that many
    tasks, for CPU-heavy text work on inputs that arrive in few, large files.
    ``state_partitions`` sets how many parts the running state of a query on
    the stream has; the given session's shuffle partition count otherwise.
    """
    if state_partitions:
        spark = sinks.own_session(spark, state_partitions)
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(_as_glob(source))
    return stream.repartition(spread_to) if spread_to else stream


# ----------------------------------------------------------------- starters


def start_citation_count(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None
) -> StreamingQuery:
    """Running in-degree per cited id, written as update-mode changes."""
    links = read_stream(spark, source, "cite_links", max_files_per_trigger, state_partitions=state_partitions)
    return sinks.start(graph.citation_count(links), output, checkpoint, "update")


def start_word_count(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None, spread_to=None
) -> StreamingQuery:
    """Running corpus word count, written as update-mode changes."""
    docs = read_stream(spark, source, "article_text", max_files_per_trigger, spread_to, state_partitions=state_partitions)
    return sinks.start(text.word_count(docs), output, checkpoint, "update")


def start_trigram_count(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None, spread_to=None
) -> StreamingQuery:
    """Running case-kept trigram count, written as update-mode changes.

    Most trigrams of a corpus are distinct, so their totals stay in the output
    folder and not in streaming state.
    """
    docs = read_stream(spark, source, "article_text", max_files_per_trigger, spread_to, state_partitions=state_partitions)
    return sinks.start_totals(docs, output, checkpoint, "trigram string, n bigint", text.trigram_count)


def start_line_search(
    spark,
    source,
    checkpoint,
    output,
    needle=DEFAULT_NEEDLE,
    max_files_per_trigger=None,
    state_partitions=None,
    spread_to=None,
) -> StreamingQuery:
    """Distinct matching lines; each is emitted once, the first time it is seen.

    The de-duplication state holds the matching lines seen so far, which is
    exactly the result, so it grows with the answer and not with the input.
    """
    docs = read_stream(spark, source, "article_text", max_files_per_trigger, spread_to, state_partitions=state_partitions)
    if needle:
        docs = docs.where(F.col("body").contains(F.lit(needle)))
    line_rows = text.text_lines(docs).select("line")
    if needle:
        line_rows = line_rows.where(F.col("line").contains(F.lit(needle)))
    distinct = line_rows.dropDuplicates(["line"]).select("line", F.lit(1).cast("bigint").alias("n"))
    return sinks.start(distinct, output, checkpoint, "append")


def start_index_outcomes(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None
) -> StreamingQuery:
    """Running success and failure counts of index replies."""
    replies = read_stream(spark, source, "index_replies", max_files_per_trigger, state_partitions=state_partitions)
    counts = replies.groupBy(reply_outcome("response").alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    return sinks.start(counts, output, checkpoint, "update")


def start_inverted_index(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None, spread_to=None
) -> StreamingQuery:
    """Index segments: each batch writes the inverted index of its own rows.

    Segments hold sorted posting lists per word; the reader merges them.
    Nothing is kept in streaming state, so a common word's growing list is
    never rewritten batch after batch.
    """
    docs = read_stream(spark, source, "article_text", max_files_per_trigger, spread_to, state_partitions=state_partitions)
    return sinks.start(docs, output, checkpoint, "append", transform=lambda batch: text.inverted_index(batch).drop("postings"))


def start_view_totals(
    spark, source, checkpoint, output, max_files_per_trigger=None, state_partitions=None
) -> StreamingQuery:
    """Running per-item view totals; late rows count, malformed counts fail."""
    rows = read_stream(spark, source, "view_counts", max_files_per_trigger, state_partitions=state_partitions)
    return sinks.start(views.view_totals(rows), output, checkpoint, "update")


# ------------------------------------------------------------------ readers


def read_top(spark: SparkSession, output: str, key: str, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` keys with the largest running counts, smallest first.

    The stream only logs the counts that change.  They are ranked here, when
    somebody asks, and not in every batch.
    """
    return ranking.top_n(sinks.read_latest(spark, output, f"{key} string, n bigint", [key]), key, n)


SEGMENT_SCHEMA = "word string, doc_ids array<string>"


def merge_segments(segments: DataFrame) -> DataFrame:
    """One sorted posting list per word from any number of index segments."""
    merged = segments.select("word", F.explode("doc_ids").alias("doc_id")).groupBy("word")
    return merged.agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


def read_inverted_index(spark: SparkSession, output: str) -> DataFrame:
    """Merge the written index segments into one posting list per word."""
    index = merge_segments(sinks.read_all(spark, output, SEGMENT_SCHEMA))
    return index.withColumn("postings", F.array_join("doc_ids", ", "))


def compact_inverted_index(spark: SparkSession, output: str) -> int | None:
    """Fold all index segments so far into one merged segment."""
    return sinks.compact(spark, output, lambda t: merge_segments(sinks.read_all(spark, output, SEGMENT_SCHEMA, t)))


# ------------------------------------------------- whole-table runs by name


def _run(spark: SparkSession, name: str, starter, root: str, table: str, **kwargs) -> tuple[str, str]:
    """Run a job over one table in a fresh work folder; state gets one partition per core by default."""
    work = fresh_folder(spark, name)
    output, checkpoint = os.path.join(work, "output"), os.path.join(work, "checkpoint")
    kwargs.setdefault("state_partitions", spark.sparkContext.defaultParallelism)
    sinks.run(starter(spark, table_path(root, table), checkpoint, output, **kwargs))
    return output, checkpoint


def streaming_citation_count(spark: SparkSession, root: str) -> DataFrame:
    """``(cited, n)`` maintained over a stream of citation links."""
    out, _ = _run(spark, "stream-citations", start_citation_count, root, "cite_links")
    return sinks.read_latest(spark, out, "cited string, n bigint", ["cited"])


def streaming_top_cited(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-cited ids maintained over a stream, smallest first."""
    out, _ = _run(spark, "stream-top-cited", start_citation_count, root, "cite_links")
    return read_top(spark, out, "cited")


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n)`` maintained over a stream of article rows."""
    out, _ = _run(spark, "stream-words", start_word_count, root, "article_text")
    return sinks.read_latest(spark, out, "word string, n bigint", ["word"])


def streaming_trigram_count(spark: SparkSession, root: str) -> DataFrame:
    """``(trigram, n)`` maintained over a stream of article rows."""
    out, _ = _run(spark, "stream-trigrams", start_trigram_count, root, "article_text", state_partitions=None)
    return sinks.read_latest(spark, out, "trigram string, n bigint", ["trigram"])


def streaming_line_search(spark: SparkSession, root: str) -> DataFrame:
    """``(line, 1)`` for distinct matching lines collected over a stream."""
    out, _ = _run(spark, "stream-lines", start_line_search, root, "article_text")
    return sinks.read_all(spark, out, "line string, n bigint")


def streaming_index_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``(outcome, n)`` maintained over a stream of index replies."""
    out, _ = _run(spark, "stream-outcomes", start_index_outcomes, root, "index_replies")
    return sinks.read_latest(spark, out, "outcome string, n bigint", ["outcome"])


def streaming_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc_ids, postings)`` grown segment by segment over a stream."""
    out, _ = _run(spark, "stream-index", start_inverted_index, root, "article_text")
    return read_inverted_index(spark, out)


def streaming_view_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(item, n)`` view totals maintained over a stream of hourly counts."""
    out, _ = _run(spark, "stream-views", start_view_totals, root, "view_counts")
    return sinks.read_latest(spark, out, "item string, n bigint", ["item"])


def streaming_top_n_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed items maintained over a stream, smallest first."""
    out, _ = _run(spark, "stream-top-views", start_view_totals, root, "view_counts")
    return read_top(spark, out, "item")

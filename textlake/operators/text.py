"""Corpus operators: token tables, counts, vocabularies, trigrams and indexes.

Each operator is a lazy DataFrame-to-DataFrame function over a corpus with an
id column and a text column (names are keyword arguments, so the operators
chain with ``DataFrame.transform``).  Tokenising, lower-casing and trigram
building are built-in array expressions, evaluated in one whole-stage-codegen
stage together with the generator and the partial aggregate; every grouped
result is combined map-side, so a hot id or a frequent word costs one row
per key and task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import lines, lower_tokens, tokens, trigram_at

# Text whose trigrams one task counts; nearly all are distinct, and they take over ten times its size in memory.
TASK_BYTES = 16 << 20


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """One row ``(doc_id, line)`` per line of every text, repeats included.

    Lines are cut at CRLF, lone CR and lone LF; a NULL text is one empty
    line.  The line keeps its spaces and tabs.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(lines(text_col)).alias("line"))


def token_occurrences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "body", lowercase: bool = True
) -> DataFrame:
    """One row ``(doc_id, word)`` per token occurrence, lower-cased by default."""
    words = lower_tokens(text_col) if lowercase else tokens(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(words).alias("word"))


def _words(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.explode(lower_tokens(text_col)).alias("word"))


def word_count(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, n)``: occurrences of each lower-cased token over all rows."""
    return _words(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, n)``: the distinct lower-cased tokens, each with ``n = 1``.

    Each row's tokens are de-duplicated before the explode, so a word
    repeated within a text costs one row, not one per occurrence.
    """
    distinct_per_row = docs.select(F.explode(F.array_distinct(lower_tokens(text_col))).alias("word"))
    return distinct_per_row.distinct().select("word", F.lit(1).cast("bigint").alias("n"))


def count_totals(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """One row ``(total, distinct_words)``: the sum of a count table and its size.

    An empty count table gives ``(0, 0)``.
    """
    return counts.agg(
        F.coalesce(F.sum(n_col), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def corpus_totals(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(total, distinct_words)`` of the corpus word count."""
    return count_totals(word_count(docs, text_col))


def doc_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(doc_id, n)``: tokens per id summed over all its rows; 0 is kept.

    The token count of a row is the size of its token array, so no token
    rows are generated at all.
    """
    per_row = docs.select(F.col(id_col).alias("doc_id"), F.size(tokens(text_col)).alias("k"))
    return per_row.groupBy("doc_id").agg(F.sum("k").cast("bigint").alias("n"))


def in_small_tasks(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """The same rows, dealt to tasks of about ``TASK_BYTES`` of text if one has more now.

    One scan adds up the sizes; texts that already lie in small tasks are not moved.
    """
    sizes = docs.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length(text_col)).alias("size"))
    largest, total = sizes.agg(F.max("size"), F.sum("size")).first()
    if (largest or 0) <= TASK_BYTES:
        return docs
    return docs.repartition(total // TASK_BYTES + 1, *docs.columns)


def trigram_count(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(trigram, n)``: overlapping case-kept token triples within lines.

    Trigrams cross punctuation but never a line break; a line with ``k``
    tokens gives ``k - 2`` of them.  Every task counts the trigrams of a small
    part of the texts, so that they fit in its memory.
    """
    docs = in_small_tasks(docs, text_col)
    line_tokens = docs.select(F.explode(lines(text_col)).alias("line")).select(tokens("line").alias("t"))
    # The outer form keeps the optimizer from inferring a "non-empty" filter
    # that it would push below the tokenising projection, splitting every
    # line twice; a line without tokens yields a NULL position, which the
    # position test below drops.
    starts = line_tokens.select("t", F.posexplode_outer("t").alias("pos", "first"))
    grams = starts.where(F.col("pos") < F.size("t") - 2).select(trigram_at(F.col("t"), F.col("pos")).alias("trigram"))
    return grams.groupBy("trigram").agg(F.count(F.lit(1)).alias("n"))


def row_word_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(word, doc_id)``: each row's id once for each distinct word in it."""
    return docs.select(
        F.explode(F.array_distinct(lower_tokens(text_col))).alias("word"),
        F.col(id_col).alias("doc_id"),
    )


def inverted_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "body", buckets: int | None = None
) -> DataFrame:
    """``(word, doc_ids, postings)``: for each word, the rows that contain it.

    Every row adds its id once to each distinct word of its text, so an id
    spread over several rows appears once per row.  ``doc_ids`` is sorted
    ascending (UTF-8 byte order for text ids) and ``postings`` joins it with
    ``", "``.

    A posting list is one row, so the list of a word found in every document
    grows with the corpus.  With ``buckets`` the list is cut into that many
    id-hash buckets, adding a ``bucket`` column; each (word, bucket) list is
    sorted and the lists of one word together hold exactly its ids.
    """
    pairs = row_word_pairs(docs, id_col, text_col)
    keys: list[str | Column] = ["word"]
    if buckets is not None:
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        pairs = pairs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
        keys.append("bucket")
    grouped = pairs.groupBy(*keys).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return grouped.withColumn("postings", F.array_join("doc_ids", ", "))


def document_frequency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(word, n)``: the number of distinct ids with a row containing the word.

    Spark plans the distinct count in stages keyed by (word, id) and then by
    word, de-duplicating pairs in each task first, so repeated and
    continuation rows never raise a count and a hot id costs one pair per
    word and task.
    """
    pairs = row_word_pairs(docs, id_col, text_col)
    return pairs.groupBy("word").agg(F.count_distinct("doc_id").alias("n"))

"""The library's named batch queries over a data folder.

Every function takes a session and the folder that holds the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame; nothing is
collected.  The ones whose result is a file layout (sorted sequence
files, text export) write into a fresh folder under the session's shared
work folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions.text import lower_tokens
from textlake.operators import catalog, indexing, joins, ranking, relevance, search, sketches, suggestions, text, views
from textlake.session import fresh_folder, work_root
from textlake.sources import files
from textlake.sources.tables import read_table

# Needle and N of the search and ranking queries when none is given.
DEFAULT_NEEDLE = "ea"
DEFAULT_N = 10
DEFAULT_QUERY = "Kélo 1999 well-known"


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_text")


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_titles")


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cite_links")


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_counts")


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_replies")


# ---------------------------------------------------------------- corpus text


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every article row cut into its lines: ``(doc_id, line)``."""
    return text.text_lines(_articles(spark, root))


def token_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One ``(doc_id, word)`` row per lower-cased token occurrence."""
    return text.token_occurrences(_articles(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n)``: occurrences of every lower-cased token in the corpus."""
    return text.word_count(_articles(spark, root))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """``(word, 1)`` for every distinct lower-cased token."""
    return text.vocabulary(_articles(spark, root))


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: total token occurrences and distinct lower-cased words."""
    return text.corpus_totals(_articles(spark, root))


def doc_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, n)``: tokens per article over all its rows."""
    return text.doc_token_counts(_articles(spark, root))


def top_words(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most frequent words, smallest count first."""
    return ranking.top_n(text.word_count(_articles(spark, root)), "word", n)


def trigram_count(spark: SparkSession, root: str) -> DataFrame:
    """``(trigram, n)``: case-kept token triples within lines."""
    return text.trigram_count(_articles(spark, root))


def top_trigrams(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most frequent trigrams, smallest count first."""
    return ranking.top_n(text.trigram_count(_articles(spark, root)), "trigram", n)


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc_ids, postings)`` over all article rows."""
    return text.inverted_index(_articles(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n)``: distinct articles containing each word."""
    return text.document_frequency(_articles(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """One row: a HyperLogLog estimate of the distinct words (about 0.4% standard error)."""
    words = _articles(spark, root).select(F.explode(lower_tokens("body")).alias("word"))
    return sketches.approx_distinct(words, F.col("word"), 16, "distinct_words")


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words with at least 0.5% of all tokens, counts within 0.05% of the total."""
    words = _articles(spark, root).select(F.explode(lower_tokens("body")).alias("word"))
    return sketches.heavy_hitters(words, F.col("word"), "word", support=0.005, error=0.0005)


def article_keywords(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """``(doc_id, word, weight)``: the ``n`` words that set each article apart."""
    return relevance.article_keywords(_articles(spark, root), n)


def next_words(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """``(context, word, n, share)``: the likeliest followers of every two-word sequence."""
    return relevance.next_words(_articles(spark, root), n)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """``(first_word, second_word, n, score)``: the set phrases of two words."""
    return relevance.collocations(_articles(spark, root))


def spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)``: for each word a more frequent one a slip away."""
    return suggestions.spelling_suggestions(_articles(spark, root))


def title_suggestions(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """``(prefix, doc_id, title, views)``: the ``n`` most viewed articles for every beginning of a title."""
    return suggestions.title_suggestions(_titles(spark, root), _views(spark, root), n)


def link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, mentioned, n)``: articles that a text names by title but does not cite."""
    return suggestions.link_suggestions(_articles(spark, root), _titles(spark, root), _links(spark, root))


def relevance_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, n: int = DEFAULT_N) -> DataFrame:
    """``(doc_id, title, score)``: the ``n`` articles most relevant to several words."""
    return relevance.relevance_search(_articles(spark, root), _titles(spark, root), query, n)


def article_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per article id with what each table knows of it."""
    return catalog.article_catalog(
        _articles(spark, root), _titles(spark, root), _links(spark, root), _views(spark, root), _replies(spark, root)
    )


# ----------------------------------------------------------------- line search


def line_search(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``(line, 1)`` for every distinct corpus line containing ``needle``."""
    return search.grep_lines(_articles(spark, root), needle)


def document_hits(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``(doc_id, n)``: non-overlapping needle matches per article."""
    return search.document_hits(_articles(spark, root), needle)


def top_hits(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` articles with most needle hits, smallest first."""
    return ranking.top_n(search.document_hits(_articles(spark, root), needle), "doc_id", n)


def ranked_search(
    spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE, n: int = DEFAULT_N
) -> DataFrame:
    """``(label, n)``: the top ``n`` articles by hits, labelled with their titles.

    The winners are chosen before the join and an untitled winner is
    dropped, not replaced.  The winners are at most ``n`` rows, so they are
    broadcast to the title scan and the titles are never shuffled.
    """
    return search.search_documents(_articles(spark, root), _titles(spark, root), needle, n)


def search_hits_titled(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``(label, n)``: every titled article's needle hit count."""
    hits = search.document_hits(_articles(spark, root), needle)
    return joins.join_titles(_titles(spark, root), hits, "doc_id")


# ------------------------------------------------------------------ citations


def approx_distinct_cited(spark: SparkSession, root: str) -> DataFrame:
    """One row: a HyperLogLog estimate of the distinct cited ids (about 0.4% standard error)."""
    cited = F.coalesce(F.col("cited"), F.lit(""))
    return sketches.approx_distinct(_links(spark, root), cited, 16, "distinct_cited")


def approx_top_cited(spark: SparkSession, root: str) -> DataFrame:
    """Ids with at least 1% of all links, counts within 0.1% of the total."""
    cited = F.coalesce(F.col("cited"), F.lit(""))
    return sketches.heavy_hitters(_links(spark, root), cited, "cited", support=0.01, error=0.001)


# ---------------------------------------------------------------------- views


def view_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(item, n)``: summed views per item."""
    return views.view_totals(_views(spark, root))


def top_n_views(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most viewed items, smallest total first."""
    return ranking.top_n(views.view_totals(_views(spark, root)), "item", n)


def titled_view_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(label, n)``: view totals of items that have titles."""
    return joins.join_titles(_titles(spark, root), views.view_totals(_views(spark, root)), "item")


def titled_top_views(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """``(label, n)``: the top ``n`` viewed items, then labelled with titles."""
    top = ranking.top_n(views.view_totals(_views(spark, root)), "item", n)
    return joins.join_titles(_titles(spark, root), top, "item", small_counts=True)


def approx_top_viewed(spark: SparkSession, root: str) -> DataFrame:
    """Items with at least 1% of all views; the totals are exact, also with negative corrections."""
    return ranking.at_least_share(views.view_totals(_views(spark, root)), 0.01)


def trending_articles(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """``(day, item, views, growth)``: each day's ``n`` items that gained most views."""
    return views.fastest_growing(_views(spark, root), n)


# ------------------------------------------------------------ id/title joins


def title_count_join(spark: SparkSession, root: str) -> DataFrame:
    """``(label, n)``: titles joined to raw view-count rows, counts as text."""
    return joins.join_titles(_titles(spark, root), _views(spark, root), "item")


def tagged_union(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, value, side)``: title rows and view-count rows stacked."""
    return joins.tagged_union(_titles(spark, root), _views(spark, root))


def title_exact_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(label, value)``: ids with exactly two rows over titles and counts."""
    return joins.join_exact_pairs(_titles(spark, root), _views(spark, root))


# ---------------------------------------------------------- key/value files


def key_value_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(key, value)``: export lines split at their first tab."""
    return files.key_value_rows(_dump(spark, root))


def key_value_export(spark: SparkSession, root: str) -> DataFrame:
    """``(line)``: the export rows written as key-tab-value text, read back."""
    out = fresh_folder(spark, "key-value-export")
    files.write_key_value(files.key_value_rows(_dump(spark, root)), out)
    return files.read_lines(spark, out)


def sequence_file_compressed(spark: SparkSession, root: str) -> DataFrame:
    """``(key, value)``: the export written as block-compressed sequence files, read back."""
    out = fresh_folder(spark, "sequence-file")
    files.write_sequence_file(files.key_value_rows(_dump(spark, root)), out, compress=True)
    return files.read_sequence_file(spark, out)


# ------------------------------------------------------------ search index


def index_requests(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, path, payload)``: one index load request per article row."""
    return indexing.index_requests(_articles(spark, root))


def index_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``(outcome, n)``: index replies counted as success or fail."""
    return indexing.index_outcomes(_replies(spark, root))


def index_reload_candidates(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, attempts)``: articles without a successful index reply."""
    return indexing.reload_candidates(_articles(spark, root), _replies(spark, root))


def index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, path, payload)``: the corpus merged into a keyed index table.

    The merge runs twice into the same table to show that a rerun adds no
    rows; the table after both merges is returned.
    """
    from textlake.plans.index_table import read_current, upsert

    table = fresh_folder(spark, "index-table")
    requests = indexing.index_requests(_articles(spark, root))
    upsert(spark, table, requests)
    upsert(spark, table, requests)
    return read_current(spark, table)

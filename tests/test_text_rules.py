"""Token, line, trigram and hit rules, on small hand-made rows and as properties."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textlake.functions.text import count_occurrences, lines, lower_tokens, tokens
from textlake.operators import search, text

DELIMS = "\r\n\t ,|()<>'.:"

LINES = ["The cat sat. The cat sat", "the dog (don't) sat", "the dog (don't) sat", "hi there!", "", "a-b|3.14"]


def _docs(spark, bodies):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "doc_id string, body string")


def _py_tokens(body):
    return [t for t in re.split("[" + re.escape(DELIMS) + "]+", body or "") if t]


def _py_lines(body):
    body = body or ""
    body = re.sub(r"(\r\n|\r|\n)\Z", "", body)
    return re.split(r"\r\n|\r|\n", body)


def test_word_count_on_small_lines(spark):
    got = dict(text.word_count(_docs(spark, LINES)).collect())
    assert got == {"the": 4, "sat": 4, "cat": 2, "dog": 2, "don": 2, "t": 2, "hi": 1, "there!": 1, "a-b": 1, "3": 1, "14": 1}


def test_corpus_totals_and_vocabulary(spark):
    docs = _docs(spark, LINES)
    assert [tuple(r) for r in text.corpus_totals(docs).collect()] == [(21, 11)]
    vocab = dict(text.vocabulary(docs).collect())
    assert set(vocab) == set(dict(text.word_count(docs).collect())) and set(vocab.values()) == {1}


def test_totals_of_nothing_are_zero(spark):
    empty = spark.createDataFrame([], "doc_id string, body string")
    assert [tuple(r) for r in text.corpus_totals(empty).collect()] == [(0, 0)]


def test_trigrams_are_counted_in_small_tasks(spark, monkeypatch):
    bodies = ["a b c d", "a b c d", None, "", "b c d\na b c", "x y"] * 3
    docs = _docs(spark, bodies).coalesce(1)
    whole = text.trigram_count(docs).collect()
    assert text.in_small_tasks(docs) is docs  # little text stays where it is
    assert text.in_small_tasks(docs.limit(0)).count() == 0
    monkeypatch.setattr(text, "TASK_BYTES", 16)
    spread = text.in_small_tasks(docs)
    assert spread.rdd.getNumPartitions() == 3 * (7 + 7 + 11 + 3) // 16 + 1
    assert sorted(spread.collect(), key=str) == sorted(docs.collect(), key=str)
    assert sorted(text.trigram_count(docs).collect()) == sorted(whole) == [("a b c", 9), ("b c d", 9)]


def test_trigram_count_on_small_lines(spark):
    got = dict(text.trigram_count(_docs(spark, LINES)).collect())
    assert got == {
        "The cat sat": 2, "cat sat The": 1, "sat The cat": 1, "the dog don": 2,
        "dog don t": 2, "don t sat": 2, "a-b 3 14": 1,
    }


def test_trigrams_never_cross_a_line_break(spark):
    got = dict(text.trigram_count(_docs(spark, ["a b\r\nc d e\rf g h\ni"])).collect())
    assert got == {"c d e": 1, "f g h": 1}


def test_grep_lines_is_distinct_and_literal(spark):
    got = sorted(tuple(r) for r in search.grep_lines(_docs(spark, LINES), "the").collect())
    assert got == [("hi there!", 1), ("the dog (don't) sat", 1)]
    everything = search.grep_lines(_docs(spark, LINES), "").collect()
    assert len(everything) == len(set(LINES))


def test_line_rule_edges(spark):
    bodies = ["", None, "a\n", "a\n\n", "\r\n", "a\rb\r\nc\n d\t", " x"]
    got = [r.ls for r in _docs(spark, bodies).select(lines("body").alias("ls")).orderBy(F.col("doc_id").cast("int")).collect()]
    assert got == [[""], [""], ["a"], ["a", ""], [""], ["a", "b", "c", " d\t"], [" x"]]
    assert got == [_py_lines(b) for b in bodies]


def test_document_hits_do_not_overlap_and_keep_zeros(spark):
    docs = spark.createDataFrame(
        [("1", "aaaaa bb"), ("2", "AA aa"), ("2", "aa aa"), ("3", "bb cc"), ("4", "baab"), ("5", None)],
        "doc_id string, body string",
    )
    got = dict(search.document_hits(docs, "aa").collect())
    assert got == {"1": 2, "2": 3, "3": 0, "4": 1, "5": 0}


def test_empty_needle_is_rejected(spark):
    import pytest

    docs = _docs(spark, ["a"])
    with pytest.raises(ValueError):
        search.document_hits(docs, "")


def test_inverted_index_counts_rows_not_ids(spark):
    docs = spark.createDataFrame(
        [("1", "aaaaa bb"), ("2", "AA aa"), ("2", "aa aa"), ("3", "bb cc"), ("4", "baab")],
        "doc_id string, body string",
    )
    got = {r.word: r.postings for r in text.inverted_index(docs).collect()}
    assert got == {"aaaaa": "1", "bb": "1, 3", "aa": "2, 2", "cc": "3", "baab": "4"}
    freq = dict(text.document_frequency(docs).collect())
    assert freq == {"aaaaa": 1, "bb": 2, "aa": 1, "cc": 1, "baab": 1}


# Characters that stress the rules: every delimiter, case pairs with special
# lower-case mappings, combining marks and quote-like characters.
ALPHABET = list(DELIMS) + list("aAbZ1-!\" ΣσςİIıßǅﬁ́’·;") + ["😀", "̇"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_tokens_match_a_plain_python_split(spark, bodies):
    rows = _docs(spark, bodies).select("doc_id", tokens("body").alias("t"), lower_tokens("body").alias("l")).collect()
    by_id = {r.doc_id: r for r in rows}
    for i, body in enumerate(bodies):
        row = by_id[str(i)]
        assert row.t == _py_tokens(body)
        assert row.l == [t.lower() for t in _py_tokens(body)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab\n\r", max_size=20), min_size=1, max_size=6), st.sampled_from(["a", "ab", "aa", "ba"]))
def test_hits_match_python_count(spark, bodies, needle):
    rows = _docs(spark, bodies).select("doc_id", count_occurrences("body", needle).alias("k")).collect()
    assert {r.doc_id: r.k for r in rows} == {str(i): b.count(needle) for i, b in enumerate(bodies)}


def test_word_counts_sum_to_token_count_on_odd_rows(spark, data_dir):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "odd", "article_text.parquet"))
    bodies = [r.body for r in docs.collect()]
    expected = Counter(t.lower() for b in bodies for t in _py_tokens(b))
    got = dict(text.word_count(docs).collect())
    assert got == dict(expected)
    assert dict(text.word_count(docs.repartition(7)).collect()) == got


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=list("ab .\r\n:") + ["Σ"], max_size=40), min_size=1, max_size=6))
def test_trigram_total_is_tokens_minus_two_per_line(spark, bodies):
    counts = text.trigram_count(_docs(spark, bodies)).collect()
    expected = sum(max(0, len(_py_tokens(line)) - 2) for b in bodies for line in _py_lines(b))
    assert sum(r.n for r in counts) == expected


def test_bucketed_index_splits_each_list_without_loss(spark, data_dir):
    import os
    from collections import defaultdict

    docs = spark.read.parquet(os.path.join(data_dir, "odd", "article_text.parquet"))
    whole = {r.word: r.doc_ids for r in text.inverted_index(docs).collect()}
    parts = defaultdict(list)
    for r in text.inverted_index(docs, buckets=4).collect():
        assert r.doc_ids == sorted(r.doc_ids, key=lambda d: d.encode())
        assert 0 <= r.bucket < 4
        parts[r.word] += r.doc_ids
    assert {w: sorted(ids, key=lambda d: d.encode()) for w, ids in parts.items()} == whole

"""Top-N selection, citation counts and the three forms of the id/title join."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from textlake.operators import  joins, ranking, relevance, search, views

EDGES = [("a", "x"), ("b", "x"), ("a", "x"), ("x", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("d", ""), ("e", None)]


def test_top_n_sums_repeated_items_before_ranking(spark):
    counts = spark.createDataFrame([("a", "5"), ("b", "4"), ("c", "3"), ("c", "3"), ("d", "5")], "item string, n string")
    rows = [tuple(r) for r in ranking.top_n(views.view_totals(counts), "item", 2).collect()]
    assert rows == [("a", 5), ("c", 6)]


def test_top_n_breaks_ties_by_key_bytes(spark):
    counts = spark.createDataFrame([("b", 1), ("9", 1), ("10", 1), ("é", 1), ("B", 1)], "k string, n bigint")
    rows = [r.k for r in ranking.top_n(counts, "k", 3).collect()]
    assert rows == ["B", "9", "10"]


@pytest.mark.parametrize("n", [0, -1])
def test_top_n_rejects_n_below_one(spark, n):
    counts = spark.createDataFrame([("a", 1)], "k string, n bigint")
    with pytest.raises(ValueError):
        ranking.top_n(counts, "k", n)


@pytest.mark.parametrize("bad", ["1.5", "", " 7", "9223372036854775808", "7\n", "x"])
def test_malformed_counts_fail_the_job(spark, bad):
    counts = spark.createDataFrame([("a", "5"), ("b", bad)], "item string, n string")
    with pytest.raises(PySparkException):
        views.view_totals(counts).collect()


def test_lenient_but_valid_counts_parse(spark):
    counts = spark.createDataFrame([("a", "+7"), ("a", "007"), ("b", "-3")], "item string, n string")
    assert dict(views.view_totals(counts).collect()) == {"a": 14, "b": -3}


def test_ranked_search_drops_untitled_winners(spark):
    docs = spark.createDataFrame(
        [("1", "aaaaa bb"), ("2", "AA aa"), ("2", "aa aa"), ("3", "bb cc"), ("4", "baab")], "doc_id string, body string"
    )
    titles = spark.createDataFrame([("Alpha", "1"), ("Beta", "2"), ("Gamma", "3")], "title string, doc_id string")
    hits = search.document_hits(docs, "aa")
    top10 = joins.join_titles(titles, ranking.top_n(hits, "doc_id", 10), "doc_id", small_counts=True)
    assert sorted(tuple(r) for r in top10.collect()) == [("Alpha[1]", 2), ("Beta[2]", 3), ("Gamma[3]", 0)]
    top3 = joins.join_titles(titles, ranking.top_n(hits, "doc_id", 3), "doc_id", small_counts=True)
    assert sorted(tuple(r) for r in top3.collect()) == [("Alpha[1]", 2), ("Beta[2]", 3)]


TITLES = [("A", "1"), ("B", "2"), ("B2", "2"), ("C", "3"), ("D", "4"), ("D2", "4")]
COUNTS = [("1", "10"), ("2", "20"), ("5", "50"), ("6", "60"), ("6", "61")]


def test_join_titles_pairs_every_match(spark):
    titles = spark.createDataFrame(TITLES, "title string, doc_id string")
    counts = spark.createDataFrame(COUNTS, "item string, n string")
    got = sorted(tuple(r) for r in joins.join_titles(titles, counts, "item").collect())
    assert got == [("A[1]", "10"), ("B2[2]", "20"), ("B[2]", "20")]


def test_tagged_union_keeps_every_row(spark):
    titles = spark.createDataFrame(TITLES, "title string, doc_id string")
    counts = spark.createDataFrame(COUNTS, "item string, n string")
    rows = joins.tagged_union(titles, counts).collect()
    assert len(rows) == 11
    assert sorted(tuple(r) for r in rows if r.side == 2) == sorted((i, n, 2) for i, n in COUNTS)


def test_exact_pairs_rule(spark):
    titles = spark.createDataFrame(TITLES, "title string, doc_id string")
    counts = spark.createDataFrame(COUNTS, "item string, n string")
    got = sorted(tuple(r) for r in joins.join_exact_pairs(titles, counts).collect())
    assert got == sorted([("A[1]", "10"), ("D2[4]", ""), ("", "61")])


def test_join_handles_a_hot_key(spark):
    hot = [("17", str(i)) for i in range(3000)] + [("18", "1")]
    counts = spark.createDataFrame(hot, "item string, n string").repartition(8)
    titles = spark.createDataFrame([("Hot", "17"), ("Hot again", "17"), ("Cold", "18")], "title string, doc_id string")
    got = joins.join_titles(titles, counts, "item").groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    assert dict(got.collect()) == {"Hot[17]": 3000, "Hot again[17]": 3000, "Cold[18]": 1}


def test_top_n_can_list_in_rank_order(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 4), ("c", 6)], "k string, n bigint")
    assert [r.k for r in ranking.top_n(counts, "k", 2, ascending=False).collect()] == ["c", "a"]


def _title_totals_by_hand(title_rows, edges):
    indegree: dict[str, int] = {}
    for _, cited in edges:
        key = "" if cited is None else cited
        indegree[key] = indegree.get(key, 0) + 1
    totals: dict[str, int] = {}
    for title, doc_id in set(title_rows):
        if doc_id in indegree:
            totals[title] = totals.get(title, 0) + indegree[doc_id]
    return totals


def test_titles_of_a_hot_id_are_spread_over_tasks(spark):
    rows = [(f"t{i}", "hot") for i in range(3000)] + [(f"t{i}", str(i)) for i in range(500)]
    titles = spark.createDataFrame(rows, "title string, doc_id string")
    counts = spark.createDataFrame([("hot", 5)] + [(str(i), 1) for i in range(400)], "id string, n bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = joins._titled_counts(titles, counts, "id", "n")
        tasks = [r[0] for r in joined.where("_n = 5").groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert len(tasks) == 8 and sum(tasks) == 3000 and max(tasks) < 1000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    totals = {r.title: r.n for r in joins.title_totals(titles, counts, "id").collect()}
    assert totals == {f"t{i}": 6 if i < 400 else 5 for i in range(3000)}


def test_exact_pairs_sort_only_the_paired_rows(spark, data_dir):
    titles, counts = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("article_titles", "view_counts"))
    plan = joins.join_exact_pairs(titles, counts)._jdf.queryExecution().sparkPlan().toString()
    assert "HashJoin" in plan and "SortMergeJoin" not in plan


def test_keywords_keep_only_distinct_words_in_memory(spark, monkeypatch, capsys):
    monkeypatch.setattr(relevance, "TASK_BYTES", 16)  # many tasks for a few texts
    rows = [("a", "sea sea fog"), ("a", "Fog ice"), ("b", "fog oak"), ("c", None), (None, "oak elm")]
    found = relevance.article_keywords(spark.createDataFrame(rows, "doc_id string, body string"), 2)
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    weights = {(r.doc_id, r.word): r.weight for r in found.collect()}
    four, two = round(2 * math.log(4), 6), round(2 * math.log(2), 6)
    assert weights == {
        ("a", "sea"): four, ("a", "fog"): two, ("b", "fog"): round(math.log(2), 6), ("b", "oak"): round(math.log(2), 6),
        (None, "elm"): round(math.log(4), 6), (None, "oak"): round(math.log(2), 6),
    }

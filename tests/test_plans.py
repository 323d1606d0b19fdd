"""Physical plans: pruned scans, map-side aggregation, two-phase top-N, no Python."""

from __future__ import annotations

import os

import pytest

from textlake.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [ "document_hits",
     "view_totals", "index_reload_candidates", "index_outcomes"],
)
def test_core_queries_never_leave_the_jvm(spark, sf, name):
    plan = _plan(getattr(queries, name)(spark, sf))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF"):
        assert python_node not in plan


def test_ranked_search_broadcasts_only_the_winners(spark, sf):
    plan = queries.ranked_search(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_hot_join_key_is_split_when_nothing_is_broadcast(spark):
    from pyspark.sql import functions as F

    from textlake.operators import joins

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # One id holds a third of the count rows, as a hot article can.
        rows = [("17", str(i)) for i in range(20000)] + [(str(i % 4000), "1") for i in range(40000)]
        counts = spark.createDataFrame(rows, "item string, n string").repartition(8)
        titles = spark.createDataFrame([(f"t{i}", str(i)) for i in range(4000)], "title string, doc_id string")
        joined = joins.join_titles(titles, counts, "item")
        got = joined.groupBy((F.col("label") == "t17[17]").alias("hot")).count().collect()
        assert dict((r.hot, r["count"]) for r in got) == {True: 20010, False: 39990}
        plan = joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan + final
        assert "skew=true" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


LAZY_QUERIES = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
    and name not in {"key_value_export", "sequence_file_compressed", "index_upsert"}
    and not name.startswith("approx_top")
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_query_pairs_rows_without_a_key(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_are_not_dealt_out_anew(spark, sf):
    for query in (queries.word_count, queries.line_search, queries.token_occurrences):
        assert "RoundRobin" not in _plan(query(spark, sf))


def test_line_search_filters_texts_in_the_scan(spark, sf):
    plan = _plan(queries.line_search(spark, sf))
    assert "Contains(body" in plan.split("FileScan")[1]


def test_tokenising_and_partial_count_share_one_codegen_stage(spark, sf):
    import re

    df = queries.word_count(spark, sf)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    generate = re.search(r"\*\((\d+)\) Generate explode", final)
    partial = re.search(r"\*\((\d+)\) HashAggregate\(keys=\[word#\d+\], functions=\[partial_count", final)
    assert generate and partial and generate.group(1) == partial.group(1)


def test_trigrams_split_each_line_once(spark, sf):
    df = queries.trigram_count(spark, sf)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("split(line") == 1

"""Feistel shards: balanced, gapless, reproducible."""

import pytest
from pyspark.sql import functions as F

from textlake.llm.numbering import number_rows
from textlake.llm.sharding import permuted, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 599, 600, 1000])
def test_the_permutation_hits_every_number_once(spark, n):
    got = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 3)).collect()]
    assert sorted(got) == list(range(n))
    if n > 100:
        assert got != sorted(got)


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(i % 90, None if i % 7 == 0 else "t" * (i % 5), 9) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard int")
    first = shard_rows(docs, 16).collect()
    by = {}
    for r in first:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert set(by) == set(range(16)) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    again = shard_rows(docs.repartition(5), 16).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_empty_table_and_bad_count(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shard_rows(empty, 4).columns == ["doc_id", "text", "shard", "slot"]
    assert shard_rows(empty, 4).count() == 0
    with pytest.raises(ValueError):
        shard_rows(empty, 0)


def test_numbers_within_groups(spark):
    rows = [(i, None if i % 3 == 0 else "a") for i in range(100)]
    got = number_rows(spark.createDataFrame(rows, "id int, g string"), ["id"], within="g").collect()
    for g in (None, "a"):
        numbers = sorted(r["row_no"] for r in got if r["g"] == g)
        assert numbers == list(range(len(numbers)))

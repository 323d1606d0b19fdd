"""Heavy hitters and distinct estimates checked against exact brute-force answers."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from textlake.operators import ranking, sketches


def _skewed_keys(seed: int, rows: int) -> list[str]:
    rng = random.Random(seed)
    keys = []
    for _ in range(rows):
        r = rng.random()
        if r < 0.33:
            keys.append("hot")
        elif r < 0.5:
            keys.append(f"warm{rng.randrange(8)}")
        else:
            keys.append(f"cold{rng.randrange(20000)}")
    return keys


def test_heavy_hitters_meet_their_bounds(spark):
    keys = _skewed_keys(7, 60000)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    got = dict(sketches.heavy_hitters(df, F.col("k"), "k", support=0.01, error=0.001).collect())
    exact = Counter(keys)
    total = len(keys)
    for key, c in exact.items():
        if c >= 0.01 * total:
            assert key in got
    for key, n in got.items():
        assert exact[key] >= 0.005 * total
        assert exact[key] - 0.001 * total <= n <= exact[key] + 0.001 * total


def test_shares_hold_with_negative_counts(spark):
    rows = [(f"k{i}", 100) for i in range(50)] + [("correction", -4900), ("small", 0)]
    got = ranking.at_least_share(spark.createDataFrame(rows, "item string, n bigint"), 0.01)
    assert {tuple(r) for r in got.collect()} == set(rows[:50])


def test_approx_distinct_is_close_and_ignores_repeats(spark):
    keys = [f"id{i}" for i in range(20000)] * 3
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    est = sketches.approx_distinct(df, F.col("k"), 16, "d").first()["d"]
    assert abs(est - 20000) <= 0.02 * 20000


def test_approx_distinct_counts_the_empty_string_but_not_null(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "k string")
    assert round(sketches.approx_distinct(df, F.coalesce("k", F.lit("")), 16, "d").first()["d"]) == 2
    assert round(sketches.approx_distinct(df.where("k != 'a' OR k IS NULL"), F.col("k"), 16, "d").first()["d"]) == 1

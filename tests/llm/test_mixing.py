"""Interleaved sources: every prefix stays close to the target."""

import random

import pytest

from textlake.llm import mixing


def random_weights(seed):
    rng = random.Random(seed)
    return {f"s{k}": rng.choice([1.0, rng.random(), 5 * rng.random()]) + 0.01 for k in range(rng.randint(2, 12))}


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 0.5, "b": 0.2, "c": 0.0625, None: 0.0375, "d": 0.2},
        {"hot": 19**0.5 * 0.7, **{f"s{k}": 1.0 for k in range(19)}, **{f"t{k}": 0.003 * (k + 1) for k in range(9)}},
        {"only": 3.0},
        *map(random_weights, range(4)),
    ],
)
def test_every_source_is_less_than_one_block_from_its_exact_weight(spark, weights):
    table = mixing.slot_table(spark.createDataFrame(list(weights.items()), "source string, weight double"), slots=6000).collect()
    assert sorted(r["slot"] for r in table) == list(range(len(table))) and len(table) > 6000
    total, done = sum(weights.values()), dict.fromkeys(weights, 0)
    for t, r in enumerate(sorted(table, key=lambda r: r["slot"]), 1):
        assert r["turn"] == done[r["source"]]
        done[r["source"]] += 1
        assert all(abs(done[s] - t * w / total) < 1 for s, w in weights.items())


def test_all_rows_are_kept_and_interleaved(spark):
    rows = [(i, "hot" if i % 3 else None if i % 2 else "b", i) for i in range(900)] + [(5, "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, block int")
    weights = spark.createDataFrame([("hot", 2.0), (None, 1.0), ("b", 1.0), ("none", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, ["doc_id"], block_rows=10)
    got = sorted(mixed.collect(), key=lambda r: (r["mix_slot"], r["mix_offset"]))
    assert len(got) == 901 and got[-1]["source"] == "none"
    assert len({(r["mix_slot"], r["mix_offset"]) for r in got}) == 901
    done = {"hot": 0, None: 0, "b": 0}
    for n, r in enumerate(got[:560], 1):  # all three sources still have rows
        done[r["source"]] += 1
        assert all(abs(done[s] - n * w) < 20 for s, w in (("hot", 0.5), (None, 0.25), ("b", 0.25)))
    laid_out = mixing.in_mixed_order(mixed)
    assert laid_out.columns == ["doc_id", "source"] and [r["doc_id"] for r in laid_out.collect()] == [r["doc_id"] for r in got]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert mixing.mix_sources(docs, mixing.tempered_weights(docs), ["doc_id"]).count() == 0

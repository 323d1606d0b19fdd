"""Near-duplicate components against comparing every pair."""

import random
import re

import numpy as np
import pyarrow as pa

from textlake.llm import similarity_join as s
from textlake.llm.components import components
from textlake.llm.wordhash import chunks


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((part[i], part[j]))
                part = {k: a if v == b else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in ids}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{k}é" for k in range(500)]
    texts = []
    shared = rng.choices(words, k=25)
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(1, 90))
        if rng.random() < 0.6:
            text[5:5] = shared
        texts.append(text)
        for _ in range(rng.choice([0, 1, 3, 12])):
            text = list(texts[-1] if rng.random() < 0.5 else text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(text)
    rng.shuffle(texts)
    return [(i + 10, " ".join(t)) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    for seed in (1, 2):
        rows = corpus(seed) + [(1, None), (2, ""), (3, " \n"), (4, "a B"), (5, "A\tb"), (6, "b a"), (7, "x y z " * 9000), (8, "x y z " * 9000)]
        docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int").repartition(5)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in s.similar_groups(docs).collect()}
        assert got == brute(rows)


def test_large_group_of_near_copies_needs_few_pairs(spark, monkeypatch):
    # One copy in ten has one changed word, the others two: only pairs with one of the first kind are similar.
    rng, rows, compared, sets = random.Random(3), [], [], s._token_sets
    for i in range(600):
        text = [f"w{k}" for k in range(120)]
        for k in rng.sample(range(120), 1 if rng.random() < 0.1 else 2):
            text[k] = f"x{i}y{k}"
        rows.append((i, " ".join(text)))

    def counted(docs, pairs):
        compared.append(pairs.count())
        return sets(docs, pairs)

    monkeypatch.setattr(s, "_token_sets", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r["component_id"] for r in s.similar_groups(docs).collect()} == {0}
    assert sum(compared) < 40 * len(rows)


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (2, "a b")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in s.similar_groups(docs).collect())))
    assert got == ["(2, 1, 2)", "(3, 1, 2)", "(3, 1, 2)", "(None, 1, None)"]
    assert s.similar_groups(docs.limit(0)).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    texts = ["one two", None, "TWO  three\n", "", "é one"]
    words = ["one", "two", "two", "three", "é", "one"]
    ((first, end, hashes, offsets),) = chunks(pa.array(["skipped", *texts])[1:])
    assert (first, end, offsets.tolist()) == (0, 5, [0, 2, 2, 4, 4, 6])
    assert len(set(hashes.tolist())) == 4 and all((hashes[i] == hashes[j]) == (words[i] == words[j]) for i in range(6) for j in range(6))
    assert np.array_equal(next(chunks(pa.array(["one"])))[2], hashes[:1])


def test_few_links_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = components(spark.range(0, 200, 1, 64).selectExpr("id AS a", "id + 1 AS b"))
        assert found.rdd.getNumPartitions() < 16
        assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(201)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

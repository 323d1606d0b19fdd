"""Language-model scores: exact counts, probabilities that sum to one, better than the base."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlake.llm import interpolation as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0D]+", lower) if w] + [None]


def corpus(seed, n):
    rng = random.Random(seed)
    follows = {w: [(w * 7 + k) % 300 for k in range(4)] for w in range(300)}
    rows = []
    for i in range(n):
        w, text = rng.randrange(300), []
        for _ in range(rng.randint(0, 80)):
            text.append(f"W{w}é")
            w = rng.choice(follows[w]) if rng.random() < 0.8 else rng.randrange(300)
        rows.append((i, " ".join(text)))
    return rows


@cache
def pair_counts(texts):
    pairs, words = Counter(), Counter()
    for text in texts:
        own = tokens(text)
        words.update(own)
        pairs.update(zip([None, *own], own))
    return pairs, words


def log_probability(own, train, model):
    """The score of one text worked out pair by pair, with the model's mixture weights."""
    pairs, count = pair_counts(tuple(text for _, text in train))
    score = 0
    for before, word in zip([None, *own], own):
        alone = model.unigram_weight * count[word] / model.total + (1 - model.unigram_weight) / (len(count) + 1)
        weight = model.context_weights[int(math.log2(count[before]))] if count[before] else 0
        score += math.log10((1 - weight) * alone + (weight * pairs[before, word] / count[before] if weight else 0))
    return score


@pytest.mark.parametrize("top_word", [1e-6, 2e-3])  # with the larger value many words are looked up
def test_counts_and_gain_on_held_out_texts(spark, monkeypatch, top_word):
    monkeypatch.setattr(lm, "TOP_WORD", top_word)
    monkeypatch.setattr(lm, "CHUNK_BYTES", 20_000)
    train = corpus(1, 400) + [(900, None), (901, "")]
    test = corpus(2, 60) + [(950, None), (951, "unseen w1é"), (952, "w1é " * 20_000)]
    model = lm.fit(spark.createDataFrame(train, "doc_id long, text string"))
    count = Counter(t for _, text in train for t in tokens(text))
    n, v = sum(count.values()), len(count)
    got = lm.score_texts(spark.createDataFrame([(*r, 0.5) for r in test], "doc_id long, text string, score double"), model).collect()
    assert len(got) == len(test)
    for r in got:
        own = tokens(dict(test)[r["doc_id"]])
        base = sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(log_probability(own, train, model))
    ordinary = [r for r in got if r["doc_id"] < 900]
    gain = sum(r["score"] - r["base_score"] for r in ordinary) / sum(r["n_tokens"] for r in ordinary)
    assert gain > 0.5


def test_probabilities_of_different_texts_stay_below_one(spark):
    train = corpus(3, 200)
    model = lm.fit(spark.createDataFrame(train, "doc_id long, text string"))
    vocabulary = [f"w{k}é" for k in range(300)]
    texts = [""] + vocabulary + [f"w5é {w}" for w in vocabulary]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = sum(10 ** r["score"] for r in lm.score_texts(docs, model).collect())
    assert 0 < total < 1


@pytest.mark.parametrize("top_word", [3e-7, 1.0])  # with the larger value no word is sent to every task
def test_rare_pairs_keep_their_own_counts(spark, monkeypatch, top_word):
    monkeypatch.setattr(lm, "TOP_WORD", top_word)
    # Made-up texts: each word is under 1 in 10,000 tokens and always has the same successor.
    train = [(i, " ".join(f"a{k} b{k}" for k in range(i % 40 * 150, i % 40 * 150 + 150))) for i in range(120)]
    model = lm.fit(spark.createDataFrame([(i, f"{text} {i}") for i, text in train], "doc_id long, text string"))
    docs = spark.createDataFrame([(1, "a7 b7"), (2, "a7 b8")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, model).collect()}
    assert score[1] - score[2] > 2
    n = np.concatenate([lm._unpack(r["kept"]) + lm._unpack(r["held"]) for r in model.counts.collect()])
    # Words that tasks don't have are counted beside the pairs.
    assert n.sum() == model.total * (1 if top_word < 1 else 2) and (n == 3).sum() > 11_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.fit(none)
    assert lm.score_texts(none, model).count() == 0
    r = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (3, 0, 0) and r["score"] == pytest.approx(3 * math.log10(0.5))


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a b", 5, None)] * 3 + [(2, None, 6, {"k": 1})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_known int, m map<string,int>").withColumn("_chunk", F.lit("mine")).withColumn("_text", F.lit(7))
    scored = lm.score_texts(docs, lm.fit(docs))
    got = scored.collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 1, 2] and scored.columns.count("n_known") == 1
    assert {(r["_chunk"], r["_text"], r["train_tokens"]) for r in got} == {("mine", 7, 10)}
    assert len({r["score"] for r in got if r["doc_id"] == 1}) == 1 and [r["m"] for r in got if r["doc_id"] == 2] == [{"k": 1}]


def test_keys_are_found_in_any_order():
    keys = np.array([9, 2, 2**63 + 1, 9, 4, 2], np.uint64)
    assert lm._distinct(keys).tolist() == [2, 4, 9, 2**63 + 1]
    assert lm._distinct(keys[:0]).tolist() == []
    assert lm._place(np.array([2, 9, 2**63 + 1], np.uint64), keys).tolist() == [1, 0, 2, 1, -1, 0]

"""Benchmark overlaps against a brute-force search for word windows."""

import random
import re

import pytest

from textlake.llm import decontamination as d

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, window):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        item = WORD.findall(lower(item))
        for i in range(max(1, len(item) - window + 1) if item else 0):
            part = item[i : i + window]
            for k in range(len(words) - len(part) + 1):
                if words[k : k + len(part)] == part:
                    hit.update(range(k, k + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice(["Ab", "b", "é1", "ÀB", "c"]) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(k, make(rng.randint(0, 9))) for k in range(12)] + [(12, None), (13, "b b"), (14, "b b"), (14, "b b"), (None, "c")]
    texts = [make(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", "b" * 50_000, "abb b", "É1 b B"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    table = spark.createDataFrame(items, "item_id int, text string")
    marked = d.mark_overlaps(docs, table, window=4, block_bytes=block_bytes)
    known = [(i, t) for i, t in items if i is not None]
    for r in marked.select("*", d.covered_words(marked.hits).alias("n_hit"), d.items_hit(marked.hits).alias("ids")).collect():
        assert (r["n_words"], r["n_hit"], r["ids"]) == brute(r["text"], known, 4), r["text"]
        for h in r["hits"]:
            inside = WORD.findall(lower(r["text"][h["start"] : h["end"]]))
            assert inside == WORD.findall(lower(r["text"]))[h["first_word"] : h["end_word"]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert d.mark_overlaps(docs, none).first()["hits"] == []
    assert d.mark_overlaps(docs.limit(0), none).count() == 0

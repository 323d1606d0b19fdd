"""Suggestion tables on small inputs with answers worked out by hand or by trying every word."""

from __future__ import annotations

import random
from collections import Counter

from textlake.operators import relevance, suggestions


def _one_slip(a: str, b: str) -> bool:
    if a == b:
        return False
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        swap = len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
        return len(off) == 1 or swap
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_suggestions_try_every_word(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abé😀") for _ in range(rng.randint(1, 4))) for _ in range(900)] + ["aab", "aba", "house", "huose", "hose"]
    docs = spark.createDataFrame([(str(i), " ".join(words[i::7])) for i in range(7)] + [("x", None), ("y", "HOUSE house.")], "doc_id string, body string")
    counts = Counter(words + ["house"] * 2)
    want = {}
    for w, n in counts.items():
        best = min(((-m, v) for v, m in counts.items() if m > n and _one_slip(w, v)), key=lambda x: (x[0], x[1].encode()), default=None)
        if best:
            want[w] = (n, best[1], -best[0])
    got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in suggestions.spelling_suggestions(docs).collect()}
    assert got == want and got["huose"] == got["hose"] == (1, "house", 3)


def test_title_suggestions(spark):
    titles = spark.createDataFrame([("Ab", "1"), ("ab", "1"), ("AB", "2"), ("ac", "3"), ("ac", "3"), ("", "4")], "title string, doc_id string")
    views = spark.createDataFrame([("2", "5"), ("2", "+2"), ("3", "7")], "item string, n string")
    got = sorted(tuple(r) for r in suggestions.title_suggestions(titles, views, 2).collect())
    assert got == [("a", "2", "AB", 7), ("a", "3", "ac", 7), ("ab", "1", "Ab", 0), ("ab", "2", "AB", 7), ("ac", "3", "ac", 7)]


def test_collocations_find_the_set_phrase(spark):
    filler = " ".join(f"w{i % 40}" for i in range(400))
    docs = spark.createDataFrame([("1", "New York\n" * 5 + "york new"), ("2", filler), ("3", None)], "doc_id string, body string")
    found = {(r.first_word, r.second_word): r.n for r in relevance.collocations(docs).collect()}
    assert found[("new", "york")] == 5 and ("york", "new") not in found
    assert relevance.collocations(docs.limit(0)).count() == 0


def test_link_suggestions(spark):
    docs = [("1", "The Big Apple. big apple! big-apple"), ("1", None), ("2", "see big  (Apple), and one"), ("3", "BIG apple one two"), ("4", "")]
    titles = [("Big apple", "1"), ("big, Apple", "1"), ("One two", "2"), ("one", "3"), ("one", "4"), ("see", "99"), ("...", "4")]
    links = [("3", "1"), ("3", None), ("1", "2")]
    tables = [("doc_id string, body string", docs), ("title string, doc_id string", titles), ("citing string, cited string", links)]
    found = suggestions.link_suggestions(*(spark.createDataFrame(rows, schema) for schema, rows in tables))
    assert sorted(tuple(r) for r in found.collect()) == [("2", "1", 1), ("3", "2", 1)]


def test_link_suggestions_build_text_for_likely_titles_only(spark, capsys):
    docs = spark.createDataFrame([("1", "one two three"), ("2", None), ("2", "One, two"), ("2", "one two"), ("3", "")], "doc_id string, body string")
    titles = spark.createDataFrame([("one two", "1"), ("three", "2"), (None, "3")], "title string, doc_id string")
    links = spark.createDataFrame([("3", None)], "citing string, cited string")
    found = suggestions.link_suggestions(docs, titles, links)
    found.explain()
    _, lookup, below = capsys.readouterr().out.partition("BroadcastHashJoin [shiftright")
    assert lookup and "posexplode" in below and "array_join" not in below and "concat_ws" not in below
    assert sorted(tuple(r) for r in found.collect()) == [("1", "2", 1), ("2", "1", 2)]
    assert suggestions.link_suggestions(docs, titles.limit(0), links).count() == 0


def test_rows_that_may_be_wanted(spark):
    rows = spark.range(20_000).selectExpr("CAST(id AS STRING) AS word", "array(CAST(id AS STRING), 'x') AS words")
    wanted = rows.where("CAST(word AS INT) % 10 = 0")
    for key in ("word", "words"):
        kept = suggestions.maybe_among(rows, key, wanted)
        assert kept.columns == rows.columns and wanted.exceptAll(kept).count() == 0
        assert 2_000 <= kept.count() < 2_100
    nulls = spark.createDataFrame([(None,), ("a",)], "word string")
    assert suggestions.maybe_among(nulls, "word", nulls).count() == 2
    assert suggestions.maybe_among(nulls, "word", nulls.limit(0)).count() == 0

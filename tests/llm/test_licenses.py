"""Licence scans against a search for every phrase and every common stretch."""

import random

from textlake.llm import licenses as l
from textlake.llm.decontamination import words_of


def test_longest_stretches_and_places():
    rng = random.Random(2)
    make = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
    texts = [make(12), make(7), [b"a"], []]
    automaton = l.WordAutomaton(texts)
    for _ in range(40):
        words = make(25) + [b"zz"] + make(5)
        for end, (state, held) in enumerate(automaton.follow(words), 1):
            places = lambda part: [(k, i) for k, t in enumerate(texts) for i in range(len(part), len(t) + 1) if t[i - len(part) : i] == part]
            assert held == next(n for n in range(end, -1, -1) if n == 0 or places(words[end - n : end]))
            if held >= l.MIN_MATCH:
                assert sorted(automaton.places[state]) == places(words[end - held : end])


def scanned(spark, rows, **kwargs):
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)], "doc_id int, text string, phrases string")
    return {r.doc_id: r for r in l.scan_licenses(table, **kwargs).collect()}


def test_phrases_at_every_place(spark):
    rng = random.Random(4)
    phrases = (("x", "a b"), ("y", "b a b"), ("x", "c"), ("none", ""))
    rows = ["".join(rng.choice("aAbc") + rng.choice([" ", "-", ", "]) for _ in range(rng.randint(0, 40))) for _ in range(50)]
    rows += [None, "", "...", rows[3], "ab " * 50_000 + "a b"]
    for i, row in scanned(spark, rows, texts=(("t", "b a b c a a"),), phrases=phrases).items():
        words = words_of(rows[i])
        want = [(n, k, k + len(p)) for n, p in ((n, words_of(p)) for n, p in phrases) if p for k in range(len(words)) if words[k : k + len(p)] == p]
        assert sorted(map(tuple, row.phrases)) == sorted(want) and row.n_words == len(words)


def test_changed_notices_are_one_span(spark):
    mit = l.LICENSE_TEXTS[16][1]
    changed = mit.replace("free of charge", "at no cost").replace("merge,", "").replace("Software", "Program", 1)
    rows = [f"Çode.\n{changed} The end.", "Licensed under CC BY-NC 4.0.", "The license of the house is old and under the roof.", mit + " word " * 50 + mit]
    found = scanned(spark, rows)
    (span,) = (s for s in found[0].license_spans if s.coverage >= l.MIN_COVERAGE)
    assert span.label == "mit" and 0.8 < span.coverage < 1 and rows[0][span.start : span.end] == changed[:-1]
    assert {s.label for s in found[1].license_spans if s.coverage == 1} == {"cc-by-nc"}
    assert not [s for s in found[2].license_spans if s.coverage >= l.MIN_COVERAGE]
    assert [s.coverage for s in found[3].license_spans if s.label == "mit"] == [1, 1]


def test_no_documents(spark):
    assert scanned(spark, []) == {}

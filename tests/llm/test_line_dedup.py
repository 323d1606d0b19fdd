"""Repeated passages: the first stays, the others go, offsets point into the original."""

from textlake.llm import line_dedup

PASSAGE = ["one two three four", "", "five six, seven eight", "nine ten"]


def test_repeats_are_removed_once(spark):
    rows = [
        (3, "\n".join(["intro b", *PASSAGE, "end b"])),
        (1, "\n".join(["intro a é", *PASSAGE])),
        (2, "\n".join(["ONE  two three four", "other"])),  # too short to remove on its own
        (4, "\n".join([*PASSAGE, *PASSAGE])),
        (5, None), (6, ""), (7, "x " * 40_000), (None, "\n".join(PASSAGE)), (8, "same\nrow"), (8, "same\nrow"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    removed = line_dedup.repeated_units(docs, min_words=8)
    found = {(r["doc_id"], r["first_doc_id"], dict(rows)[r["doc_id"]][r["start"] : r["end"]]) for r in removed.collect()}
    lines = [line for line in PASSAGE if line]
    assert found == {(i, 1, line) for i in (3, 4) for line in lines}
    assert removed.count() == 9
    for r in line_dedup.without_units(docs, removed).collect():
        original = dict(rows)[r["doc_id"]]
        assert (r["text"] or "") == "".join(original[s["start"] : s["end"]] for s in r["kept_spans"]) if original else True
        if r["doc_id"] == 3:
            assert r["text"] == "intro b\n\nend b"
        elif r["doc_id"] in (1, 2, None, 7):
            assert r["text"] == original


def test_passage_inside_longer_lines(spark):
    passage = "One two three four. Five six, seven eight! Nine ten"
    rows = [(1, f"Start here. {passage}? More."), (2, f"Other words.  {passage.upper()}. The end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = line_dedup.repeated_units(docs, min_words=10)
    assert {(r["doc_id"], r["first_doc_id"]) for r in removed.collect()} == {(2, 1)}
    texts = {r["doc_id"]: r["text"] for r in line_dedup.without_units(docs, removed).collect()}
    assert texts == {1: rows[0][1], 2: "Other words. The end"}


def test_passage_that_starts_and_ends_inside_sentences(spark):
    first, whole, last = (" ".join(f"{c}{k}" for k in range(20)) for c in "abc")
    rows = [
        (1, f"{first}. {whole}. {last}."),
        (2, f"Pasted {first[20:]}. {whole}. {last[:40]} and on."),  # over 30 words in a row are the same
        (3, f"Other words. {whole}. Nothing else."),  # 20 words are
    ]
    removed = line_dedup.repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["first_doc_id"], rows[1][1][r["start"] : r["end"]]) for r in removed] == [(2, 1, f"{whole}.")]


def test_empty_table(spark):
    assert line_dedup.repeated_units(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_units_that_occur_once_are_dropped_before_the_join(spark, monkeypatch):
    moved, among = [], line_dedup.maybe_among

    def watched(rows, key, wanted):
        kept = among(rows, key, wanted)
        moved.extend([(rows.count(), kept.count())] if key == "digest" else [])
        return kept

    monkeypatch.setattr(line_dedup, "maybe_among", watched)
    rows = [(i, "\n".join([*(f"line {i} {k}" for k in range(20)), *PASSAGE])) for i in range(10)]
    removed = line_dedup.repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8)
    assert removed.count() == 27
    assert moved == [(230, 30)]

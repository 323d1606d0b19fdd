"""Toxicity: held-out accuracy and located sentences on texts made up for the test."""

import random

from textlake.llm import toxicity

WORDS = [f"w{i}" for i in range(300)]
RUDE = ["zorgle", "blarg", "fnord"]  # invented insults


def corpus(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(WORDS, k=8)) for _ in range(rng.choice([1, 5, 30, 200]))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(RUDE).upper()
        rows.append((i, ". ".join(sentences), toxic))
    return rows


def test_held_out_accuracy_and_location(spark):
    train = spark.createDataFrame(corpus(1, 600), "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(train.drop("toxic"), train.drop("text"))
    rows = corpus(2, 200) + [(900, None, 0), (901, "", 0), (902, "...!", 0), (903, "w1 " * 30_000, 0), (903, "w1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    truth = {(i, t): y for i, t, y in rows}
    for r in toxicity.score_toxicity(docs, model).collect():
        assert (r["score"] >= 0.3) == bool(truth[r["doc_id"], r["text"]]), (r["score"], (r["text"] or "")[:80])
        for s in r["offending"]:
            assert any(w.upper() in r["text"][s["start"] : s["end"]] for w in RUDE)


def test_labels_of_one_class_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(one, one)
    assert toxicity.score_toxicity(one, model).where("score > 0.01").count() == 0
    assert toxicity.score_toxicity(one.limit(0), toxicity.fit_on_labels(one.limit(0), one.limit(0))).count() == 0

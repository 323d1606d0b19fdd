"""Personal data spans against Python's regular expressions, on data made up for the test."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from textlake.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def brute(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "phone": 8 <= len(digits) <= 15, "card": 16 <= len(digits) <= 19 and luhn(digits),
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
            }[kind]
            if good:
                spans.append((kind, m.start(), m.end()))
    return spans


def card(rng):
    head = [rng.randrange(10) for _ in range(15)]
    return next(d for k in range(10) if luhn(d := "".join(map(str, [*head, k]))))


def test_strict_spans_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a.b@c.de", "@", "x+y@z-1.com.org", "é😀", " ", ".", "1.2.3.4", "256.1.1.1", "001.000.0255.9", "+1 (755) 555-9729", "+", "12", "-", "(", "Z"]
    texts = ["".join(rng.choice([*parts, card(rng)]) for _ in range(rng.randint(1, 14))) for _ in range(300)]
    texts += [None, "", "a" * 8_000, "1" * 8_000, "1 " * 8_000, "+1" + "(" * 8_000, "1." * 8_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in pii.find_pii(docs, pii.Trees()).collect():
        assert [tuple(s) for s in r["base_spans"]] == brute(r["text"]), (r["text"] or "")[:200]
        assert r["spans"] == r["base_spans"]


def test_trees_add_spans_that_look_like_confirmed_ones(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        number = card(rng)
        rows.append((i, rng.choice([f"my card {number} ok", f"token {number[:9]}abc", "call +44 20 7946 0958 now", "nothing 12"])))
    train = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.fit_trees(train)
    wrong = "4000000000000001"  # one digit off
    got = pii.find_pii(spark.createDataFrame([(1, f"é card {wrong} end"), (2, "token 123456789abc")], "doc_id long, text string"), model)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in got.collect()}
    assert spans == {1: [("card", 7, 23)], 2: []}
    assert pii.redact(got).where("doc_id = 1").first()["text"] == "é card [CARD] end"


def test_every_document_trains_the_trees(spark):
    # Made-up numbers, only in the 400 documents that come last by their hash.
    place = F.row_number().over(Window.orderBy(F.desc(F.xxhash64("doc_id"))))
    number = F.when(F.col("doc_id") % 2 == 0, "call +44 20 7946 0958 now").otherwise("token 123456789abc")
    docs = spark.range(20_500).withColumnRenamed("id", "doc_id").withColumn("text", F.when(place <= 400, number).otherwise("nothing"))
    assert pii.fit_trees(docs).thresholds.keys() == {"phone"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_pii(docs, pii.fit_trees(docs)).count() == 0

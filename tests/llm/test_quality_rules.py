"""Quality measurements against a plain-Python count, and the ledger's policies."""

import re
from collections import Counter

from textlake.llm import quality_rules as q

SPACE = "[\x20\x09-\x0D]+"
TEXTS = [
    None, "", "  \n\t ", "one", "a b c a b c", "a a a a a", "x y z\nx y z\n\n \nx y z", "é\u00a0ß | #tag 100% <b>!\r\nend",
    "w" * 5000, " ".join(["go on now"] * 40), " ".join(f"w{i}" for i in range(3000)), "a b c d a b c e b c d", "1\x0b2\x0c3",
]


def measured(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    return (
        len(words), sum(map(len, words)), sum(c in q.SYMBOLS for c in text), text.count("!"),
        len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def test_measurements_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: tuple(r[m] for m in q.MEASURES) for r in q.measure(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(TEXTS)}


def test_policies_read_the_same_ledger(spark):
    rows = [(1, "word " * 10), (2, " ".join(f"w{i}" for i in range(60))), (3, " ".join(f"w{i}#" for i in range(60)))]
    ledger = q.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = lambda policy: {r["doc_id"] for r in ledger.where(q.passes(policy)).collect()}
    assert kept("base") == {2, 3}
    assert kept("v1") == {2}
    table = {(r["policy"], r["rule"]): r for r in q.ablation(ledger).collect()}
    assert table["v1", "many_symbols"]["only_this_rule"] == 1
    assert table["v1", "few_words"]["only_this_rule"] == 0  # row 1 also repeats itself
    assert table["v1", "few_words"]["rejected"] == 2 and table["v1", "few_words"]["total"] == 3


def test_empty_table(spark):
    assert q.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0

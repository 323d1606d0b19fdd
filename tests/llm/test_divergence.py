"""Source differences against sums worked out term by term."""

import random
import re
from collections import Counter, defaultdict

from textlake.llm import divergence as d


def plain(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in groups.items() if of == lang}
        own_all = sum(own.values(), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        for s, counts in own.items():
            pairs = [(sum(abs(share(counts, t) - share(c, t)) for t in kept), o) for o, c in own.items() if o != s]
            terms = [(share(counts, t) - share(own_all, t), t) for t in kept if counts[t]]
            for part, found in (("pair", pairs), ("term", [x for x in terms if x[0] > 0])):
                best = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, o, v, i + 1) for i, (v, o) in enumerate(best if part == "pair" else best[:top])]
    return sorted(out)


def test_same_as_term_by_term(spark):
    rng = random.Random(3)
    words = ["Zeit", "été", "a", "b", "B", "x9y", "ﬀ"] + [f"w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(30)]
    rows = []
    for _ in range(300):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", "S", None, ""])
        text = " ".join(rng.choice(words[: 8 if source == "s1" else 37]) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "de", None]), source, text))
    rows += rows[:5] + [("en", "empty", ""), ("en", "empty", None), ("xx", "p", "a"), ("xx", "q", "..."), ("en", "s2", "a " * 50_000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(3)
    got = d.source_divergence(table, min_docs=20, top_terms=4).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 20, 4)


def test_no_documents(spark):
    assert d.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0

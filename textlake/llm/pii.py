"""Find personal data: strict patterns, plus looser candidates judged by boosted trees."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Strict patterns.  A match may start after the last match or where the
# character before could not belong to it; any other start would only repeat a
# longer match, so long runs of letters or digits take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# High-recall generator: seven or more digits with up to two separators
# between them, and addresses that write out "at" or "dot".
LOOSE = (
    r"(?i)(?:\G|(?<![\w+(]))(?:[+(]?[0-9](?:[ ().:-]{0,2}[0-9]){6,}+"
    r"|[\w.%+-]++ ?(?:@|[(\[]at[)\]]) ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)++)"
)


@dataclass
class Trees:
    """Boosted trees as nested (feature, threshold, low, high) tuples, and a score threshold per kind."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn checksum of a string of digits holds."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).try_cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        def small(part: Column) -> Column:
            part = F.regexp_replace(part, "^0+", "")
            return (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255"))

        return F.forall(F.split(value, r"\."), small)
    n = F.length(_digits(value))
    if kind == "card":
        return n.between(16, 19) & _luhn(_digits(value))
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def _placed(found: str, gaps: str) -> Column:
    """Matches with their character offsets and surroundings, from the matches and the text between them."""
    empty = "CAST(array() AS array<struct<start:int,end:int,value:string,before:string,after:string>>)"
    start = F.struct(F.lit(0).alias("i"), F.char_length(F.get(gaps, F.lit(0))).alias("at"), F.expr(empty).alias("out"))

    def step(s: Column, value: Column) -> Column:
        end = s["at"] + F.char_length(value)
        following = F.get(gaps, s["i"] + 1)
        match = F.struct(
            s["at"].alias("start"), end.alias("end"), value.alias("value"),
            F.right(F.get(gaps, s["i"]), F.lit(16)).alias("before"), F.left(following, F.lit(1)).alias("after"),
        )
        return F.struct(
            (s["i"] + 1).alias("i"), (end + F.char_length(following)).alias("at"), F.concat(s["out"], F.array(match)).alias("out")
        )

    return F.aggregate(found, start, step, lambda s: s["out"])


def _search(docs: DataFrame, body: Column, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add a column of placed matches for each name."""
    nothing = F.expr("CAST(array() AS array<string>)")
    raw = docs.withColumns({f"_{n}": F.when(hint, F.regexp_extract_all(body, F.lit(p), F.lit(0))).otherwise(nothing) for n, (p, hint) in patterns.items()})
    cut = raw.withColumns({f"_{n}_gaps": F.when(F.size(f"_{n}") > 0, F.split(body, p, -1)).otherwise(nothing) for n, (p, _) in patterns.items()})
    return cut.withColumns({f"_{n}": F.when(F.size(f"_{n}") > 0, _placed(f"_{n}", f"_{n}_gaps")).otherwise(_placed_none()) for n in patterns}).drop(*[f"_{n}_gaps" for n in patterns])


def _placed_none() -> Column:
    return F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string,after:string>>)")


def strict_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans``: (kind, start, end) of every match of a strict pattern that is valid.

    Per kind, matches are leftmost and do not overlap; one that fails its check
    (address parts to 255, Luhn sum, number of digits) is dropped.  Offsets are
    characters, end excluded.  A null text has none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digit = body.rlike("[0-9]")
    patterns = {k: (p, digit & body.contains(HINTS[k]) if k != "email" else body.contains("@")) for k, p in STRICT.items()}
    found = _search(docs.drop("base_spans"), body, patterns)

    def valid(kind: str) -> Column:
        good = F.filter(f"_{kind}", lambda m: _valid(kind, m["value"]))
        return F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return found.withColumn("base_spans", F.concat(*map(valid, KINDS))).drop(*[f"_{k}" for k in KINDS])


def _features(c: Column) -> dict[str, Column]:
    """Numbers that describe a candidate's format and context."""
    v, before = c["value"], F.lower(c["before"])
    count = lambda chars: F.length(v) - F.length(F.regexp_replace(v, chars, ""))
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    named = {
        "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "dots": count("[.]"), "dashes": count("-"),
        "blanks": count(" "), "brackets": count(r"[()\[\]]"), "colons": count(":"), "at": flag(v.contains("@")),
        "plus": flag(v.startswith("+")), "groups": F.size(F.split(v, "[^0-9]+")), "glued": flag(c["after"].rlike(r"\w")),
        "says_phone": flag(before.rlike(r"(tel|phone|call|fax|mobile)\W*$")),
        "says_card": flag(before.rlike(r"(card|visa|account)\W*$")), "says_mail": flag(before.rlike(r"(mail|contact)\W*$")),
        "says_number": flag(before.rlike(r"(order|id|no|number|version|token|isbn)\W*$")),
    }
    return {name: value.cast("double") for name, value in named.items()}


def _kind(c: Column) -> Column:
    v = c["value"]
    return (
        F.when(v.rlike("[A-Za-z@]"), "email").when(v.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
        .when(~v.startswith("+") & (F.length(_digits(v)) >= 13), "card").otherwise("phone")
    )


def _overlaps(spans: str, c: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))


def _with_candidates(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return _search(strict_spans(docs, text), body, {"loose": (LOOSE, body.rlike(r"(?i)[0-9]{2}|@|[(\[]at[)\]]"))})


def fit_trees(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.98, trees: int = 8, depth: int = 3,
) -> Trees:
    """Fit the trees on the candidates of all documents.

    No hand-made labels are needed: a candidate that a strict pattern confirms
    counts as personal data, any other does not.  The trees see only format and
    context, never the checksums, so they also accept candidates that look like
    confirmed ones.  A fifth of the documents sets the threshold of each kind:
    the lowest score from which ``precision`` of the candidates are confirmed.
    Without both sorts of candidates no tree is fitted and nothing is added.
    Candidates that look the same are counted and become one weighted row.
    """
    # The outer form keeps Spark from searching every text a second time to drop those without candidates.
    found = _with_candidates(docs.select(doc_id, text), text).select(doc_id, "base_spans", F.explode_outer("_loose").alias("c"))
    features = _features(F.col("c"))
    rows = found.where("c IS NOT NULL").select(
        _kind(F.col("c")).alias("kind"), _overlaps("base_spans", F.col("c")).cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lit("fold"), doc_id), F.lit(5)) == 0).alias("held"), *[v.alias(k) for k, v in features.items()],
    )
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    fold = rows.where(~F.col("held"))
    if fold.select("label").distinct().count() < 2:
        return Trees()
    assemble = VectorAssembler(inputCols=list(features), outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight").fit(assemble.transform(fold))

    def read(node) -> object:
        if not node.subtreeDepth():
            return float(node.prediction())
        split = node.split()
        return list(features)[split.featureIndex()], float(split.threshold()), read(node.leftChild()), read(node.rightChild())

    learned = [(w, read(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
    score = F.round(_score(learned, {k: F.col(k) for k in features}), 2)
    table = rows.where("held").groupBy("kind", score.alias("score")).agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("good"))
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        n = good = 0
        for r in sorted(table.where(F.col("kind") == kind).collect(), key=lambda r: -r["score"]):
            n, good = n + r["n"], good + r["good"]
            if good >= precision * n:
                thresholds[kind] = r["score"]
    return Trees(learned, thresholds)


def _score(trees: list[tuple[float, object]], features: dict[str, Column]) -> Column:
    """The weighted sum of the trees as one expression."""

    def walk(node: object) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        name, threshold, low, high = node
        return F.when(features[name] <= threshold, walk(low)).otherwise(walk(high))

    return sum((F.lit(float(w)) * walk(t) for w, t in trees), F.lit(0.0))


def find_pii(docs: DataFrame, model: Trees, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (strict matches) and ``spans`` (these and accepted candidates).

    Spans are (kind, start, end), ordered by kind as in ``KINDS``, then start.
    A candidate that overlaps a strict match is never added.  Input columns
    with these names are replaced.
    """
    none = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int>>)")
    found = _with_candidates(docs.drop("spans"), text)

    def accepted(c: Column) -> Column:
        limit = F.lit(float("inf"))
        for kind, value in model.thresholds.items():
            limit = F.when(_kind(c) == kind, F.lit(value)).otherwise(limit)
        return ~_overlaps("base_spans", c) & (F.round(_score(model.trees, _features(c)), 2) >= limit)

    added = F.transform(
        F.filter("_loose", accepted), lambda c: F.struct(_kind(c).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    ) if model.thresholds else none
    both = found.withColumn("spans", F.concat("base_spans", added))

    def of_kind(kind: str) -> Column:
        return F.array_sort(F.filter("spans", lambda s: s["kind"] == kind))

    return both.withColumn("spans", F.concat(*map(of_kind, KINDS))).drop("_loose")


def listed(spans: str) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets; of overlapping spans the first counts."""
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        kept = F.substring(F.col(text), s["upto"] + 1, F.greatest(x["start"] - s["upto"], F.lit(0)))
        tag = F.when(x["start"] >= s["upto"], F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(s["upto"], x["end"]).alias("upto"), F.concat(s["out"], kept, tag).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(F.col(text), s["upto"] + 1, F.char_length(F.col(text))))
    return found.withColumn(text, F.aggregate(by_place, start, step, rest))

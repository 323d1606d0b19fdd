"""Quality rules kept as a ledger of failure bits, so policies can change without another pass over the text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name and failure condition of each rule, over the measurements below.  A
# rule's place in this list is its bit in the ledger: add new rules at the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("many_exclamations", "10 * n_exclamations > 3 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 5 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 12 * n_words"),
)

# Named, versioned choices of rules.  "long_words" is measured but not applied
# by default: scripts written without spaces would fail it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "many_exclamations", "repeated_lines", "short_words"),
    "strict": tuple(name for name, _ in RULES),
}
SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text, as longs.

    ``n_words`` runs of non-space characters; ``word_chars`` characters in
    them; ``n_symbols`` characters of ``#*$%&|<>``; ``n_exclamations``;
    ``n_lines`` lines with a word; ``n_dup_lines`` lines equal to an earlier
    one; ``n_repeat_words`` words inside a three-word window that the text
    holds more than once.  A null text is empty.  Columns of the same names
    are replaced.  Everything is computed inside the row, with no shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = docs.drop(*MEASURES).withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
    # Three-word windows as (hash, position), sorted so that equal windows are neighbours.
    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))

    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    hashed = spaced.withColumn("_windows", F.sort_array(F.transform(starts, window)))
    twice = F.filter(
        "_windows",
        lambda x, i: (x["h"] == F.get("_windows", i - 1)["h"]) | (x["h"] == F.get("_windows", i + 1)["h"]),
    )
    found = hashed.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # A window covers three words, or fewer where the next repeated window begins.
    new_words = F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3))))
    plain = body
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = found.withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    zero = F.lit(0).cast("long")
    return lines.select(
        *[c for c in docs.columns if c not in MEASURES],
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", zero, lambda total, word: total + F.char_length(word)).alias("word_chars"),
        (F.char_length(body) - F.char_length(plain)).cast("long").alias("n_symbols"),
        (F.char_length(body) - F.char_length(F.replace(body, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(new_words, zero, lambda total, n: total + n).alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame, text: str = "text", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Measure each text once and add ``failed_bits``: bit k is set if rule k fails."""
    bits = F.lit(0).cast("long")
    for k, (_, fails) in enumerate(rules):
        bits = bits + F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
    # Always 0, but it keeps Spark from copying all the measuring into a filter on the bits.
    held = F.shiftright(F.monotonically_increasing_id(), 63)
    return measure(docs, text).withColumn("failed_bits", bits.bitwiseOR(held))


def policy_mask(policy: str | Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule or policy is an error."""
    names = [name for name, _ in rules]
    return sum(1 << names.index(name) for name in (POLICIES[policy] if isinstance(policy, str) else policy))


def passes(policy: str | Sequence[str]) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule does in each policy: (policy, rule, failed, only_this_rule, rejected, total).

    ``only_this_rule`` counts the rows that would come back if the rule were
    dropped.  Rows are first counted by their bits, so what follows handles one
    row per combination of failed rules.
    """
    counts = ledger.groupBy("failed_bits").count()
    names = [name for name, _ in RULES]
    cases = F.array(*[
        F.struct(
            F.lit(p).alias("policy"), F.lit(r).alias("rule"),
            F.lit(1 << names.index(r)).cast("long").alias("bit"), F.lit(policy_mask(chosen)).cast("long").alias("mask"),
        )
        for p, chosen in policies.items() for r in chosen
    ])
    hit = F.col("failed_bits").bitwiseAND(F.col("c.mask"))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(F.lit(0)))

    return counts.withColumn("c", F.explode(cases)).groupBy("c.policy", "c.rule").agg(
        rows(hit.bitwiseAND(F.col("c.bit")) != 0).alias("failed"),
        rows(hit == F.col("c.bit")).alias("only_this_rule"),
        rows(hit != 0).alias("rejected"),
        F.sum("count").alias("total"),
    )

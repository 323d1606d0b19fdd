"""Suggestions: titles that go on from what is typed, likelier spellings, and links that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.functions.text import lower_tokens
from textlake.operators.ranking import best_of_each
from textlake.operators.text import word_count
from textlake.operators.views import view_totals
from textlake.session import work_root


def title_suggestions(titles: DataFrame, views: DataFrame, n: int = 10) -> DataFrame:
    """``(prefix, doc_id, title, views)``: for every beginning of a title the ``n`` most viewed articles with it.

    Beginnings are lower-cased.  An article appears once per beginning, with
    the least of its titles that has it.  Views are looked up per article before the
    titles are cut, and every task keeps only its own best ``n`` of a
    beginning, so short ones that most titles share stay small.
    """
    totals = view_totals(views).withColumnsRenamed({"item": "doc_id", "n": "views"})
    named = titles.distinct().join(totals, "doc_id", "left").withColumn("views", F.coalesce("views", F.lit(0)))
    low = F.lower("title")
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1))), lambda k: F.substring(low, F.lit(1), k))
    begun = named.where("title != ''").select(F.explode(cuts).alias("prefix"), "doc_id", "title", "views")
    # One row per article first: an article with many alike titles counts once.
    least = begun.groupBy("prefix", "doc_id").agg(F.min("title").alias("title"), F.max("views").alias("views"))
    return best_of_each(least, "prefix", F.desc("views"), F.asc("doc_id"), n=n)


def _slips() -> Column:
    """Keys that a ``word`` shares with the words one typing slip away, as (kind, key).

    ``same`` keys leave out one place, or order two neighbouring letters: all words
    that share one are a replaced letter or a swap apart.  A ``shorter`` key is
    the word without one letter, to be met by the word that is ``itself`` so.
    """
    word, places = F.col("word"), F.sequence(F.lit(1), F.length("word"))

    def around(i: Column, middle: Column, width: int) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), middle, F.substring(word, i + width, F.length(word)))

    def key(kind: str, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.concat(*parts).alias("key"))

    def swapped(i: Column) -> Column:
        one, two = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
        return F.concat(F.least(one, two), F.greatest(one, two))

    replaced = F.transform(places, lambda i: key("same", F.lit("r"), i.cast("string"), F.lit(":"), around(i, F.lit(""), 1)))
    turned = F.transform(places, lambda i: key("same", F.lit("s"), i.cast("string"), F.lit(":"), around(i, swapped(i), 2)))
    shorter = F.transform(places, lambda i: key("shorter", F.lit(":"), around(i, F.lit(""), 1)))
    return F.concat(replaced, turned, F.array_distinct(shorter), F.array(key("itself", F.lit(":"), word)))


def spelling_suggestions(docs: DataFrame) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)``: for every corpus word the most frequent word one slip away.

    A slip inserts, drops or replaces one character, or swaps two neighbours.
    Words without a more frequent neighbour are left out; equal counts go to the
    smaller word.  Words meet only in groups that share a key, and a group
    passes on its most frequent word alone, so no pairs of words are formed.  A
    group is never larger than the alphabet times the word's length.
    """
    keyed = word_count(docs).select("word", "n", F.explode(_slips()).alias("k")).select("word", "n", "k.kind", "k.key")
    entry = F.struct((-F.col("n")).alias("less"), "word")
    group = Window.partitionBy("key")
    best = {kind: F.min(F.when(F.col("kind") == kind, entry)).over(group) for kind in ("same", "shorter", "itself")}
    other = F.when(F.col("kind") == "same", best["same"]).when(F.col("kind") == "shorter", best["itself"]).otherwise(best["shorter"])
    found = keyed.select("word", "n", other.alias("other")).where(-F.col("other.less") > F.col("n"))
    chosen = found.groupBy("word", "n").agg(F.min("other").alias("other"))
    return chosen.select("word", "n", F.col("other.word").alias("suggestion"), (-F.col("other.less")).alias("suggestion_n"))


# Bits of the map that tells most word sequences from titles before they are moved: 8 MB at any size.
MAP_BITS = 1 << 26


def maybe_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` may occur in ``wanted``; of the others few remain.

    A bitmap of the wanted keys' hashes is sent to all tasks, in pieces of 64
    numbers with 64 bits each, so that a test reads one number and copies nothing.
    """
    # Never null, unlike pmod and div: otherwise the join would hash every key twice to drop nulls first.
    bit = F.xxhash64(key).bitwiseAND(F.lit(MAP_BITS - 1))
    number, place = F.shiftright("_bit", 6), F.col("_bit").bitwiseAND(F.lit(63)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    numbers = wanted.select(bit.alias("_bit")).groupBy(number.alias("_number")).agg(F.bit_or(mask).alias("_bits"))
    filled = F.map_from_entries(F.collect_list(F.struct(F.col("_number").bitwiseAND(F.lit(63)).cast("int"), "_bits")))
    pieces = numbers.groupBy(F.shiftright("_number", 6).alias("_piece")).agg(filled.alias("_filled"))
    whole = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.element_at("_filled", i), F.lit(0)))
    pieces = pieces.select("_piece", whole.alias("_numbers"))
    found = rows.withColumn("_bit", bit).join(F.broadcast(pieces), F.shiftright("_bit", 12) == F.col("_piece"))
    held = F.get("_numbers", number.bitwiseAND(F.lit(63)).cast("int"))
    return found.where(F.getbit(held, place) == 1).select(rows.columns)


def link_suggestions(docs: DataFrame, titles: DataFrame, links: DataFrame) -> DataFrame:
    """``(doc_id, mentioned, n)``: articles whose title stands in another article's text without a link between them.

    A title counts by its words alone, and only if a single article bears it.
    Sequences of as many words as some title has are cut from the texts; those
    that can't be titles are dropped in the same task, before they are joined to phrases.
    """
    tokens = lower_tokens("title")
    named = titles.select("doc_id", F.size(tokens).alias("words"), F.array_join(tokens, " ").alias("phrase")).where("words > 0")
    single = named.groupBy("phrase", "words").agg(F.min("doc_id").alias("mentioned"), F.max("doc_id").alias("other")).where("mentioned = other")
    articles = docs.select("doc_id").distinct()
    naming = single.join(articles, F.col("mentioned") == F.col("doc_id"), "left_semi").select("phrase", "words", "mentioned")
    work_root(docs.sparkSession)
    naming = naming.checkpoint()
    lengths = sorted(r[0] for r in naming.select("words").distinct().collect())  # at most the longest title's
    starts = docs.select("doc_id", lower_tokens("body").alias("t")).select("doc_id", "t", F.posexplode_outer("t").alias("at", "word"))
    sizes = F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("k")
    cuts = starts.select("doc_id", "t", "at", sizes).where(F.col("at") + F.col("k") <= F.size("t"))
    sequences = cuts.select("doc_id", F.slice("t", F.col("at") + 1, F.col("k")).alias("sequence"))
    likely = maybe_among(sequences, "sequence", naming.select(F.split("phrase", " ").alias("sequence")))
    # concat_ws is never null; a test for null would move below the lookup and join every sequence there.
    phrases = likely.select("doc_id", F.concat_ws(" ", "sequence").alias("phrase"))
    mentions = phrases.groupBy("doc_id", "phrase").agg(F.count(F.lit(1)).alias("n"))
    found = mentions.join(naming, "phrase").where("doc_id != mentioned").groupBy("doc_id", "mentioned").agg(F.sum("n").alias("n"))
    linked = links.select(F.col("citing").alias("doc_id"), F.coalesce("cited", F.lit("")).alias("mentioned")).distinct()
    return found.join(linked, ["doc_id", "mentioned"], "left_anti").select("doc_id", "mentioned", "n")

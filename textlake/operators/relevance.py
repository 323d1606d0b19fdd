"""Words that set articles apart, searches by relevance, and likely next words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.functions.text import lines, lower_tokens
from textlake.operators.ranking import best_of_each
from textlake.operators.text import token_occurrences, trigram_count
from textlake.session import work_root

# Text whose words one task counts by article; the counts take many times that in memory.
TASK_BYTES = 8 << 20


def article_keywords(docs: DataFrame, n: int = 10) -> DataFrame:
    """``(doc_id, word, weight)``: the ``n`` words of each article with the largest tf-idf weight.

    The weight is the word's count in the article times the log of all
    articles over those that hold it.  Both sides of the join are written out
    first, so Spark can split the partition of a word that most articles hold.
    A hash join keeps only the distinct words of a partition in memory.
    """
    work_root(docs.sparkSession)
    articles = docs.select("doc_id").distinct().count()
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    docs = docs.repartition(size // TASK_BYTES + 1, "doc_id", "body")
    counts = token_occurrences(docs).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("f")).checkpoint()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")).checkpoint()
    weight = F.round(F.col("f") * F.log(F.lit(articles) / F.col("d")), 6)
    weighted = counts.join(holders.hint("shuffle_hash"), "word").select("doc_id", "word", weight.alias("weight"))
    return best_of_each(weighted, "doc_id", F.desc("weight"), F.asc("word"), n=n)


def relevance_search(docs: DataFrame, titles: DataFrame, query: str, n: int = 10) -> DataFrame:
    """``(doc_id, title, score)``: the ``n`` articles most relevant to the words of ``query`` by BM25.

    Rare words weigh more, repeats in one article ever less, and long articles
    need more of them.  One scan counts the query's words in each article.
    ``title`` is the least of an article's titles, null without one.
    """
    spark = docs.sparkSession
    work_root(spark)
    words = sorted(set(spark.range(1).select(lower_tokens(F.lit(query))).first()[0]))
    tokens = docs.select("doc_id", lower_tokens("body").alias("t"))
    times = F.transform(F.array(*map(F.lit, words)), lambda w: F.size(F.filter("t", lambda t: t == w)))
    tokens = tokens.select("doc_id", F.size("t").alias("size"), times.alias("f"))
    found = [F.sum(F.get("f", F.lit(i))).alias(f"f{i}") for i in range(len(words))]
    counts = tokens.groupBy("doc_id").agg(F.sum("size").alias("size"), *found).checkpoint()
    holders = [F.count_if(F.col(f"f{i}") > 0) for i in range(len(words))]
    articles, mean, *held = counts.agg(F.count(F.lit(1)), F.avg("size"), *holders).first()
    score = F.lit(0.0)
    for i, d in enumerate(held):
        f = F.col(f"f{i}")
        rarity = math.log(1 + (articles - d + 0.5) / (d + 0.5))
        score = score + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * F.col("size") / F.lit(mean or 1.0)))
    holding = counts.where(F.greatest(F.lit(0), F.lit(0), *[F.col(f"f{i}") for i in range(len(words))]) > 0)
    best = holding.select("doc_id", F.round(score, 6).alias("score")).orderBy(F.desc("score"), "doc_id").limit(n)
    named = titles.join(F.broadcast(best), "doc_id").groupBy("doc_id").agg(F.min("title").alias("title"))
    return best.join(named, "doc_id", "left").select("doc_id", "title", "score")


def next_words(docs: DataFrame, n: int = 3) -> DataFrame:
    """``(context, word, n, share)``: the ``n`` likeliest words after every two words of a line.

    ``share`` is the word's part of everything that follows the context.
    """
    counts = trigram_count(docs).select(
        F.substring_index("trigram", " ", 2).alias("context"), F.substring_index("trigram", " ", -1).alias("word"), "n"
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("context"))
    return best_of_each(counts.withColumn("share", share), "context", F.desc("n"), F.asc("word"), n=n)


def collocations(docs: DataFrame, least_score: float = 10.83) -> DataFrame:
    """``(first_word, second_word, n, score)``: neighbouring words that go together far more often than by chance.

    ``score`` is the log-likelihood ratio of the pair's count against what the
    two words' own counts explain; 10.83 is reached by chance once in a
    thousand.  Pairs do not cross a line break.  The counts are written out
    before the joins, so Spark can split the partition of a very common word.
    """
    work_root(docs.sparkSession)
    per_line = docs.select(F.explode(lines("body")).alias("line")).select(lower_tokens("line").alias("t"))
    starts = per_line.select("t", F.posexplode_outer("t").alias("pos", "first_word")).where(F.col("pos") < F.size("t") - 1)
    pairs = starts.groupBy("first_word", F.get("t", F.col("pos") + 1).alias("second_word")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts, seconds = (pairs.groupBy(w).agg(F.sum("n").alias(name)).checkpoint() for w, name in (("first_word", "a"), ("second_word", "b")))
    counted = pairs.where("n > 1").join(firsts, "first_word").join(seconds, "second_word")
    n, a, b, t = F.col("n"), F.col("a"), F.col("b"), F.lit(float(total))
    cells = [(n, a * b), (a - n, a * (t - b)), (b - n, (t - a) * b), (t - a - b + n, (t - a) * (t - b))]
    score = 2 * sum(F.when(seen > 0, seen * F.log(seen * t / expected)).otherwise(0.0) for seen, expected in cells)
    scored = counted.where(n * t > a * b).select("first_word", "second_word", "n", F.round(score, 6).alias("score"))
    return scored.where(F.col("score") >= least_score)

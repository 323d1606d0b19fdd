"""How far the sources of a language differ in their words, from a frequent-pattern tree of term rows.

A term's row lists the sources that use it.  Most terms are rare and share
their row, or its beginning, with many others, so the rows form a tree with few
nodes.  The difference of two sources is corrected once for a node and an
ancestor, for all terms below them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.session import work_root

SCALE = 10**9
SMOOTHING = 5
MIN_DOCS = 30
TOP_TERMS = 50
# Words are runs of ASCII letters and non-ASCII characters, A-Z lower-cased; other bytes part them.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Text, and pairs of a node and an ancestor, that a task works on at once.
CHUNK_BYTES = 16 << 20
CHUNK_PAIRS = 2_000_000


def _term_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, n, docs) of a batch of (lang, source, text)."""
    lang, source, texts = batch.columns
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    # Every byte keeps its place, so the texts keep their borders.
    data = b"".join(memoryview(v.as_buffer()) for v in texts).translate(_BYTES)
    words = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(edges), pa.py_buffer(data)))
    terms = pc.list_flatten(words).dictionary_encode()
    codes, doc = terms.indices.to_numpy().astype(np.int64), pc.list_parent_indices(words).to_numpy()
    groups = pa.StructArray.from_arrays([lang.dictionary_encode().indices, source.dictionary_encode().indices], ["a", "b"])
    pair = groups.field("a").to_numpy().astype(np.int64) * len(batch) + groups.field("b").to_numpy()
    _, first, group = np.unique(pair, return_index=True, return_inverse=True)
    # One sort brings a group's uses of a term together, document by document.
    held = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    codes, doc = codes[held], doc[held]
    key = np.sort((group[doc] * len(terms.dictionary) + codes) * len(batch) + doc)
    cell = key // max(1, len(batch))
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    docs = np.add.reduceat(np.diff(key, prepend=-1) != 0, starts, dtype=np.int64) if len(key) else starts
    group, code = np.divmod(cell[starts], max(1, len(terms.dictionary)))
    columns = [lang.take(pa.array(first[group])), source.take(pa.array(first[group])), terms.dictionary.take(pa.array(code)).cast(pa.string())]
    columns += [pa.array(np.diff(starts, append=len(key))), pa.array(docs)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term, and its documents, per language and source.

    Counts are summed up over about ``CHUNK_BYTES`` of text before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64)
            first = 0
            while first < len(batch):
                before = upto[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(upto, before + CHUNK_BYTES, "right")))
                yield _term_counts(batch.slice(first, end - first))
                first = end

    counted = docs.select("lang", "source", text).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    # All counts of a term meet in one place, also for the sums over its sources.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share of ``count``, in whole parts of ``SCALE``."""
    wide = ((count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")).alias("wide")
    return 1 + F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _tree_corrections(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Build the tree of a batch of sorted (lang, row, terms) and sum up its corrections.

    A node stands where a row departs from the row before it, and holds the
    terms of all rows that run through it.  Each node meets each of its
    ancestors once.
    """
    lang, rows, terms = batch.column(0).dictionary_encode(), batch.column(1), batch.column(2).to_numpy()
    sizes = pc.list_value_length(rows).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    items = pc.list_flatten(rows)
    names = items.field("source").dictionary_encode()
    source, share, none = names.indices.to_numpy().astype(np.int64), items.field("share").to_numpy(), items.field("none").to_numpy()
    of = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(of)) - starts[of]
    # An item starts a node unless the row before has the same items up to here.
    language = lang.indices.to_numpy()
    above = np.maximum(of - 1, 0)
    same = (of > 0) & (language[of] == language[above]) & (depth < sizes[above])
    twin = np.where(same, starts[above] + depth, 0)
    same &= (source[twin] == source) & (share[twin] == share)
    departs = np.minimum.reduceat(np.where(same, sizes[of], depth), starts)
    new = depth >= departs[of]
    # Level by level, a node runs from its first row to the next node's.
    level = np.argsort(depth, kind="stable")
    heads = np.flatnonzero(new[level])
    below = np.add.reduceat(terms[of[level]], heads)
    nodes = level[heads]
    inner = depth[nodes] > 0
    nodes, below = nodes[inner], below[inner]
    upto = np.cumsum(depth[nodes])
    first = 0
    while first < len(nodes):
        end = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + CHUNK_PAIRS, "right")))
        part, count = nodes[first:end], depth[nodes[first:end]]
        b = np.repeat(part, count)
        a = np.arange(len(b)) - np.repeat(np.cumsum(count) - count, count) + starts[of[b]]
        both = np.abs(share[a] - share[b]) - np.abs(share[a] - none[b]) - np.abs(none[a] - share[b]) + np.abs(none[a] - none[b])
        key = (language[of[b]] * len(names.dictionary) + source[a]) * len(names.dictionary) + source[b]
        found, at = np.unique(key, return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, at, both * np.repeat(below[first:end], count))
        pair, source_b = np.divmod(found, len(names.dictionary))
        of_lang, source_a = np.divmod(pair, len(names.dictionary))
        columns = [lang.dictionary.take(pa.array(of_lang)), *(names.dictionary.take(pa.array(s)) for s in (source_a, source_b)), pa.array(sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "other", "value"])
        first = end


def _pair_corrections(rows: DataFrame) -> DataFrame:
    """(lang, source, other, value) for sources that share terms, from (lang, row, terms).

    ``row`` is a sorted array of (rank, source, share, none): the source's share of
    the term and its share of a term it lacks.  The rows come sorted, so rows that
    share a beginning are neighbours, and a task holds one batch of them at a time.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _tree_corrections(batch)

    ordered = rows.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
    found = ordered.select("lang", "row", "terms").mapInArrow(walk, "lang string, source string, other string, value bigint")
    both_ways = found.union(found.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    return both_ways.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def _single_corrections(used: DataFrame, pairs: DataFrame) -> DataFrame:
    """(lang, source, other, value): what the terms of ``source`` add if ``other`` had none of them.

    For every pair this is the sum of ``|share - none_b| - |none_a - none_b|``
    over the source's terms.  Sorting the shares and the pairs' ``none_b`` into one
    line per source gives all sums at once from running totals.
    """
    marks = used.groupBy("lang", "source", F.col("share").alias("at")).agg(F.count("*").alias("terms"))
    marks = marks.select("lang", "source", "at", "terms", F.lit(None).cast("string").alias("other"), F.lit(0).cast("bigint").alias("apart"))
    asked = pairs.select("lang", "source", F.col("none_b").alias("at"), F.lit(0).cast("bigint").alias("terms"), "other", "apart")
    line = Window.partitionBy("lang", "source")
    upto = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.col("terms") * F.col("at")
    sums = marks.unionByName(asked).select(
        "lang", "source", "other", "at", "apart",
        F.sum("terms").over(line).alias("all_n"), F.sum(weight).over(line).alias("all_sum"),
        F.sum("terms").over(upto).alias("low_n"), F.sum(weight).over(upto).alias("low_sum"),
    )
    distance = F.expr("all_sum - 2 * low_sum + at * (2 * low_n - all_n)")
    return sums.where("other IS NOT NULL").select("lang", "source", "other", (distance - F.col("all_n") * F.col("apart")).alias("value"))


def source_divergence(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source's use of words differs from every other source and from its language.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has one row
    for every other source of the language: the summed differences of the two
    sources' term shares.  Part ``term`` has the source's most overused terms
    against its language, ``top_terms`` at most.  Shares are smoothed, in whole
    parts of ``SCALE``, and exact.  Terms in fewer than ``min_docs`` documents of
    a language don't count.  A null text, language or source is ''.  A source
    without terms still has its pairs; no documents give no rows.  Other
    columns are ignored.
    """
    work_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in (("lang", "lang"), ("source", "source"), (text, "text"))])
    of_term = Window.partitionBy("lang", "term")
    cells = count_terms(docs).select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("n_lang"), F.sum("docs").over(of_term).alias("docs"),
        (F.row_number().over(of_term.orderBy("source")) == 1).cast("int").alias("first"),
    )
    cells = cells.where(F.col("docs") >= min_docs).drop("docs").checkpoint()

    langs = cells.groupBy("lang").agg(F.sum("n").alias("total_lang"), F.sum("first").alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "total_lang", "terms"])
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(0))
    groups = groups.withColumn("none", none).checkpoint()

    used = cells.join(groups, ["lang", "source"]).withColumns(
        {"share": _share(F.col("n"), F.col("total"), F.col("terms")), "usual": _share(F.col("n_lang"), F.col("total_lang"), F.col("terms"))}
    )
    # Large sources come first, so that rows share long beginnings.
    item = F.struct((-F.col("total")).alias("rank"), "source", "share", "none")
    rows = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(item)).alias("row"))
    shared = _pair_corrections(rows.groupBy("lang", "row").agg(F.count("*").alias("terms")))

    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("none_b"))
    pairs = groups.join(others, "lang").where("source != other").withColumn("apart", F.abs(F.col("none") - F.col("none_b")))
    single = _single_corrections(used, pairs)
    flat = pairs.select("lang", "source", "other", (F.col("terms") * F.col("apart")).alias("value"))
    turned = single.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    whole = flat.union(single).union(turned).union(shared).groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))

    over = used.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    ranked = [
        rows.withColumn("rank", place).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", whole), ("term", over))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))

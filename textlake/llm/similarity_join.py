"""Group near-duplicate documents: an exact Jaccard join on word shingles with grouped prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.llm.components import components
from textlake.llm.wordhash import chunks, mix

SHINGLE = 5
PERCENT = 75
# The global token order puts the most frequent shingles last.  It is estimated
# on one document in ORDER_SAMPLE and keeps at most ORDER_SIZE shingles, so the
# table is small.  Any order gives the same links; this one makes fewer candidates.
ORDER_SAMPLE = 16
ORDER_SIZE = 1_000_000
NEEDED_BITS = 1 << 26
PARTNERS = 4
# First each set is compared with so many before it in the long lists of common tokens,
# in one list of LISTS: this joins most of a large group, and the other lists need not move twice.
NEIGHBOURS = 8
LONG = 32
LISTS = 4
# Bits of the sketch that rules out most unlike pairs before their sets are moved.
SKETCH_BITS = 1024


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as 62-bit hashes.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, end, words, offsets in chunks(texts):
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width if len(rolled) else 0):
            rolled += words[k : len(words) - width + 1 + k] * weights[k]
        rolled = (mix(rolled) >> np.uint64(2)).astype(np.int64)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield (mix((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)) >> np.uint64(2)).astype(np.int64)
            else:
                yield np.empty(0, np.int64)


def _digest(values: np.ndarray, n: int) -> int:
    """A 64-bit digest of a set of hashes and a size."""
    total = mix(values.astype(np.uint64)).sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(n * 0x9E3779B1)], np.uint64)).view(np.int64)[0])


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each slot of hashes, whether the set holds an odd number of them, as 64-bit words.

    A token that only one of two sets holds flips one bit, so the sketches of
    two sets never differ in more bits than the sets differ in tokens.
    """
    odd = np.bincount(tokens % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequent_last(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles, sorted, and the place of each in the order (rarer first)."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets))], names=["token"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_SAMPLE)) == 0).select("text")
    counted = sample.mapInArrow(tokens, "token long").groupBy("token").count().where("count > 1")
    top = counted.orderBy(F.desc("count"), "token").limit(ORDER_SIZE).toArrow()
    found, count = top["token"].to_numpy(), top["count"].to_numpy()
    place = np.empty(len(found), np.int64)
    place[np.lexsort((found, count))] = np.arange(len(found))
    by_token = np.argsort(found)
    return found[by_token], place[by_token]


def _prefix(tokens: np.ndarray, order: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first tokens of a set in the global order; two similar sets share one of them.

    Of sets with a Jaccard similarity of t, each holds t of the other's tokens
    at least, so not all of the first ``n - ceil(t * n) + 1`` can be missing.
    """
    if not len(tokens):
        return tokens
    keys = tokens
    if len(order[0]):
        at = np.minimum(np.searchsorted(order[0], tokens), len(order[0]) - 1)
        keys = np.where(order[0][at] == tokens, order[1][at] + (1 << 62), tokens)
    size = len(tokens) + percent * len(tokens) // -100 + 1
    return np.partition(keys, size - 1)[:size]


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked when ``100 * shared >= percent * united`` shingles;
    ``component_id`` is the smallest id reachable over links.  Documents with
    the same prefix and size form a group, and only groups enter the search for
    common prefix tokens.  First each group is compared with a few partners
    from its token lists, then each set with its neighbours in long lists, which
    joins most copies of a text into one component.  Then all remaining pairs
    across components that share enough prefix tokens are compared, so no link
    that would join two components is missed, and large groups of copies are
    never paired with themselves in full.

    ``doc_id`` must be an integer.  Rows that share an id count as one
    document.  Rows without an id keep a null component, and a document without
    words is linked with nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(_frequent_last(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sketches = [], [np.empty(0, np.int64)]
            for tokens in shingle_sets(batch.column(1)):
                sketches.append(_sketch(tokens))
                rows.append((len(tokens), _digest(tokens, len(tokens)), _digest(_prefix(tokens, order.value, percent), len(tokens))))
            columns = zip(*rows) if rows else ((),) * 3
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (SKETCH_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(ends, np.concatenate(sketches))],
                names=["doc_id", "n", "same", "grp", "sketch"],
            )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: set[int] = set()  # copies in one batch post their prefix once
            tokens_of, groups = [], []
            for tokens in shingle_sets(batch.column(1)):
                prefix = _prefix(tokens, order.value, percent)
                group = _digest(prefix, len(tokens))
                if len(prefix) and group not in known:
                    known.add(group)
                    tokens_of.append(prefix)
                    groups.append(np.full(len(prefix), group, np.int64))
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens_of)), pa.array(np.concatenate(groups))], names=["token", "grp"]
                )

    described = docs.mapInArrow(describe, "doc_id long, n long, same long, grp long, sketch array<long>").checkpoint()
    # One member for each distinct set; exact copies are done here.
    members = (
        described.where("n > 0 AND doc_id IS NOT NULL").groupBy("grp", "n", "same").agg(F.min("doc_id").alias("id"))
        .select("grp", "n", "same", "id").checkpoint()
    )
    posted = docs.where("doc_id IS NOT NULL").mapInArrow(post, "token long, grp long")
    token = Window.partitionBy("token")
    shared = (
        posted.withColumn("low", F.min("grp").over(token)).withColumn("high", F.max("grp").over(token))
        .where("low < high").distinct().checkpoint()
    )

    # Similar sets share t/(1+t) of their summed sizes, and tokens after the prefix that ends
    # first make up at most ceil(t * size) - 1 of that; the prefixes must share the rest.
    t = percent
    least = F.ceil(t * (F.col("na") + F.col("nb")) / (100 + t)) - F.ceil(t * F.greatest("na", "nb") / 100) + 1

    # A few partners for each group: the lowest or highest groups of most of its token lists.
    ends = shared.select("grp", F.explode(F.array("low", "high")).alias("other")).where("grp != other").groupBy("grp", "other").count()
    closest = F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("count"), "other"))
    partner = ends.withColumn("place", closest).where(F.col("place") <= PARTNERS).drop("place")
    heads = members.groupBy("grp").agg(F.min_by(F.struct("id", "n"), "id").alias("head"))
    to_partner = members.join(partner, "grp").join(heads.withColumnRenamed("grp", "other"), "other").select("id", "n", "head", "count")
    to_head = members.join(heads, "grp").select("id", "n", "head", "n")
    first = to_partner.union(to_head).where("id != head.id")
    first = first.select(F.col("id").alias("a"), F.col("head.id").alias("b"), F.col("n").alias("na"), F.col("head.n").alias("nb"), "count")
    # Partners with few common lists are left to the full search below.
    first = first.where(4 * F.col("count") >= least)
    first = first.where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)").select("a", "b").distinct().checkpoint()
    links = _similar(first, _token_sets(docs, first), percent)
    found = components(links)

    # Similar sets differ in at most (1-t)/(1+t) of their summed sizes, and their sketches in no more.
    sketches = described.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "sketch").distinct()
    apart = sum(F.bit_count(F.col("sketcha")[i].bitwiseXOR(F.col("sketchb")[i])) for i in range(SKETCH_BITS // 64))
    alike = (
        F.expr(f"parta != partb AND 100 * least(na, nb) >= {t} * greatest(na, nb)")
        & (apart * (100 + t) <= (100 - t) * (F.col("na") + F.col("nb")))
    )
    fields = ("id", "n", "part", "sketch")
    key = Window.partitionBy("key")

    def across(found: DataFrame) -> DataFrame:
        """The lists of sets with a common prefix token, or the ``whole`` prefix, that hold several components."""
        placed = members.join(found, "id", "left").select("grp", "id", "n", F.coalesce("component", "id").alias("part"))
        lists = shared.select(F.col("token").alias("key"), "grp").join(placed, "grp").select("key", F.lit(False).alias("whole"), "id", "n", "part")
        lists = lists.union(placed.select(F.col("grp").alias("key"), F.lit(True).alias("whole"), "id", "n", "part"))
        return lists.withColumn("one", F.min("part").over(key)).withColumn("other", F.max("part").over(key)).where("one < other").drop("one", "other")

    def sketched(rows: DataFrame) -> DataFrame:
        return rows.checkpoint().join(sketches.hint("merge"), "id")

    # Neighbours in long lists, where sets that agree in a part of the sketch stand together.  The number of
    # these pairs grows with the lists' length, not its square, and they join most of a large group of near copies.
    order_in_list = key.orderBy(F.get("sketch", F.pmod("key", F.lit(SKETCH_BITS // 64))), F.xxhash64("key", "id"))
    before = F.collect_list(F.struct(*fields)).over(order_in_list.rowsBetween(-NEIGHBOURS, -1))
    long = across(found).where(F.pmod(F.xxhash64("key"), F.lit(LISTS)) == 0).withColumn("size", F.count("*").over(key)).where(F.col("size") > LONG)
    beside = sketched(long).withColumn("before", before).select(*[F.col(c).alias(c + "a") for c in fields], F.explode("before").alias("b"))
    beside = beside.select("*", *[F.col(f"b.{c}").alias(c + "b") for c in fields]).where(alike)
    beside = beside.select(F.least("ida", "idb").alias("a"), F.greatest("ida", "idb").alias("b")).distinct().checkpoint()
    found = components(_as_links(found).union(_similar(beside, _token_sets(docs, beside), percent)))

    # All other pairs: across components, with enough common prefix tokens.
    rows = sketched(across(found))
    left, right = (rows.select("key", F.col("whole").alias("whole" + side), *[F.col(c).alias(c + side) for c in fields]) for side in "ab")
    pairs = left.hint("merge").join(right, (left["key"] == right["key"]) & F.expr("ida < idb") & alike)
    pairs = pairs.groupBy("ida", "idb", "na", "nb").agg(F.count("*").alias("count"), F.max("wholea").alias("whole")).where(F.col("whole") | (F.col("count") >= least))
    open_pairs = pairs.select(F.col("ida").alias("a"), F.col("idb").alias("b")).join(beside.hint("merge"), ["a", "b"], "left_anti").checkpoint()
    last = _similar(open_pairs, _token_sets(docs, open_pairs), percent)
    labels = found if last.isEmpty() else components(_as_links(found).union(last))

    classes = members.join(labels, "id", "left").select("n", "same", "grp", F.coalesce("component", "id").alias("component_id"))
    return described.join(classes, ["n", "same", "grp"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def _as_links(labels: DataFrame) -> DataFrame:
    """Each labelled id linked with its component: the same components from fewer, shorter paths."""
    return labels.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))


def _token_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, tokens): the whole shingle sets of the documents in ``pairs``, and of few others."""
    # A fixed-size bitmap of the ids' hashes tells most other documents apart before any work on them.
    bit = F.pmod(F.xxhash64("id"), F.lit(NEEDED_BITS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bit.alias("bit"))
    parts = ids.groupBy(F.expr("bitmap_bucket_number(bit)").alias("k")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect()
    bitmap = np.zeros((NEEDED_BITS // 32768 + 2, 4096), np.uint8)
    for part in parts:
        bitmap[part["k"]] = np.frombuffer(part["bits"], np.uint8)
    needed = docs.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, place = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            batch = batch.filter(pa.array((needed.value[at, place >> 3] >> (place & 7)) & 1 == 1))
            found = [tokens.tobytes() for tokens in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "tokens"])

    hashed = docs.where("doc_id IS NOT NULL").withColumn("bit", F.pmod(F.xxhash64("doc_id"), F.lit(NEEDED_BITS)))
    hashed = hashed.select("doc_id", "text", F.expr("bitmap_bucket_number(bit)").alias("k"), F.expr("bitmap_bit_position(bit)").alias("p"))
    return hashed.mapInArrow(sets, "id long, tokens binary").checkpoint()


def _similar(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    with_a = pairs.select("a", "b").join(tokens.toDF("a", "ta").hint("merge"), "a")
    with_both = with_a.join(tokens.toDF("b", "tb").hint("merge"), "b").select("a", "b", "ta", "tb")
    return with_both.mapInArrow(compare, "a long, b long").distinct().checkpoint()

"""Remove passages that repeat across documents, by hashing lines and the sentences in them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.operators.suggestions import maybe_among
from textlake.session import fresh_folder

# A repeated stretch is removed from this many words on.  Shared headings,
# greetings and license notes are shorter and stay.
MIN_WORDS = 30
WORD = re.compile(r"\w+")
# A unit is a sentence with its end mark, or what a line holds beside those.
UNIT = re.compile(r"(?:(?<=[.!?])[^\S\n])?([^\n]+?(?:[.!?]+(?=\s)|$))", re.M)


def hashed_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The units that hold a word: (doc_id, unit_no, start, end, before, after, n_words, digest).

    Units are lines, cut into sentences so that a passage pasted into a longer
    line is found too.  Letter case, punctuation and spacing do not count for
    the digest.  Offsets are characters of the original text; a unit starts
    after the space or line break that ends the one before.  ``before`` and
    ``after`` are checksums of the words next to the unit, 0 at the text's ends.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for row, body in enumerate(batch.column(1)):
                number, last = 0, 0
                for unit in UNIT.finditer(body.as_py() or ""):
                    words = WORD.findall(unit[1].lower())
                    if words:
                        digest = blake2b(" ".join(words).encode(), digest_size=16).digest()
                        owner.append(row)
                        if number:
                            rows[-1][4] = crc32(words[0].encode()) >> 1
                        rows.append([number, *unit.span(1), last, 0, len(words), digest])
                        number, last = number + 1, crc32(words[-1].encode()) >> 1
            *numbers, digest = zip(*rows) if rows else ((),) * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(x, pa.int32()) for x in numbers), pa.array(digest, pa.binary())],
                names=["doc_id", "unit_no", "start", "end", "before", "after", "n_words", "digest"],
            )

    schema = f"doc_id {kind}, unit_no int, start int, end int, before int, after int, n_words int, digest binary"
    return docs.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(cut, schema)


def _words_before(text: str, at: int, n: int) -> list[str]:
    """The last ``n`` words before a place, nearest first."""
    width = 16 * n
    while True:
        start = max(at - width, 0)
        words = WORD.findall(text[start:at].lower())
        # The first word may be cut unless the text starts there.
        if start == 0 or len(words) > n:
            return words[::-1][:n]
        width *= 2


def _words_around(docs: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """(doc_id, at, after, words): hashes of the ``n`` words after or before each place, nearest first."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for row, (text, wanted) in enumerate(zip(batch.column(1), batch.column(2))):
                body = text.as_py() or ""
                for place in wanted.as_py():
                    at, after = place["at"], place["after"]
                    words = [m[0].lower() for m in islice(WORD.finditer(body, at), n)] if after else _words_before(body, at, n)
                    owner.append(row)
                    rows.append((at, after, [crc32(w.encode()) - 2**31 for w in words]))
            at, after, words = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(at, pa.int32()), pa.array(after, pa.bool_()), pa.array(words, pa.list_(pa.int32()))],
                names=["doc_id", "at", "after", "words"],
            )

    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("at", "after")).alias("wanted"))
    # Texts without a place are dropped before any moves.
    return maybe_among(docs, "doc_id", wanted).join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(read, f"doc_id {kind}, at int, after boolean, words array<int>")


def _shared_around(docs: DataFrame, stretches: DataFrame, n: int) -> DataFrame:
    """(doc_id, stretch, shared): how many words next to a stretch are also next to its first copy."""
    ends = stretches.groupBy("doc_id", "stretch").agg(
        F.min(F.struct("unit_no", "start", "first", "before")).alias("head"), F.max(F.struct("unit_no", "end", "first", "after")).alias("tail")
    )

    def side(after: bool, at: str, first: str, next_word: str) -> Column:
        # Most neighbours differ in the nearest word already, so few texts are read again.
        like = (F.col(f"{first[:4]}.{next_word}") == F.col(f"{first}.{next_word}")) & (F.col(f"{first}.{next_word}") != 0)
        return F.struct(
            F.lit(after).alias("after"), F.col(at).alias("at"), F.col(f"{first}.doc_id").alias("first_id"),
            F.col(f"{first}.{at[5:]}").alias("first_at"), like.alias("like"),
        )

    both = F.array(side(False, "head.start", "head.first", "before"), side(True, "tail.end", "tail.first", "after"))
    sides = ends.select("doc_id", "stretch", F.inline(both)).where("like").drop("like").checkpoint()
    first = sides.select(F.col("first_id").alias("doc_id"), F.col("first_at").alias("at"), "after")
    around = _words_around(docs, sides.select("doc_id", "at", "after").union(first), n).checkpoint()
    copied = around.select(F.col("doc_id").alias("first_id"), F.col("at").alias("first_at"), "after", F.col("words").alias("first_words"))
    # Padding of the shorter list equals no word.
    unlike = F.array_position(F.zip_with("words", "first_words", lambda a, b: a.eqNullSafe(b)), False)
    same = F.when(unlike > 0, unlike - 1).otherwise(F.size("words"))
    found = sides.join(around, ["doc_id", "at", "after"]).join(copied, ["first_id", "first_at", "after"])
    # Rows that share an id can give a place twice.
    return found.groupBy("doc_id", "stretch").agg(
        (F.coalesce(F.max(F.when(F.col("after"), same)), F.lit(0)) + F.coalesce(F.max(F.when(~F.col("after"), same)), F.lit(0))).alias("shared")
    )


def repeated_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Units to remove: (doc_id, start, end, n_words, first_doc_id, first_start).

    Of equal units the one with the smallest id, then the earliest place, is
    kept; the others count as repeated.  Neighbouring repeated units form a
    stretch, and stretches of ``min_words`` words or more are returned.  Words
    of the sentences around a stretch count too as far as the first copy has
    the same ones there: a passage may start or end inside a sentence, or have
    an edited one.
    Documents without an id are left alone; rows that share an id are one
    document, so equal rows do not remove each other's units.
    """
    out = fresh_folder(docs.sparkSession, "units")
    hashed_units(docs, doc_id, text).write.parquet(out)  # takes less room than a checkpoint
    units = docs.sparkSession.read.parquet(out)
    place = F.struct("doc_id", "unit_no", "start", "end", "before", "after")
    # Counts combine before the shuffle.  Writing the result out lets the join
    # below split the partition of a unit that very many documents hold.
    firsts = (
        units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first").checkpoint()
    )
    # Most units that occur once are dropped before the rest moves.
    repeated = maybe_among(units, "digest", firsts).join(firsts, "digest").where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("unit_no") != F.col("first.unit_no"))
    )
    in_order = Window.partitionBy("doc_id").orderBy("unit_no")
    stretch = repeated.withColumn("stretch", F.col("unit_no") - F.dense_rank().over(in_order))
    words = F.sum("n_words").over(Window.partitionBy("doc_id", "stretch"))
    stretch = stretch.withColumn("stretch_words", words).drop("digest").checkpoint()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = _shared_around(texts, stretch.where(F.col("stretch_words") < min_words), min_words)
    long = shared.join(stretch, ["doc_id", "stretch"]).where(F.col("stretch_words") + F.col("shared") >= min_words)
    kept = ["doc_id", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")]
    return stretch.where(F.col("stretch_words") >= min_words).select(kept).union(long.select(kept))


def without_units(docs: DataFrame, removed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the removed units out of the texts and add ``kept_spans``.

    ``kept_spans`` lists the (start, end) of every kept piece in the original
    text, so each place in the new text can be traced back.
    """
    cuts = removed.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    joined = docs.drop("kept_spans").join(cuts, F.col(doc_id) == F.col("_id"), "left")
    length = F.char_length(F.coalesce(F.col(text), F.lit("")))
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int>>)")
    cut = F.coalesce("_cuts", nothing)
    edges = F.transform(
        F.sequence(F.lit(0), F.size(cut)),
        lambda i: F.struct(
            # The space or line break after a cut unit goes with it.
            F.when(i == 0, F.lit(0)).otherwise(F.get(cut, i - 1)["end"] + 1).alias("start"),
            F.coalesce(F.get(cut, i)["start"], length).alias("end"),
        ),
    )
    kept = joined.withColumn("kept_spans", F.filter(edges, lambda s: s["start"] < s["end"]))
    pieces = F.transform("kept_spans", lambda s: F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))
    return kept.withColumn(text, F.when(F.col(text).isNotNull(), F.array_join(pieces, ""))).drop("_id", "_cuts")

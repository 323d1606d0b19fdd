"""Find benchmark questions and answers inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 10
# Bytes of benchmark text in one automaton.  A worker needs some hundred times
# as much memory; a larger benchmark takes several scans.
BLOCK_BYTES = 1 << 20
# Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

HIT = pa.struct([("item_id", pa.string())] + [(n, pa.int32()) for n in ("first_word", "end_word", "start", "end")])


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode().translate(_BYTES).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """Every window of every item as a pattern, with its length in words and its items."""
    patterns: dict[str, tuple[int, list[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            # Spaces on both sides keep matches on word borders.  Latin-1 gives one character per byte.
            ids = patterns.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), []))[1]
            if not ids or ids[-1] != item_id:
                ids.append(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def _hits(automaton: ahocorasick.Automaton, text: str, words: list[bytes]) -> list[dict]:
    """Stretches of the text that an item's windows cover, with offsets into the original."""
    if not words or not len(automaton):
        return []
    joined = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(joined.decode("latin-1")))
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = np.searchsorted(spaces, [at for at, _ in found])  # words up to the match's last space
    spans = [m.span() for m in WORD.finditer(text)]
    stretches: dict[str, list[list[int]]] = {}
    for end, (_, (length, ids)) in sorted(zip(ends.tolist(), found), key=lambda x: x[0] - x[1][1][0]):
        for item_id in ids:
            own = stretches.setdefault(item_id, [])
            if own and end - length <= own[-1][1]:
                own[-1][1] = max(own[-1][1], end)
            else:
                own.append([end - length, end])
    return [
        {"item_id": i, "first_word": a, "end_word": b, "start": spans[a][0], "end": spans[b - 1][1]}
        for i, own in stretches.items() for a, b in own
    ]


def mark_overlaps(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words`` and ``hits`` to every document.

    A hit is a stretch of words covered by windows of ``window`` consecutive
    words of one item (an item of fewer words is one window), as word numbers
    and as character offsets into the original text, ends excluded.  Items are
    matched in blocks of about ``block_bytes``; each block is one scan of the
    documents.  A null text has no words, an item without words or id matches
    nothing, and equal items each report their hits.  Input columns with the
    added names are replaced.
    """
    docs = docs.drop("n_words", "hits")
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    hit = "array<struct<item_id:string,first_word:int,end_word:int,start:int,end:int>>"
    marked = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("hits", F.expr(f"CAST(array() AS {hit})"))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in marked.schema])
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        patterns = tuple(sorted((r["id"], r["text"]) for r in chosen.distinct().collect()))

        def scan(batches: Iterator[pa.RecordBatch], patterns=patterns) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(patterns, window)
            for batch in batches:
                counts, hits = [], []
                at = batch.schema.get_field_index(text)
                for body, before in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                    body = body.as_py() or ""
                    words = words_of(body)
                    counts.append(len(words))
                    hits.append(before.as_py() + _hits(automaton, body, words))
                columns = [*batch.columns[:-2], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(HIT))]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        marked = marked.mapInArrow(scan, schema)
        if block < blocks - 1:  # one automaton in memory at a time
            marked = marked.checkpoint()
    return marked


def covered_words(hits: Column) -> Column:
    """How many words lie in at least one hit."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"].alias("a"), h["end_word"].alias("b"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans, start,
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["b"] - F.greatest(h["a"], s["upto"]))).alias("n"),
            F.greatest(s["upto"], h["b"]).alias("upto"),
        ),
        lambda s: s["n"].cast("long"),
    )


def items_hit(hits: Column) -> Column:
    """The distinct ids of the items found, sorted as strings."""
    return F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["item_id"])))

"""Score texts with an n-gram language model smoothed by deleted interpolation.

Words and word pairs are counted under 64-bit keys.  Sorted keys travel and are
stored as compressed lists, one per bucket of keys, since a row for each would
take several times the room of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.llm.wordhash import chunks, mix
from textlake.session import fresh_folder

# Relative frequency from which a word is sent to every task.  At most
# 1 / TOP_WORD words can reach it, so that table stays small while the corpus grows.
TOP_WORD = 3e-7
RANK_BITS = np.uint64(22)  # room for the rank of such a word
HASHED = np.uint64(1 << 63)  # marks keys that are hashes and not two ranks
RATIO_STEPS = 64  # steps per doubling in which likelihood ratios are counted
HELD_PARTS = 10  # one training text in so many teaches the mixture weights
BUCKET_TOKENS = 4_000_000  # tokens counted per bucket of keys, and at once in a task
CHUNK_BYTES = 8 << 20  # texts that look up their counts together
END = np.int64(0x5EED0FE17D)


def _place(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    # In order, neighbouring searches touch the same part of the table, which is several times faster.
    order = np.argsort(keys)
    at = np.empty(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order, by sorting: ``np.unique`` hashes them, which takes many times longer."""
    keys = np.sort(keys)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first]


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tokens, offsets of the texts) in pieces: hashed words and an end after each text."""
    for _, _, words, offsets in chunks(texts):
        yield np.insert(words.view(np.int64), offsets[1:], END), offsets + np.arange(len(offsets))


def _keys(tokens: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rank in ``top`` or -1 of each token, key of each with the one before, keys of those not in ``top``).

    Tokens start with a text, so the first follows an end.
    """
    before = np.concatenate((np.array([END]), tokens[:-1]))
    rank = _place(top, tokens)
    rank_before = np.concatenate((_place(top, before[:1]), rank[:-1]))
    pairs = mix(mix(before.view(np.uint64)) + tokens.view(np.uint64)) | HASHED
    both = (rank >= 0) & (rank_before >= 0)
    pairs[both] = (rank_before[both].astype(np.uint64) << RANK_BITS) | rank[both].astype(np.uint64)
    return rank, pairs, mix(tokens[rank < 0].view(np.uint64)) | HASHED


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers, with the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted keys by their distances."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places of its keys in order) for each bucket that has keys."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


@dataclass
class Model:
    """Counts and mixture weights.

    ``counts`` (bucket, keys, kept, held) is on the cluster.  It holds every
    training pair, and every word that is not in ``top``.
    """

    counts: DataFrame
    buckets: int
    total: int
    distinct: int
    top: np.ndarray  # frequent words, sorted
    top_n: np.ndarray
    unigram_weight: float
    context_weights: np.ndarray  # weight of the pair estimate where the token before occurs 2**k to 2**(k+1) - 1 times

    @property
    def word_probability(self) -> Callable[[np.ndarray], np.ndarray]:
        """The probability of words from their counts, as a function that tasks can use."""
        return partial(_word_probability, self.unigram_weight, self.total, self.distinct)


def _word_probability(weight: float, total: int, distinct: int, n: np.ndarray) -> np.ndarray:
    """The unigram estimate mixed with an even share for every word, unseen ones included."""
    return weight * n / max(total, 1) + (1 - weight) / (distinct + 1)


def _bucket(n: np.ndarray) -> np.ndarray:
    """The frequency bucket of a context that occurs ``n`` times."""
    return np.log2(np.maximum(n, 1) + 1e-9).astype(np.int64)


def _word_counts(train: DataFrame) -> DataFrame:
    """(word, kept, held): how often each token occurs in the kept and in the held-out texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in (False, True):
                texts = batch.column(0).filter(pc.equal(batch.column(1), held))
                word, n = np.unique(np.concatenate([np.empty(0, np.int64), *(t for t, _ in _tokens(texts))]), return_counts=True)
                none = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (word, *((none, n) if held else (n, none))))], names=["word", "kept", "held"])

    counted = train.select("text", "held").mapInArrow(count, "word long, kept long, held long")
    return counted.groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("held").alias("held"))


def _key_counts(train: DataFrame, top: np.ndarray, buckets: int) -> DataFrame:
    """(bucket, keys, kept, held): packed counts of all pairs and of the words not in ``top``."""
    shared = train.sparkSession.sparkContext.broadcast(top)

    def summed(parts: list[np.ndarray], held: bool) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        for bucket, at in _by_bucket(keys, buckets):
            yield pa.RecordBatch.from_pylist([{"bucket": bucket, "in_held": held, "keys": _pack_keys(keys[at]), "n": _pack(n[at])}])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}
        size = {False: 0, True: 0}
        for batch in batches:
            for held, parts in waiting.items():
                for tokens, _ in _tokens(batch.column(0).filter(pc.equal(batch.column(1), held))):
                    parts.extend(_keys(tokens, shared.value)[1:])
                    size[held] += len(tokens)
                    if size[held] >= BUCKET_TOKENS:
                        yield from summed(parts, held)
                        parts.clear()
                        size[held] = 0
        for held, parts in waiting.items():
            if parts:
                yield from summed(parts, held)

    def merge(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        keys = np.concatenate([_unpack_keys(r["keys"]) for r in rows])
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        counts = {}
        for name, held in (("kept", False), ("held", True)):
            n = [_unpack(r["n"]) * np.uint64(r["in_held"] == held) for r in rows]
            counts[name] = [_pack(np.add.reduceat(np.concatenate(n)[order], starts))]
        return pa.table({"bucket": [rows[0]["bucket"]], "keys": [_pack_keys(keys)], **counts})

    counted = train.select("text", "held").mapInArrow(count, "bucket long, in_held boolean, keys binary, n binary")
    return counted.groupBy("bucket").applyInArrow(merge, "bucket long, keys binary, kept binary, held binary")


def _hashable(field: T.StructField, column: Column) -> Iterator[Column]:
    """The column, or the parts of a struct, without maps."""
    if isinstance(field.dataType, T.StructType):
        for inner in field.dataType:
            yield from _hashable(inner, column.getField(inner.name))
    elif "map<" not in field.dataType.simpleString():
        yield column


def _row_hash(docs: DataFrame) -> Column:
    """A hash of the whole row, which sets copies of a text apart.  Maps have no hash and are left out."""
    return F.xxhash64(*(c for name in docs.columns for c in _hashable(docs.schema[name], F.col(f"`{name}`"))))


def _map_counted(docs: DataFrame, model: Model, kept_only: bool, result: Callable, schema: T.StructType | str) -> DataFrame:
    """Apply ``result`` to chunks of ``docs`` with the training counts of their tokens.

    ``docs`` has a column ``_text``.  ``result`` gets a table of rows and, in
    pieces, (offsets of the texts, count of each token, count of the token
    before, count of the two).  Each chunk asks once for each of its keys, so
    no key is hot.
    """
    size = docs.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    n_chunks = size // CHUNK_BYTES + 1
    docs = docs.select(F.pmod(_row_hash(docs), F.lit(n_chunks)).alias("_chunk"), *docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast((model.top, model.top_n))
    buckets = model.buckets

    def read(table: pa.Table) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
        """(offsets, ranks, keys of pairs, keys of rare words) of each piece, and all their keys in a row."""
        parts = [(offsets, *_keys(tokens, shared.value[0])) for tokens, offsets in _tokens(table["_text"].combine_chunks())]
        return parts, np.concatenate([np.empty(0, np.uint64), *(keys for part in parts for keys in part[2:])])

    def ask(table: pa.Table) -> pa.Table:
        keys = _distinct(read(table)[1])
        asked = [(bucket, _pack_keys(keys[at])) for bucket, at in _by_bucket(keys, buckets)]
        return pa.table({"_chunk": [table["_chunk"][0].as_py()] * len(asked), "bucket": [b for b, _ in asked], "keys": [k for _, k in asked]})

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        known, n = np.empty(0, np.uint64), np.zeros(1, np.uint64)
        for row in counts.to_pylist():
            known, n = _unpack_keys(row["keys"]), _unpack(row["kept"])
            n = np.append(n if kept_only else n + _unpack(row["held"]), np.uint64(0))
        # Place -1, for unknown keys, is the zero at the end.
        found = [_pack(n[_place(known, _unpack_keys(k.as_py()))]) for k in asked["keys"]]
        return pa.table({"_chunk": asked["_chunk"], "bucket": asked["bucket"], "n": pa.array(found, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        top, top_n = shared.value
        parts, all_keys = read(table)
        keys, place = np.unique(all_keys, return_inverse=True)
        n = np.zeros(len(keys))
        found = {r["bucket"]: r["n"] for r in answers.to_pylist()}
        for bucket, at in _by_bucket(keys, buckets):
            n[at] = _unpack(found[bucket])
        end_rank = _place(top, np.array([END]))
        end_key = mix(np.array([END]).view(np.uint64)) | HASHED

        def pieces() -> Iterator[tuple[np.ndarray, ...]]:
            start = 0
            for offsets, rank, pairs, rare in parts:
                of_pairs, of_rare = np.split(n[place[start : start + len(pairs) + len(rare)]], [len(pairs)])
                start += len(pairs) + len(rare)
                own = np.empty(len(rank))
                own[rank >= 0] = top_n[rank[rank >= 0]]
                own[rank < 0] = of_rare
                end = top_n[end_rank] if end_rank[0] >= 0 else n[np.searchsorted(keys, end_key)]
                yield offsets, own, np.concatenate((end, own[:-1])), of_pairs

        return result(table.drop_columns(["_chunk", "_text"]), pieces())

    asked = docs.groupBy("_chunk").applyInArrow(ask, "_chunk long, bucket long, keys binary")
    answers = asked.groupBy("bucket").cogroup(model.counts.groupBy("bucket")).applyInArrow(answer, "_chunk long, bucket long, n binary")
    return docs.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(finish, schema)


def _weight(likelihood_high, likelihood_low, times, steps: int = 40) -> float:
    """Expectation-maximisation for the weight of the first of two mixed estimates."""
    weight = 0.5
    total = times.sum()
    for _ in range(steps if total else 0):
        high = weight * likelihood_high
        weight = float((times * high / (high + (1 - weight) * likelihood_low)).sum() / total)
    return min(max(weight, 1e-6), 1 - 1e-6)


def _context_weights(held: DataFrame, kept: Model) -> np.ndarray:
    """The mixture weight per bucket of contexts, from how well the kept texts foretell the held-out ones.

    A weight depends only on the ratio of the two estimates, so the held-out
    tokens are counted by bucket and ratio before they leave the cluster.
    """

    word_probability = kept.word_probability

    def ratios(_: pa.Table, pieces: Iterator[tuple[np.ndarray, ...]]) -> pa.Table:
        found = [np.empty((2, 0), np.int64)]
        for _, own, before, pair in pieces:
            seen = before > 0
            ratio = pair[seen] / before[seen] / word_probability(own[seen])
            steps = np.round(np.log2(np.maximum(ratio, 2.0**-99)) * RATIO_STEPS)
            found.append(np.stack((_bucket(before[seen]), steps.astype(np.int64))))
        (bucket, ratio), n = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        return pa.table({"context": bucket, "ratio": ratio, "n": n})

    counted = _map_counted(held, kept, True, ratios, "context long, ratio long, n long")
    counted = counted.groupBy("context", "ratio").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = counted["context"].to_numpy(), counted["n"].to_numpy().astype(float)
    ratio = np.exp2(counted["ratio"].to_numpy() / RATIO_STEPS)
    weights = np.zeros(64)
    for b in range(64):
        mine = bucket == b
        # A bucket that no held-out text reaches takes the weight of the one below.
        weights[b] = _weight(ratio[mine], np.ones(mine.sum()), n[mine]) if mine.any() else weights[max(b - 1, 0)]
    return weights


def fit(train: DataFrame, text: str = "text") -> Model:
    """Learn from all rows of ``train``; a null text counts as empty.

    A token is a word (A-Z lower-cased) or a text's end.  One text in
    ``HELD_PARTS`` is held out while estimates of the others are mixed: first
    the words' own frequencies with an even share, then, in buckets of contexts
    with similar frequency, the estimate given the token before.  The weights
    are those that suit the held-out texts best; the final counts use all
    texts.  The counts are written to the shared work folder, where the model
    reads them.
    """
    spark = train.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    train = train.select(_row_hash(train).alias("row"), body.alias("text"), (F.pmod(F.xxhash64(body), F.lit(HELD_PARTS)) == 0).alias("held"))
    _word_counts(train).write.parquet(out := fresh_folder(spark, "words"))
    words = spark.read.parquet(out)
    kept_n, held_n, distinct = words.agg(F.sum("kept"), F.sum("held"), F.count("word")).first()
    kept_n, held_n = kept_n or 0, held_n or 0
    total = kept_n + held_n

    # Held-out words by how often the kept texts have them.
    by_count = words.groupBy("kept").agg(F.sum("held").alias("held")).where("held > 0").toArrow()
    kept, held = (by_count[c].to_numpy().astype(float) for c in ("kept", "held"))
    alone = _weight(kept / max(kept_n, 1), np.full(len(kept), 1 / (distinct + 1)), held)

    top = words.where(F.col("kept") + F.col("held") >= TOP_WORD * total).orderBy("word").toArrow()
    word, kept, held = (top[c].to_numpy() for c in ("word", "kept", "held"))
    buckets = total // BUCKET_TOKENS + 1
    _key_counts(train, word, buckets).write.parquet(out := fresh_folder(spark, "word-pairs"))
    counts = spark.read.parquet(out)
    of_kept = Model(counts, buckets, kept_n, distinct, word, kept, alone, np.zeros(64))
    weights = _context_weights(train.where("held").select("row", F.col("text").alias("_text")), of_kept)
    return Model(counts, buckets, total, distinct, word, kept + held, alone, weights)


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text with its end, and
    ``base_score`` that of single words with one added to every count.
    ``n_known`` counts tokens seen in training.  A null text is empty.
    """
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    others = [c for c in docs.columns if c not in (*added, text)]
    # The other columns travel as one, so that no name can clash.
    ready = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = T.StructType([ready.schema["row"]])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    weights, total, distinct, word_probability = model.context_weights, model.total, model.distinct, model.word_probability

    def score(rows: pa.Table, pieces: Iterator[tuple[np.ndarray, ...]]) -> pa.Table:
        parts = []
        for offsets, own, before, pair in pieces:
            weight = np.where(before > 0, weights[_bucket(before)], 0)
            mixed = (1 - weight) * word_probability(own) + weight * pair / np.maximum(before, 1)
            base = np.log10((own + 1) / (total + distinct + 1))
            parts.append([np.diff(offsets), *(np.add.reduceat(v, offsets[:-1]) for v in ((own > 0).astype(np.int64), base, np.log10(mixed)))])
        n_tokens, n_known, base, own = (np.concatenate(c) for c in zip(*parts))
        for name, values in zip(added, (n_tokens, n_known, np.full(len(own), total), base, own)):
            rows = rows.append_column(name, pa.array(values))
        return rows

    scored = _map_counted(ready, model, False, score, schema)
    return scored.select(*(F.col("row").getField(c).alias(c) for c in others), *added)

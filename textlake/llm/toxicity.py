"""Sentence-level toxicity learned from document labels (multiple-instance learning)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labelled documents a model is fitted on, at most; they are chosen by a hash of the id.
MAX_SAMPLE = 8000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])


@dataclass
class SentenceModel:
    """Logistic model of a sentence's words: p = 1 / (1 + exp(-(bias + sum of weights)))."""

    bias: float = -12.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentences(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """How many sentences there are, and (start, end, logit) of those with a weighted word."""
        n, known, get = 0, [], self.weights.get
        for m in SENTENCE.finditer(text or ""):
            words = set(WORD.findall(m[0].lower()))
            if words:
                n += 1
                if not self.weights.keys().isdisjoint(words):
                    known.append((m.start(), m.end(), self.bias + sum(get(w, 0.0) for w in words)))
        return n, known

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The noisy-or of all sentences, and each known sentence's own probability."""
        n, known = self.sentences(text)
        logits = np.array([z for _, _, z in known])
        # -log(1 - p) of a logit z is log(1 + exp(z)).
        total = np.logaddexp(0, logits).sum() + (n - len(known)) * np.logaddexp(0, self.bias)
        return float(-np.expm1(-total)), [(a, b, float(1 / (1 + np.exp(-z)))) for a, b, z in known]


def fit(texts: Sequence[str], toxic: Sequence[int], min_docs: int = 5, steps: int = 300) -> SentenceModel:
    """Learn the sentence model from whole-document labels.

    A document is toxic if at least one sentence is, so its probability is the
    noisy-or of its sentences, and the gradient of the document's loss reaches
    each sentence in proportion to its own probability.  Words enter if their
    share differs clearly between the classes.  Repeated texts count once.
    Without both classes the model scores every text near 0.
    """
    examples = list(dict(zip(texts, toxic)).items())
    y = np.array([bool(label) for _, label in examples], bool)
    if y.all() or not y.any():
        return SentenceModel()
    seen = (Counter(), Counter())
    for (text, _), label in zip(examples, y):
        seen[int(label)].update(set(WORD.findall(text.lower())))
    positive, negative = y.sum(), (~y).sum()

    def telling(word: str) -> bool:
        a, b = seen[1][word], seen[0][word]
        share = (a + b) / len(y)
        gap = a / positive - b / negative
        return a + b >= min_docs and abs(gap) > 5 * (share * (1 - share) * (1 / positive + 1 / negative)) ** 0.5

    words = sorted(w for w in seen[0].keys() | seen[1].keys() if telling(w))
    index = {w: k for k, w in enumerate(words)}
    doc_of, sentence_of, word_of = [], [], []
    for d, (text, _) in enumerate(examples):
        for sentence in filter(None, (WORD.findall(s.lower()) for s in SENTENCE.findall(text))):
            for w in index.keys() & set(sentence):
                sentence_of.append(len(doc_of))
                word_of.append(index[w])
            doc_of.append(d)
    doc_of, sentence_of, word_of = (np.array(x, np.int64) for x in (doc_of, sentence_of, word_of))

    theta = np.zeros(len(words) + 1)
    theta[-1] = -6.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    balance = np.where(y, negative / positive, 1.0) ** 0.5
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence_of, theta[word_of], len(doc_of))
        hazard = np.bincount(doc_of, np.logaddexp(0, z), len(y))
        slope = balance * np.where(y, -1 / np.maximum(np.expm1(np.minimum(hazard, 700)), 1e-9), 1.0)
        dz = np.clip(slope, -1e3, 1e3)[doc_of] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(word_of, dz[sentence_of], len(words)), dz.sum()) / len(y)
        gradient[:-1] += 1e-4 * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(float(theta[-1]), dict(zip(words, theta[:-1].tolist())))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> SentenceModel:
    """Fit on the texts of at most ``max_sample`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Ids or labels
    that are null are left out; an id with several labels is toxic if one says so.
    """
    chosen = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending``: spans of sentences that alone reach ``threshold``.

    Spans are character offsets into the original text.  A null, empty or
    wordless text scores 0.  Input columns with the added names are replaced.
    """
    docs = docs.drop("score", "offending")
    span = T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType()),
    ]))
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("offending", span)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.score(body.as_py()) for body in batch.column(batch.schema.get_field_index(text))]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in known if p >= threshold] for _, known in judged]
            added = [pa.array([s for s, _ in judged], pa.float64()), pa.array(spans, pa.list_(SPAN))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "score", "offending"])

    return docs.mapInArrow(judge, schema)

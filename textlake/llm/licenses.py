"""Find licence texts inside documents with one suffix automaton over the words of all licences.

The automaton follows a document word by word and always knows the longest
stretch up to the current word that stands in some licence.  Stretches that
follow each other in a document as they do in a licence are chained, so a
notice with a few changed words still counts as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.llm.decontamination import WORD, words_of
from textlake.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS

MIN_MATCH = 3  # words of a stretch
MAX_GAP = 12  # other words between two stretches of a chain
MIN_COVERAGE = 0.6  # share of a licence's words that a chain must hold

Texts = tuple[tuple[str, str], ...]


class WordAutomaton:
    """A suffix automaton over several texts: its paths from the start are all their word sequences.

    ``next``, ``link`` and ``length`` are the usual parts of such an automaton.
    ``places`` lists the (text, end) places of a state's sequences, for those of
    ``MIN_MATCH`` words or more.
    """

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length, first = [-1], [0], [None]
        for number, words in enumerate(texts):
            last = self._add(0, number, first, (number, 0))  # a border that no document holds
            for end, word in enumerate(words, 1):
                last = self._add(last, word, first, (number, end))
        self.places: list[list[tuple[int, int]]] = [[p] if p else [] for p in first]
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= MIN_MATCH:
                self.places[self.link[state]] += self.places[state]

    def _state(self, moves: dict, link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _add(self, last: int, word: bytes | int, first: list, place: tuple[int, int]) -> int:
        """Append one word after the text that ends in state ``last``."""
        new = self._state({}, 0, self.length[last] + 1)
        first.append(place)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            return new
        old = self.next[last][word]
        if self.length[old] > self.length[last] + 1:
            # Only the shorter sequences of the old state also end here: split them off.
            short = self._state(dict(self.next[old]), self.link[old], self.length[last] + 1)
            first.append(None)
            self.link[old] = short
            while last >= 0 and self.next[last].get(word) == old:
                self.next[last][word] = short
                last = self.link[last]
            old = short
        self.link[new] = old
        return new

    def follow(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest known sequence that ends with it."""
        moves, link, length = self.next, self.link, self.length
        state = held = 0
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                held = length[state]
            if word in moves[state]:
                state = moves[state][word]
                held += 1
            yield state, held


class Scanner:
    """Finds phrases and licence texts in the words of a document."""

    def __init__(self, texts: Texts, phrases: Texts):
        self.labels = [label for label, _ in texts]
        licences, names = [words_of(t) for _, t in texts], [words_of(p) for _, p in phrases]
        self.sizes = [len(words) for words in licences]
        self.automaton = WordAutomaton(licences + names)
        ends = defaultdict(list)
        for (label, _), words in zip(phrases, names):
            if words:
                *_, (state, size) = self.automaton.follow(words)
                ends[state].append((size, label))
        # A phrase ends wherever one of its state's longer sequences does.
        self.phrase_ends: list[list[tuple[int, str]]] = [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(self.phrase_ends)), key=self.automaton.length.__getitem__):
            self.phrase_ends[state] = ends[state] + self.phrase_ends[self.automaton.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """The phrases (label, first word, end) and the best chain per label and place (…, coverage)."""
        phrases, stretches, before = [], [], (0, 0)
        for end, (state, held) in enumerate(self.automaton.follow(words), 1):
            if held <= before[1] and before[1] >= MIN_MATCH:
                stretches.append((end - 1, *before))
            for size, label in self.phrase_ends[state]:
                if size <= held:
                    phrases.append((label, end - size, end))
            before = state, held
        if before[1] >= MIN_MATCH:
            stretches.append((len(words), *before))
        return phrases, self._chains(stretches)

    def _chains(self, stretches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        done, open_chains = [], defaultdict(list)  # text -> chains [first, end, end in text, words held]
        for end, state, held in stretches:
            for text, at in self.automaton.places[state]:
                if text >= len(self.sizes):
                    continue
                near = [c for c in open_chains[text] if end - held - c[1] <= MAX_GAP]
                done += [(text, c) for c in open_chains[text] if end - held - c[1] > MAX_GAP]
                fits = [c for c in near if c[2] < at and c[1] < end]
                best = max(fits, key=lambda c: c[3] + min(held, at - c[2], end - c[1]), default=None)
                if best:
                    near.remove(best)
                    near.append([best[0], end, at, best[3] + min(held, at - best[2], end - best[1])])
                else:
                    near.append([end - held, end, at, held])
                open_chains[text] = near
        done += [(text, c) for text, chains in open_chains.items() for c in chains]
        spans: list[tuple[str, int, int, float]] = []
        found = [(self.labels[text], c[0], c[1], c[3] / self.sizes[text]) for text, c in done]
        for span in sorted(found, key=lambda s: (s[0], s[1], -s[3], -s[2])):
            if spans and spans[-1][0] == span[0] and span[1] < spans[-1][2]:
                if span[3] > spans[-1][3]:
                    spans[-1] = span
            else:
                spans.append(span)
        return spans


@lru_cache(maxsize=4)
def _scanner(texts: Texts, phrases: Texts) -> Scanner:
    return Scanner(texts, phrases)


PHRASE = "array<struct<label:string,first_word:bigint,end_word:bigint>>"
SPAN = "array<struct<label:string,first_word:bigint,end_word:bigint,coverage:double,start:bigint,end:bigint>>"
_PHRASE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
_SPAN = pa.list_(
    pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("coverage", pa.float64())]
        + [("start", pa.int64()), ("end", pa.int64())]
    )
)


def scan_licenses(
    docs: DataFrame, text: str = "text", texts: Texts = tuple(LICENSE_TEXTS), phrases: Texts = tuple(LICENSE_PHRASES)
) -> DataFrame:
    """Replace the text by ``n_words``, ``phrases`` and ``license_spans``.

    ``phrases`` are all places of the given names.  ``license_spans`` are the
    places that follow a licence's wording, with the covered share of its words
    and character offsets into the text; keep those of ``MIN_COVERAGE`` or more,
    lower ones are mere resemblance.  Both count words from 0, ends excluded.
    A null or empty text has no words and no places, repeated rows are scanned
    each, and input columns with the added names are replaced.  ``texts`` and
    ``phrases`` are (label, wording) and have to fit in a worker's memory.
    """
    docs = docs.drop("n_words", "phrases", "license_spans")
    others = [c for c in docs.columns if c != text]
    schema = T.StructType([*docs.select(*others).schema, *T.StructType.fromDDL(f"n_words bigint, phrases {PHRASE}, license_spans {SPAN}")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(texts, phrases)
        for batch in batches:
            counts, named, covered = [], [], []
            for body in batch.column(batch.num_columns - 1):
                body = body.as_py() or ""
                words = words_of(body)
                found, spans = scanner.scan(words)
                at = [m.span() for m in WORD.finditer(body)] if spans else []
                counts.append(len(words))
                named.append(found)
                covered.append([(*s, at[s[1]][0], at[s[2] - 1][1]) for s in spans])
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(named, _PHRASE), pa.array(covered, _SPAN)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*others, F.col(text)).mapInArrow(scan, schema)

"""Hash all words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in chunks of about this many bytes, to bound the scratch memory.
CHUNK_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``n``."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, CHUNK_BYTES * 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, word offsets of the rows) for chunks of texts.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z
    lower-cased.  Row ``first + k`` has the hashes from ``offsets[k]`` to
    ``offsets[k + 1]``.  A null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(edges, edges[first] + CHUNK_BYTES, "right")) - 1)
        own = edges[first : end + 1] - edges[first]
        raw = data[edges[first] : edges[end]]
        size = len(raw)
        word = np.concatenate(([False], ~_SPACE[raw], [False]))
        border = np.zeros(size + 1, bool)
        border[own] = True
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | border[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | border[1:])) + 1
        up, down = _grown(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[_LOWER[raw]] * up[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield first, end, hashes, np.searchsorted(starts, own)
        first = end

"""Words of whole Arrow text columns, hashed without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# letters, digits and every byte of a character outside ASCII
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finishing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    held = _powers.get(name)
    if held is None or len(held) < n:
        steps = np.full(max(n, SEGMENT_BYTES // 4), base, np.uint64)
        steps[0] = 1
        held = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return held[:n]


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row of each word, hash of each word) for runs of rows of a text column.

    Words are runs of ``WORD_BYTES`` after lower-casing A-Z; a null text has none.
    A run of rows holds about ``SEGMENT_BYTES``, or one longer text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SEGMENT_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, *_segment(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _segment(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = WORD_BYTES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word never runs on into the next text
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _power(_BASE, "base", len(data)), out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power(_INVERSE, "inverse", len(data))[starts]
    return np.searchsorted(offsets, starts, "right") - 1, mix(value)

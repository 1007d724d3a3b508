"""Word hashes of many texts at once, for operators that work on Arrow batches.

A word is a run of bytes other than ASCII white space.  Its 64-bit hash depends
on its bytes alone, so every task and every run agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
WORDS_AT_ONCE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def chunks(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about two megabytes of text, at least one row each."""
    column = batch.column(texts)
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]) if len(column) else []
    group = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary array, and where each text's words begin among them (one more than texts).

    Nulls count as empty.  With ``lower``, A-Z counts as a-z.
    """
    texts = texts.fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    data = _LOWER[data] if lower else data
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    before = np.concatenate([[False], inside])[:-1] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        begin, end = starts[at:at + WORDS_AT_ONCE], ends[at:at + WORDS_AT_ONCE]
        lengths = end - begin
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        span = slice(begin[0], end[-1])
        letters = data[span][inside[span]].astype(np.uint64) + np.uint64(1)
        powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        out[at:at + len(begin)] = np.add.reduceat(letters * powers[place], first)
    return np.searchsorted(starts, edges), mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words (also across texts; callers keep to their bounds)."""
    n = max(len(words) - size + 1, 0)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix(total)

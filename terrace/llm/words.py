"""Hashing the words of many texts at once, over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ALNUM = np.array([chr(k).isalnum() for k in range(128)] + [True] * 128)
NOT_ALPHANUMERIC = ~_ALNUM

# Bytes hashed at a time: the working memory is a few dozen times this, however long a text is.
SLICE = 1 << 20


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, to bound the memory that hashing takes."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Words(NamedTuple):
    """All words of a batch. The words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``;
    ``starts`` and ``ends`` are byte positions within the text."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2 ** 64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    series = lambda x: np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64)))
    return series(base), series(pow(base, -1, 1 << 64))


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts at ``separators`` (a flag per byte value) and hash each word. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]]))
    finishes = inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + SLICE, "right")))
        part = data[low:ends[stop - 1]]
        power, inverse = _powers(max(SLICE, 1 << int(len(part)).bit_length()))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * power[:len(part)])])
        here = starts[at:stop] - low
        hashes[at:stop] = (total[ends[at:stop] - low] - total[here]) * inverse[here]
        at = stop
    bounds = np.searchsorted(starts, offsets)
    origin = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(mix(hashes), starts - origin, ends - origin, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, each once; a shorter text is one run."""
    if not len(words):
        return words
    runs = np.zeros(max(1, len(words) - size + 1), np.uint64)
    for place in range(min(size, len(words))):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(runs)]
    return np.unique(mix(runs))

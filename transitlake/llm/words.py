"""Words of whole texts as 64-bit hashes, for use inside Arrow functions.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. The functions here work on one bounded slice of
texts at a time; a single text larger than the bound is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 6 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection, so different values stay different)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that the texts of one slice take about max_bytes at most."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def hashed_words(texts: pa.Array, ascii_lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and each text's number of words (null: none)."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        own = split_words(text.lower() if ascii_lower and text else text)
        counts[i] = len(own)
        words += own
    if not words:
        return np.empty(0, np.uint64), counts
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False), counts


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` words, across text borders too; the caller leaves those out."""
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        runs = runs * MIX + words[i : i + len(runs)]
    return mix(runs)


def shingle_sets(texts: pa.Array, length: int, ascii_lower: bool = True) -> list[np.ndarray]:
    """Each text's distinct shingles of `length` words, sorted; a shorter text is one shingle, an empty one has none."""
    words, counts = hashed_words(texts, ascii_lower)
    runs, sets, start = sequence_hashes(words, length), [], 0
    for n in counts.tolist():
        if n >= length:
            sets.append(np.unique(runs[start : start + n - length + 1]))
        else:
            sets.append(sequence_hashes(words[start : start + n], n) if n else runs[:0])
        start += n
    return sets

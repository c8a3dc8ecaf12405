"""Hashes of the words of many texts at once, computed on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds a worker's memory.
# A longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_SEED = np.random.default_rng(20240229)
_BYTE_VALUE = _SEED.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Everything but ASCII white space belongs to a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and every non-ASCII character belong to a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each seed gives another order."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the bounds of each text in them.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. A null is a text
    without words. ``inside`` says which bytes belong to words; A-Z count as a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    word = inside[raw]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, at)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    places = np.flatnonzero(word)
    firsts = np.searchsorted(places, starts)
    lengths = np.diff(np.append(firsts, len(places)))
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    weights = powers[np.arange(len(places)) - np.repeat(firsts, lengths)]
    return mix(np.add.reduceat(_BYTE_VALUE[raw[places]] * weights, firsts)), bounds


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out ^ words[k : k + len(out)], 1)
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``SLICE_BYTES`` together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)

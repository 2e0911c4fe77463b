"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Bytes of one UTF-8 letter never
fall in those sets, so the bytes can be read without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
# Also counts ASCII punctuation as a gap between words.
NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[:128] = [not chr(b).isalnum() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, bytes, row offsets)`` of at most ``limit`` bytes or one row; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; a word never crosses from one row into the next."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    codes = _BYTE_CODE[data[np.repeat(starts, lengths) + place]]
    codes *= powers[place]
    return mix(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each row where its words begin (one more at the end)."""
    starts, ends = word_bounds(data, offsets)
    return hash_words(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    for _, data, offsets in text_chunks(column):
        words, rows = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        full = np.zeros(n, np.uint64)
        for k in range(width):
            full *= _BASE
            full += words[k : k + n]
        full = mix(full)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                found = np.sort(full[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                one = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        one = one * _BASE + w
                yield mix(np.array([one], np.uint64))
            else:
                yield np.empty(0, np.uint64)

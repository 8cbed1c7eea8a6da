"""Words and word shingles of a whole Arrow text column as numpy arrays.

The helpers work on the UTF-8 buffer of a column, so a batch of documents costs a few
vector operations instead of a Python loop over its words.  A word is a run of bytes
other than space and the controls 9 to 13, with A-Z lower-cased; it is represented by a
64-bit hash.  Hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
_BYTE_VALUE[_IS_SPACE] = 0


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the offsets of the rows' words."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letter = ~_IS_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = letter[edges]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    position = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _MULTIPLIER)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUE[data[starts[0] :]] * powers[position]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and the row each belongs to.

    A row with fewer words gives its whole word sequence as one shingle; a row without
    words gives none.
    """
    counts = np.diff(offsets)
    total = np.zeros(len(hashes), np.uint64)
    factor = np.uint64(1)
    for k in range(min(size, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * factor
        factor = np.uint64(int(factor) * int(_MULTIPLIER) % 2**64)
    row = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(hashes)) + size <= offsets[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for r in short:
        part = hashes[offsets[r] : offsets[r + 1]]
        total[offsets[r]] = len(part)
        for k, h in enumerate(part):
            total[offsets[r]] = (total[offsets[r] : offsets[r] + 1] * _MULTIPLIER + h)[0]
        whole[offsets[r]] = True
    return mix(total[whole]), row[whole]


def row_slices(offsets: np.ndarray, size: int = 1 << 20, rows: int = 1 << 15) -> list[tuple[int, int]]:
    """Row ranges of about ``size`` bytes and at most ``rows`` rows, to bound temporary arrays."""
    cuts, start = [], 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), start + rows, len(offsets) - 1)
        cuts.append((start, end))
        start = end
    return cuts


def total_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range, from 0 to ``ranges - 1``, that each hash falls into."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words with one space between them, and the row of each byte."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    letter = ~_IS_SPACE[data]
    before = np.zeros(len(data), bool)  # the byte before a word that isn't the row's first
    before[:-1] = ~letter[:-1] & letter[1:] & (row[:-1] == row[1:])
    first = np.flatnonzero(letter)
    first = first[np.r_[True, row[first][1:] != row[first][:-1]]] if len(first) else first
    before[first[first > 0] - 1] = False
    text = _LOWER[data]
    text[before] = 32
    keep = letter | before
    return text[keep], row[keep]

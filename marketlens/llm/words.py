"""Words of whole text columns as 64-bit hashes, found with array operations.

Texts are read as UTF-8 bytes straight from Arrow buffers. A word is a run of
bytes of one class; its hash is a polynomial over codes of its bytes, taken from
running sums, so that no word becomes a Python object. Long texts are read in pieces,
so that the sums take no more memory for them; a word cut by a border is put together
again. ASCII capitals count as small letters unless a caller says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

BETWEEN_SPACES = np.ones(256, np.uint8)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = 0

ALPHANUMERIC = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = 1

#: Runs of letters and digits, and runs of other visible signs, are words of their own.
WORDS_AND_SIGNS = BETWEEN_SPACES * 2 - ALPHANUMERIC


class Words(NamedTuple):
    """Words of some texts: hashes, byte ranges, where each text's words begin, and the bytes with their codes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    codes: np.ndarray


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, for as many bytes as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a string column into row slices of at most ``most`` bytes, or of one row.

    Gives the slice, its bytes, and where in them each text begins and the last ends.
    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, positions, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(positions, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, fold: bool = True, piece: int = BLOCK_BYTES) -> Words:
    """Words of consecutive texts: runs of bytes with one class that is not 0."""
    codes = _FOLDED if fold else _CODES
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(data), piece):
        inside = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, first + piece, "right")] - first
        sums, starts, ends = _runs(data[first : first + piece], inside, classes, codes)
        kind = classes[data[first]]
        if first and kind and kind == classes[data[first - 1]] and not (len(inside) and inside[0] == 0):
            # The last word before the border goes on.
            before, begins, stops = parts[-1]
            before[-1:] += np.uint64(pow(_BASE, first - int(begins[-1]), 2**64)) * sums[:1]
            stops[-1] = first + ends[0]
            sums, starts, ends = sums[1:], starts[1:], ends[1:]
        if len(sums):
            parts.append((sums, starts + first, ends + first))
    hashes, starts, ends = (list(column) for column in zip(*parts))
    del parts
    hashes = np.concatenate([mix(sums) for sums in hashes])
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, codes)


def _runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The polynomial of each word's codes, and where the word starts and ends."""
    n = len(data)
    kind = classes[data]
    cut = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:n])
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    up, down = _POWERS.of(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts], starts, ends


def prefixes(words: Words, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of every word, or of a shorter word."""
    total = np.full(len(words.starts), length, np.uint64)
    for i in range(length):
        longer = np.flatnonzero(words.ends - words.starts > i)
        total[longer] += words.codes[words.data[words.starts[longer] + i]] * np.uint64(pow(_BASE, i, 2**64))
    return mix(total)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, across text borders too."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += hashes[i : i + n]
    for first in range(0, n, BLOCK_BYTES):
        total[first : first + BLOCK_BYTES] = mix(total[first : first + BLOCK_BYTES])
    return total


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    runs = windows(words.hashes, length)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= length:
            sets.append(distinct(runs[first : last - length + 1]))
        else:
            sets.append(windows(words.hashes[first:last], last - first) if last > first else runs[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else runs[:0]), bounds


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column of 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))

"""Words, lines and word windows of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches.  The functions here look at the UTF-8
bytes of a batch as one array, so finding and hashing every word costs a few
array operations for each megabyte and no Python call for each word.

A hash is a polynomial over random 64-bit byte codes.  With prefix sums of
``code[i] * B**i`` the hash of any span is a difference of two sums, shifted
back by the inverse power of its start, so spans of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The characters that separate words, and that are stripped from lines.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Byte codes in which A-Z count as a-z.
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 1 << 24:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of consecutive rows with about ``size`` bytes.

    ``bounds`` has one entry more than the chunk has rows; text i is
    ``data[bounds[i]:bounds[i + 1]]``.  NULL counts as the empty text.  A text
    longer than ``size`` makes a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, everything[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def words(data: np.ndarray, bounds: np.ndarray, of: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text its first word's number.

    ``of`` tells for each byte value whether it belongs to a word; by default all
    but ``SPACES`` do."""
    n = len(data)
    inside = of[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[bounds < n]] = False
    after[bounds[bounds > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; with ``fold``, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _power(_INVERSE, n))


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that start a window within one text, and for each
    text the position of its first window in that list (and the end)."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    at = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], counts), at


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (split at newlines; an empty text has one
    empty line), and for each text its first line's number."""
    newline = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], newline + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], newline]), kind="stable")
    inner = np.searchsorted(newline, bounds)
    return starts, ends, inner + np.arange(len(bounds))

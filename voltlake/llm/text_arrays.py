"""Numpy views of Arrow text columns: bytes, words and 64-bit hashes, without per-row Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z

#: Bytes of words that white space separates.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters and digits and any non-ASCII character.
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[48:58] = LETTER_WORDS[65:91] = LETTER_WORDS[97:123] = LETTER_WORDS[128:] = True


def text_chunks(column: pa.Array, limit: int = 2_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole rows in runs of about ``limit`` bytes: (first row, end row, bytes, offsets from 0); null is empty.

    A text longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes; words never cross rows."""
    n = len(data)
    inside = word_bytes[data]
    joined = np.zeros(n + 1, dtype=bool)
    joined[1:n] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:n])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span, blind to the case of A-Z: a polynomial over the bytes, taken from running sums."""
    n = len(data)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    back = np.full(n + 1, _BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix64((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def chain_hash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive word hashes from each start."""
    out = np.full(len(starts), length, dtype=np.uint64)
    for k in range(length):
        out = mix64(out * _ODD + hashes[starts + k])
    return out

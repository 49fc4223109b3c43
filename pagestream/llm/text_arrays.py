"""Texts of Arrow batches as numpy byte arrays, and hashes over them.

The operators that run Python inside tasks work on blocks of a few megabytes
of UTF-8, so that their memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass
class Block:
    """Some neighbouring rows of a batch: row ``first + i`` is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks; null counts as the empty text.

    A block ends before the row that would take it past ``block_bytes``; a
    longer text forms a block of its own.
    """
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: element ``i`` covers the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, equal for equal bytes."""
    shift = powers(_INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * shift[starts] + (ends - starts).astype(np.uint64) * _ODD)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_spans(block: Block, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and how many words precede each row.

    Words are runs of anything but separators, ASCII white space unless a table
    of bytes says otherwise; none crosses rows.
    """
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = ~separators[block.data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    row_starts = block.starts[:-1]
    row_starts = row_starts[row_starts < len(block.data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    row_ends = block.starts[1:]
    row_ends = row_ends[row_ends > 0] - 1
    last[row_ends] = inside[row_ends]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.starts)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def shingles(word_hashes: np.ndarray, row_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring words, and how many precede each row.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    counts = np.diff(row_words)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(made, out=offsets[1:])
    # the words of a row, then zeros: shorter rows hash with their missing words as zero
    first = np.repeat(row_words[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    end = np.repeat(row_words[1:], made)
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    short = np.repeat(counts < width, made)
    for k in range(width):
        word = padded[first + k]
        if short.any():
            word = np.where(first + k < end, word, np.uint64(0))
        out = out * _BASE + word
    return mix(out), offsets

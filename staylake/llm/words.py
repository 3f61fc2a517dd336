"""Words, lines and n-grams of whole Arrow text columns as numpy arrays.

Texts are read as UTF-8 bytes in blocks of about 256 KB, so memory follows the longest single text and not the
batch. Hashes are 64-bit and depend on the content alone, so equal words and n-grams meet across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one map."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of an odd base modulo 2**64, kept for the next call."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte array; `span_hashes` reads any substring's hash from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes wherever they stand."""
    raw = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts]
    return mixed(raw ^ ((ends - starts).astype(np.uint64) * _STEP))


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes that belong to words, given those that do not."""
    table = np.ones(256, bool)
    table[list(pattern_bytes)] = False
    return table


#: Words end at ASCII white space only.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters, read after lower-casing.
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Block:
    """Consecutive texts of a column: rows [first, first + len(offsets) - 1), their bytes, and each text's start."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Block:
        return Block(self.first, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Byte spans of a block's words in order, and where each text's words begin among them."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about `limit` bytes; null reads as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs(block: Block, member: np.ndarray) -> Words:
    """Maximal runs of the bytes for which `member` holds, cut at text boundaries."""
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[1:-1] = member[block.data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(block.offsets)
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` consecutive entries that stay within one text, and the index each begins at."""
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    at = np.flatnonzero(room >= size)
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mixed(total[at] + np.uint64(size)), at


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given where each text's values begin."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_sums(hashes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of word hashes, from which `words_between` reads the hash of any run of words."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return sums


def words_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word runs [start, end), equal for equal runs wherever they stand."""
    raw = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts]
    return mixed(raw ^ ((ends - starts).astype(np.uint64) * _STEP))

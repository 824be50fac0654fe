"""Array helpers for Arrow text columns: raw bytes, word positions and 64-bit hashes.

Texts are cut into pieces of about a megabyte of whole rows, so the temporary arrays stay
small however many rows a batch has. One very long text makes a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A fixed random 64-bit value for every byte.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; a null row has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, INVERSE):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    return _powers(max(21, int(n).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """H with H[j] - H[i] = hash of data[i:j] times BASE**i, for every i <= j."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [starts, ends)."""
    return mixed((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def marks(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space, punctuation or symbols, emoji included."""
    found = IS_MARK[data]
    one, two, three = (np.append(data[k:], np.zeros(min(k, len(data)), np.uint8)) for k in (1, 2, 3))
    # U+00A0 to U+00BF but for the letters ª, µ and º; U+2000 to U+2BFF; U+3000 to U+303F; U+FE00 to U+FE6F.
    latin = (data == 0xC2) & (one >= 0xA0) & ~np.isin(one, (0xAA, 0xB5, 0xBA))
    general = (data == 0xE2) & (one < 0xB0)
    east = ((data == 0xE3) & (one == 0x80)) | ((data == 0xEF) & (one == 0xB8)) | ((data == 0xEF) & (one == 0xB9) & (two < 0xB0))
    # The full-width forms of ASCII marks.
    wide = (data == 0xEF) & (((one == 0xBC) & IS_MARK[(two - 0x60) & 0x7F]) | ((one == 0xBD) & (two < 0xA6) & IS_MARK[(two - 0x20) & 0x7F]))
    emoji = (data == 0xF0) & (one == 0x9F) & (three >= 0x80)
    for starts, length in ((latin, 2), (general | east | wide, 3), (emoji, 4)):
        at = np.flatnonzero(starts)
        for k in range(length):
            found[np.minimum(at + k, len(data) - 1)] = True
    return found


def words(data: np.ndarray, offsets: np.ndarray, trim: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, A-Z lower-cased, and each row's range among them.

    With ``trim``, words lose the punctuation and symbols around them, and those made of nothing
    else are left out.
    """
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    inside = solid[cuts[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    if trim:
        letters = np.flatnonzero(~marks(data))
        first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
        some = first < last
        starts, ends = letters[first[some]], letters[last[some] - 1] + 1
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    return hashes, np.searchsorted(starts, offsets)

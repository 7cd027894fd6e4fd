"""Words of many texts at once: boundaries and 64-bit hashes straight from Arrow buffers.

A word is a maximal run of bytes other than space and 0x09-0x0D, the ASCII white space; UTF-8
never uses those bytes inside a character, so texts are never decoded. Word hashes come from one
running sum over the bytes, so the cost per byte is constant however long a word or a text is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1          # odd, so it has an inverse modulo 2**64
WINDOW_BYTES = 1 << 20                  # bytes hashed at once; bounds the working memory


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables():
    with np.errstate(over="ignore"):
        up = np.full(WINDOW_BYTES, BASE, np.uint64)
        down = np.full(WINDOW_BYTES, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    lower = value.copy()
    lower[65:91] = value[97:123]
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return up, down, value, lower, space


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def text_slices(column: pa.Array, limit: int = 8 << 20):
    """Row ranges (lo, hi) holding about ``limit`` bytes each; a longer text stands alone."""
    offsets, _ = text_buffers(column)
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


def _boundaries(data: np.ndarray, offsets: np.ndarray, space: np.ndarray):
    """Starts and ends of words; a text's end also ends its last word."""
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each byte range; ranges follow each other and don't overlap.

    With ``fold_case`` the letters A-Z hash as a-z. Ranges longer than the working window are
    hashed piece by piece.
    """
    up, down, value, lower, _ = _tables()
    value = lower if fold_case else value
    hashes = np.zeros(len(start), np.uint64)
    done = 0
    with np.errstate(over="ignore"):
        while done < len(start):
            lo = start[done]
            upto = int(np.searchsorted(end, lo + WINDOW_BYTES, "right"))
            if upto == done:                       # one range longer than the window
                h = np.uint64(0)
                for at in range(lo, end[done], WINDOW_BYTES):
                    part = data[at:min(at + WINDOW_BYTES, end[done])]
                    h = mix(np.array([h ^ (value[part] * up[:len(part)]).sum(dtype=np.uint64)]))[0]
                hashes[done] = h
                done += 1
                continue
            hi = end[upto - 1]
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(value[data[lo:hi]] * up[:hi - lo], out=total[1:])
            s, e = start[done:upto] - lo, end[done:upto] - lo
            hashes[done:upto] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
            done = upto
        return mix(hashes)


def split_words(column: pa.Array, fold_case: bool = False):
    """Words of all texts in a column.

    Returns ``(first, start, end, hash, data)``: words ``first[i]:first[i + 1]`` belong to text
    ``i``; ``start`` and ``end`` are byte positions in ``data``.
    """
    offsets, data = text_buffers(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(len(offsets), np.int64), none, none, np.zeros(0, np.uint64), data
    start, end = _boundaries(data, offsets, _tables()[-1])
    return np.searchsorted(start, offsets, "left"), start, end, hash_spans(data, start, end, fold_case), data


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word (ends excluded)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * np.uint64(BASE) + hashes[k:n + k]
        return mix(out)

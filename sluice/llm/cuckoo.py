"""Cuckoo filters that hold a key's fingerprint once for each time it was put in, and can take it out again.

A filter is a table of buckets with a few slots each. A fingerprint may lie in either of two buckets, each
found from the other and the fingerprint. When a table fills up, every bucket gets more slots, so that
nothing has to be put in anew. Keys are given as 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

from sluice.llm.words import mix

SLOTS = 4
FULL = 0.9                   # share of filled slots from which buckets get more
PATIENCE = 100               # displacements in a row before they do, too


def new_table(keys: int) -> np.ndarray:
    """An empty table with room for about ``keys`` fingerprints."""
    buckets = 1 << max(4, int(keys / (SLOTS * FULL)).bit_length())
    return np.zeros((buckets, SLOTS), np.uint16)


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (never 0, which marks a free slot) and one bucket of each key."""
    prints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
    return prints, (keys & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)


def _rank(values: np.ndarray) -> np.ndarray:
    """How many equal values come before each value."""
    order = np.argsort(values, kind="stable")
    begin = np.flatnonzero(np.diff(values[order], prepend=-1))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values)) - np.repeat(begin, np.diff(np.append(begin, len(values))))
    return rank


def _take(table: np.ndarray, bucket: np.ndarray, wanted: np.ndarray, turn: np.ndarray, value) -> np.ndarray:
    """Write ``value`` to the slot that is number ``turn`` of the ``wanted`` ones; tells where there was one."""
    some = turn < wanted.sum(1)
    slot = (np.cumsum(wanted, 1) == turn[:, None] + 1).argmax(1)
    table[bucket[some], slot[some]] = value[some] if isinstance(value, np.ndarray) else value
    return some


def insert(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Put keys in, repeated ones as often as they are given; returns the table, which may be a wider one."""
    prints, bucket = _places(table, keys)
    filled, turn = np.count_nonzero(table) + len(keys), 0
    while len(prints):
        if filled > FULL * table.size or turn == PATIENCE:
            table, turn = np.hstack([table, np.zeros((len(table), SLOTS), np.uint16)]), 0
            continue
        placed = _take(table, bucket, table[bucket] == 0, _rank(bucket), prints)
        prints, bucket = prints[~placed], bucket[~placed]
        if turn:
            # Both buckets are full: one fingerprint in each bucket makes room and moves on.
            first = np.flatnonzero(_rank(bucket) == 0)
            slot = (prints[first] + turn) % table.shape[1]
            prints[first], table[bucket[first], slot] = table[bucket[first], slot], prints[first].copy()
        bucket, turn = _other(table, prints, bucket), turn + 1
    return table


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take keys out that are in, repeated ones as often as they are given."""
    prints, bucket = _places(table, keys)
    for _ in range(2):
        same = _rank((bucket << 16) | prints)
        taken = _take(table, bucket, table[bucket] == prints[:, None], same, 0)
        prints, bucket = prints[~taken], bucket[~taken]
        bucket = _other(table, prints, bucket)
    if len(prints):
        raise ValueError("a key to remove is not in the filter")


def copies(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key may have been put in: never less than it was, rarely more."""
    prints, bucket = _places(table, keys)
    other = _other(table, prints, bucket)
    return ((table[bucket] == prints[:, None]).sum(1)
            + np.where(other != bucket, (table[other] == prints[:, None]).sum(1), 0))

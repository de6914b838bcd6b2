"""A minimal perfect hash index from 64-bit keys to 0 .. n-1, with stored fingerprints.

Keys are dealt into a bit array twice their number; a key that has a place to
itself sets that bit, and the others go on to the next, smaller array. A key's
number is the count of set bits before its own, kept per 64-bit word, so a lookup
takes constant time. A fingerprint of every key tells foreign keys apart.
"""

from __future__ import annotations

import numpy as np


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, -2) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The index of distinct ``keys`` as plain arrays, ready to be stored."""
    left, sizes, words = np.asarray(keys, dtype=np.int64), [], []
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        place = (_mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone[place]]
    bits = np.concatenate(words) if words else np.empty(0, "<u8")
    index = {"sizes": np.array(sizes, dtype=np.int64), "bits": bits,
             "before": np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]}
    prints = np.zeros(len(keys), dtype=np.uint32)
    prints[_rank(index, np.asarray(keys, dtype=np.int64))] = _fingerprint(np.asarray(keys, dtype=np.int64))
    return index | {"prints": prints}


def _rank(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of every key; -1 for keys that no array holds."""
    out, todo, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"]):
        place = (_mix(keys[todo], level) % np.uint64(size)).astype(np.int64)
        word, bit = start // 64 + place // 64, (place % 64).astype(np.uint64)
        here = (index["bits"][word] >> bit) & np.uint64(1) == 1
        below = index["bits"][word] & ((np.uint64(1) << bit) - np.uint64(1))
        out[todo[here]] = (index["before"][word] + np.bitwise_count(below))[here]
        todo, start = todo[~here], start + int(size)
    return out


def look_up(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of every key, or -1 for keys that are not in the index (but for one in four billion)."""
    keys = np.asarray(keys, dtype=np.int64)
    if not len(index["prints"]):
        return np.full(len(keys), -1, dtype=np.int64)
    found = _rank(index, keys)
    return np.where((found >= 0) & (index["prints"][found] == _fingerprint(keys)), found, -1)

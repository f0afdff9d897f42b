"""A minimal perfect hash: gives each key of a fixed set its own place in 0..n-1.

A key is a pair of 64-bit hashes. Keys are thrown into a table of one bit per slot; those that are alone in
their slot set its bit, the others go on to the next level, which is thrown anew. A key's place is the
number of bits set before its own. It takes a few bits a key, and the keys aren't stored.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each key on a level. Different pairs meet on one level by chance, never on all."""
    x = a * np.uint64(_ODD * (2 * level + 1) % (1 << 64)) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return (x % np.uint64(size)).astype(np.int64)


def build(a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels, and their bits as bytes, for distinct pairs of unsigned 64-bit numbers."""
    sizes: list[int] = []
    bits: list[np.ndarray] = []
    while len(a):
        size = -(-max(2 * len(a), 8) // 8) * 8
        at = _slots(a, b, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone))
        left = ~alone[at]
        a, b = a[left], b[left]
    return sizes, np.concatenate([np.empty(0, np.uint8), *bits])


def places(a: np.ndarray, b: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Place of each pair; any place, or -1, for pairs that the hash was not built for."""
    flags = np.unpackbits(bits)
    before = np.cumsum(flags, dtype=np.int64) - 1
    out = np.full(len(a), -1, np.int64)
    left, start = np.arange(len(a)), 0
    for level, size in enumerate(sizes):
        at = start + _slots(a[left], b[left], level, size)
        hit = flags[at] == 1
        out[left[hit]] = before[at[hit]]
        left = left[~hit]
        start += size
    return out

"""Static binary fuse filters: set membership in about nine bits a key, without false negatives.

A filter is an array of one-byte fingerprints in equal segments. Each key has one slot in each
of three neighbouring segments, and the fingerprints are chosen so that the three slots of every
key in the set combine by XOR to the key's own fingerprint. Other keys match by chance, one in
256. The set can't change afterwards.
"""

from __future__ import annotations

import math

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)  # an odd constant that spreads bits when multiplied


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for _ in range(2):
        h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(32))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFF)).astype(np.uint8)


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key: an even spread over the first segments, then one in each of the next two."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    base = first - first % np.uint64(segment)
    low = np.uint64(segment - 1)
    second = base + np.uint64(segment) + ((hashes >> np.uint64(20)) & low)
    third = base + np.uint64(2 * segment) + ((hashes >> np.uint64(8)) & low)
    return np.stack([first, second, third], axis=1).astype(np.int64)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """(seed, segment length, fingerprints) of a filter for ``keys`` (64-bit unsigned integers)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(12, int(math.log(n) / math.log(3.33) + 2.25)))
    slots_wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 16
    segments = max(1, math.ceil(slots_wanted / segment))
    for seed in range(1, 1000):
        hashes = _hash(keys, seed)
        slots = _slots(hashes, segment, segments)
        order = _peel(slots, segment * (segments + 2))
        if order is not None:
            table = np.zeros(segment * (segments + 2), np.uint8)
            marks = _fingerprints(hashes)
            for members, owned in reversed(order):
                table[owned] = 0
                table[owned] = marks[members] ^ np.bitwise_xor.reduce(table[slots[members]], axis=1)
            return seed, segment, table.tobytes()
    raise RuntimeError(f"no seed gives a filter for {len(keys)} keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each of them had to itself), or None if some keys never get one."""
    users = np.bincount(slots.ravel(), minlength=size)
    which = np.zeros(size, np.int64)  # XOR of the keys in a slot: the key itself once it is alone
    np.bitwise_xor.at(which, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds, left, free = [], len(slots), np.flatnonzero(users == 1)
    while len(free):
        members, first = np.unique(which[free], return_index=True)
        rounds.append((members, free[first]))
        touched = slots[members].ravel()
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(which, touched, np.repeat(members, 3))
        left -= len(members)
        free = np.unique(touched[users[touched] == 1])
    return None if left else rounds


def contains(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """For each key whether it may be in the filter's set; certain when False."""
    marks = np.frombuffer(table, np.uint8)
    hashes = _hash(keys, seed)
    slots = _slots(hashes, segment, len(marks) // segment - 2)
    return np.bitwise_xor.reduce(marks[slots], axis=1) == _fingerprints(hashes)

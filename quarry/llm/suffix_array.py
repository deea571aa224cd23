"""Suffix arrays and common prefixes in numpy.

A text is an array of symbols cut into strings; every string ends at an end
mark that sorts before all symbols, and earlier marks before later ones.
"""

from __future__ import annotations

import numpy as np


def sorted_order(keys: np.ndarray) -> np.ndarray:
    """The order that sorts the keys; equal keys keep their places.

    Sorting plain numbers is several times faster than sorting places by key,
    so a place travels in the low bits of its key wherever both fit.
    """
    bits = np.uint64(max(1, len(keys)).bit_length())
    if len(keys) and int(keys.max()).bit_length() + int(bits) <= 64:
        packed = np.sort((keys.astype(np.uint64) << bits) | np.arange(len(keys), dtype=np.uint64))
        return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return np.argsort(keys, kind="stable")


def suffix_array(keys: np.ndarray, known: int, left: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by Larsson and Sadakane's refinement.

    ``keys`` orders the suffixes by their first ``known`` symbols and is 0 at
    end marks; ``left`` is the number of symbols from each place to its end
    mark. Suffixes that agree so far are told apart by the ranks of what
    follows, which doubles the length compared; those already alone in their
    group are not looked at again.
    """
    at = np.flatnonzero(keys)
    order = at[sorted_order(keys[at])]
    rank = np.zeros(len(keys), np.int64)
    slots = np.arange(len(order))
    now = keys[order]
    shift = np.uint64(len(order).bit_length())
    while True:
        starts = np.flatnonzero(np.concatenate(([True], now[1:] != now[:-1]))) if len(now) else slots[:0]
        sizes = np.diff(np.append(starts, len(now)))
        rank[order[slots]] = np.repeat(slots[starts] + 1, sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        suffixes = order[slots]
        if not len(slots) or known >= left[suffixes].max():
            return order  # what still agrees is equal up to the end marks and stands by place
        follows = np.where(left[suffixes] > known, rank[np.minimum(suffixes + known, len(rank) - 1)], 0)
        now = (rank[suffixes].astype(np.uint64) << shift) | follows.astype(np.uint64)
        again = sorted_order(now)
        order[slots], now = suffixes[again], now[again]
        known *= 2


def common_prefixes(data: np.ndarray, eights: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many bytes each suffix of ``order`` shares with the one before it.

    Kasai's observation: if a suffix and its neighbour are preceded by the same
    byte, their common prefix is one shorter than that of the suffix one place
    earlier. Only the others are compared, eight bytes (``eights``) at a time,
    and the rest follows from the nearest compared place to the left.
    """
    n = len(data)
    neighbour = np.full(n, -1)
    neighbour[order[1:]] = order[:-1]
    at = np.flatnonzero(neighbour >= 0)
    near = neighbour[at]
    follows = ((at > 0) & (near > 0) & (data[at - 1] == data[near - 1]) & (left[at - 1] > 1) & (left[near - 1] > 1)
               & (neighbour[at - 1] >= 0))
    compared, other = at[~follows], near[~follows]
    most = np.minimum(left[compared], left[other])
    length = np.zeros(len(compared), np.int64)
    active = np.arange(len(compared))
    while len(active):
        i, j = compared[active] + length[active], other[active] + length[active]
        differ = eights[i] ^ eights[j]
        same = sum((differ >> np.uint64(56 - 8 * k) == 0).astype(np.int64) for k in range(8))  # equal leading bytes
        length[active] += same
        active = active[(same == 8) & (length[active] < most[active])]
    shared = np.zeros(n, np.int64)
    shared[compared] = np.minimum(length, most)
    last = np.zeros(n, np.int64)
    last[compared] = compared
    last = np.maximum.accumulate(last)
    out = np.maximum(shared[last] - (np.arange(n) - last), 0)[order]
    if len(out):
        out[0] = 0
    return out

"""Suffix array construction by linear grouping.

Every suffix belongs to the group of its longest Lyndon prefix. The first phase finds the groups in their
order: it starts from the groups of single symbols and takes groups in descending order; the suffix
before each member, found by previous-smaller pointers, has the member's prefix appended to its own and so
moves on to a higher group. The second phase emits the order inside all groups in one sweep, since what
follows a suffix's Lyndon prefix is a smaller suffix and so has its place already. Nothing is renamed and
nothing recurses.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a string of integers, in ascending order."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(heads, n))
    group_start = np.empty(n, np.int64)
    group_start[order] = np.repeat(heads, sizes)
    members, start = order.tolist(), group_start.tolist()
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    size, place = np.zeros(n, np.int64), place.tolist()
    size[heads] = sizes
    previous = _group(members, start, place, size.tolist(), n)
    return _emit(start, previous, n)


def _group(members: list[int], start: list[int], place: list[int], size: list[int], n: int) -> list[int]:
    """Move suffixes to the groups of their longest Lyndon prefixes; returns the previous-smaller pointers."""
    previous = [-1] * n
    end = n
    while end:
        low = start[members[end - 1]]
        if end - low == 1:
            p = members[low] - 1
            while p >= 0 and start[p] >= low:
                p = previous[p]
            previous[members[low]] = p
            rounds = ((p,),) if p >= 0 else ()
        else:
            times: dict[int, int] = {}
            for s in sorted(members[low:end]):
                p = s - 1
                while p >= 0 and start[p] >= low:
                    p = previous[p]
                previous[s] = p
                if p >= 0:
                    times[p] = times.get(p, 0) + 1
            if not times:
                rounds = ()
            elif max(times.values()) == 1:
                rounds = (times,)
            else:
                by_count: dict[int, list[int]] = {}
                for p, k in times.items():
                    by_count.setdefault(k, []).append(p)
                rounds = tuple(by_count[k] for k in sorted(by_count, reverse=True))
        for moved in rounds:
            taken: dict[int, int] = {}
            for p in moved:
                g = start[p]
                k = taken.get(g, 0) + 1
                taken[g] = k
                to, at = g + size[g] - k, place[p]
                other = members[to]
                members[to], members[at] = p, other
                place[p], place[other] = to, at
            for g, k in taken.items():
                if k < size[g]:
                    size[g] -= k
                    new = g + size[g]
                    size[new] = k
                    for p in members[new:new + k]:
                        start[p] = new
        end = low
    return previous


def _emit(start: list[int], previous: list[int], n: int) -> np.ndarray:
    """Fill the groups in ascending order of what follows each suffix's Lyndon prefix."""
    out, free = [-1] * n, start
    next_free = list(range(n))
    placed = bytearray(n)
    s = n - 1
    while s >= 0:
        g = free[s]
        out[next_free[g]] = s
        next_free[g] += 1
        placed[s] = 1
        s = previous[s]
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not placed[s]:
            g = free[s]
            out[next_free[g]] = s
            next_free[g] += 1
            placed[s] = 1
            s = previous[s]
    return np.array(out, dtype=np.int64)

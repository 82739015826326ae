"""Suffix sorting by groups of equal Lyndon prefixes, in linear time and without recursion.

The Lyndon prefix of a suffix ends where the next smaller suffix begins.  The
first phase goes through groups of suffixes from the largest down and moves the
previous smaller suffix of each member, whose own prefix it extends, to a new
group.  The second phase then places all suffixes in one pass: each one found
settles the suffixes whose prefix ends there.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order.

    The last symbol must be smaller than all others.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n  # of each suffix in `order`
    group = [0] * n  # of each suffix: where its group starts in `order`
    end = [0] * n  # of the group that starts here
    start = 0
    for i, s in enumerate(order):
        if symbols[s] != symbols[order[start]]:
            start = i
        place[s], group[s], end[start] = i, start, i + 1
    smaller = [-1] * n  # the previous smaller suffix

    high = n
    while high > 0:
        low = group[order[high - 1]]
        # How often the members of this group follow each previous smaller suffix.
        times: dict[int, int] = {}
        for s in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        if times:
            by_times: dict[int, list[int]] = {}
            for p, k in times.items():
                by_times.setdefault(k, []).append(p)
            for k in sorted(by_times, reverse=True):
                moved: dict[int, int] = {}
                for p in by_times[k]:
                    g = group[p]
                    moved[g] = moved.get(g, 0) + 1
                    last = end[g] - moved[g]
                    other, at = order[last], place[p]
                    order[at], order[last] = other, p
                    place[other], place[p] = at, last
                for g, count in moved.items():
                    new, stop = end[g] - count, end[g]
                    if new > g:
                        end[g], end[new] = new, stop
                        for i in range(new, stop):
                            group[order[i]] = new
        high = low

    free = list(range(n))  # the next place in the group that starts here
    out, placed = [-1] * n, [False] * n
    out[0], placed[n - 1] = n - 1, True
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            placed[s] = True
            s = smaller[s]
    return out

"""Suffix arrays by grouping suffixes of equal Lyndon prefix."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_order(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order, in linear time after one sort of the symbols.

    The last symbol must be smaller than all others.

    Suffixes start in groups by first symbol.  Groups are taken from the
    highest down.  Each suffix points to the nearest one before it that is in
    a lower group; what is pointed at has a longer common prefix than the rest
    of its group and moves to a new group just above, the further up the more
    suffixes of one group point at it.  In the end a group holds the suffixes
    that begin with the same longest Lyndon word.  A second pass goes through
    the finished part of the order from the lowest suffix up and appends to
    their groups the suffixes that the pointers lead to.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * n  # of each suffix; last is by group, which its first place names
    first = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = at
        place[suffix], group[suffix], last[first] = at, first, at

    before = [-1] * n
    high = n - 1
    while high >= 0:
        low = group[order[high]]
        pointed: Counter[int] = Counter()
        for suffix in sorted(order[low:high + 1]):
            other = suffix - 1
            while other >= 0 and group[other] >= low:
                other = before[other]
            before[suffix] = other
            if other >= 0:
                pointed[other] += 1
        moves = defaultdict(list)
        for suffix, times in pointed.items():
            moves[-times, group[suffix]].append(suffix)
        for (_, old), suffixes in sorted(moves.items()):
            at = last[old]
            for suffix in suffixes:
                swapped, free = order[at], place[suffix]
                order[free], place[swapped] = swapped, free
                order[at], place[suffix] = suffix, at
                at -= 1
            if at >= old:  # otherwise the whole group moved, and keeps its name
                last[at + 1], last[old] = last[old], at
                for suffix in suffixes:
                    group[suffix] = at + 1
        high = low - 1

    done, free = [-1] * n, list(range(n))
    if n:
        done[0], place[n - 1] = n - 1, -1
    for at in range(n):
        suffix = done[at] - 1
        while suffix >= 0 and place[suffix] >= 0:
            done[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
            place[suffix] = -1
            suffix = before[suffix]
    return done

"""Suffix sorting by linear grouping, without recursion or renaming.

Suffixes are first grouped by their Lyndon prefix (Baier, "Linear-time Suffix
Sorting", CPM 2016). Groups are processed in descending order: every suffix of
a group points to the previous suffix of a smaller group, and the suffixes
pointed to move up into new groups, those with more pointers higher. Afterwards
one pass over the emerging suffix array puts each group in order, following the
same pointers.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order; a prefix comes before longer ones."""
    n = len(text) + 1  # an end mark smaller than all symbols closes the text
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        members.setdefault(symbol, []).append(i)
    # A group is named by its first place in the suffix array; end[g] is one past its last.
    group, end, ending = [0] * n, {0: 1}, {1: 0}
    own, place = {0: [n - 1]}, 1
    for symbol in sorted(members):
        rows = members[symbol]
        own[place] = rows
        for i in rows:
            group[i] = place
        end[place] = place + len(rows)
        ending[place + len(rows)] = place
        place += len(rows)

    previous = [-1] * n
    place = n
    while place:
        g = ending[place]
        pointers: dict[int, int] = {}
        rows = sorted(i for i in own.pop(g) if group[i] == g)
        for i in rows:
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for j, count in pointers.items():
            moving.setdefault((-count, group[j]), []).append(j)
        for (_, old), rows in sorted(moving.items()) if len(moving) > 1 else moving.items():
            stop = end[old]
            new = stop - len(rows)
            if new > old:  # else the whole group moves, to where it is
                end[old], end[new] = new, stop
                ending[new], ending[stop] = old, new
                own[new] = rows
                for j in rows:
                    group[j] = new
        place = g

    order, front, placed = [-1] * n, {}, [False] * n
    order[0], placed[n - 1] = n - 1, True
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            to = front.get(g, g)
            order[to], front[g], placed[i] = i, to + 1, True
            i = previous[i]
    return order[1:]

"""Suffix array by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    Suffixes start out grouped by their first symbol.  Groups are taken from the
    highest down.  For each member, the nearest position before it that lies in
    a lower group is its previous smaller suffix; that suffix's Lyndon prefix
    grows by the member's, so it moves to a new group just above its old one
    (further up the more members it precedes).  When all groups are done they
    are in the order of the Lyndon prefixes, and one pass from the smallest
    suffix on, following the same pointers, puts every suffix in its place.
    """
    size = len(text) + 1  # with an end mark below all symbols
    order = np.argsort(text, kind="stable")
    ranked = np.asarray(text)[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(text) else []
    members = [[size - 1], *(part.tolist() for part in np.split(order, starts[1:]) if len(part))]
    group_of = [0] * size
    for group, own in enumerate(members):
        for i in own:
            group_of[i] = group
    below, above = [*range(-1, len(members) - 1)], [*range(1, len(members) + 1)]
    above[-1] = -1

    # Members that have moved up stay in the old list until their group is taken.
    sizes = [len(own) for own in members]

    # Positions not yet taken, as a linked list; -1 stands before the first.
    left, right = [*range(-1, size)], [*range(1, size + 1), 0]
    smaller = [-1] * size
    group = len(members) - 1
    while group >= 0:
        own = members[group]
        if len(own) > sizes[group]:
            own = [i for i in own if group_of[i] == group]
        followers: dict[int, int] = {}
        for i in own:
            before, after = left[i], right[i]
            left[after] = before
            right[before] = after
            smaller[i] = before
            if before >= 0:
                followers[before] = followers.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, count in followers.items():
            moved.setdefault((count, group_of[i]), []).append(i)
        for count, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            rising = moved[count, old]
            if len(rising) == sizes[old]:
                continue  # the whole group rises, so it keeps its place
            new = len(members)
            sizes[old] -= len(rising)
            sizes.append(len(rising))
            members.append(rising)
            for i in rising:
                group_of[i] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
        group = below[group]

    place, at, group = [0] * len(sizes), 0, 0
    while group >= 0:
        place[group] = at
        at += sizes[group]
        group = above[group]
    result = [-1] * size
    result[0] = size - 1
    done = bytearray(size)
    done[size - 1] = 1
    for rank in range(size):
        i = result[rank] - 1
        while i >= 0 and not done[i]:
            own = group_of[i]
            result[place[own]] = i
            place[own] += 1
            done[i] = 1
            i = smaller[i]
    return np.array(result[1:], np.int64)

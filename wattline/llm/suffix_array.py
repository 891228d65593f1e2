"""Suffix sorting by groups of equal Lyndon prefixes.

Each suffix starts with a longest Lyndon word.  Suffixes are first grouped by
that word: beginning with groups of equal first characters, groups are taken in
descending order, and each passes its rank on to the previous smaller suffix of
its members, which refines the groups still to come.  Once all groups are final
their members are put in order in one ascending sweep.  Both phases take
linear time; nothing is renamed or sorted again recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(chars: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a text, given as numbers, in lexicographic order."""
    size = len(chars)
    if not size:
        return np.zeros(0, np.int64)
    order = np.argsort(chars, kind="stable")
    ranked = chars[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    lengths = np.diff(np.append(heads, size))
    heads_of, places = np.empty(size, np.int64), np.empty(size, np.int64)
    heads_of[order] = np.repeat(heads, lengths)
    places[order] = np.arange(size)
    members = np.zeros(size, np.int64)
    members[heads] = lengths
    slots, group, place, count = order.tolist(), heads_of.tolist(), places.tolist(), members.tolist()
    smaller = _final_groups(slots, group, place, count)
    return np.array(_ordered(group, smaller), np.int64)


def _final_groups(slots: list[int], group: list[int], place: list[int], count: list[int]) -> list[int]:
    """Refines the groups in place; returns each suffix's previous smaller suffix (-1: none).

    `slots` holds the suffixes group by group, `place` is its inverse, `group`
    names a suffix's group by its first slot, and `count` is that group's size.
    """
    smaller = [-1] * len(slots)
    stop = len(slots)
    while stop:
        start = group[slots[stop - 1]]
        if stop - start == 1:  # most groups: at most one parent, which leaves the others of its group behind
            before = slots[start] - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[slots[start]] = before
            if before >= 0 and count[group[before]] > 1:
                old, now = group[before], place[before]
                count[old] -= 1
                last = old + count[old]
                other = slots[last]
                slots[now], place[other] = other, now
                slots[last], place[before] = before, last
                group[before], count[last] = last, 1
            stop = start
            continue
        children: dict[int, int] = {}
        for suffix in sorted(slots[start:stop]):
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                children[before] = children.get(before, 0) + 1
        # Parents with more children here are greater: they leave to the end of their group first.
        by_count: dict[int, list[int]] = {}
        for parent, n in children.items():
            by_count.setdefault(n, []).append(parent)
        for n in sorted(by_count, reverse=True):
            new_group: dict[int, int] = {}
            for parent in by_count[n]:
                old = group[parent]
                count[old] -= 1
                last = old + count[old]
                other, now = slots[last], place[parent]
                slots[now], place[other] = other, now
                slots[last], place[parent] = parent, last
                new_group[old] = last
            for parent in by_count[n]:
                group[parent] = new_group[group[parent]]
                count[group[parent]] += 1
        stop = start
    return smaller


def _ordered(group: list[int], smaller: list[int]) -> list[int]:
    """Fills each group in order: a suffix follows as soon as the one behind its Lyndon prefix is placed."""
    size = len(group)
    out, free, placed = [0] * size, list(range(size)), bytearray(size)

    def place_from(suffix: int) -> None:
        while suffix >= 0 and not placed[suffix]:
            head = group[suffix]
            out[free[head]] = suffix
            free[head] += 1
            placed[suffix] = 1
            suffix = smaller[suffix]

    place_from(size - 1)
    for k in range(size):
        place_from(out[k] - 1)
    return out

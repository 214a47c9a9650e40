"""Suffix sorting by Lyndon groups: linear time, no recursion and no renaming.

Every suffix starts with a longest Lyndon word, and suffixes with the same
such word form a group. Groups are refined from the highest to the lowest:
each member's previous smaller suffix takes the group's word onto its own and
so moves to a new group right behind its old one. Once all groups stand, one
ascending pass writes each suffix to the next free place of its group, after
the suffix that follows its Lyndon word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Positions of all suffixes of ``symbols`` (any integers) in ascending order."""
    n = len(symbols)
    if n == 0:
        return []
    _, ranks = np.unique(symbols, return_inverse=True)
    order = np.argsort(ranks, kind="stable")
    sorted_ranks = ranks[order]
    heads = np.flatnonzero(np.r_[True, sorted_ranks[1:] != sorted_ranks[:-1]])
    group = heads[ranks].tolist()  # the group of a suffix, named by the first place of its range
    places = order.tolist()
    at = np.argsort(order, kind="stable").tolist()
    previous = _group_by_lyndon_word(n, places, at, group)
    return _order_groups(n, group, previous)


def _group_by_lyndon_word(n: int, places: list[int], at: list[int], group: list[int]) -> list[int]:
    """Refine ``group`` in place; return each suffix's previous smaller suffix (-1: none)."""
    previous = [-1] * n
    size = [0] * n
    for start, count in Counter(group).items():
        size[start] = count
    end = n
    while end > 0:
        start = group[places[end - 1]]
        if end - start == 1:
            i = places[start]
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                _split_off([p], places, at, group, size)
            end = start
            continue
        members = sorted(places[start:end])
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
        # A suffix that takes the word on more often is larger, so it goes further back.
        by_count: dict[int, list[int]] = {}
        for p, count in Counter([previous[i] for i in members]).items():
            if p >= 0:
                by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            _split_off(by_count[count], places, at, group, size)
        end = start
    return previous


def _split_off(moved: list[int], places: list[int], at: list[int], group: list[int], size: list[int]) -> None:
    """Move the given suffixes to new groups, each right behind what is left of its old group."""
    for p in moved:
        start = group[p]
        size[start] -= 1
        last = start + size[start]
        here, other = at[p], places[last]
        places[here], places[last] = other, p
        at[other], at[p] = here, last
    # An emptied group's name passes to the new one, so all names are read before any is written.
    renamed = [group[p] + size[group[p]] for p in moved]
    for p, start in zip(moved, renamed, strict=True):
        group[p] = start
        size[start] += 1


def _order_groups(n: int, group: list[int], previous: list[int]) -> list[int]:
    """Write the suffixes in ascending order, each group from its front."""
    result = [-1] * n
    free = list(range(n))  # the next free place of the group that starts here
    placed = bytearray(n)
    following = n  # the empty suffix is the smallest of all
    for i in range(-1, n - 1):
        if i >= 0:
            following = result[i]
        j = following - 1
        while j >= 0 and not placed[j]:
            start = group[j]
            result[free[start]] = j
            free[start] += 1
            placed[j] = 1
            j = previous[j]
    return result


def neighbour_prefixes(symbols: np.ndarray, order: list[int]) -> np.ndarray:
    """For each suffix, how many symbols it shares with the suffix before it in ``order``."""
    n = len(order)
    values = symbols.tolist()
    before = [-1] * n
    for left, right in zip(order, order[1:]):
        before[right] = left
    shared = [0] * n
    length = 0
    for i in range(n):
        j = before[i]
        if j < 0:
            length = 0
            continue
        most = n - max(i, j)
        while length < most and values[i + length] == values[j + length]:
            length += 1
        shared[i] = length
        if length:
            length -= 1
    return np.asarray(shared, dtype=np.int64)


def common_prefixes(symbols: np.ndarray, order: list[int], weights: np.ndarray) -> np.ndarray:
    """For each suffix, the weight of the longest prefix it shares with any other suffix.

    ``weights`` gives every symbol's weight, such as the bytes it stands for.
    """
    total = np.concatenate([[0], np.cumsum(weights)])
    own = neighbour_prefixes(symbols, order)
    best = own.copy()
    ranked = np.asarray(order, dtype=np.int64)
    best[ranked[:-1]] = np.maximum(own[ranked[:-1]], own[ranked[1:]])
    starts = np.arange(len(order))
    return total[starts + best] - total[starts]

"""Suffix arrays in linear time by grouping suffixes.

Suffixes start out grouped by their first symbol. Groups are taken from the
highest down. The suffixes of a group all begin with the same Lyndon word;
the nearest earlier suffix of a lower group then continues with that word, so
it moves to a new group right above its own. At the end a group holds the
suffixes with one longest Lyndon prefix, and one pass from the smallest
suffix on puts every group in order; no symbols are renamed.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; shorter ones come first."""
    n = len(symbols)
    firsts: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        firsts.setdefault(symbol, []).append(i)
    members = [firsts[symbol] for symbol in sorted(firsts)]
    owner = [0] * n
    for group, starts in enumerate(members):
        for i in starts:
            owner[i] = group
    below = [*range(-1, len(members) - 1)]
    above: list[int | None] = [*range(1, len(members)), None]
    before: list[int | None] = [None] * n  # the nearest earlier suffix of a lower group
    done: list[int] = []
    group = len(members) - 1
    while group >= 0:
        done.append(group)
        split: dict[int, dict[int, list[int]]] = {}
        last, times = -1, 0
        starts = members[group] = [i for i in members[group] if owner[i] == group]
        for i in starts:
            j = i - 1
            while j >= 0 and before[j] is not None:
                j = before[j]
            before[i] = j
            if j != last:
                if last >= 0:
                    split.setdefault(owner[last], {}).setdefault(times, []).append(last)
                last, times = j, 0
            times += 1
        if last >= 0:
            split.setdefault(owner[last], {}).setdefault(times, []).append(last)
        for lower, by_times in split.items():
            for count in sorted(by_times, reverse=True):  # a word repeated more often is larger
                new = len(members)
                members.append(by_times[count])
                for i in by_times[count]:
                    owner[i] = new
                up = above[lower]
                below.append(lower)
                above.append(up)
                above[lower] = new
                if up is not None:
                    below[up] = new
        group = below[group]

    head, at = [0] * len(members), 0
    for group in reversed(done):
        head[group] = at
        at += len(members[group])
    order = [-1] * n
    placed = [False] * n
    for i in range(-1, n):
        j = (n if i < 0 else order[i]) - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[head[owner[j]]] = j
            head[owner[j]] += 1
            j = before[j]
    return order

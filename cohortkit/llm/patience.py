"""Patience alignment of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def _anchors(a: Sequence[Hashable], b: Sequence[Hashable], box: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """Positions of items that occur once in both ranges, as the longest
    series that ascends in both."""
    i0, i1, j0, j1 = box
    in_a: dict[Hashable, int] = {}
    for i in range(i0, i1):
        in_a[a[i]] = -1 if a[i] in in_a else i
    in_b: dict[Hashable, int] = {}
    for j in range(j0, j1):
        if b[j] in in_a:
            in_b[b[j]] = -1 if b[j] in in_b else j
    pairs = sorted((in_a[x], j) for x, j in in_b.items() if j >= 0 and in_a[x] >= 0)
    tops: list[int] = []  # smallest last position of a series of each length
    last: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [j]
        last[pile : pile + 1] = [n]
    out, n = [], last[-1] if last else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Blocks (i, j, n) with a[i : i + n] == b[j : j + n], ascending in both.

    Equal heads and tails match; items unique to both sides anchor the middle,
    and each gap between anchors is aligned in the same way.
    """
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i0, i1, j0, j1 = todo.pop()
        while i0 < i1 and j0 < j1 and a[i0] == b[j0]:
            matched.append((i0, j0))
            i0, j0 = i0 + 1, j0 + 1
        while i0 < i1 and j0 < j1 and a[i1 - 1] == b[j1 - 1]:
            i1, j1 = i1 - 1, j1 - 1
            matched.append((i1, j1))
        anchors = _anchors(a, b, (i0, i1, j0, j1)) if i0 < i1 and j0 < j1 else []
        if anchors:
            # Each anchor opens the gap up to the next one.
            for (i, j), (k, m) in zip([(i0, j0), *anchors], [*anchors, (i1, j1)]):
                todo.append((i, k, j, m))
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(matched):
        if blocks and (i, j) == (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks

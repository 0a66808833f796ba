"""Exact order-preserving alignment of two sibling sequences and their subtrees."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

import numpy as np

# Maps the index of a left item to the gain from aligning it with each right item.
GainFunction = Callable[[int], np.ndarray]

# Dynamic programming (DP) tables with more cells are recomputed in chunks to bound memory use.
_HELD_CELLS = 1 << 22


@dataclass(eq=False)
class LabelTree:
    """A labelled tree. Identical subtrees share an instance, so each pair is compared only once."""

    label: str
    children: tuple[LabelTree, ...]
    size: int
    matched: dict[LabelTree, int] = field(default_factory=dict)


def count_matched_nodes(left: LabelTree, right: LabelTree) -> int:
    """Return the size of the maximum matching of two trees that preserves order and ancestry."""
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if _known_match_count(a, b) is not None:
            continue
        b_children = set(b.children)
        if unresolved := [
            (x, y)
            for x in set(a.children)
            for y in b_children
            if _known_match_count(x, y) is None
        ]:
            stack += [(a, b), *unresolved]
        else:
            gains = map(
                make_gain_function(a.children, b.children), range(len(a.children))
            )
            totals = reduce(
                _next_dp_row, gains, np.zeros(len(b.children) + 1, np.int64)
            )
            a.matched[b] = 1 + int(totals[-1])
    return _known_match_count(left, right)


def make_gain_function(
    left: Sequence[LabelTree], right: Sequence[LabelTree]
) -> GainFunction:
    """Build a lookup of ``count_matched_nodes`` for each left tree against all right trees."""
    tree_indices: dict[LabelTree, int] = {}
    columns = np.array(
        [tree_indices.setdefault(tree, len(tree_indices)) for tree in right], np.intp
    )
    rows = {
        a: np.array([count_matched_nodes(a, b) for b in tree_indices], np.int64)
        for a in set(left)
    }
    return lambda i: rows[left[i]][columns]


def find_best_alignment(
    gains: GainFunction, rows: int, columns: int
) -> list[tuple[int, int]]:
    """Return the increasing (row, column) pairs with maximum total gain; ties go to the earliest."""
    pairs = []

    def backtrack(totals: np.ndarray, row_range: range) -> int:
        """Align these rows in reverse order and return the number of remaining columns."""
        end = len(totals) - 1
        if len(row_range) > 1 and len(row_range) * end > _HELD_CELLS:
            first_half = row_range[: len(row_range) // 2]
            second_half = row_range[len(row_range) // 2 :]
            end = backtrack(
                reduce(_next_dp_row, map(gains, first_half), totals), second_half
            )
            return backtrack(totals[: end + 1], first_half)
        dp_table = list(accumulate(map(gains, row_range), _next_dp_row, initial=totals))
        for n in reversed(range(len(row_range))):
            if dp_table[n + 1][end] > dp_table[n][end]:
                end = int(dp_table[n + 1].searchsorted(dp_table[n + 1][end])) - 1
                pairs.append((row_range[n], end))
        return end

    backtrack(np.zeros(columns + 1, np.int64), range(rows if columns else 0))
    return pairs[::-1]


def _known_match_count(left: LabelTree, right: LabelTree) -> int | None:
    if left.label != right.label:
        return 0
    if left is right:
        return left.size
    return left.matched.get(right) if left.children and right.children else 1


def _next_dp_row(totals: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Compute the best total up to each column from the previous DP row and this row's ``gains``."""
    next_row = totals.copy()
    np.maximum(totals[1:], totals[:-1] + gains[: len(totals) - 1], out=next_row[1:])
    return np.maximum.accumulate(next_row, out=next_row)

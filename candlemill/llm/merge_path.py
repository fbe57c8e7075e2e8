"""Align two tokenizations of the same bytes using the merge path algorithm (Odeh et al., 2012).

Merging the tokens' end offsets traces a path through a grid with A's tokens on one axis and B's on
the other. Each cell on the path is a pair of overlapping tokens. The path crosses each diagonal
once, and a binary search finds the crossing without traversing the path. It can therefore be split
into independent, equal-length segments that are traversed in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 128


class Overlaps(NamedTuple):
    """Indexes ``a`` and ``b`` of overlapping tokens, in text order, and their alignment ``group``.

    ``closes`` marks the last pair of a group, where both tokens end at the same byte.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray
    closes: np.ndarray


def partition_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Count how many of the first ``diagonals[k]`` merged offsets come from A. Ties favor A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        in_prefix = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[in_prefix]] = middle[in_prefix] + 1
        high[active[~in_prefix]] = middle[~in_prefix]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = PIECE_STEPS
) -> Overlaps:
    """Find overlapping tokens, given strictly increasing end offsets with the same final value."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps, dtype=np.int32)
    a_start = partition_merge_path(a_ends, b_ends, diagonals)
    a, b, is_overlap, is_group_end = _walk_merge_path(
        a_ends, b_ends, a_start, diagonals - a_start, segment_steps
    )

    # Each segment numbers its groups from 0. Its first group continues the previous segment's open one.
    group_counts = np.cumsum(is_group_end, axis=1, dtype=np.int32)
    group_offsets = np.cumsum(group_counts[:, -1], dtype=np.int32) - group_counts[:, -1]
    group = group_counts - is_group_end + group_offsets[:, np.newaxis]
    return Overlaps(
        a[is_overlap], b[is_overlap], group[is_overlap], is_group_end[is_overlap]
    )


def _walk_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, steps: int
) -> list[np.ndarray]:
    """Return ``(segment, step)`` arrays of A indexes, B indexes, overlap and group-end flags."""
    sentinel = np.iinfo(a_ends.dtype).max
    a_bounds, b_bounds = (
        np.pad(ends, 1, constant_values=(0, sentinel)) for ends in (a_ends, b_ends)
    )
    visited = []
    for _ in range(steps):
        a_end = a_bounds.take(a + 1, mode="clip")
        b_end = b_bounds.take(b + 1, mode="clip")
        # After a tie, A's next token is adjacent to B's current token but does not overlap it.
        is_overlap = (a_bounds.take(a, mode="clip") < b_end) & (b_end < sentinel)
        visited.append((a, b, is_overlap, is_overlap & (a_end == b_end)))
        advance_a = a_end <= b_end
        a, b = a + advance_a, b + ~advance_a
    return [np.array(by_step).T.copy() for by_step in zip(*visited)]

"""Enhanced suffix arrays (Abouelhoda et al., 2004), built in memory within a single task."""

from __future__ import annotations

from array import array
from itertools import chain
from typing import NamedTuple

import numpy as np

# Sentinel left symbol for a suffix at the start of its text. It is treated as different from every
# symbol, including itself.
TEXT_START = -1


class LcpIntervals(NamedTuple):
    """Suffix array ranges ``first..last`` whose longest common prefix has ``length`` symbols."""

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array.

    Prefix doubling re-sorts only the suffixes that are still tied. Memory use is linear.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols).astype(np.int32)
    unresolved = np.arange(size, dtype=np.int32)
    keys = symbols[suffix_array]
    rank = np.full(size + 1, -1, np.int32)
    prefix_length = 1
    while len(unresolved):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied = suffix_array[unresolved]
        keys = rank[tied] * np.int64(size + 1) + rank[tied + prefix_length]
        prefix_length *= 2
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = tied[sort_order], keys[sort_order]
    return suffix_array, _compute_lcp_array(symbols, suffix_array)


def find_maximal_intervals(
    lcp: np.ndarray, left_symbols: np.ndarray, min_length: int
) -> LcpIntervals:
    """Find maximal repeats of at least ``min_length``, each as the range of all its occurrences.

    ``lcp[i]`` is the common prefix length of the suffixes at ranks ``i`` and ``i - 1``, and
    ``left_symbols[i]`` is the symbol preceding the suffix at rank ``i``. A stack holds the open
    nodes of the LCP interval tree. Every node is right-maximal, and is also left-maximal if two of
    its left symbols differ.
    """
    depth = np.where(lcp >= min_length, lcp, 0)
    is_left_change = (left_symbols != np.roll(left_symbols, 1)) | (
        left_symbols == TEXT_START
    )
    subtree = np.cumsum(depth == 0, dtype=np.int32)
    candidates = np.flatnonzero(np.isin(subtree, subtree[is_left_change & (depth > 0)]))
    entries = zip(
        *map(memoryview, (candidates, depth[candidates], is_left_change[candidates]))
    )

    # A text of one repeated symbol has a node per suffix, all open at once, so use unboxed arrays.
    intervals = array("i")
    length_stack = array("i", [0])
    first_stack = array("i", [0])
    previous_rank = last_left_change = -1
    for rank, length, left_changed in chain(entries, [(len(depth), 0, False)]):
        first = previous_rank
        while length_stack[-1] > length:
            closed_length = length_stack.pop()
            first = first_stack.pop()
            if last_left_change > first:
                intervals.extend((closed_length, first, previous_rank))
        if length_stack[-1] < length:
            length_stack.append(length)
            first_stack.append(first)
        if left_changed:
            last_left_change = rank
        previous_rank = rank
    return LcpIntervals(*np.frombuffer(intervals, np.intc).reshape(-1, 3).T)


def _compute_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Karkkainen et al., 2009).

    Only adjacent suffixes whose left symbols differ are compared. Any other pair's match ends at
    the same position as that of the pair one symbol to its left. The compared prefixes total at
    most ``2 n log n`` symbols, and each iteration compares at most ``n`` across all pairs.
    """
    size = len(symbols)
    current = suffix_array
    previous = np.insert(suffix_array, 0, size)[:size]
    is_irreducible = (
        (current == 0)
        | (previous == 0)
        | (symbols[current - 1] != symbols[previous - 1])
    )
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.zeros(size, np.int32)
    n_matched = 0
    while len(current):
        offsets = np.arange(
            n_matched,
            n_matched + min(n_matched + 1, size // len(current)),
            dtype=np.int32,
        )
        positions = current[:, None] + offsets, previous[:, None] + offsets
        is_mismatch = np.not_equal(
            *(symbols.take(indices, mode="clip") for indices in positions)
        )
        is_mismatch |= np.maximum(*positions) >= size
        match_ends[current] = current + n_matched + is_mismatch.argmax(axis=1)
        still_matching = ~is_mismatch.any(axis=1)
        current = current[still_matching]
        previous = previous[still_matching]
        n_matched = n_matched + len(offsets)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array

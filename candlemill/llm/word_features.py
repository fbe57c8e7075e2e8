"""Word tokenization with offsets and hashed spelling features for sequence tagging."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A word's features are, in order: the whole word, these prefixes and one suffix. Two more
# whole-word hashes follow, which serve as context features for the next and previous words.
PREFIX_LENGTHS = (7, 6, 5, 4, 3)
SUFFIX_LENGTH = 3

_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Each word's source text index (``owner``), code point offsets and row in ``spellings``.

    ``spellings`` has one row of 64-bit feature hashes for each distinct word.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: np.ndarray
    spellings: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Whether each word is the first in its text."""
        return np.diff(self.owner, prepend=-1) != 0


def tokenize_words(texts: list[str]) -> Words:
    """Split ``texts`` into lowercase alphanumeric words and hash their features."""
    # Only the dotted capital I expands when lowercased, which would shift the offsets.
    joined = "\n".join(texts).replace("\u0130", "I").lower()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    start, end = (
        np.flatnonzero(np.diff(is_alnum, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )

    # Use a polynomial hash so that any substring's hash can be derived from two prefix sums.
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
    )
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))

    def hash_spans(span_start: np.ndarray, span_end: np.ndarray) -> np.ndarray:
        return (prefix_sums[span_end] - prefix_sums[span_start]) * inverse_powers[
            span_start
        ]

    encoded = pa.array(hash_spans(start, end)).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
    occurrence_idx[vocab_ids] = np.arange(len(vocab_ids))
    vocab_start = start[occurrence_idx]
    vocab_end = end[occurrence_idx]
    hashes = [
        hash_spans(vocab_start, vocab_end),
        *(
            hash_spans(vocab_start, np.minimum(vocab_start + length, vocab_end))
            for length in PREFIX_LENGTHS
        ),
        hash_spans(np.maximum(vocab_end - SUFFIX_LENGTH, vocab_start), vocab_end),
        *[hash_spans(vocab_start, vocab_end)] * 2,
    ]
    features = np.stack(hashes, axis=1) * np.uint64(_HASH_BASE) + np.arange(
        len(hashes), dtype=np.uint64
    )
    return Words(
        text_ids,
        start - text_offsets[text_ids],
        end - text_offsets[text_ids],
        vocab_ids,
        features,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

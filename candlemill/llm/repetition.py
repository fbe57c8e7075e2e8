"""Quality filters that reject repetitive texts, using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.llm.corpus import PassthroughColumns, decode_utf8, map_texts
from candlemill.llm.suffix_arrays import (
    TEXT_START,
    find_maximal_intervals,
    build_suffix_array,
)

# Characters that are typical of markup and spam.
SYMBOLS = b"#*$%&|<>"

_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "n_repeats",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Minimum repeat length and filter thresholds. A value equal to a threshold passes."""

    min_repeat_words: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 100


def judge_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns with each text's repetition metrics and pass/fail flags.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeats``
    (maximal repeats), the ``longest_repeat`` in words, and ``n_repeat_words`` and ``repeat_chars``
    over the union of all repeat occurrences, including the first.

    ``base_failed`` flags a text with too few words or too many repeated words. ``kept`` is true if
    the text passes those checks and the limits on repeated characters and the longest repeat. A
    null or empty text has 0 for every metric and fails. Rows are processed independently, so null
    or duplicate IDs pass through and there is no shuffle.
    """

    def compute_metrics(texts: list[bytes]) -> list:
        metrics = _measure_repetition(texts, rules.min_repeat_words)
        return [metrics[name] for name in _MEASURES]

    metrics_df = map_texts(
        docs, compute_metrics, ", ".join(f"{name} long" for name in _MEASURES), carry
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_word_percent * col("n_words")
    )
    is_within_limits = (
        100 * col("repeat_chars") <= rules.max_char_percent * col("word_chars")
    ) & (col("longest_repeat") <= rules.max_repeat_words)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_within_limits}
    )


def _measure_repetition(
    texts: list[bytes], min_repeat_words: int
) -> dict[str, np.ndarray | list[int]]:
    text_ids, word_ids, word_lengths = _tokenize_words(texts)
    # Symbols are unique to each text, so one suffix array covers the batch with no cross-text matches.
    symbols = text_ids << 32 | word_ids
    suffix_array, lcp = build_suffix_array(symbols)
    left_symbols = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(symbols, 1), TEXT_START
    )
    repeats = find_maximal_intervals(lcp, left_symbols[suffix_array], min_repeat_words)
    repeat_text_ids = text_ids[suffix_array[repeats.first]]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, repeat_text_ids, repeats.length)
    is_repeated = _repeat_coverage_mask(suffix_array, lcp, min_repeat_words)

    def sum_by_text(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(texts)).astype(np.int64)

    return {
        "n_words": sum_by_text(text_ids),
        "word_chars": sum_by_text(text_ids, word_lengths),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": sum_by_text(text_ids[is_repeated]),
        "repeat_chars": sum_by_text(text_ids[is_repeated], word_lengths[is_repeated]),
        "n_repeats": sum_by_text(repeat_text_ids),
        "longest_repeat": longest_repeat,
    }


def _tokenize_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, dictionary ID and length in code points of every word, in order."""
    words = pc.ascii_split_whitespace(pa.array(map(decode_utf8, texts), pa.string()))
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    return (
        text_ids[word_lengths > 0],
        word_ids[word_lengths > 0],
        word_lengths[word_lengths > 0],
    )


def _repeat_coverage_mask(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by a repeat.

    The innermost LCP interval containing a suffix gives its longest span, so nested intervals need
    not be enumerated. Doing so would take quadratic time on a text of one repeated word.
    """
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))
    span_ends = np.zeros(len(suffix_array), np.int64)
    span_ends[suffix_array] = np.where(max_lcp >= min_length, suffix_array + max_lcp, 0)
    return np.maximum.accumulate(span_ends) > np.arange(len(suffix_array))


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))

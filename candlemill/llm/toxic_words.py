"""Infer word-level labels for training a tagger from document-level labels.

Words in clean documents are never labelled toxic. A word in a toxic document is labelled toxic if
it has a cue: a word form or stem that is far more frequent in toxic documents, and statistically
significant after correcting for multiple comparisons. A bigram of words that are not cues on their
own can also be a cue.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from candlemill.llm.corpus import decode_utf8, scratch_tables, text_or_empty
from candlemill.llm.word_features import PREFIX_LENGTHS, tokenize_words

# A cue is at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 15
# Each document contributes at most this many distinct words to a stem's count.
MAX_USES = 3
# A false-positive bigram would mislabel two ordinary words, so its test is stricter by this factor.
_PAIR_SMOOTHING = 100

# Two texts are treated as near-duplicates if enough of their MinHash values match.
_SKETCH_SIZE = 6
_MIN_SKETCH_OVERLAP = 2
_TEXT_BATCH_SIZE = 128


class LabelledWords(NamedTuple):
    """Each word's text index, its row in ``spellings``, its label, and whether it has a cue."""

    owner: np.ndarray
    spelling: np.ndarray
    spellings: np.ndarray
    is_toxic: np.ndarray
    has_cue: np.ndarray


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], np.ndarray]:
    """Sample whole texts and their labels, up to ``max_documents`` and ``max_bytes`` per class.

    Documents are selected by a hash of their ids. Only the sampled ids and labels are broadcast.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = xxhash64("doc_id")
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    eligible_texts = texts.filter(length("text") <= max_bytes)
    cumulative_window = Window.partitionBy("toxic").orderBy(sample_key, "text")
    with scratch_tables() as materialize:
        sampled = materialize(
            eligible_texts.join(broadcast(clean.union(toxic)), "doc_id")
        )
        with_totals = sampled.withColumn(
            "bytes", F.sum(length("text") + 1).over(cumulative_window)
        )
        rows = sorted(
            with_totals.filter(col("bytes") <= max_bytes)
            .select("text", "toxic")
            .collect()
        )
    return [decode_utf8(row.text) for row in rows], np.array(
        [row.toxic for row in rows], bool
    )


def label_words(texts: list[str], is_toxic_text: np.ndarray) -> LabelledWords:
    """Tokenize ``texts`` and infer a label for each word."""
    text_ids, word_ids, vocab_features = _tokenize_in_batches(texts)
    # Exclude near-duplicates, which would make every rare word of one toxic text look like a cue.
    in_deduped_text = ~_flag_near_duplicates(
        text_ids, vocab_features[word_ids, 0], len(texts)
    )[text_ids]
    text_word_keys = np.unique(
        text_ids[in_deduped_text].astype(np.int64) << 32 | word_ids[in_deduped_text]
    )
    shifted_text_ids = text_word_keys >> 32 << 32
    used_word_ids = text_word_keys & 0xFFFFFFFF

    cue_columns = range(1 + len(PREFIX_LENGTHS))
    vocab_has_cue = np.zeros(len(vocab_features), bool)
    for column in cue_columns:
        cues, cue_ids = np.unique(vocab_features[:, column], return_inverse=True)
        text_cue_keys, counts = np.unique(
            shifted_text_ids | cue_ids[used_word_ids], return_counts=True
        )
        counts, in_toxic = (
            np.minimum(counts, MAX_USES),
            is_toxic_text[text_cue_keys >> 32],
        )
        toxic_counts, clean_counts = (
            np.bincount(text_cue_keys & 0xFFFFFFFF, counts * class_mask, len(cues))
            for class_mask in (in_toxic, ~in_toxic)
        )
        vocab_has_cue |= _is_significant(toxic_counts, clean_counts)[cue_ids]
    has_cue = vocab_has_cue[word_ids]
    has_cue |= _in_toxic_bigrams(
        text_ids, word_ids, ~has_cue, in_deduped_text, is_toxic_text[text_ids]
    )
    return LabelledWords(
        text_ids, word_ids, vocab_features, has_cue & is_toxic_text[text_ids], has_cue
    )


def _in_toxic_bigrams(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    has_no_cue: np.ndarray,
    in_deduped_text: np.ndarray,
    in_toxic_text: np.ndarray,
) -> np.ndarray:
    """Flag the words in significantly toxic bigrams where neither word has a cue on its own."""
    bigrams = word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]
    is_eligible = has_no_cue[:-1] & has_no_cue[1:] & (text_ids[:-1] == text_ids[1:])

    def count_texts_per_bigram(class_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = is_eligible & in_deduped_text[1:] & class_mask[1:]
        bigrams_by_text = np.split(
            bigrams[mask], np.flatnonzero(np.diff(text_ids[1:][mask])) + 1
        )
        return np.unique_counts(
            np.concatenate(
                [np.unique(text_bigrams) for text_bigrams in bigrams_by_text]
            )
        )

    (candidates, toxic_counts), (clean_bigrams, all_clean_counts) = map(
        count_texts_per_bigram, (in_toxic_text, ~in_toxic_text)
    )
    _, candidate_indices, clean_indices = np.intersect1d(
        candidates, clean_bigrams, True, return_indices=True
    )
    clean_counts = np.zeros(len(candidates))
    clean_counts[candidate_indices] = all_clean_counts[clean_indices]
    # Append one entry that aggregates all bigrams found only in clean texts.
    class_counts = np.append(toxic_counts, 0), np.append(
        clean_counts, all_clean_counts.sum() - clean_counts.sum()
    )
    is_cue = _is_significant(
        *class_counts, tried=np.count_nonzero(is_eligible) * _PAIR_SMOOTHING
    )
    bigram_starts = np.flatnonzero(
        is_eligible & np.isin(bigrams, candidates[is_cue[:-1]])
    )
    in_bigram = np.zeros(len(text_ids), bool)
    in_bigram[bigram_starts] = in_bigram[bigram_starts + 1] = True
    return in_bigram


def _tokenize_in_batches(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids, word_ids, feature_tables = [], [], []
    for offset in range(0, max(len(texts), 1), _TEXT_BATCH_SIZE):
        words = tokenize_words(texts[offset : offset + _TEXT_BATCH_SIZE])
        text_ids.append((words.owner + offset).astype(np.int32))
        word_ids.append(words.spelling + sum(map(len, feature_tables)))
        feature_tables.append(words.spellings)
    features = np.concatenate(feature_tables)
    _, first_index, inverse = np.unique(
        features[:, 0], return_index=True, return_inverse=True
    )
    return (
        np.concatenate(text_ids),
        inverse.astype(np.int32)[np.concatenate(word_ids)],
        features[first_index],
    )


def _flag_near_duplicates(
    text_ids: np.ndarray, word_hashes: np.ndarray, text_count: int
) -> np.ndarray:
    """Flag texts that are near-duplicates of earlier ones, using MinHash over word bigrams."""
    text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    hashes = word_hashes ^ np.roll(word_hashes, 1) >> 1
    match_counts = np.zeros(text_count, int)
    for _ in range(_SKETCH_SIZE):
        hashes = (hashes ^ hashes >> 31) * np.uint64(0xD6E8FEB86659FD93)
        _, first_index, inverse, _ = np.unique_all(
            np.minimum.reduceat(hashes, text_starts)
        )
        match_counts[text_ids[text_starts]] += first_index[inverse] < np.arange(
            len(text_starts)
        )
    return match_counts >= _MIN_SKETCH_OVERLAP


def _is_significant(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, tried: int | None = None
) -> np.ndarray:
    """Flag the cues that reach ``MIN_LIFT`` and pass a likelihood-ratio test.

    The test is corrected for ``tried`` comparisons, by default based on the number of cues that
    occur more than once.
    """
    if not (toxic_counts.any() and clean_counts.any()):
        return np.zeros(len(toxic_counts), bool)
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    totals = np.maximum(toxic_counts + clean_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (totals * expected_rate))
        for count, expected_rate in (
            (toxic_counts, base_rate),
            (clean_counts, 1 - base_rate),
        )
    )
    tried = tried or np.count_nonzero(totals > 1) + 1
    return (toxic_counts / base_rate >= MIN_LIFT * clean_counts / (1 - base_rate)) & (
        log_likelihood_ratio > np.log(tried)
    )

"""Tag toxic spans with a word-level conditional random field (CRF), and score documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.llm import crf
from candlemill.llm.corpus import PassthroughColumns, decode_utf8, map_texts, row_struct
from candlemill.llm.toxic_words import LabelledWords, label_words, sample_labelled
from candlemill.llm.word_features import Words, tokenize_words
from candlemill.sources.filesystem import escape_glob_path

THRESHOLD = 0.5

# With these impacts, it takes one, two or three toxic words respectively to reach the threshold.
_IMPACTS = (1.0, 0.4, 0.25)
_DISCOUNTS = (0.05, 0.1, 0.2, 0.4, 0.0)
# Training samples segments of this many words, some because they contain cues and some at random.
_SEGMENT_WORDS = 8
_TEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and the regularisation penalty for training a tagger.

    Each class contributes at most ``max_documents`` whole documents and ``max_bytes`` of text. Up
    to about ``max_words`` of their words are used to fit the weights, at most half of that limit
    from segments with cues.
    """

    max_documents: int = 2_000
    max_bytes: int = 8 << 20
    max_words: int = 300_000
    penalty: float = 0.1


class Tagger(NamedTuple):
    """A trained model: the feature hashes seen in training, and their CRF parameters.

    ``impact`` is the probability that one toxic word makes its document toxic. It is below 1 when
    the labels show that such words also occur in clean documents. Longer texts accumulate more
    low-probability noise, so each word's odds are raised to the power ``1 + discount * ln(words)``.
    Both values are fitted to the labels.
    """

    features: np.ndarray
    parameters: crf.Parameters
    impact: float = 1.0
    discount: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new directory as Parquet."""
        weights, *scalars = (*self.parameters, self.impact, self.discount)
        row = (
            self.features.view(np.int64).tolist(),
            weights.tolist(),
            *map(float, scalars),
        )
        schema = (
            "features array<long>, weights array<double>, bias double, coupling double, "
            "impact double, discount double"
        )
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tagger:
        """Load a tagger written by :meth:`save`."""
        features, weights, *scalars = spark.read.parquet(escape_glob_path(path)).first()
        hashes = np.array(features, np.int64).view(np.uint64)
        return cls(
            hashes, crf.Parameters(np.array(weights), *scalars[:2]), *scalars[2:]
        )


def train_tagger(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Fit a tagger on a bounded sample of the documents whose ``toxic`` label is 0 or 1.

    Labels are per document; :mod:`candlemill.llm.toxic_words` infers word labels from them. Labels
    with a null id or value are ignored, and conflicting labels resolve to 1. If no word is labelled
    toxic, for example when there are no labels, the tagger flags nothing.
    """
    texts, is_toxic = sample_labelled(
        docs, labels, config.max_documents, config.max_bytes
    )
    words = label_words(texts, is_toxic)
    if not words.is_toxic.any():
        return Tagger(np.zeros(0, np.uint64), crf.Parameters(np.zeros(0), -np.inf, 0.0))
    sample_indices = _sample_segments(words, config.max_words)
    sample_vocab, word_ids = np.unique(
        words.spelling[sample_indices], return_inverse=True
    )
    features, feature_ids = np.unique(
        words.spellings[sample_vocab], return_inverse=True
    )
    is_chain_start = (np.diff(sample_indices, prepend=-2) > 1) | (
        np.diff(words.owner[sample_indices], prepend=-1) != 0
    )
    chains = _build_chains(
        feature_ids.reshape(len(sample_vocab), -1), word_ids, is_chain_start
    )
    parameters = crf.fit(
        chains, words.is_toxic[sample_indices], len(features), config.penalty
    )
    return Tagger(
        features, parameters, *_fit_pooling(features, parameters, texts, is_toxic)
    )


def score_toxicity(
    docs: DataFrame, tagger: Tagger, passthrough: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Return the ``passthrough`` columns, a ``score``, toxic ``spans`` and a ``predicted`` label.

    The text is the only model input. The score, from 0 to 1, is the probability that any word makes
    the document toxic (noisy-OR pooling of the word marginals). Spans are runs of words that are
    more likely toxic than not, as ``start`` and exclusive ``end`` in code points. A null text or
    one without words scores 0. Rows are independent and there is no shuffle. The tagger is
    broadcast, and :class:`TrainingConfig` bounds its size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(tagger.features), *tagger.parameters)
    )
    pooling = tagger.impact, tagger.discount

    def score_batch(texts: list[bytes]) -> tuple:
        feature_index, *parameters = broadcast_model.value
        words, marginals = _tag(
            list(map(decode_utf8, texts)), feature_index, crf.Parameters(*parameters)
        )
        scores = _compute_document_scores(words, marginals, len(texts), *pooling)
        return scores, _extract_toxic_spans(words, marginals, len(texts))

    output_schema = "score double, spans array<struct<start: long, end: long>>"
    scored = map_texts(docs, score_batch, output_schema, passthrough)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return (
        score_toxicity(docs, tagger, [row_struct()])
        .where("predicted = 0")
        .select("row.*")
    )


def _sample_segments(words: LabelledWords, max_words: int) -> np.ndarray:
    segment_ids = np.arange(len(words.is_toxic)) // _SEGMENT_WORDS
    shuffled = np.random.default_rng(0).permutation(segment_ids[-1] + 1)
    has_cue = np.isin(shuffled, segment_ids[words.has_cue])
    max_segments = max(max_words // _SEGMENT_WORDS, 2)
    cue_segments = shuffled[has_cue][: max_segments // 2]
    background_segments = shuffled[~has_cue][: max_segments - len(cue_segments)]
    return np.flatnonzero(
        np.isin(segment_ids, np.append(cue_segments, background_segments))
    )


def _fit_pooling(
    features: np.ndarray,
    parameters: crf.Parameters,
    texts: list[str],
    is_toxic: np.ndarray,
) -> tuple[float, float]:
    """Grid-search the pooling impact and discount.

    Returns the first pair whose total squared error is within 1 (one misclassified document) of
    the minimum.
    """
    feature_index = pd.Index(features)
    grid = list(product(_IMPACTS, _DISCOUNTS))
    errors = np.zeros(len(grid))
    for offset in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = slice(offset, offset + _TEXT_BATCH_SIZE)
        tagged, labels = _tag(texts[batch], feature_index, parameters), is_toxic[batch]
        errors += [
            (
                (_compute_document_scores(*tagged, len(labels), *pooling) - labels) ** 2
            ).sum()
            for pooling in grid
        ]
    return grid[np.argmax(errors < errors.min() + 1)]


def _build_chains(
    feature_ids: np.ndarray, word_ids: np.ndarray, is_chain_start: np.ndarray
) -> crf.Chains:
    return crf.Chains(
        feature_ids[:, :-2], word_ids, is_chain_start, lent=feature_ids[:, -2:]
    )


def _tag(
    texts: list[str], feature_index: pd.Index, parameters: crf.Parameters
) -> tuple[Words, np.ndarray]:
    """Return the words of ``texts`` and the marginal probability that each is toxic."""
    words = tokenize_words(texts)
    feature_ids = feature_index.get_indexer(words.spellings.ravel()).reshape(
        words.spellings.shape
    )
    chains = _build_chains(feature_ids, words.spelling, words.is_first)
    # Unseen features have index -1, which selects the appended zero weight.
    emissions = parameters._replace(
        weights=np.append(parameters.weights, 0.0)
    ).emissions(chains)
    return (
        words,
        crf.forward_backward(emissions, parameters.coupling, chains.starts).tagged,
    )


def _compute_document_scores(
    words: Words, marginals: np.ndarray, text_count: int, impact: float, discount: float
) -> np.ndarray:
    exponents = 1 + discount * np.log(
        np.bincount(words.owner, minlength=text_count).clip(1)
    )
    toxic_weights, clean_weights = (
        np.array([marginals, 1 - marginals]) ** exponents[words.owner]
    )
    clean_probs = np.ones(text_count)
    np.multiply.at(
        clean_probs,
        words.owner,
        1 - impact * toxic_weights / (toxic_weights + clean_weights),
    )
    return 1 - clean_probs


def _extract_toxic_spans(
    words: Words, marginals: np.ndarray, text_count: int
) -> list[list[tuple[int, int]]]:
    is_toxic = marginals >= THRESHOLD
    is_continuation = is_toxic & np.roll(is_toxic, 1) & ~words.is_first
    first_indices = np.flatnonzero(is_toxic & ~is_continuation)
    last_indices = np.flatnonzero(is_toxic & ~np.roll(is_continuation, -1))
    spans: list[list[tuple[int, int]]] = [[] for _ in range(text_count)]
    for text_id, start, end in zip(
        words.owner[first_indices], words.start[first_indices], words.end[last_indices]
    ):
        spans[text_id].append((start, end))
    return spans

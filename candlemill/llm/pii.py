"""Detect and mask PII using weak supervision and built-in Spark functions.

Regex scans generate candidate spans, and regex, gazetteer and context labelers vote on each. Vote
patterns are counted across the corpus. From those counts, expectation-maximisation estimates each
labeler's reliability and produces probabilistic labels to train the span classifier.

The classifier also uses hashed context and shape features, and each training example is repeated
with its votes removed. This teaches it which contexts indicate PII in this corpus, so it can detect
spans that no labeler covers.
"""

from __future__ import annotations

import json
from collections import Counter
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_prepend,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exists,
    exp,
    from_json,
    get,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from candlemill.functions.columns import evaluate_once
from candlemill.llm.corpus import (
    DOC_KEY,
    PassthroughColumns,
    doc_key_columns,
    scratch_tables,
    stored,
    row_struct,
    text_or_empty,
    unwrap_with_text,
)
from candlemill.llm.pii_rules import (
    CONTEXT_CHARS,
    KINDS,
    SCANS,
    is_well_formed,
    labeler_votes,
    shape,
    traits,
)
from candlemill.llm.weak_supervision import (
    ABSTAIN,
    FOR,
    Example,
    fit_label_model,
    fit_logistic,
)

MAX_EXAMPLES = 20_000

# The first weights are reserved for per-kind vote features. Other features are hashed into the rest.
_WEIGHTS, _VOTE_WEIGHTS = 1 << 16, 1 << 8
_VOTE_PENALTY, _TRAIT_PENALTY = 0.01, 1.0
_PRIOR_LOG_ODDS = -2.0
# Spans without votes are down-weighted negatives, since the small gazetteers miss most names.
_UNVOTED_WEIGHT = 0.1

# Spark scans a string from the start to find an offset, so masking takes substrings from blocks.
_BLOCK_CHARS = 256


class SpanClassifier(NamedTuple):
    """Feature weights, plus estimated labeler reliabilities keyed by (kind, labeler name)."""

    reliabilities: dict[tuple[str, str], float]
    weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a candidate from :func:`propose_spans` is PII."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        features = concat(_vote_features(), "traits")
        score = aggregate(features, lit(0.0), lambda acc, idx: acc + weights[idx])
        return 1 / (1 + exp(-_PRIOR_LOG_ODDS - score))


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns and each text's PII ``spans``, ordered by ``KINDS``, then start.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``probability``.
    Well-formed emails, IPv4 addresses, cards and international phone numbers (``is_base``) are
    always reported. The classifier detects the rest, and is fitted on ``docs`` if not provided.
    Spans may overlap. Null or empty text has no spans. Rows with the same ID and text are
    deduplicated for fitting, and all get the same spans.
    """
    with scratch_tables() as materialize:
        candidates = materialize(propose_spans(docs))
        probability = (classifier or fit_classifier(candidates)).probability()
        accepted = candidates.withColumn("probability", probability).filter(
            col("is_base") | (col("probability") > 0.5)
        )
        span = struct("kind", "start", "end", "is_base", "probability").alias("span")
        sortable_span = struct(array_position(lit(list(KINDS)), col("kind")), span)
        spans = array_sort(collect_list(sortable_span))["span"].alias("spans")
        spans_by_doc = stored(accepted.groupBy(*DOC_KEY).agg(spans))
    keyed_docs = docs.select(struct(*carry).alias("carried"), *doc_key_columns())
    joined = keyed_docs.join(spans_by_doc, DOC_KEY, "left")
    return joined.select("carried.*", coalesce("spans", array()).alias("spans"))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's mask. Null text stays null.
    """
    docs_with_spans = find_personal_data(docs, classifier, [row_struct()])
    return unwrap_with_text(docs_with_spans, mask_spans(col("row.text"), col("spans")))


def mask_spans(text: Column, spans: Column) -> Column:
    """Mask all ``spans`` in a single pass over ``text``. Each span must be non-empty."""
    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    # A span overlaps none of its n predecessors if it starts at or after the n-th smallest end.
    gap_starts = array_prepend(array_sort(spans["end"]), 0)

    def build_masked_text(blocks: Column) -> Column:
        def build_segment(start: Column, span: Column) -> Column:
            end = coalesce(span["start"], size(blocks) * _BLOCK_CHARS)
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                start <= end,
                concat_ws("", _substring_from_blocks(blocks, start, end), mask),
            )

        return concat_ws("", zip_with(gap_starts, sorted_spans, build_segment))

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return when(size(spans) > 0, evaluate_once(blocks, build_masked_text)).otherwise(
        text
    )


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return deduplicated candidates with offsets, ``votes``, and hashed ``shape`` and ``traits``."""
    matches = _find_matches(docs).withColumn("is_well_formed", is_well_formed())
    featurized = matches.select(
        *DOC_KEY,
        "scan",
        "ordinal",
        "kind",
        (col("is_base") & col("is_well_formed")).alias("is_base"),
        "gap_chars",
        length("span").alias("chars"),
        array(*labeler_votes().values()).alias("votes"),
        _hash_feature("shape", shape()).alias("shape"),
        array(*starmap(_hash_feature, traits().items())).alias("traits"),
    )
    # Spark's regex functions return no offsets, so use a running sum of gap and match lengths.
    offset_window = Window.partitionBy(*DOC_KEY, "scan").orderBy("ordinal")
    dedup_window = Window.partitionBy(*DOC_KEY, "kind", "start", "end").orderBy(
        desc("is_base"), "scan"
    )
    return (
        featurized.repartition(*DOC_KEY)
        .distinct()
        .withColumn(
            "end",
            F.sum(col("gap_chars") + col("chars")).over(offset_window).cast("int"),
        )
        .withColumn("start", col("end") - col("chars"))
        .withColumn("sighting", row_number().over(dedup_window))
        .filter("sighting = 1")
        .select(*DOC_KEY, "kind", "start", "end", "is_base", "votes", "shape", "traits")
    )


def fit_classifier(
    candidates: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Fit the label model and span classifier on the output of :func:`propose_spans`.

    The label model uses one count per pattern of kind and votes; the rules bound the number of
    patterns. The classifier is fitted on a hash-based sample of the labeled spans, stratified by
    pattern. Each pattern contributes up to a roughly equal share of ``max_examples``.
    """
    pattern_cols = ["kind", "is_base", "votes"]
    labeler_names = list(labeler_votes())
    counts_df = candidates.groupBy(pattern_cols).count()
    counts = {_vote_pattern(row): row["count"] for row in sorted(counts_df.collect())}
    soft_labels, reliabilities = {}, {}
    for kind in {kind for kind, *_ in counts}:
        patterns = [pattern for pattern in counts if pattern[0] == kind]
        _, is_base, votes = map(np.array, zip(*patterns))
        model = fit_label_model(
            votes, np.array([counts[pattern] for pattern in patterns]), is_base
        )
        soft_labels |= zip(patterns, model.chances.tolist())
        reliabilities |= zip(
            ((kind, name) for name in labeler_names), model.reliabilities.tolist()
        )

    quota = max_examples // max(len(counts), 1) + 1
    hash_bucket = pmod(xxhash64(*DOC_KEY, "start", "end"), "count")
    sampled = candidates.join(broadcast(counts_df), pattern_cols).filter(
        hash_bucket < quota
    )
    sampling_weights = Counter(
        {pattern: max(count / quota, 1) for pattern, count in counts.items()}
    )
    examples = []
    for row in sorted(
        sampled.select(
            *pattern_cols, _vote_features().alias("cast"), "traits"
        ).collect()
    ):
        label = soft_labels[_vote_pattern(row)]
        abstain_pattern = (row.kind, False, (ABSTAIN,) * len(labeler_names))
        if row.cast:
            # Weight the vote-free copy so it is not overrepresented among spans without votes.
            weight = min(
                sampling_weights[_vote_pattern(row)]
                / max(sampling_weights[abstain_pattern], 1),
                1,
            )
            examples += Example(row.cast + row.traits, label), Example(
                row.traits, label, weight
            )
        else:
            examples.append(Example(row.traits, label, _UNVOTED_WEIGHT))
    penalties = np.where(
        np.arange(_WEIGHTS) < _VOTE_WEIGHTS, _VOTE_PENALTY, _TRAIT_PENALTY
    )
    weights = fit_logistic(examples, penalties, _PRIOR_LOG_ODDS)
    return SpanClassifier(reliabilities, weights.round(4).tolist())


def _vote_pattern(row: Row) -> tuple[str, bool, tuple[int, ...]]:
    return row.kind, row.is_base, tuple(row.votes)


def _hash_feature(name: str, trait: Column) -> Column:
    num_buckets = lit(_WEIGHTS - _VOTE_WEIGHTS)
    return _VOTE_WEIGHTS + pmod(F.hash("kind", lit(name), trait), num_buckets)


def _vote_features() -> Column:
    """Return a feature index for each non-abstaining vote, by kind, labeler and polarity.

    The shape feature is appended only if there is at least one vote. Shape largely determines which
    spans get votes, so without any it would just repeat that signal and outweigh the context.
    """
    kind_offset = (
        array_position(lit(list(KINDS)), col("kind")).cast("int") - 1
    ) * size("votes")

    def encode_vote(vote: Column, labeler_idx: Column) -> Column:
        return when(
            vote != ABSTAIN, 2 * (kind_offset + labeler_idx) + (vote == FOR).cast("int")
        )

    has_vote = exists("votes", lambda vote: vote != ABSTAIN)
    indices = array_append(
        transform("votes", encode_vote), when(has_vote, col("shape"))
    )
    return array_compact(indices)


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return the leftmost non-overlapping matches of each scan with their surrounding context."""
    text = col("text")
    prefilters = sorted({scan.needs for scan in SCANS})
    texts = docs.select(*doc_key_columns(), text_or_empty().alias("text"))
    flagged = texts.withColumn(
        "has", array(*(text.rlike(pattern) for pattern in prefilters))
    )

    def apply_scan(scan_idx: int) -> Column:
        kind, pattern, prefilter, is_base = SCANS[scan_idx]
        matches = regexp_extract_all(text, lit(pattern), 0)
        guarded_matches = array(when(col("has")[prefilters.index(prefilter)], matches))
        return transform(
            F.filter(guarded_matches, lambda spans: size(spans) > 0),
            lambda spans: struct(
                lit(scan_idx).alias("scan"),
                lit(kind).alias("kind"),
                lit(is_base).alias("is_base"),
                spans.alias("span"),
                split(text, pattern).alias("gap"),
            ),
        )

    scanned = flagged.select(
        *DOC_KEY, inline(concat(*map(apply_scan, range(len(SCANS)))))
    )
    adjacent_gaps = [F.slice("gap", start, size("span")) for start in (1, 2)]
    spans_with_gaps = arrays_zip(
        "span", adjacent_gaps[0].alias("gap"), adjacent_gaps[1].alias("next_gap")
    )
    scan_cols = [*DOC_KEY, "scan", "kind", "is_base"]
    return scanned.select(
        *scan_cols, posexplode(spans_with_gaps).alias("ordinal", "match")
    ).select(
        *scan_cols,
        "ordinal",
        "match.span",
        length("match.gap").alias("gap_chars"),
        F.right("match.gap", lit(CONTEXT_CHARS)).alias("before"),
        F.left("match.next_gap", lit(CONTEXT_CHARS)).alias("after"),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` of a text that has been split into ``blocks``."""
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    covering_blocks = transform(
        sequence(first_block, last_block), lambda idx: get(blocks, idx)
    )
    return substring(
        concat_ws("", covering_blocks), start % _BLOCK_CHARS + 1, end - start
    )

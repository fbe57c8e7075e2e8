"""Exact substring deduplication across a corpus, using suffix arrays.

A single suffix array for the whole corpus would require sorting every byte position, so it is built
in shards instead: :mod:`candlemill.llm.segments` co-locates all suffixes that share their first
``min_bytes``, truncates each at the end of its segment, and drops those with no match. This is
enough to determine exactly which bytes repeat. :mod:`candlemill.llm.repeat_index` lists the
full-length repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from candlemill.llm.corpus import (
    DOC_KEY,
    PassthroughColumns,
    Materializer,
    expand_counts,
    doc_key_columns,
    map_column,
    scratch_tables,
    stored,
    row_struct,
    text_or_empty,
    unwrap_with_text,
)
from candlemill.llm.segments import (
    ANCHOR_SKEW_THRESHOLD,
    LOCATION,
    SEGMENT_KEY,
    find_recurring_segments,
)
from candlemill.llm.suffix_arrays import find_maximal_intervals
from candlemill.operators.series import Series

MIN_BYTES = 100

_FIRST_LOCATION = [f"first_{name}" for name in LOCATION]
_MEMBER_SCHEMA = (
    "anchor long, digest long, last_lane int, doc_rank long, text_hash long, start int, "
    "fills_segment boolean, is_outermost boolean, offset int, length int, n_occurrences long, "
    "first_doc_rank long, first_text_hash long, first_start int, before int"
)
_SEGMENTS_PER_ARRAY = 1024


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd_limit: int = ANCHOR_SKEW_THRESHOLD,
    carry: PassthroughColumns = ("doc_id",),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte in a substring of ``min_bytes`` that also starts earlier in the corpus.

    Returns the ``carry`` columns, ``n_bytes``, the maximal ``removed`` ranges (``start`` and
    exclusive ``end``) and the ``kept`` bytes. With ``whole_characters``, partial UTF-8 characters
    left by a removal are dropped too. Duplicates are detected in the input, not in the text that
    remains. A null text is treated as empty. Rows with the same ID and text count as one document,
    so they are not deduplicated against each other. Whole segments are compared by 128-bit hash;
    everything else is compared byte by byte.
    """
    with scratch_tables() as materialize:
        members, occurrences = _scan_for_repeats(
            docs, min_bytes, crowd_limit, materialize
        )
        members = materialize(members.drop("before"))
        # Later copies of a segment are removed in full, so shorter repeats matter only in the first.
        full_matches = _expand_to_occurrences(
            members.filter("fills_segment"), occurrences
        )
        partial_matches = members.filter(~col("fills_segment"))
        duplicates = (
            full_matches.select(*members.columns)
            .unionByName(partial_matches)
            .filter(~_is_first_occurrence())
        )
        ranges_by_doc = stored(_merge_removed_spans(duplicates))

    def remove_ranges(rows: pa.StructArray) -> Iterator[tuple]:
        texts = rows.field("data").to_pylist()
        return zip(
            *(
                _remove_byte_ranges(*row, whole_characters)
                for row in zip(texts, rows.field("runs"))
            )
        )

    data = text_or_empty().cast("binary").alias("data")
    keyed_docs = docs.select(struct(*carry).alias("carried"), *doc_key_columns(), data)
    return map_column(
        keyed_docs.join(ranges_by_doc, DOC_KEY, "left"),
        struct("data", coalesce("runs", array()).alias("runs")),
        remove_ranges,
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        ["carried.*"],
    )


def strip_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Apply :func:`remove_repeats` to the texts in ``docs``, preserving all rows and columns.

    A fully duplicated text becomes empty, and a null text stays null.
    """
    deduplicated = remove_repeats(
        docs, min_bytes, carry=[row_struct()], whole_characters=True
    )
    return unwrap_with_text(deduplicated, col("kept").cast("string"))


def find_repeat_starts(
    docs: DataFrame, min_bytes: int, crowd_limit: int, materialize: Materializer
) -> DataFrame:
    """Return every location and ``left`` byte of the windows that begin a maximal repeat.

    Duplicate input rows produce duplicate locations.
    """
    members, occurrences = _scan_for_repeats(
        docs, min_bytes, crowd_limit, materialize, with_left=True
    )
    outermost = members.filter("is_outermost").select(
        *SEGMENT_KEY, "last_lane", "offset", "before"
    )
    left_byte = when(col("offset") > 0, col("before")).otherwise(col("left"))
    return _expand_to_occurrences(outermost, occurrences).select(
        *LOCATION, left_byte.alias("left")
    )


def _scan_for_repeats(
    docs: DataFrame,
    min_bytes: int,
    crowd_limit: int,
    materialize: Materializer,
    with_left: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`_find_shard_repeats` rows for all shards, and the segment occurrences."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    segments = find_recurring_segments(
        docs, min_bytes, materialize, crowd_limit, with_left
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_shard_repeats(shard, min_bytes) for shard in _shard_by_anchor(batches)
        )

    by_anchor = segments.distinct.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(scan_partition, _MEMBER_SCHEMA), segments.occurrences


def _expand_to_occurrences(members: DataFrame, occurrences: DataFrame) -> DataFrame:
    salted = members.drop(*LOCATION).withColumn(
        "lane", explode(sequence(lit(0), "last_lane"))
    )
    joined = occurrences.join(salted, [*SEGMENT_KEY, "lane"])
    return joined.withColumn("start", col("start") + col("offset"))


def _is_first_occurrence() -> Column:
    return struct(*LOCATION) == struct(*_FIRST_LOCATION)


def _merge_removed_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal runs.

    Window functions do the merging, so only the runs are collected into an array.
    """
    doc_series = Series(tuple(DOC_KEY), ("start", "end"))
    intervals = spans.select(*LOCATION, (col("start") + col("length")).alias("end"))
    run = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("run")
    return (
        intervals.withColumn(
            "is_break", col("start") > F.max("end").over(doc_series.earlier)
        )
        .withColumn("run_no", count_if("is_break").over(doc_series.so_far))
        .groupBy(*DOC_KEY, "run_no")
        .agg(run)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _shard_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into bounded shards, keeping each anchor in one shard."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, _SEGMENTS_PER_ARRAY):
            shard = pa.concat_batches(
                [*pending, batch[start : start + _SEGMENTS_PER_ARRAY]]
            )
            anchors = shard["anchor"].to_numpy()
            if split_index := int(np.searchsorted(anchors, anchors[-1])):
                yield shard[:split_index]
            pending = [shard[split_index:]]
    yield from pending


def _find_shard_repeats(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return a row per maximal repeat and distinct segment containing it.

    Locations refer to the segment's first copy.
    """
    segment_ids, offsets, weights = _find_candidate_suffixes(shard, min_bytes)
    suffix_array, lcp, left_bytes = _build_enhanced_suffix_array(
        shard, segment_ids, offsets
    )
    repeats = find_maximal_intervals(lcp, left_bytes[suffix_array], min_bytes)

    repeat_ids, interval_offsets = expand_counts(repeats.last - repeats.first + 1)
    suffix_ids = suffix_array[repeats.first[repeat_ids] + interval_offsets]
    repeat_ids = repeat_ids[weights[suffix_ids] > 0]
    suffix_ids = suffix_ids[weights[suffix_ids] > 0]
    segments = shard.drop_columns("data").take(segment_ids[suffix_ids])
    doc_ranks, text_hashes = (segments[name].to_numpy() for name in DOC_KEY)
    starts = segments["start"].to_numpy() + offsets[suffix_ids]
    segment_lengths = pc.binary_length(shard["data"]).to_numpy()
    group_starts = np.searchsorted(repeat_ids, np.arange(len(repeats.length)))
    first_indices = np.lexsort((starts, text_hashes, doc_ranks, repeat_ids))[
        group_starts
    ][repeat_ids]
    is_boundary = np.append(lcp, 0) < min_bytes
    return pa.record_batch(
        {
            "anchor": segments["anchor"],
            "digest": segments["digest"],
            "last_lane": segments["last_lane"],
            "doc_rank": doc_ranks,
            "text_hash": text_hashes,
            "start": starts.astype(np.int32),
            "fills_segment": repeats.length[repeat_ids]
            == segment_lengths[segment_ids[suffix_ids]],
            "is_outermost": (
                is_boundary[repeats.first] & is_boundary[repeats.last + 1]
            )[repeat_ids],
            "offset": offsets[suffix_ids].astype(np.int32),
            "length": repeats.length[repeat_ids].astype(np.int32),
            "n_occurrences": np.add.reduceat(weights[suffix_ids], group_starts)[
                repeat_ids
            ],
            "first_doc_rank": doc_ranks[first_indices],
            "first_text_hash": text_hashes[first_indices],
            "first_start": starts[first_indices].astype(np.int32),
            "before": left_bytes[suffix_ids],
        }
    )


def _find_candidate_suffixes(
    shard: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and copy count of each suffix that can begin a repeat.

    If an anchor has only one segment, that segment can only repeat in full. A segment with multiple
    copies is added a second time with zero weight, so that it forms an LCP interval with itself.
    """
    _, _, anchor_ids, anchor_counts = np.unique_all(shard["anchor"].to_numpy())
    window_counts = pc.binary_length(shard["data"]).to_numpy() - min_bytes + 1
    segment_ids, offsets = expand_counts(
        np.where(anchor_counts[anchor_ids] > 1, window_counts, 1)
    )
    copy_counts = shard["copies"].to_numpy()
    duplicated_ids = np.flatnonzero(copy_counts > 1)
    zeros = np.zeros_like(duplicated_ids)
    return (
        np.append(segment_ids, duplicated_ids),
        np.append(offsets, zeros),
        np.append(copy_counts[segment_ids], zeros),
    )


def _build_enhanced_suffix_array(
    shard: pa.RecordBatch, segment_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array, longest common prefix (LCP) array and each suffix's left byte."""
    data = shard["data"]
    segment_left_bytes = shard["left"].to_numpy()
    segment_lengths = pc.binary_length(data).to_numpy()
    width = segment_lengths.max() + 1
    padded = (
        np.array(data.to_pylist(), f"S{2 * width}")
        .view(np.uint8)
        .reshape(len(data), -1)
    )
    suffixes = sliding_window_view(padded, width, axis=1)[segment_ids, offsets]
    suffix_lengths = segment_lengths[segment_ids] - offsets
    suffix_array = np.lexsort((suffix_lengths, suffixes.view(f"S{width}")[:, 0]))

    suffixes = suffixes[suffix_array]
    suffix_lengths = suffix_lengths[suffix_array]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    left_bytes = np.where(
        offsets > 0, padded[segment_ids, offsets - 1], segment_left_bytes[segment_ids]
    )
    return suffix_array, np.append(0, lcp), left_bytes


def _remove_byte_ranges(
    data: bytes, ranges: pa.ListScalar, whole_characters: bool
) -> tuple:
    if not len(ranges):
        return len(data), [], data
    starts, ends = (column.to_pylist() for column in ranges.values.flatten())
    remaining_parts = [
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    ]
    if whole_characters:
        remaining_parts = [
            part.decode(errors="ignore").encode() for part in remaining_parts
        ]
    return len(data), list(zip(starts, ends)), b"".join(remaining_parts)

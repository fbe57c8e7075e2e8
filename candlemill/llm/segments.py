"""Split a corpus into short segments, so that all copies of any window share a shuffle key.

A window is any ``min_bytes`` consecutive bytes. Its anchor (minimizer) is the smallest hash among
the shorter n-grams inside it, so equal windows have equal anchors. Consecutive windows that select
the same n-gram form a segment. In a periodic run they keep selecting equal n-grams, and are merged
into segments of bounded length. Only hashes and locations are shuffled at first; bytes are fetched
once for each distinct segment whose anchor recurs.

An anchor inside a common line is skewed: it has a very large number of distinct segments. Those are
re-segmented with longer n-grams, and finally with the whole window, so the number of distinct
segments per anchor is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct, when

from candlemill.llm.bits import doubling_steps
from candlemill.llm.corpus import (
    DOC_KEY,
    Materializer,
    doc_key_columns,
    slice_batch,
    text_or_empty,
)
from candlemill.llm.suffix_arrays import TEXT_START

ANCHOR_SKEW_THRESHOLD = 1024

# Segments are treated as equal if their 64-bit anchors and 64-bit digests match.
SEGMENT_KEY = ["anchor", "digest"]
LOCATION = [*DOC_KEY, "start"]

# A region is a part of a document that is still to be segmented; it begins at byte ``origin``.
_REGION_KEY = [*DOC_KEY, "origin"]
_GRAM_RATIOS = (0.32, 0.8, 1.0)
_WINDOW_BATCH_SIZE = 1 << 17
_WINDOWS_PER_RUN = 64
_COMBINE_BUFFER_BYTES = 16 << 20
_COPIES_PER_LANE = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Candidate segments that may contain a repeated window.

    ``distinct`` has each segment's key, ``data``, number of ``copies``, first location and
    ``last_lane``. ``occurrences`` has the key, location and ``lane`` of every copy. A lane is a
    join salt for frequent segments: each input batch adds only a few copies to any one lane. In
    both, ``left`` is the preceding byte, or ``TEXT_START`` if there is none, it varies, or it was
    not requested.
    """

    distinct: DataFrame
    occurrences: DataFrame


def find_recurring_segments(
    docs: DataFrame,
    min_bytes: int,
    materialize: Materializer,
    crowd_limit: int = ANCHOR_SKEW_THRESHOLD,
    with_left: bool = False,
) -> Segments:
    """Return segments that together cover each occurrence of every repeated window exactly once."""
    default_left = {"left": lit(TEXT_START)}
    regions = _docs_to_regions(docs).withColumns(default_left if with_left else {})
    passes = []
    for gram_size in sorted(
        {max(round(ratio * min_bytes), 1) for ratio in _GRAM_RATIOS}
    ):
        occurrences = materialize(
            _filter_recurring_anchors(_segment_regions(regions, gram_size, min_bytes))
        )
        distinct = materialize(_deduplicate_segments(occurrences))
        is_skewed = (col("count") > crowd_limit) & lit(gram_size < min_bytes)
        skewed_anchors = materialize(
            distinct.groupBy("anchor").count().where(is_skewed).select("anchor")
        )
        to_fetch = distinct.join(skewed_anchors, "anchor", "left_anti").unionByName(
            occurrences.join(skewed_anchors, "anchor", "left_semi"),
            allowMissingColumns=True,
        )
        fetched = materialize(_with_segment_data(to_fetch, regions))
        is_final = col("copies").isNotNull()
        passes.append(Segments(fetched.where(is_final), occurrences))
        if skewed_anchors.isEmpty():
            break
        to_resegment = fetched.where(~is_final).withColumn("origin", col("start"))
        regions = to_resegment.select(*regions.columns)
    distinct, occurrences = (
        reduce(DataFrame.unionByName, dfs).withColumns(
            {} if with_left else default_left
        )
        for dfs in zip(*passes)
    )
    return Segments(
        distinct.select(*SEGMENT_KEY, *LOCATION, "copies", "last_lane", "left", "data"),
        occurrences.select(*SEGMENT_KEY, *LOCATION, "lane", "left"),
    )


def segment_text(data: bytes, gram_size: int, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield a text's segments in blocks of four rows: anchor, digest, start and length."""
    for offset in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        block = data[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1]
        hashes = _gram_hashes(block, gram_size)
        # Pack the position into the low bits, so a window's minimum also gives its location.
        minimizers = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
        for step in doubling_steps(1, min_bytes - gram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        anchors = hashes[minimizers[starts] & 0xFFFFFF].view(np.int64)
        if (anchors[1:] == anchors[:-1]).any():
            starts, anchors = _merge_anchor_runs(starts, anchors)
        ends = np.append(starts[1:], len(minimizers)) + (min_bytes - 1)
        contents = map(block.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        )
        yield np.array([anchors, digests, starts + offset, ends - starts])


def _merge_anchor_runs(
    starts: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent segments with equal anchors, except the first, so the anchor still recurs."""
    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    bucket = (starts - np.maximum.accumulate(starts * is_run_start)) // _WINDOWS_PER_RUN
    keep_mask = is_run_start | np.roll(is_run_start, 1) | (bucket != np.roll(bucket, 1))
    return starts[keep_mask], anchors[keep_mask]


def _docs_to_regions(docs: DataFrame) -> DataFrame:
    data = text_or_empty().cast("binary").alias("data")
    return docs.select(*doc_key_columns(), lit(0).alias("origin"), data)


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    width = 8 if gram_size >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = (words + np.uint64(gram_size)) * _ODD_MULTIPLIER
    for step in doubling_steps(width, gram_size):
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]) * _ODD_MULTIPLIER
    return hashes


def _segment_regions(regions: DataFrame, gram_size: int, min_bytes: int) -> DataFrame:
    """Return all segments, with anchor flags computed locally within each task."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, _COMBINE_BUFFER_BYTES):
                yield from slice_batch(_segment_batch(chunk, gram_size, min_bytes))

    # Sort so that a retried task picks the same representative rows (``is_witness``).
    eligible_regions = regions.where(F.length("data") >= min_bytes)
    return eligible_regions.sortWithinPartitions(*_REGION_KEY).mapInArrow(
        segment_partition,
        "doc_rank long, text_hash long, origin int, anchor long, digest long, start int, "
        "length int, lane int, recurs boolean, is_witness boolean"
        + (", left int" if "left" in regions.columns else ""),
    )


def _segment_batch(
    regions: pa.RecordBatch, gram_size: int, min_bytes: int
) -> pa.RecordBatch:
    rows, blocks = zip(
        *(
            (row, block)
            for row, data in enumerate(regions["data"])
            for block in segment_text(data.as_py(), gram_size, min_bytes)
        )
    )
    keys = regions.select(_REGION_KEY).take(
        np.repeat(rows, [len(block.T) for block in blocks])
    )
    anchor, digest, start, length = np.concatenate(blocks, axis=1)
    _, first_index, inverse, counts = np.unique_all(anchor)
    copy_index = (
        pd.Series(digest).groupby(digest, sort=False).cumcount().to_numpy(np.int32)
    )
    segments = pa.record_batch(
        dict(zip(_REGION_KEY, keys.columns))
        | {
            "anchor": anchor,
            "digest": digest,
            "start": (start + keys["origin"].to_numpy()).astype(np.int32),
            "length": length.astype(np.int32),
            "lane": copy_index // _COPIES_PER_LANE,
            "recurs": counts[inverse] > 1,
            "is_witness": first_index[inverse] == np.arange(len(anchor)),
        }
    )
    if "left" not in regions.column_names:
        return segments

    def get_left_bytes(row: int, block: np.ndarray) -> np.ndarray:
        data = np.frombuffer(regions["data"][row].as_buffer(), np.uint8)
        starts = block[2]
        preceding = data[starts - 1].astype(np.int32)
        return np.where(starts > 0, preceding, regions["left"][row].as_py())

    return segments.append_column(
        "left", np.concatenate(list(map(get_left_bytes, rows, blocks)))
    )


def _filter_recurring_anchors(segments: DataFrame) -> DataFrame:
    """Keep the segments whose anchor occurs more than once.

    To avoid skew, only one representative row per anchor and batch is shuffled to the anchor's
    partition; the rest are salted.
    """
    salt = when(~col("is_witness"), F.hash(*LOCATION))
    anchor_count = count("*").over(Window.partitionBy("anchor", salt))
    flagged = segments.withColumn("recurs", col("recurs") | (anchor_count > 1))
    return flagged.where("recurs").drop("recurs", "is_witness")


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*LOCATION, "origin", "length")).alias("first")
    aggregations = {"copies": count("*"), "last_lane": F.max("lane")}
    if "left" in occurrences.columns:
        aggregations["left"] = when(
            F.min("left") == F.max("left"), F.min("left")
        ).otherwise(TEXT_START)
    agg_columns = (expr.alias(name) for name, expr in aggregations.items())
    aggregated = occurrences.groupBy(*SEGMENT_KEY).agg(*agg_columns, first_occurrence)
    return aggregated.select(*SEGMENT_KEY, *aggregations, "first.*")


def _with_segment_data(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each segment's ``data``, grouping by region first so each region is shuffled once."""
    value_columns = [name for name in segments.columns if name not in _REGION_KEY]
    segments_by_region = segments.groupBy(*_REGION_KEY).agg(
        collect_list(struct(*value_columns)).alias("wanted")
    )
    output_columns = [*_REGION_KEY, *value_columns, "data"]

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                texts, chunk_segments = (
                    chunk["data"].to_pylist(),
                    chunk["wanted"].flatten(),
                )
                rows = np.repeat(
                    np.arange(len(texts)), pc.list_value_length(chunk["wanted"])
                )
                keys = chunk.select(_REGION_KEY).take(rows)
                starts = (
                    chunk_segments.field("start").to_numpy() - keys["origin"].to_numpy()
                )
                ends = starts + chunk_segments.field("length").to_numpy()
                spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
                data = pa.array(
                    [texts[row][start:end] for row, start, end in spans], pa.binary()
                )
                yield pa.record_batch(
                    [*keys.columns, *chunk_segments.flatten(), data], output_columns
                )

    schema = segments.withColumn("data", lit(b"")).select(*output_columns).schema
    joined = regions.join(segments_by_region, _REGION_KEY).dropDuplicates(_REGION_KEY)
    return joined.mapInArrow(extract_segments, schema)

"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from candlemill.execution import shuffle_partitions
from candlemill.llm.byte_bpe import Vocabulary, make_text_encoder
from candlemill.llm.corpus import expand_counts, slice_batch, stored, text_or_empty
from candlemill.llm.packing_plan import GROUPS, SMALL_SHARE, Layout, plan_layouts

SEQUENCE_TOKENS = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian 32-bit integers). Only a document's first piece can be shorter than ``capacity``.
    Null or empty text yields just the EOS token. Rows with a null or duplicate ID are processed too.
    """
    encode_batch = make_text_encoder(docs.sparkSession, vocabulary)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                encoded = encode_batch(chunk["text"].to_pylist())
                yield _build_piece_batch(chunk["doc_id"], encoded, eos_id, capacity)

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset``, overwriting existing values.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; other columns pass through. Only the
    length histogram is collected and only the plan is broadcast; both are bounded by the capacity.
    Pieces of equal length are assigned to slots in row-hash order, so the result does not depend on
    input order. Duplicate rows each get their own slot.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy(coalesce("length", lit(0))).count().collect())
    placements = _build_placements(
        pieces.sparkSession, plan_layouts(histogram, capacity, groups, small_share)
    )
    slot_idx = col("number") - col("first_number")
    joined = _number_by_length(pieces).join(broadcast(placements), "length")
    return joined.filter(
        (slot_idx >= 0) & (slot_idx < col("each") * col("sequences"))
    ).select(
        "row.*",
        (col("first_sequence") + call_function("div", slot_idx, "each")).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_idx % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece start ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
    )
    doc_lengths = pc.list_value_length(encoded).to_numpy().astype(np.int64) + 1
    doc_idx, piece_idx = expand_counts(-(-doc_lengths // capacity))
    end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
    start = np.maximum(end - capacity, 0)
    byte_offsets = np.append(0, 4 * np.cumsum(end - start)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


def _number_by_length(pieces: DataFrame) -> DataFrame:
    """Number pieces from 0 within each length, salting to avoid skew as most are full-length."""
    hashed = pieces.select(
        struct("*").alias("row"), "length", xxhash64("*").alias("hash")
    )
    salted = hashed.withColumn("lane", pmod("hash", lit(shuffle_partitions(pieces))))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("hash")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("before") + row_in_bucket - 1
    )


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table assigning a range of pieces to each run of equal lengths in a layout."""
    runs = []
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in layouts:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            runs.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence,
                    num_sequences,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    names = [
        "length",
        "first_number",
        "each",
        "sequences",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(runs, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))

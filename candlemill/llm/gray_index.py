"""A Hamming-distance self-join over a tree of 64-bit fingerprints in Gray order.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each node covers a
contiguous range and stores the bits common to it, so the distance accumulated during traversal
prunes whole subtrees (the HA-index of Tang et al., 2015). The sorted fingerprints are split into
shards of bounded size. Spark joins traverse the tree above the shards, and a task searches within
one pair of shards, so dense clusters do not cause skew.

Fingerprints within ``d`` bits agree on at least one of ``d + 1`` blocks. The tree is built once per
block, with that block rotated into the leading bits, where a single mismatch prunes a branch.
Each shard is therefore compared with only a few others, regardless of the total shard count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from candlemill.llm.bits import rotate_left
from candlemill.llm.corpus import Materializer
from candlemill.operators.joins import join_lookup, salted_join

SHARD_SIZE = 10_000

# The fan-out is 2**5 above the shards and 4 within a shard.
_UPPER_FAN_BITS = 5
_FAN_OUT = 4
_PROBE_BATCH_SIZE = 1 << 16
_ROWS_PER_TASK = 1_000_000
_BATCHES_PER_CONTRACTION = 128
_EDGE_SCHEMA = "low long, high long"


class HammingRadius(NamedTuple):
    """The maximum Hamming distance for a match, and the block layout derived from it."""

    bits: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.bits + 1)

    @property
    def turns(self) -> list[int]:
        """The left rotations that move each block into the leading bits."""
        return [block * self.block_bits for block in range(self.bits + 1)]


class TreeLevel(NamedTuple):
    """The nodes at one depth: their bit patterns, and masks of the bits first fixed at this depth."""

    pattern: np.ndarray
    mask: np.ndarray


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    store: Materializer,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges ``low < high`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each shard pair emits a spanning forest of its matches rather than every match. The edges are
    then contracted in bounded chunks, which saves later passes over the whole graph.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    radius = HammingRadius(max_distance)
    shards = store(_build_shards(fingerprints, radius, shard_size))
    n_partitions, stride = shards.select(
        F.max("partition") + 1, F.max("ordinal") + 1
    ).first()
    shards = shards.withColumn(
        "shard", col("partition") * (stride or 1) + col("ordinal")
    )
    pairs = _find_candidate_shard_pairs(
        shards, (n_partitions or 1) * (stride or 1), radius, store
    )
    requests = pairs.withColumn(
        "shard", explode(array_distinct(array("left", "right")))
    )
    with_partner = requests.withColumn(
        "partner", col("left") + col("right") - col("shard")
    )
    pair_codes = (
        salted_join(with_partner, shards, ["turn", "shard"], spread_by="partner")
        .groupBy("turn", "left", "right")
        .agg(sort_array(collect_list("codes")).alias("sides"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, codes in zip(batch["turn"].to_pylist(), batch["sides"]):
                left, right = (
                    codes[side].values.to_numpy().view(np.uint64) for side in (0, -1)
                )
                endpoints = _build_spanning_forest(left, right, radius)
                yield _to_edge_batch(
                    ((endpoints >> rotation) | (endpoints << (-rotation % 64))).view(
                        np.int64
                    )
                )

    edges = store(
        pair_codes.select("turn", "sides").mapInArrow(find_edges, _EDGE_SCHEMA)
    )
    return edges.coalesce(edges.count() // _ROWS_PER_TASK + 1).mapInArrow(
        _contract_edges, _EDGE_SCHEMA
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def build_tree(codes: np.ndarray) -> list[TreeLevel]:
    """Build the tree levels over Gray-ordered codes, root first, with one leaf per code."""
    levels = []
    all_set = any_set = codes
    while len(all_set) > 1:
        offsets = np.arange(0, len(all_set), _FAN_OUT)
        pattern, varying_bits = all_set, all_set ^ any_set
        all_set = np.bitwise_and.reduceat(all_set, offsets)
        any_set = np.bitwise_or.reduceat(any_set, offsets)
        parent_varying_bits = np.repeat(all_set ^ any_set, _FAN_OUT)[: len(pattern)]
        levels.append(TreeLevel(pattern, parent_varying_bits & ~varying_bits))
    return [TreeLevel(all_set, ~(all_set ^ any_set)), *reversed(levels)]


def search_tree(
    levels: list[TreeLevel], queries: np.ndarray, radius: HammingRadius
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and leaf indexes of the pairs within ``radius`` that share their leading block."""
    zeros = np.zeros(len(queries), np.int64)
    pending = [(0, np.stack([np.arange(len(queries)), zeros, zeros]))]
    while pending:
        depth, probes = pending.pop()
        query, node, distance = probes
        diff_bits = (queries[query] ^ levels[depth].pattern[node]) & levels[depth].mask[
            node
        ]
        distance += np.bitwise_count(diff_bits)
        probes = probes[
            :, (distance <= radius.bits) & (diff_bits >> (64 - radius.block_bits) == 0)
        ]
        if depth == len(levels) - 1:
            yield probes[0], probes[1]
            continue
        children = np.repeat(probes, _FAN_OUT, axis=1)
        children[1] = children[1] * _FAN_OUT + np.arange(children.shape[1]) % _FAN_OUT
        children = children[:, children[1] < len(levels[depth + 1].pattern)]
        for start in range(0, children.shape[1], _PROBE_BATCH_SIZE):
            pending.append((depth + 1, children[:, start : start + _PROBE_BATCH_SIZE]))


def _build_shards(
    fingerprints: DataFrame, radius: HammingRadius, shard_size: int
) -> DataFrame:
    rotated_codes = [
        struct(
            lit(rotation).alias("turn"),
            rotate_left(col("fingerprint"), rotation).alias("code"),
        )
        for rotation in radius.turns
    ]
    sorted_codes = (
        fingerprints.select(inline(array(*rotated_codes)))
        .withColumn("gray_rank", gray_rank(col("code")))
        .repartitionByRange("turn", "gray_rank")
        .sortWithinPartitions("turn", "gray_rank")
        .select("turn", "code")
    )

    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ordinals = count()
        for batch in batches:
            rotations, codes = (column.to_numpy() for column in batch.columns)
            offsets = np.union1d(
                range(0, len(codes), shard_size), np.flatnonzero(np.diff(rotations)) + 1
            )
            for offset, shard in zip(offsets, np.split(codes, offsets[1:])):
                yield pa.record_batch(
                    {
                        "turn": [rotations[offset]],
                        "partition": [TaskContext.get().partitionId()],
                        "ordinal": [next(ordinals)],
                        "all_set": [np.bitwise_and.reduce(shard)],
                        "any_set": [np.bitwise_or.reduce(shard)],
                        "codes": [shard],
                    }
                )

    return sorted_codes.mapInArrow(
        split_into_shards,
        "turn int, partition long, ordinal long, all_set long, any_set long, codes array<long>",
    )


def _find_candidate_shard_pairs(
    shards: DataFrame, shard_count: int, radius: HammingRadius, store: Materializer
) -> DataFrame:
    """Self-join the upper tree to find the shard pairs ``left <= right`` that may contain a match."""
    shifts = list(range(0, max((shard_count - 1).bit_length(), 1), _UPPER_FAN_BITS))
    nodes = store(
        shards.withColumn("shift", explode(lit(shifts)))
        .groupBy("turn", "shift", expr("shiftright(shard, shift)").alias("node"))
        .agg(bit_and("all_set").alias("all_set"), bit_or("any_set").alias("any_set"))
        .coalesce(shard_count // _ROWS_PER_TASK + 1)
    )
    roots = (
        shards.sparkSession.range(1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    pairs = roots.withColumn("turn", explode(lit(radius.turns)))
    left = col("left_child")
    right = col("right_child")
    diff_bits = left.all_set.bitwiseAND(bitwise_not(right.any_set)).bitwiseOR(
        right.all_set.bitwiseAND(bitwise_not(left.any_set))
    )
    is_candidate = (bit_count(diff_bits) <= radius.bits) & (
        shiftrightunsigned(diff_bits, 64 - radius.block_bits) == 0
    )
    for shift in reversed(shifts):
        for side, other_side in (("left", "right"), ("right", "left")):
            children = nodes.filter(col("shift") == shift).select(
                "turn",
                shiftright("node", _UPPER_FAN_BITS).alias(side),
                struct("node", "all_set", "any_set").alias(f"{side}_child"),
            )
            pairs = join_lookup(pairs, children, ["turn", side], spread_by=other_side)
        pairs = pairs.filter((left.node <= right.node) & is_candidate).select(
            "turn", left.node.alias("left"), right.node.alias("right")
        )
    return store(pairs)


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: HammingRadius
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from each matched code to its component's first code."""
    codes = np.concatenate([left, right])
    root = np.arange(len(codes))
    for query, leaf in search_tree(build_tree(right), left, radius):
        _union_components(root, query, leaf + len(left))
    is_non_root = codes != codes[root]
    return np.stack([codes[is_non_root], codes[root[is_non_root]]])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from each node to its component's smallest node."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.array(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indexes = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        _union_components(root, *node_indexes.reshape(2, -1))
        yield _to_edge_batch(np.stack([nodes, nodes[root]])[:, nodes != nodes[root]])


def _to_edge_batch(endpoints: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [endpoints.min(axis=0), endpoints.max(axis=0)], ["low", "high"]
    )


def _union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find in place, so ``root`` maps each node to its component's smallest node."""
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root[:] = root[root]

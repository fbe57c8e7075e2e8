"""Merkle inclusion proofs for manifest rows, using Octopus multiproofs (Aumasson and Endignoux, 2018).

Adjacent leaves share most of their paths to the root. The requested leaves are therefore grouped
into partitions of bounded size, and each partition requests only the nodes it cannot compute from
its own leaves. A single join fetches those nodes. Each partition then computes every node on its
paths once and expands them into the much larger per-leaf proofs without another shuffle. A verifier
with all of a partition's rows can skip the per-leaf proofs and fold the multiproof directly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, concat, expr, lit, sha2

from candlemill.llm.corpus import scratch_tables, stored
from candlemill.llm.merkle import COORDINATES, FAN_OUT, TOP_TREE, Manifest
from candlemill.operators.joins import join_lookup

PARTITION_LEAVES = 1024

Coordinate = tuple[int, int, int]
# For each level of a path, the concatenated digests of the left siblings and of the right siblings.
Proof = list[tuple[str, str]]

_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_REQUEST_SCHEMA = pa.schema(
    {
        "partition": pa.int64(),
        "tree": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
    }
)
_FOLDED_ROOT_SCHEMA = pa.schema(
    {"partition": pa.int64(), "n_leaves": pa.int64(), "folded_root": pa.string()}
)


def build_multiproofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Return the minimal set of nodes each ``partition`` of ``leaves`` needs to compute the root.

    ``leaves`` is a subset of ``manifest.leaves`` and defaults to all of them. Nodes near the root
    are hot keys requested by every partition, so the join is salted unless the node table is small
    enough to broadcast.
    """
    n_sources = manifest.n_sources
    fan_out = manifest.fan_out

    def build_requests(leaf_table: pa.Table) -> pa.Table:
        partition = leaf_table["partition"][0].as_py()
        requests = [
            dict(zip(_REQUEST_SCHEMA.names, (partition, *coordinate)))
            for tree, width, indexes in _get_partition_trees(leaf_table, n_sources)
            for coordinate in find_proof_nodes(tree, width, indexes, fan_out)
        ]
        return pa.Table.from_pylist(requests, _REQUEST_SCHEMA)

    partitioned_df = _partition_leaves(manifest, leaves, partition_leaves)
    grouped_leaves = partitioned_df.select(
        "partition", "tree", "width", "index"
    ).groupBy("partition")
    with scratch_tables() as store:
        requests = grouped_leaves.applyInArrow(
            build_requests, "partition long, tree long, level int, index long"
        )
        return stored(
            join_lookup(store(requests), manifest.nodes, COORDINATES, "partition")
        )


def build_inclusion_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Return the passthrough columns, ``leaf``, ``subroot`` and ``proof`` for each of ``leaves``.

    ``leaves`` defaults to all of the manifest's leaves. A proof has one step per level from leaf to
    root, holding the concatenated ``left`` and ``right`` sibling digests. The proof is empty for a
    single-row corpus.
    """
    n_sources = manifest.n_sources
    fan_out = manifest.fan_out

    def expand_multiproof(leaf_table: pa.Table, node_table: pa.Table) -> pa.Table:
        roots, paths = _compute_partition_proofs(
            leaf_table, node_table, n_sources, fan_out
        )
        positions = _to_tuples(leaf_table, "tree", "index")
        subroots = pa.array(roots[tree] for tree, _ in positions)
        steps = (paths[tree][n] + paths[TOP_TREE][tree] for tree, n in positions)
        proofs = pa.array(steps, _PROOF_TYPE)
        return pa.table(
            [leaf_table["carried"], leaf_table["leaf"], subroots, proofs], schema.names
        )

    partitioned_df = _partition_leaves(manifest, leaves, partition_leaves)
    null_proof = (
        lit(None).cast("array<struct<left: string, right: string>>").alias("proof")
    )
    schema = partitioned_df.select(
        "carried", "leaf", col("leaf").alias("subroot"), null_proof
    ).schema
    grouped_nodes = build_multiproofs(manifest, leaves, partition_leaves).groupBy(
        "partition"
    )
    proofs_df = (
        partitioned_df.groupBy("partition")
        .cogroup(grouped_nodes)
        .applyInArrow(expand_multiproof, schema)
    )
    return proofs_df.select("carried.*", "leaf", "subroot", "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and ``proof``. Only the original row gives the manifest root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def fold_multiproofs(
    leaves: DataFrame,
    nodes: DataFrame,
    n_sources: int,
    fan_out: int = FAN_OUT,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Recompute the root for each ``partition``, returning its ``n_leaves`` and ``folded_root``.

    No manifest is required. ``leaves`` has the schema of ``Manifest.leaves``, with each ``leaf``
    recomputed from the received row, and ``nodes`` is the output of :func:`build_multiproofs` for
    them. A modified row produces a different root. The root is null if a row or node is missing, or
    if a leaf position is null, duplicated or out of range. Empty partitions are omitted.
    """

    def compute_root(leaf_table: pa.Table, node_table: pa.Table) -> pa.Table:
        if not len(leaf_table):
            return _FOLDED_ROOT_SCHEMA.empty_table()
        root = None
        if _has_valid_leaf_positions(leaf_table, n_sources):
            with suppress(KeyError):
                root = _compute_partition_proofs(
                    leaf_table, node_table.drop_null(), n_sources, fan_out
                )[0][TOP_TREE]
        return pa.table(
            [leaf_table["partition"][:1], [len(leaf_table)], [root]],
            schema=_FOLDED_ROOT_SCHEMA,
        )

    partitioned_df = leaves.select(
        _partition_column(partition_leaves), "tree", "width", "index", "leaf"
    )
    cogrouped = partitioned_df.groupBy("partition").cogroup(nodes.groupBy("partition"))
    return cogrouped.applyInArrow(
        compute_root, "partition long, n_leaves long, folded_root string"
    )


def find_proof_nodes(
    tree: int, width: int, indexes: Collection[int], fan_out: int
) -> Iterator[Coordinate]:
    """Yield the off-path siblings needed to prove ``indexes`` in a tree with ``width`` leaves."""
    for level, path_nodes, child_ranges in _iter_path_levels(width, indexes, fan_out):
        yield from (
            (tree, level, n)
            for children in child_ranges.values()
            for n in children
            if n not in path_nodes
        )


def _partition_leaves(
    manifest: Manifest, leaves: DataFrame | None, size: int
) -> DataFrame:
    selected_leaves = manifest.leaves if leaves is None else leaves
    return selected_leaves.withColumn("partition", _partition_column(size))


def _partition_column(size: int) -> Column:
    return expr(f"position div {size}").alias("partition")


def _has_valid_leaf_positions(leaf_table: pa.Table, n_sources: int) -> bool:
    """Check that positions are non-null, unique and in range, so every leaf affects the root."""
    positions = _to_tuples(leaf_table.drop_null(), "tree", "width", "index")
    widths = {tree: width for tree, width, _ in positions}
    return len(set(positions)) == len(leaf_table) and all(
        0 <= tree < n_sources and 0 <= index < width == widths[tree]
        for tree, width, index in positions
    )


def _to_tuples(table: pa.Table, *names: str) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in names)))


def _get_partition_trees(
    leaf_table: pa.Table, n_sources: int
) -> list[tuple[int, int, list[int]]]:
    """Return ``(tree, width, leaf indexes)`` for each tree in a partition, with the top tree last."""
    by_tree = groupby(
        sorted(_to_tuples(leaf_table, "tree", "width", "index")), lambda pos: pos[:2]
    )
    source_trees = [
        (*tree, [index for *_, index in positions]) for tree, positions in by_tree
    ]
    return [*source_trees, (TOP_TREE, n_sources, [tree for tree, *_ in source_trees])]


def _iter_path_levels(
    width: int, indexes: Collection[int], fan_out: int
) -> Iterator[tuple[int, set[int], dict[int, range]]]:
    """Yield each level below the root with its path nodes and their parents' child ranges."""
    level, path_nodes = 0, set(indexes)
    while width > 1:
        parents = {index // fan_out for index in path_nodes}
        child_ranges = {
            n: range(n * fan_out, min((n + 1) * fan_out, width)) for n in parents
        }
        yield level, path_nodes, child_ranges
        level, path_nodes, width = level + 1, parents, (width - 1) // fan_out + 1


def _compute_partition_proofs(
    leaf_table: pa.Table, node_table: pa.Table, n_sources: int, fan_out: int
) -> tuple[dict[int, str], dict[int, dict[int, Proof]]]:
    """Compute the roots and leaf proofs for a partition, both keyed by tree."""
    known_digests = dict(
        zip(_to_tuples(node_table, *COORDINATES), node_table["digest"].to_pylist())
    )
    known_digests |= {
        (tree, 0, n): leaf
        for tree, n, leaf in _to_tuples(leaf_table, "tree", "index", "leaf")
    }
    roots, paths = {}, {}
    for tree, width, indexes in _get_partition_trees(leaf_table, n_sources):
        roots[tree], paths[tree] = _compute_tree_proofs(
            tree, width, indexes, fan_out, known_digests
        )
        known_digests[TOP_TREE, 0, tree] = roots[tree]
    return roots, paths


def _compute_tree_proofs(
    tree: int,
    width: int,
    indexes: Collection[int],
    fan_out: int,
    known_digests: Mapping[Coordinate, str],
) -> tuple[str, dict[int, Proof]]:
    """Compute a tree's root and the inclusion proof for each leaf in ``indexes``."""
    path_digests = {index: known_digests[tree, 0, index] for index in indexes}
    proofs = {index: [] for index in indexes}
    for level, path_nodes, child_ranges in _iter_path_levels(width, indexes, fan_out):
        parent_digests, steps = {}, {}
        for parent, children in child_ranges.items():
            digests = [
                path_digests[n] if n in path_nodes else known_digests[tree, level, n]
                for n in children
            ]
            parent_digests[parent] = sha256("".join(digests).encode()).hexdigest()
            for n in path_nodes.intersection(children):
                steps[n] = "".join(digests[: n - children.start]), "".join(
                    digests[n - children.start + 1 :]
                )
        for index, proof in proofs.items():
            proof.append(steps[index // fan_out**level])
        path_digests = parent_digests
    return path_digests[0], proofs

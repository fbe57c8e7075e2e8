"""A Merkle manifest: one root digest that commits to every row of a corpus, with a subroot per source.

Digests are SHA-256 in lowercase hex, and a parent is the hash of its children's concatenated hex
digests. Each source's leaves, sorted by ID, form a tree whose root is its ``subroot``. The
subroots, sorted by source with nulls first, form the top tree. Every group of ``fan_out``
consecutive nodes gets a parent, including a trailing group of one, until a single node remains.
See :mod:`candlemill.llm.merkle_proofs` for inclusion proofs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from candlemill.llm.corpus import PassthroughColumns, scratch_tables, stored
from candlemill.llm.ranks import with_position
from candlemill.operators.joins import join_lookup
from candlemill.sources.filesystem import escape_glob_path, publish_text, read_text

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Source trees are numbered from 0. Level 0 holds the leaves, or the subroots in the top tree.
COORDINATES = ["tree", "level", "index"]
TOP_TREE = -1


class Manifest(NamedTuple):
    """A materialized Merkle tree. ``root`` is ``None`` for an empty corpus.

    ``leaves`` holds each row's passthrough columns (``carried``), ``leaf`` digest, ``position`` in
    the corpus, ``tree``, ``index`` within that tree and the tree's ``width``. ``nodes`` holds each
    node's ``digest``, keyed by :data:`COORDINATES`.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_sources: int
    fan_out: int

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder, root last so that a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata = {
            "root": self.root,
            "n_sources": self.n_sources,
            "fan_out": self.fan_out,
        }
        publish_text(
            self.nodes.sparkSession, f"{folder}/root.json", json.dumps(metadata)
        )


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by :meth:`Manifest.save`."""
    metadata = json.loads(read_text(spark, f"{folder}/root.json"))
    tables = (
        spark.read.parquet(escape_glob_path(f"{folder}/{name}"))
        for name in ("leaves", "nodes")
    )
    return Manifest(*tables, **metadata)


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null.

    This distinguishes null from the empty string and gives distinct rows distinct hash inputs.
    """

    def encode_field(field: str | Column) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    carry: PassthroughColumns = ("doc_id",),
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash every row's ``fields`` and build the Merkle trees, one per value of ``source``.

    Every row becomes a leaf, including duplicates. Null IDs sort last and the leaf digest breaks
    ties, so the root is independent of the table's physical layout. Texts are read once and never
    shuffled. Leaves are numbered by a single range sort, which tolerates any skew across sources.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    hashed_df = docs.select(
        struct(*carry).alias("carried"),
        # Wrap the source in a struct so that null joins and sorts like any other value.
        struct(col("source").cast("string").alias("name")).alias("source"),
        col("doc_id").cast("long").alias("id"),
        leaf_digest(fields).alias("leaf"),
    )
    with scratch_tables() as store:
        ranked_df = with_position(
            store(hashed_df), ["source", asc_nulls_last("id"), "leaf"], store
        )
        source_ranges = ranked_df.groupBy("source").agg(
            F.min("position").alias("first"), count("*").alias("width")
        )
        ranked_sources = with_position(source_ranges, ["first"], store)
        trees = store(ranked_sources.withColumnRenamed("position", "tree"))
        n_sources, max_width = trees.select(
            count("*"), zeroifnull(F.max("width"))
        ).first()
        index = (col("position") - col("first")).alias("index")
        joined_df = join_lookup(ranked_df, trees, ["source"], "position")
        leaves = stored(
            joined_df.select("carried", "leaf", "position", "tree", index, "width")
        )

    source_nodes = _build_levels(
        leaves.select("tree", "index", "width", "leaf"), max_width, fan_out
    )
    subroots = source_nodes.filter(col("width") == 1).select(
        lit(TOP_TREE).cast("long"), "tree", lit(n_sources).cast("long"), "digest"
    )
    top_nodes = _build_levels(subroots, n_sources, fan_out)
    root = top_nodes.filter(col("width") == 1).select(F.max("digest")).first()[0]
    nodes = source_nodes.unionByName(top_nodes).select(*COORDINATES, "digest")
    return Manifest(leaves, nodes, root, n_sources, fan_out)


def _build_levels(leaves: DataFrame, max_width: int, fan_out: int) -> DataFrame:
    """Build trees bottom-up from ``leaves`` and return every node with its level's ``width``."""
    levels = [
        leaves.toDF("tree", "index", "width", "digest").withColumn("level", lit(0))
    ]
    children = sort_array(collect_list(struct("index", "digest")))["digest"]
    while max_width > 1:
        by_parent = (
            levels[-1]
            .filter(col("width") > 1)
            .groupBy(
                "tree",
                (col("level") + 1).alias("level"),
                expr(f"index div {fan_out}").alias("index"),
                expr(f"(width - 1) div {fan_out} + 1").alias("width"),
            )
        )
        levels.append(
            stored(by_parent.agg(sha2(array_join(children, ""), 256).alias("digest")))
        )
        max_width = (max_width - 1) // fan_out + 1
    return reduce(DataFrame.unionByName, levels)

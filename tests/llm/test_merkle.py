"""Manifests and proofs match a list-based reference implementation, and multiproofs are minimal."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from candlemill.llm.merkle import FIELDS, build_manifest, leaf_digest, load_manifest
from candlemill.llm.merkle_proofs import (
    fold_multiproofs,
    fold_proof,
    build_inclusion_proofs,
    find_proof_nodes,
    build_multiproofs,
)
from tests.llm.plain_merkle import COLUMNS, digest, hash_leaf, reference_manifest
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import records, override_spark_conf

# The last two sources would sort in the opposite order under UTF-16.
SOURCE_SIZES = {None: 17, "": 1, "hot": 257, "Z": 16, "a": 2, "￮": 3, "😀": 33}
SOURCES = [name for name, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    *(
        (n * 37 % 1009 - 50, source, "en", n, generate_text(n, 3))
        for n, source in enumerate(SOURCES)
    ),
    *(
        (2000 + n, f"odd{n}", None, None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(7, "a", "en", 4, "twin")] * 2,
    (7, "a", "en", 5, "other"),
    (None, "a", "en", 2_000_000, "x" * 2_000_000),
    (None, None, None, None, None),
]


def table(spark, rows, partitions=3):
    return spark.createDataFrame(rows, COLUMNS).repartition(partitions)


def to_multiset(rows):
    return sorted(map(repr, rows))


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(table(spark, ROWS))


def test_leaf_digest_length_prefixes_fields(spark):
    leaf = table(spark, [(12, None, "", -3, "é:")]).select(leaf_digest()).first()[0]
    assert leaf == digest("2:12", "-", "0:", "2:-3", "3:é:")


@pytest.mark.parametrize("partition_leaves", [1, 23, 1024])
def test_inclusion_proofs_match_reference(manifest, partition_leaves):
    root, expected = reference_manifest(ROWS)
    assert manifest.root == root
    assert to_multiset(
        records(build_inclusion_proofs(manifest, None, partition_leaves))
    ) == to_multiset(expected)


def test_binary_tree_is_independent_of_row_order_partitioning_and_extra_columns(spark):
    root, expected = reference_manifest(ROWS, fan_out=2)
    with (
        override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_spark_conf(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        manifest = build_manifest(
            with_conflicting_columns(table(spark, ROWS[::-1], 7)), fan_out=2
        )
        assert to_multiset(
            records(build_inclusion_proofs(manifest, None, 50))
        ) == to_multiset(expected)
    assert manifest.root == root


def test_builds_proofs_for_leaf_subset_from_saved_manifest(spark, manifest, tmp_path):
    manifest.save(f"{tmp_path}/v[1]")
    loaded = load_manifest(spark, f"{tmp_path}/v[1]")
    subset_df = loaded.leaves.filter(col("carried.doc_id") % 11 == 0)
    expected = [
        row
        for row in reference_manifest(ROWS)[1]
        if row["doc_id"] in range(-55, 3000, 11)
    ]
    assert to_multiset(
        records(build_inclusion_proofs(loaded, subset_df, 100))
    ) == to_multiset(expected)


def test_multiproofs_omit_nodes_derivable_within_partition(spark):
    manifest = build_manifest(table(spark, [(n, "a", "en", 0, "") for n in range(256)]))
    assert build_multiproofs(manifest).count() == 0
    proof_nodes = (
        build_multiproofs(manifest, None, 128)
        .select("partition", "level", "index")
        .collect()
    )
    assert sorted(proof_nodes) == sorted(
        (int(index < 8), 1, index) for index in range(16)
    )


@given(st.integers(2, 5), st.sets(st.integers(0, 99), min_size=1), st.integers(0, 30))
def test_proof_nodes_are_minimal_exact_cover_of_other_leaves(
    fan_out, known_leaves, n_trailing
):
    width = max(known_leaves) + 1 + n_trailing

    def leaf_range(level, index):
        return range(width)[index * fan_out**level : (index + 1) * fan_out**level]

    proof_nodes = [
        node[1:] for node in find_proof_nodes(0, width, known_leaves, fan_out)
    ]
    assert sorted(
        [*known_leaves, *(leaf for node in proof_nodes for leaf in leaf_range(*node))]
    ) == [*range(width)]
    assert all(
        known_leaves.intersection(leaf_range(level + 1, index // fan_out))
        for level, index in proof_nodes
    )


@pytest.mark.parametrize("field", [None, *FIELDS])
def test_changing_any_field_changes_root(spark, manifest, field):
    row_df = table(spark, ROWS[100:101])
    claimed_leaf = (
        (row_df.withColumn(field, lit(None)) if field else row_df)
        .select(leaf_digest())
        .first()
    )
    proof_df = build_inclusion_proofs(
        manifest, manifest.leaves.filter(col("leaf") == hash_leaf(ROWS[100]))
    )
    computed_root = proof_df.select(
        fold_proof(lit(claimed_leaf[0]), col("proof"))
    ).first()[0]
    assert (computed_root == manifest.root) == (field is None)


def test_root_is_leaf_digest_for_single_row_and_none_for_empty_input(spark):
    single_row_manifest = build_manifest(table(spark, [(None,) * 5]))
    leaf = digest("-----")
    assert single_row_manifest.root == leaf
    assert build_inclusion_proofs(single_row_manifest).collect() == [
        (None, leaf, leaf, [])
    ]
    empty_manifest = build_manifest(table(spark, []))
    assert (empty_manifest.root, build_inclusion_proofs(empty_manifest).collect()) == (
        None,
        [],
    )


def test_multiproofs_identify_tampered_partitions(spark, manifest):
    sent_df = manifest.leaves.filter(col("position") % 3 > 0)
    nodes_df = build_multiproofs(manifest, sent_df, 30)
    received = {row["position"]: row for row in records(sent_df)}
    # Simulate tampering with one leaf in each of partitions 1 to 7.
    forged = {"leaf": digest("forged")}
    received[31] |= forged
    received[61] |= {"leaf": None}
    del received[91]
    injected = [
        received[121] | forged,
        received[151] | forged | {"index": 10**6},
        received[181] | forged | {"width": 1, "index": 0},
        received[211] | forged | {"tree": manifest.n_sources},
    ]
    schema = "position long, tree long, width long, index long, leaf string"
    leaves_df = spark.createDataFrame([*injected, *received.values()], schema)
    results = fold_multiproofs(
        leaves_df, nodes_df, manifest.n_sources, partition_leaves=30
    ).collect()
    failed = {
        partition: root for partition, _, root in results if root != manifest.root
    }
    assert failed.pop(1) and failed == dict.fromkeys(range(2, 8))
    assert (
        sum(row.n_leaves for row in results) == leaves_df.count() and len(results) > 10
    )
    assert fold_multiproofs(leaves_df.limit(0), nodes_df, manifest.n_sources).isEmpty()

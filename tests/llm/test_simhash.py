import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft

from candlemill.llm import gray_index, queries
from candlemill.llm.corpus import scratch_tables
from candlemill.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support import column


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_fingerprints(fingerprints, max_distance=2):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(count, seed):
    """Generate chains of codes a few bits apart around random, all-zero and all-one centres."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 5))]
    while len(codes) < count:
        code = rng.choice(codes[:3] if rng.random() < 0.4 else codes)
        codes.append(
            code ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(codes, np.uint64))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "A b C a b c", generate_text(1, 40_000)],
    ids=lambda _: "",
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes = spark.range(256).select(shiftleft("id", 56).alias("code"))
    ordered = column(
        codes.withColumn("rank", gray_index.gray_rank(col("code"))), "code", "rank"
    )
    assert [code % 2**64 >> 56 for code in ordered] == [n ^ n >> 1 for n in range(256)]


def test_each_leaf_bit_is_stored_in_exactly_one_node_on_its_path():
    codes = generate_clustered_fingerprints(100, seed=1)
    levels = gray_index.build_tree(codes)[::-1]
    for leaf, code in enumerate(codes.tolist()):
        path = [(level, leaf // 4**height) for height, level in enumerate(levels)]
        assert sum(int(level.mask[node]) for level, node in path) == 2**64 - 1
        assert (
            sum(int(level.mask[node] & level.pattern[node]) for level, node in path)
            == code
        )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 50), (2, 7), (2, 10_000), (3, 40)]
)
def test_index_components_match_brute_force(spark, distance, shard_size):
    codes = generate_clustered_fingerprints(600, seed=distance).view(np.int64).tolist()
    df = spark.createDataFrame([(code,) for code in codes], "fingerprint long")
    with scratch_tables() as store:
        edges = gray_index.find_near_duplicate_edges(
            df, distance, store, shard_size
        ).collect()
    assert reference_connected_components(codes, edges) == cluster_fingerprints(
        dict(zip(codes, codes)), distance
    )
    assert len(edges) < 10 * len(codes)


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = generate_text(1, 4_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{long_text} {generate_text(n, n)}" for n in range(30)),
        *[generate_text(2, 50)] * 40,
    ]
    fingerprints = dict(enumerate(map(reference_simhash, texts)))
    expected = cluster_fingerprints(fingerprints)
    assert any(
        fingerprints[node] != fingerprints[root] for node, root in expected.items()
    )
    docs = documents(spark, texts)
    assert collect_sorted_by_id(near_duplicate_groups(docs), "component_id") == list(
        expected.values()
    )
    assert collect_sorted_by_id(drop_near_duplicates(docs), "doc_id") == sorted(
        set(expected.values())
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 30) for seed in range(3))
    docs = documents(
        spark, [(5, text_a), (5, text_a), (None, text_a), (5, text_b), (None, text_c)]
    )
    groups = sorted(
        near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str
    )
    assert groups == [(5, 5), (5, 5), (5, 5), (None, 5), (None, None)]
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 3 and set(deduplicated) == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
    }


def test_simhash_groups_query_matches_reference_on_sample_data(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert collect_sorted_by_id(queries.simhash_groups(spark, data_dir)) == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
        }
        for doc_id, root in cluster_fingerprints(fingerprints).items()
    ]

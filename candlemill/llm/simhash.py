"""Detect near-duplicate documents, whose SimHash fingerprints differ in only a few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, lit, pmod, struct

from candlemill.execution import shuffle_partitions
from candlemill.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    map_texts,
    scratch_tables,
    stored,
    row_struct,
)
from candlemill.llm.gray_index import SHARD_SIZE, find_near_duplicate_edges
from candlemill.operators.graphs import find_connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingle hashes. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as one shingle,
    and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component; it is null only if all its ids are null. Null
    texts and texts without words have fingerprint 0 and are linked like any other. Repeated rows
    count as duplicates. Fingerprints are deduplicated before the search, so the number of exact
    duplicates does not affect it.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    salted = clusters.withColumn("lane", _lane(clusters, "fingerprint"))
    component_ids = salted.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id"),
        collect_set("lane").alias("lanes"),
    )
    components = salted.join(_explode_lanes(component_ids), ["root", "lane"])
    joined = fingerprints.join(_explode_lanes(components), ["fingerprint", "lane"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the first document of each group in :func:`near_duplicate_groups`, with all its columns.

    Exactly one row is kept per group, even if that document's row is duplicated.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    representatives = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    retained_docs = docs.select(*doc_key_columns(), row_struct()).join(
        representatives, DOC_KEY, "left_semi"
    )
    return retained_docs.dropDuplicates(DOC_KEY).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts]]

    passthrough = ["doc_id", *doc_key_columns(), _lane(docs, "doc_id").alias("lane")]
    return stored(map_texts(docs, fingerprint_batch, "fingerprint long", passthrough))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``first`` document, ``lanes`` and cluster ``root``."""
    with scratch_tables() as materialize:
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        salts = collect_set("lane").alias("lanes")
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(first_doc, salts)
        )
        roots = find_connected_components(
            find_near_duplicate_edges(distinct, max_distance, materialize, shard_size)
        )
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return stored(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _lane(df: DataFrame, column: str) -> Column:
    """Return a salt that spreads the rows of a large group across join partitions."""
    return pmod(F.hash(column), lit(shuffle_partitions(df)))


def _explode_lanes(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", explode("lanes")).drop("lanes")

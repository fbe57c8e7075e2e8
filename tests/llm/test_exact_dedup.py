"""Test exact deduplication against a dict keyed by full text, and that value ids are dense ranks."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, lower, substring

from candlemill.llm import queries
from candlemill.llm.corpus import stored
from candlemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from candlemill.llm.ranks import with_value_ids, with_position
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import override_spark_conf


def remove_whitespace(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def reference_duplicate_groups(rows):
    """Return a multiset of (document id, retained id, group size, is retained) tuples."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups[remove_whitespace(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def collect_duplicate_groups(spark, rows, **options):
    return Counter(
        map(tuple, find_exact_duplicates(documents(spark, rows), **options).collect())
    )


@pytest.fixture
def many_ranges(spark):
    with (
        override_spark_conf(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_spark_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield


@pytest.mark.parametrize("leads", [1, 3, 40, 256])
def test_value_ids_are_dense_ranks_despite_sort_prefix_collisions(
    spark, many_ranges, leads
):
    rng = random.Random(leads)
    values = [bytes([rng.randrange(256), rng.randrange(2)]) for _ in range(600)] + [
        b"hot"
    ] * 400
    df = spark.createDataFrame(enumerate(values), "n int, value binary").repartition(16)
    sort_prefix = conv(F.hex(substring("value", 1, 1)), 16, 10).cast("long") % leads
    sorted_values = sorted(set(values), key=lambda value: (value[0] % leads, value))
    assert sorted(with_value_ids(df, stored, sort_prefix).collect()) == [
        (n, sorted_values.index(value)) for n, value in enumerate(values)
    ]


def test_identical_values_do_not_skew_range_partitions(spark, many_ranges):
    tables = []

    def materialize(df):
        tables.append(stored(df))
        return tables[-1]

    df = spark.range(0, 3200, 1, 32).select("id", lit(b"same").alias("value"))
    assert with_value_ids(df, materialize).select("name").distinct().collect() == [(0,)]
    positions = with_position(df, ["value"], materialize).select("position").collect()
    assert sorted(position for (position,) in positions) == list(range(3200))
    for table in tables:
        rows_per_file = table.groupBy("_metadata.file_name").count().collect()
        assert max(row_count for _, row_count in rows_per_file) < 800


@pytest.mark.parametrize("block_bytes", [1, 2, 3])
def test_distinguishes_all_short_texts(spark, many_ranges, block_bytes):
    texts = [
        "".join(chars) for length in range(8) for chars in product("a\0", repeat=length)
    ]
    rows = list(enumerate([*texts, *(" ".join(text) for text in texts[::3])]))
    assert collect_duplicate_groups(
        spark, rows, block_bytes=block_bytes
    ) == reference_duplicate_groups(rows)


def test_handles_edge_case_texts_and_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (90, "a\xa0"),
        (91, "é "),
        (92, "é\n"),
        (93, "one\x1ctwo"),
    ]
    rows += [
        (None, "t i e"),
        (95, "t i e"),
        (None, "only"),
        (96, "twin"),
        (96, "twin"),
        (96, "b"),
    ]
    assert collect_duplicate_groups(
        spark, rows, block_bytes=64
    ) == reference_duplicate_groups(rows)


def test_distinguishes_long_texts_differing_by_one_byte(spark):
    text = generate_text(1, 40_000)
    texts = [
        text,
        text.replace(" ", "\n\t"),
        f"{text}.",
        f"{text[:99_999]}#{text[100_000:]}",
    ]
    rows = list(enumerate([*texts, "-" * 2**18, "-" * (2**18 - 1), "- " * 2**18]))
    assert collect_duplicate_groups(spark, rows) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "AB"),
        (4, None),
        (5, ""),
        (6, "twin"),
        (6, "twin"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert (deduped_df.dtypes, collect_sorted_by_id(deduped_df, "doc_id")) == (
        docs.dtypes,
        [2, 3, 4, 6],
    )
    assert collect_sorted_by_id(
        drop_exact_duplicates(docs, lower("text")), "doc_id"
    ) == [1, 2, 4, 6]


def test_report_matches_reference_on_sample_corpus(spark, data_root):
    sf_dir, texts = load_sample_texts(data_root)
    report = queries.exact_duplicates(spark, sf_dir).collect()
    assert Counter(row[:4] for row in report) == reference_duplicate_groups(
        texts.items()
    )
    for row in report:
        assert (
            row.text_sha256
            == sha256(remove_whitespace(texts[row.doc_id]).encode()).hexdigest()
        )

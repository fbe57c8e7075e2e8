"""Exact deduplication by block naming (Karp, Miller, Rosenberg, 1972) instead of hash comparison.

Texts are split into fixed-size blocks, and a sort assigns each distinct block an integer ID (its
``name``). Each round then assigns IDs to pairs of adjacent IDs in the same way, halving every text
until it is reduced to a single ID. Two texts finish in the same round with the same ID if and only
if they are equal. Text bytes are shuffled once, and no row is larger than a block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from candlemill.llm.corpus import (
    DOC_KEY,
    PassthroughColumns,
    Materializer,
    doc_key_columns,
    scratch_tables,
    stored,
    row_struct,
    text_or_empty,
)
from candlemill.llm.ranks import with_value_ids
from candlemill.operators.joins import join_lookup

BLOCK_BYTES = 1024
WHITESPACE = " \t\n\v\f\r"

_TEXT_KEY = ["round", "name"]


def remove_whitespace() -> Column:
    """Remove ASCII whitespace from ``text``, treating null as the empty string."""
    return reduce(replace, map(lit, WHITESPACE), text_or_empty())


def find_exact_duplicates(
    docs: DataFrame,
    compared: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns with its ``keep_id``, ``group_size`` and ``kept`` flag.

    Rows are duplicates if their ``compared`` text is equal. It defaults to
    :func:`remove_whitespace`, so null, empty and blank texts form one group. Exactly one row per
    group is kept, even among identical rows: the one with the most characters in ``text``, with
    ties broken by smallest ID (nulls last). Arbitrarily skewed group sizes are supported.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    compared = remove_whitespace() if compared is None else coalesce(compared, lit(""))
    metadata = docs.select(
        struct(*carry).alias("carried"),
        *doc_key_columns(),
        struct(
            (-length(text_or_empty())).alias("shortness"),
            *doc_key_columns(),
            monotonically_increasing_id().alias("row_no"),
            col("doc_id"),
        ).alias("claim"),
    )
    with scratch_tables() as store:
        text_ids = _assign_text_ids(_blocks(docs, compared, block_bytes), store)
        keyed_docs = store(store(metadata).join(text_ids, DOC_KEY))
        groups = keyed_docs.groupBy(*_TEXT_KEY).agg(
            count("*").alias("group_size"), F.min("claim").alias("best")
        )
        duplicate_groups = store(groups.filter(col("group_size") > 1))
        canonical = coalesce("best", "claim")
        return stored(
            join_lookup(
                keyed_docs, duplicate_groups, _TEXT_KEY, "claim", "left"
            ).select(
                "carried.*",
                canonical["doc_id"].alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (canonical["row_no"] == col("claim.row_no")).alias("kept"),
            )
        )


def drop_exact_duplicates(docs: DataFrame, compared: Column | None = None) -> DataFrame:
    """Deduplicate ``docs`` with :func:`find_exact_duplicates`, preserving all columns."""
    kept_keys = (
        find_exact_duplicates(docs, compared, carry=doc_key_columns())
        .filter("kept")
        .select(*DOC_KEY)
    )
    wrapped_df = docs.select(row_struct(), *doc_key_columns()).dropDuplicates(DOC_KEY)
    return wrapped_df.join(kept_keys, DOC_KEY, "left_semi").select("row.*")


def _blocks(docs: DataFrame, compared: Column, block_bytes: int) -> DataFrame:
    """Split each text into one row per block. An empty text produces a single block.

    ``value`` holds the block's bytes, ``place`` its index and ``last`` the text's final block index.
    """
    texts = docs.select(*doc_key_columns(), compared.cast("binary").alias("data"))
    sized_texts = texts.withColumn(
        "last", expr(f"int(greatest(length(data) - 1, 0) div {block_bytes})")
    )
    indexes = sequence(lit(0), "last")
    blocks = transform(
        indexes, lambda i: substring("data", i * block_bytes + 1, block_bytes)
    )
    return sized_texts.select(
        *DOC_KEY, "last", posexplode(blocks).alias("place", "value")
    )


def _assign_text_ids(blocks: DataFrame, store: Materializer) -> DataFrame:
    """Reduce each document to one ID (``name``) and record the ``round`` in which it finished."""
    left, right = (
        F.max(when(col("place") % 2 == side, col("name"))) for side in (0, 1)
    )
    # An unpaired trailing ID has no comma, so it cannot collide with a pair.
    pair = concat_ws(",", left, right).cast("binary").alias("value")
    parent_indexes = [shiftright(name, 1).alias(name) for name in ("last", "place")]
    rounds = [with_value_ids(blocks, store)]
    (max_block_index,) = rounds[0].select(zeroifnull(F.max("last"))).first()
    for _ in range(max_block_index.bit_length()):
        pairs = (
            rounds[-1]
            .filter(col("last") > 0)
            .groupBy(*DOC_KEY, *parent_indexes)
            .agg(pair)
        )
        rounds.append(with_value_ids(pairs, store))
    numbered_rounds = (df.withColumn("round", lit(i)) for i, df in enumerate(rounds))
    text_ids = reduce(DataFrame.unionByName, numbered_rounds).filter(col("last") == 0)
    return text_ids.select(*DOC_KEY, *_TEXT_KEY).distinct()

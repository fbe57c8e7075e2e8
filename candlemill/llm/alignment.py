"""Align two tokenizations of a corpus to transfer labels, logits or embeddings between them.

Two tokens are linked if their byte spans overlap. A group ends at each shared token boundary, so it
is a minimal pair of token sequences covering the same bytes. Every text is prefixed with a space
for both tokenizers.

Each task concatenates a batch of texts and splits a single merge into segments of equal work
(:mod:`candlemill.llm.merge_path`), so the cost per token is independent of text length and tokens
are never shuffled. Null and duplicate ids pass through, and a duplicate row's links count twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    zeroifnull,
)

from candlemill.llm.corpus import (
    PassthroughColumns,
    map_column,
    map_texts,
    slice_batch,
    stored,
)
from candlemill.llm.merge_path import PIECE_STEPS, Overlaps, find_overlaps
from candlemill.llm.spellers import TokenizerAdapter

MAX_COMMON_PAIRS = 1 << 20

_IDS = ("a_ids", "b_ids")
_LINK_FIELDS = ("group", "a_index", "b_index", "a_id", "b_id", "start", "end")
# Separators in ``groups``: between ids, between sides A and B, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class _TokenBatch(NamedTuple):
    """One tokenizer's concatenated tokens. Text ``n`` has tokens ``first[n]:first[n + 1]``."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class _AlignedBatch(NamedTuple):
    """Both tokenizations of a batch of texts, and the links between them."""

    a: _TokenBatch
    b: _TokenBatch
    links: Overlaps

    @property
    def first_link(self) -> np.ndarray:
        return np.searchsorted(self.links.a, self.a.first).astype(np.int32)

    @property
    def id_pairs(self) -> np.ndarray:
        return (
            self.a.ids[self.links.a].astype(np.int64) << 32 | self.b.ids[self.links.b]
        )

    def totals(self, link_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            link_values, dtype=np.int64, include_initial=True
        )
        return np.diff(prefix_sums[self.first_link])


class TokenizerPair(NamedTuple):
    """The tokenizers to align. ``piece_steps`` sizes merge segments and does not affect results."""

    a: TokenizerAdapter
    b: TokenizerAdapter
    piece_steps: int = PIECE_STEPS

    def merge(self, a_ids: pa.BinaryArray, b_ids: pa.BinaryArray) -> _AlignedBatch:
        """Unpack and concatenate the token ids of a batch, then link overlapping tokens."""
        a = _unpack_tokens(self.a, a_ids)
        b = _unpack_tokens(self.b, b_ids)
        return _AlignedBatch(a, b, find_overlaps(a.ends, b.ends, self.piece_steps))


def align(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    passthrough: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens.

    Returns ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``a_ids`` and ``b_ids``.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``a_ids`` and ``b_ids`` are packed as
    each tokenizer's ``id_type``. A text that is null or empty, or that either tokenizer cannot
    encode losslessly, has no tokens on either side. The other functions take this result as
    input; materialize it before reuse to avoid encoding the texts again.
    """

    def kernel(texts: list[bytes]) -> Iterable:
        prefixed = [b" " + text for text in texts]
        encoded = zip(texts, tokenizers.a.spell(prefixed), tokenizers.b.spell(prefixed))
        valid_ids = (ids if text and all(ids) else (b"", b"") for text, *ids in encoded)
        packed_ids = [pa.array(side, pa.binary()) for side in zip(*valid_ids)]
        alignment = tokenizers.merge(*packed_ids)
        n_a = np.diff(alignment.a.first)
        n_b = np.diff(alignment.b.first)
        n_groups = alignment.totals(alignment.links.closes)
        n_links = np.diff(alignment.first_link)
        return n_a, n_b, n_groups, n_links, _format_groups(alignment), *packed_ids

    count_schema = "n_a long, n_b long, n_groups long, n_links long"
    return map_texts(
        docs,
        kernel,
        f"{count_schema}, groups string, a_ids binary, b_ids binary",
        passthrough,
    )


def list_links(
    aligned_df: DataFrame,
    tokenizers: TokenizerPair,
    passthrough: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return one row per link with its ``group``, token indexes and ids, and shared byte span.

    Indexes and offsets are zero-based within each document. ``start`` and ``end`` (exclusive)
    account for the prefix space.
    """

    def kernel(ids: pa.StructArray) -> Iterable:
        alignment = a, b, links = tokenizers.merge(*ids.flatten())
        doc_first_link = np.repeat(
            alignment.first_link[:-1], np.diff(alignment.first_link)
        )
        end = np.minimum(a.ends[links.a], b.ends[links.b])
        start = np.insert(end, 0, 0)[:-1]
        indexes = [
            values - values[doc_first_link]
            for values in (links.group, links.a, links.b)
        ]
        offsets = start - start[doc_first_link], end - start[doc_first_link]
        fields = [*indexes, a.ids[links.a], b.ids[links.b], *offsets]
        rows = pa.StructArray.from_arrays(list(map(np.int32, fields)), _LINK_FIELDS)
        return [pa.ListArray.from_arrays(alignment.first_link, rows)]

    link_schema = ", ".join(f"`{name}`: int" for name in _LINK_FIELDS)
    links_df = map_column(
        aligned_df,
        struct(*_IDS),
        kernel,
        f"links array<struct<{link_schema}>>",
        passthrough,
    )
    return links_df.select(*links_df.columns[:-1], inline("links"))


def count_links(aligned_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count links by ``a_id`` and ``b_id``. ``is_best`` flags the highest ``count`` per ``b_id``.

    Pairs are pre-aggregated before the shuffle. A's vocabulary size bounds the rows per ``b_id``.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                pairs = tokenizers.merge(*batch_slice.columns).id_pairs
                yield pa.record_batch(list(np.unique_counts(pairs)), ["pair", "count"])

    partial_counts_df = aligned_df.select(*_IDS).mapInArrow(
        count_pairs, "pair long, count long"
    )
    counts_df = partial_counts_df.groupBy(
        shiftright("pair", 32).cast("int").alias("a_id"),
        col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"),
    ).agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return stored(counts_df.withColumn("is_best", col("count") == max_count))


def score_links(
    aligned_df: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    max_common: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Replace the token ids with ``n_best`` and ``count_sum``, summing ``counts`` over the links.

    Pairs that each account for over ``1 / max_common`` of all links are broadcast; there are
    always fewer than ``max_common`` of them. The remaining pairs are joined, so the join has no
    hot keys. Pairs missing from ``counts`` contribute zero.
    """
    pair_key = shiftleft(col("a_id").cast("long"), 32) + col("b_id")
    pair_counts_df = counts.select(pair_key.alias("pair"), "count", "is_best")
    total = pair_counts_df.select(F.sum("count")).first()[0] or 0
    common_pdf = (
        pair_counts_df.where(col("count") > total // max_common).toArrow().to_pandas()
    )
    scored_df = _score_common(aligned_df, tokenizers, common_pdf)
    indexed_df = stored(scored_df.withColumn("row_no", monotonically_increasing_id()))
    rare_scores_df = (
        indexed_df.select("row_no", explode("rare").alias("pair"))
        .join(pair_counts_df, "pair")
        .groupBy("row_no")
        .agg(count_if("is_best").alias("rare_best"), F.sum("count").alias("rare_sum"))
    )
    return indexed_df.join(rare_scores_df, "row_no", "left").select(
        "carried.*",
        (col("common_best") + zeroifnull("rare_best")).alias("n_best"),
        (col("common_sum") + zeroifnull("rare_sum")).alias("count_sum"),
    )


def _score_common(
    aligned_df: DataFrame, tokenizers: TokenizerPair, common_pdf: pd.DataFrame
) -> DataFrame:
    """Sum each row's scores for pairs in ``common_pdf`` and list unmatched pairs in ``rare``."""
    # Append a zero sentinel so that unmatched pairs (index -1) contribute nothing.
    values = (np.append(common_pdf[name], 0) for name in ("is_best", "count"))
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        (pd.Index(common_pdf["pair"]), *values)
    )

    def kernel(ids: pa.StructArray) -> Iterable:
        index, is_best, count = lookup.value
        alignment = tokenizers.merge(*ids.flatten())
        pairs = alignment.id_pairs
        positions = index.get_indexer(pairs)
        rare_indexes = np.flatnonzero(positions < 0)
        rare_pairs = pa.ListArray.from_arrays(
            np.searchsorted(rare_indexes, alignment.first_link), pairs[rare_indexes]
        )
        return (
            alignment.totals(is_best[positions]),
            alignment.totals(count[positions]),
            rare_pairs,
        )

    passthrough = struct("*").dropFields(*_IDS).alias("carried")
    output_schema = "common_best long, common_sum long, rare array<long>"
    return map_column(aligned_df, struct(*_IDS), kernel, output_schema, [passthrough])


def _unpack_tokens(
    tokenizer: TokenizerAdapter, packed_ids: pa.BinaryArray
) -> _TokenBatch:
    ids = np.frombuffer(b"".join(packed_ids.to_pylist()), tokenizer.id_type)
    token_counts = pc.binary_length(packed_ids).to_numpy() // ids.itemsize
    doc_offsets = np.cumulative_sum(token_counts, dtype=np.int32, include_initial=True)
    return _TokenBatch(ids, tokenizer.ends(ids), doc_offsets)


@cache
def _build_id_strings(bits: int) -> pa.StringArray:
    """Build a lookup table of every ``bits``-bit id in decimal, once with each separator."""
    ids, sep_codes = np.divmod(np.arange(len(_SEPARATORS) << bits), len(_SEPARATORS))
    return pc.binary_join_element_wise(
        pc.cast(ids, pa.string()), pc.take(_SEPARATORS, sep_codes), ""
    )


def _format_groups(alignment: _AlignedBatch) -> pa.StringArray:
    a, b, links = alignment
    a_last = links.a[links.closes]
    b_last = links.b[links.closes]
    side_sizes = np.stack(
        [np.diff(last, prepend=np.int32(-1)) for last in (a_last, b_last)], 1
    )
    is_a = np.repeat(np.tile([True, False], len(a_last)), side_sizes.ravel())
    ids = np.empty(len(is_a), np.int32)
    ids[is_a], ids[~is_a] = a.ids, b.ids
    id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length())

    group_last = a_last + b_last + 1
    offsets = a.first + b.first
    sep_codes = np.zeros(len(ids), np.int8)
    sep_codes[group_last - side_sizes[:, 1]] = _SEPARATORS.index("|")
    sep_codes[group_last] = _SEPARATORS.index(";")
    sep_codes[offsets[offsets > 0] - 1] = _SEPARATORS.index("")
    parts = pa.ListArray.from_arrays(
        offsets, id_strings.take(ids * len(_SEPARATORS) + sep_codes)
    )
    return pc.binary_join(parts, "")

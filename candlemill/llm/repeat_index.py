"""Index all maximal repeats in a corpus, and their occurrences, with one sparse suffix array.

A maximal repeat is left-maximal, and so are its first ``min_bytes``. The segment scan finds these
windows, called seeds. Only suffixes that start at a seed are sorted, but they are compared in full.
Each text is split into phrases that run from one seed to the end of the next. No phrase that has a
successor is a prefix of another (Boucher et al., 2019), so suffixes can be compared by their phrase
ranks. Each iteration ranks eight times as many phrases at once, and only the first shuffles text
bytes. A suffix is no longer sorted once its slot (its index in the suffix array) is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from candlemill.llm.corpus import (
    DOC_KEY,
    NULL_ID_RANK,
    MAX_SLICE_BYTES,
    Materializer,
    doc_key_columns,
    scratch_tables,
    stored,
    text_or_empty,
)
from candlemill.llm.neighbours import range_minima, with_neighbour_stats
from candlemill.llm.repeats import MIN_BYTES, find_repeat_starts
from candlemill.llm.segments import ANCHOR_SKEW_THRESHOLD, LOCATION
from candlemill.llm.suffix_arrays import TEXT_START
from candlemill.operators.joins import join_lookup
from candlemill.operators.series import Series

BLOCK_SLOTS = 50_000

_FAN_IN = 8
_BITMAP_WORDS = 1 << 19
# A suffix is identified by its text number and its phrase count.
_SUFFIX_KEY = ["text_no", "phrases"]
_REVERSE_PHRASE_SERIES = Series(("text_no",), ("phrases",))
# A match length is encoded as whole phrases * _PHRASE_UNIT + matching bytes of the next phrase.
_PHRASE_UNIT = 1 << 32


class RepeatIndex(NamedTuple):
    """The suffix array and its LCP interval tree. Neither has more rows than there are seeds.

    ``suffixes`` holds the ``doc_id`` and ``start`` for each ``slot``. Each row of ``groups`` is a
    repeat of ``length`` bytes that occupies ``n_occurrences`` slots starting at ``first_slot``.
    """

    suffixes: DataFrame
    groups: DataFrame


def index_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    skew_threshold: int = ANCHOR_SKEW_THRESHOLD,
    block_slots: int = BLOCK_SLOTS,
) -> RepeatIndex:
    """Index every maximal repeat of at least ``min_bytes``.

    A repeat is maximal if extending it would lose an occurrence. Texts are read as UTF-8. Repeats
    can nest and overlap, but never cross documents. Null and short texts produce no rows, and rows
    with the same ID and text count as one document. Tasks scan ``block_slots`` suffixes at a time,
    so a repeat may occur in any fraction of the documents.
    """
    with scratch_tables("zstd") as materialize:
        texts = materialize(
            _group_seeds_by_text(
                find_repeat_starts(docs, min_bytes, skew_threshold, materialize)
            )
        )
        phrases = with_neighbour_stats(
            _extract_phrases(texts, docs, min_bytes), "text_no", materialize, min_bytes
        )
        (n_slots,) = texts.select(zeroifnull(F.sum(size("starts")))).first()
        resolved = materialize(
            _resolve_byte_positions(
                _sort_suffixes(phrases, n_slots, materialize), texts, phrases
            )
        )
        doc_id = nullif("doc_rank", lit(NULL_ID_RANK)).alias("doc_id")
        suffixes = resolved.filter("start IS NOT NULL").select(
            "slot", doc_id, *LOCATION
        )
        return RepeatIndex(
            stored(suffixes),
            stored(_build_interval_tree(resolved, block_slots, materialize)),
        )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    skew_threshold: int = ANCHOR_SKEW_THRESHOLD,
    block_slots: int = BLOCK_SLOTS,
) -> DataFrame:
    """Expand the result of :func:`index_repeats` to one row per occurrence of each group.

    Returns ``group_id``, ``length``, ``n_occurrences``, ``doc_id``, ``start`` and ``is_first``.
    Nested repeats can make this far larger than the index: a run of ``n`` equal bytes gives about
    ``n ** 2 / 2`` rows.
    """
    suffixes, groups = index_repeats(docs, min_bytes, skew_threshold, block_slots)
    slots = sequence("first_slot", col("first_slot") + col("n_occurrences") - 1)
    occurrences = stored(
        groups.withColumn("slot", explode(slots)).join(suffixes, "slot")
    )
    first_occurrences = stored(
        occurrences.groupBy("group_id").agg(F.min(_place()).alias("first"))
    )
    is_first = (_place() == col("first")).alias("is_first")
    return join_lookup(occurrences, first_occurrences, ["group_id"], "slot").select(
        "group_id", "length", "n_occurrences", "doc_id", "start", is_first
    )


def _place() -> Column:
    return struct(*LOCATION)


def _group_seeds_by_text(seeds: DataFrame) -> DataFrame:
    """Collect each text's seed ``starts`` and ``lefts``; assign ``text_no`` in document order."""
    sorted_seeds = sort_array(collect_set(struct("start", "left"))).alias("seeds")
    seeds_by_text = (
        seeds.groupBy(*DOC_KEY)
        .agg(sorted_seeds)
        .select(
            *DOC_KEY,
            col("seeds.start").alias("starts"),
            col("seeds.left").alias("lefts"),
        )
    )
    return seeds_by_text.orderBy(*DOC_KEY).withColumn(
        "text_no", monotonically_increasing_id()
    )


def _extract_phrases(texts: DataFrame, docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each suffix's first phrase as ``value``, with the text's ``size`` on its last one."""
    column_names = [*_SUFFIX_KEY, "size", "value"]

    def split_into_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (record for batch in batches for record in zip(*batch.columns)):
            text_no, starts, data = (value.as_py() for value in record)
            ends = [*(start + min_bytes for start in starts[1:]), len(data)]
            for n_phrases, start, end in zip(range(len(starts), 0, -1), starts, ends):
                rows.append(
                    (text_no, n_phrases, len(data) * (n_phrases == 1), data[start:end])
                )
                buffered_bytes += end - start
                if buffered_bytes >= MAX_SLICE_BYTES:
                    yield pa.record_batch(list(map(list, zip(*rows))), column_names)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)

    doc_bytes = docs.select(
        *doc_key_columns(), text_or_empty().cast("binary").alias("data")
    )
    joined = (
        _prefilter_by_bitmap(doc_bytes, texts)
        .join(texts, DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    return joined.select("text_no", "starts", "data").mapInArrow(
        split_into_phrases, "text_no long, phrases long, size long, value binary"
    )


def _prefilter_by_bitmap(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter to rows in ``texts`` before any shuffle. The bounded bitmap allows false positives."""
    word_index = expr(f"pmod(shiftright(text_hash, 6), {_BITMAP_WORDS})").alias("word")
    bit_mask = expr("shiftleft(1L, int(text_hash & 63))")
    bitmap = texts.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "word")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def _sort_suffixes(
    phrases: DataFrame, n_slots: int, materialize: Materializer
) -> DataFrame:
    """Assign each suffix its ``slot`` and compute each slot's ``match`` with the previous slot.

    ``match`` is the encoded length of the longest common prefix (LCP). Tied suffixes share their
    first slot as their rank, ``name``. When an iteration breaks a tie, the LCP is the length covered
    by the equal ranks plus the minimum LCP between the two differing ranks. An ``is_open`` row only
    supplies an LCP, because its suffix may end up in a later slot.
    """

    def assign_slots(df: DataFrame, slot_expr: str, depth: int) -> DataFrame:
        is_open = col("may_tie") & (col("phrases") > depth)
        rank = expr(f"{slot_expr} - equal_before")
        return df.withColumns(
            {"slot": expr(slot_expr), "name": rank, "is_open": is_open}
        )

    width, depth = n_slots.bit_length() // 8 + 1, 1
    passthrough_columns = [*_SUFFIX_KEY, "window"]
    ranked = assign_slots(
        phrases.withColumn("window", expr("position - alike_before")), "position", 1
    )
    initial_lcp = expr("if(alike_before > 0, common, 0)").alias("value")
    lcp_by_slot = ranked.filter("equal_before = 0").select("slot", initial_lcp)
    results = [ranked.withColumn("match", when(col("equal_before") == 0, initial_lcp))]
    suffix_ranks = ranked.select(*passthrough_columns, "name", "is_open")
    while not ranked.filter("is_open").isEmpty():
        keyed = materialize(_with_lookahead_ranks(suffix_ranks, depth, width))
        tied = keyed.filter("is_open").drop("is_open")
        ranked = with_neighbour_stats(tied, "text_no", materialize, width, width)
        ranked = assign_slots(ranked, "name + alike_before", depth * _FAN_IN)
        is_split = expr("equal_before = 0 AND alike_before > 0")
        range_queries = ranked.filter(is_split).selectExpr(
            *passthrough_columns,
            "slot",
            "is_open",
            "common",
            "own - gap + 1 AS low",
            "own + 1 AS high",
        )
        lcp = expr(f"common div {width}") * depth * _PHRASE_UNIT + col("least")
        splits = range_minima(range_queries, lcp_by_slot, n_slots).withColumn(
            "match", lcp
        )
        splits = materialize(splits.drop("common", "least"))
        lcp_by_slot = lcp_by_slot.union(splits.select("slot", "match"))
        results += [splits, ranked.filter(~is_split).withColumn("match", lit(None))]
        suffix_ranks = (
            keyed.filter("NOT is_open")
            .drop("value")
            .union(ranked.select(*suffix_ranks.columns))
        )
        depth *= _FAN_IN

    def finalize_result(df: DataFrame) -> DataFrame:
        if "equal_before" in df.columns:
            full_match = when(
                expr("equal_before > 0 AND NOT is_open"), col("phrases") * _PHRASE_UNIT
            )
            df = df.withColumn("match", coalesce("match", full_match))
        return df.select(*passthrough_columns, "slot", "is_open", "match")

    return reduce(DataFrame.union, map(finalize_result, results)).filter(
        "match IS NOT NULL OR NOT is_open"
    )


def _with_lookahead_ranks(suffix_ranks: DataFrame, depth: int, width: int) -> DataFrame:
    """Build each open suffix's sort key, ``value``, from the ranks at every ``depth`` phrases.

    Only open suffixes and the shorter suffixes of the same text, needed for lookahead, are kept.
    """
    ranks = (_REVERSE_PHRASE_SERIES.previous("name", n * depth) for n in range(_FAN_IN))
    sort_key = unhex(
        concat_ws("", *(lpad(F.hex(rank), 2 * width, "0") for rank in ranks))
    )
    longest_open = F.max(when(col("is_open"), col("phrases"))).over(
        _REVERSE_PHRASE_SERIES.whole
    )
    keyed = suffix_ranks.withColumns(
        {
            "window": when(col("is_open"), col("window")),
            "value": when(col("is_open"), sort_key),
            "longest_open": longest_open,
        }
    )
    return keyed.filter("phrases <= longest_open").drop("longest_open")


def _resolve_byte_positions(
    suffixes: DataFrame, texts: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Decode LCPs to bytes (``shared``) and add each finalized suffix's location and left byte."""
    texts_with_size = texts.join(
        phrases.filter("phrases = 1").select("text_no", "size"), "text_no"
    )

    def get_start_offset(n_phrases: Column) -> Column:
        start = element_at("starts", -n_phrases.cast("int"))
        return when(n_phrases == 0, col("size").cast("int")).otherwise(start)

    start = get_start_offset(col("phrases"))
    match_end = (
        get_start_offset(expr(f"phrases - match div {_PHRASE_UNIT}"))
        + col("match") % _PHRASE_UNIT
    )
    left_byte = element_at("lefts", -col("phrases").cast("int"))
    location_columns = {name: col(name) for name in DOC_KEY} | {
        "start": start,
        "left": left_byte,
    }
    return suffixes.join(texts_with_size.hint("merge"), "text_no").select(
        "slot",
        "window",
        (match_end - start).alias("shared"),
        *(
            when(~col("is_open"), value).alias(name)
            for name, value in location_columns.items()
        ),
    )


class _Node(NamedTuple):
    """A run of adjacent suffixes, with its LCP to the previous suffix (``shared``) and left byte.

    A nonzero ``length`` marks a complete repeat. ``window`` is the key that groups a seed's open
    nodes.
    """

    first_slot: int
    n_occurrences: int
    shared: int
    left: int
    window: int
    length: int = 0


def _build_interval_tree(
    suffixes: DataFrame, block_slots: int, materialize: Materializer
) -> DataFrame:
    """Scan each block for repeats, then merge the few nodes per seed that span block boundaries."""
    partitioned = suffixes.withColumn(
        "block", expr(f"slot div {block_slots}")
    ).repartition("block")
    slot_aggs = (F.max(name).alias(name) for name in ("shared", "left", "window"))
    leaves = partitioned.groupBy("block", col("slot").alias("first_slot")).agg(
        *slot_aggs
    )
    node_schema = ", ".join(f"`{name}` long" for name in _Node._fields)
    by_block = leaves.withColumns({"n_occurrences": lit(1), "length": lit(0)}).groupBy(
        "block"
    )
    block_nodes = materialize(
        by_block.applyInArrow(lambda nodes: _scan_table(nodes, False), node_schema)
    )
    by_window = block_nodes.filter("length = 0").groupBy("window")
    merged_nodes = by_window.applyInArrow(
        lambda nodes: _scan_table(nodes, True), node_schema
    )
    group_id = monotonically_increasing_id().alias("group_id")
    groups = block_nodes.unionByName(merged_nodes).filter("length > 0")
    return groups.select(group_id, "length", "n_occurrences", "first_slot")


def _scan_table(table: pa.Table, is_final_pass: bool) -> pa.Table:
    nodes = sorted(map(_Node, *(table[name].to_pylist() for name in _Node._fields)))
    sentinel = [_Node(0, 0, 0, TEXT_START, 0)] * is_final_pass
    columns = map(
        partial(pa.array, type=pa.int64()), zip(*_stack_scan(nodes + sentinel))
    )
    return pa.table(list(columns), _Node._fields)


def _stack_scan(nodes: Iterable[_Node]) -> Iterator[_Node]:
    """Yield the repeats whose intervals close within ``nodes``, then the remaining merged nodes."""
    stack: list[_Node] = []
    for node in nodes:
        while len(stack) > 1 and stack[-1].shared >= max(node.shared, stack[-2].shared):
            previous, top = stack[-2:]
            is_interval = top.shared > previous.shared
            if is_interval and top.shared == node.shared:
                break
            left_byte = previous.left if previous.left == top.left else TEXT_START
            merged = previous._replace(
                n_occurrences=previous.n_occurrences + top.n_occurrences, left=left_byte
            )
            stack[-2:] = [merged]
            if is_interval and left_byte == TEXT_START:
                yield merged._replace(length=top.shared)
        stack.append(node)
    yield from stack

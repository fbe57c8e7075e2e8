"""Document fingerprinting by winnowing (Schleimer et al., 2003), using built-in Spark functions.

Text is tokenized into lowercase words, split every 24 characters, and single ideographs. Each
n-gram of ``gram`` tokens gets a rolling hash, and the minimum of every ``window`` consecutive
hashes is selected. Two texts that share a run of ``gram + window - 1`` tokens are therefore
guaranteed to share a hash, whose positions locate the match. Shared runs shorter than ``gram``
tokens do not match.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from candlemill.functions.columns import evaluate_once
from candlemill.llm.bits import doubling_steps, rotate_left
from candlemill.llm.corpus import text_or_empty

NGRAM_SIZE = 5
WINDOW = 8

_TOKEN_PATTERN = r"[^\s\u2e80-\u9fff]{1,24}|\S"
_LANE_BITS = 5
_POSITION_MASK = 2**31 - 1


def add_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    gram: int = NGRAM_SIZE,
    window: int = WINDOW,
) -> DataFrame:
    """Add fingerprint columns: arrays of ``position`` (token offset, ascending) and ``hash``.

    ``columns`` maps output columns to text columns and defaults to ``{"fingerprint": "text"}``.
    Existing columns with an output name are overwritten. Identical texts have identical
    fingerprints. Null or blank text has an empty fingerprint; any other text has at least one hash.
    Ties within a window go to the rightmost hash. Rows are processed independently, with no shuffle
    and at a cost linear in the text length.
    """
    if min(gram, window) < 1:
        raise ValueError("gram and window must be at least 1")
    columns = columns or {"fingerprint": "text"}
    return df.withColumns(
        {
            name: _winnow(text_or_empty(text), gram, window)
            for name, text in columns.items()
        }
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries, with hashes in hex."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, ",")


def _winnow(text: Column, gram: int, window: int) -> Column:
    tokens = regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    ngram_hashes = evaluate_once(
        token_hashes, lambda hashes: _rolling_hashes(hashes, gram)
    )
    return evaluate_once(ngram_hashes, lambda hashes: _window_minima(hashes, window))


def _count_windows(values: Column, width: int) -> Column:
    """Count an array's sliding windows of size ``width``. A shorter, non-empty array has one."""
    return greatest(size(values) - width + 1, least(size(values), lit(1)))


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram.

    ``aggregate`` can only return intermediate values by copying an array at every step. To limit
    that cost, the tokens are split into fixed-size lanes, each seeded with its first n-gram's hash,
    and each step advances all lanes by one token.
    """
    num_ngrams = _count_windows(token_hashes, gram)
    lane_mask = (1 << _LANE_BITS) - 1

    def update_hash(acc: Column, delta: Column) -> Column:
        return rotate_left(acc, 1).bitwiseXOR(delta)

    def seed_lane(start: Column) -> Column:
        indices = sequence(start, least(start + gram, size(token_hashes)) - 1)
        return aggregate(
            indices,
            lit(0).cast("long"),
            lambda acc, pos: update_hash(acc, token_hashes[pos]),
        )

    def scan_lanes(deltas: Column) -> Column:
        def advance_lanes(hashes_by_step: Column, step: Column) -> Column:
            def update_lane(acc: Column, lane: Column) -> Column:
                return update_hash(
                    acc, get(deltas, shiftleft(lane, _LANE_BITS).bitwiseOR(step))
                )

            return concat(
                hashes_by_step, array(transform(hashes_by_step[step], update_lane))
            )

        seeds = transform(
            sequence(lit(0), num_ngrams - 1, lit(lane_mask + 1)), seed_lane
        )
        return aggregate(lit(list(range(lane_mask))), array(seeds), advance_lanes)

    def flatten_lanes(hashes_by_step: Column) -> Column:
        return transform(
            sequence(lit(0), num_ngrams - 1),
            lambda pos: hashes_by_step[pos.bitwiseAND(lane_mask)][
                shiftright(pos, _LANE_BITS)
            ],
        )

    deltas = zip_with(
        token_hashes,
        _drop_first(token_hashes, gram),
        lambda outgoing, incoming: rotate_left(outgoing, gram).bitwiseXOR(incoming),
    )
    hashes = evaluate_once(evaluate_once(deltas, scan_lanes), flatten_lanes)
    return when(num_ngrams > 0, hashes).otherwise(token_hashes)


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each sliding window, deduplicated by position.

    Hashes are compared on their high 33 bits. The low bits of each sort key hold the inverted
    position, so ties go to the rightmost hash. Each pass doubles the width the minima cover.
    """
    keys = transform(
        hashes, lambda value, pos: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(pos)
    )
    for step in doubling_steps(1, window):
        keys = evaluate_once(keys, partial(_min_with_offset, step))

    def decode_key(key: Column) -> Column:
        pos = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return struct(pos.alias("position"), hashes[pos].alias("hash"))

    return transform(
        array_distinct(F.slice(keys, 1, _count_windows(hashes, window))), decode_key
    )


def _min_with_offset(step: int, keys: Column) -> Column:
    return zip_with(
        keys, _drop_first(keys, step), lambda left, right: least(left, right)
    )

"""Trailing stop exits, found by a top-down search of the holding period tree.

A position is entered at the first close of its period, and exited at the first close that is at
least the fraction ``fall`` below the peak since entry. Merging the period's nodes in order finds
the node where the stop triggers. Only that node is expanded, repeating down to a single bar. A
multi-year position thus reads a few dozen nodes instead of joining with thousands of bars.

The search state consists of the ``request``, a summary of the bars ``held`` so far, and the
``level`` and ``slot`` of the node where the stop triggers (both null if it never does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.numeric import change
from candlemill.operators.joins import join_lookup
from candlemill.operators.period_tree import (
    NODE_KEY,
    covering_nodes,
    first_day,
    merge_summaries,
    no_bars,
)

# Tree levels to descend per iteration: fewer joins, at the cost of 16 probes per search in each.
STRIDE = 4


def first_probes(requests: DataFrame) -> DataFrame:
    """Return the keys of the nodes that cover each distinct request's period."""
    request = struct(*requests.columns).alias("request")
    return covering_nodes(requests).select(request, no_bars().alias("held"), *NODE_KEY)


def next_probes(searches: DataFrame) -> DataFrame:
    """Return descendant node keys up to :data:`STRIDE` levels down for each unfinished search."""
    depth = f"least(level, {STRIDE})"
    slots = expr(
        f"sequence(shiftleft(slot, {depth}), shiftleft(slot + 1, {depth}) - 1)"
    )
    return searches.filter(~is_settled()).select(
        "request",
        "held",
        "request.ticker",
        expr(f"level - {depth}").alias("level"),
        explode(slots).alias("slot"),
    )


def is_settled() -> Column:
    """Return whether a search has found its exit bar or determined that the stop never triggers."""
    return zeroifnull("level") == 0


def narrow(probes: DataFrame, nodes: DataFrame, fall: float) -> DataFrame:
    """Advance each request's search state to the first probed node where the stop triggers."""

    def advance(state: Column, node: Column) -> Column:
        merged = merge_summaries(state["held"], node["summary"])
        held_until_stop = when(node["level"] == 0, merged).otherwise(state["held"])
        return (
            when(state["level"].isNotNull(), state)
            .when(
                merged["worst"] <= 1 - fall,
                _search_struct(held_until_stop, node["level"], node["slot"]),
            )
            .otherwise(_search_struct(merged))
        )

    node_struct = struct(expr("shiftleft(slot, level)"), "level", "slot", "summary")
    sorted_nodes = sort_array(
        collect_list(when(col("summary").isNotNull(), node_struct))
    )
    joined = join_lookup(probes, nodes, NODE_KEY, "request", "left")
    grouped = joined.groupBy("request", "held").agg(sorted_nodes.alias("parts"))
    entry_close = coalesce("held.first", get("parts", 0)["summary"]["first"])
    initial_state = _search_struct(col("held").withField("first", entry_close))
    return grouped.select(
        "request", inline(array(aggregate("parts", initial_state, advance)))
    )


def exits(searches: DataFrame) -> DataFrame:
    """Return the request, exit date and position performance for each finished search."""
    return searches.select(
        "request.*",
        first_day().alias("exit_date"),
        col("held.bars").alias("bar_count"),
        col("held.first").alias("entry_close"),
        col("held.peak").alias("peak_close"),
        col("held.last").alias("last_close"),
        (100 * change("held.last", "held.first")).alias("total_return_pct"),
    )


def _search_struct(
    held_summary: Column, level: Column | None = None, slot: Column | None = None
) -> Column:
    node_fields = lit(level).cast("int").alias("level"), lit(slot).cast("int").alias(
        "slot"
    )
    return struct(held_summary.alias("held"), *node_fields)

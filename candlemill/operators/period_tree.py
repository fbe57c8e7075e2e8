"""Return and maximum drawdown of any holding period, from a segment tree over each ticker's bars.

The tree is indexed by calendar date, with 32 slots per month. A period's nodes, at most two per
level, are therefore determined by its dates alone and fetched with an equi-join, and whole months
never need nodes below the month level. The tree is sparse: only nodes containing a bar exist,
fewer than three per bar for a daily history.

The warehouse's drawdown excludes a period's first bar. A summary therefore stores its ``first``
close separately from ``peak``, ``trough`` and ``worst`` (the minimum ratio of a close to an
earlier close).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    dayofmonth,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    last_day,
    least,
    lit,
    make_date,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
    zeroifnull,
)

from candlemill.functions.numeric import change
from candlemill.schemas import DOUBLE, INT, LONG, STRING, schema

SUMMARY = schema(
    bars=LONG, first=DOUBLE, last=DOUBLE, peak=DOUBLE, trough=DOUBLE, worst=DOUBLE
)
NODES = schema(ticker=STRING, level=INT, slot=INT, summary=SUMMARY)
NODE_KEY = ("ticker", "level", "slot")

MONTH_LEVEL = 5
# A single node at this level spans all years up to 9999.
TOP_LEVEL = 22


def build_leaf_nodes(bars: DataFrame) -> DataFrame:
    """Build a level-0 node for every bar with a non-null close."""
    close, null = col("close"), lit(None)
    return bars.filter(close.isNotNull()).select(
        "ticker",
        lit(0).alias("level"),
        _date_to_slot(col("date")).alias("slot"),
        _summary_struct(lit(1), close, close, null, null, null).alias("summary"),
    )


def with_ancestors(nodes: DataFrame) -> DataFrame:
    """Add all ancestors of ``nodes`` in one shuffle. No input node may be a descendant of another.

    Passing all leaves builds the whole tree. The calendar bounds the nodes collected per ticker.
    """
    node = _node_struct(col("slot"), col("summary"))
    is_leaf = col("level") == 0
    per_ticker = nodes.groupBy("ticker").agg(
        sort_array(collect_list(when(is_leaf, node))).alias("leaves"),
        collect_list(when(~is_leaf, struct("level", node.alias("node")))).alias(
            "higher"
        ),
    )

    def append_level(acc: Column, level: Column) -> Column:
        parents = flatten(transform(F.slice(acc, -1, 1), _build_parent_nodes))
        input_nodes = F.filter("higher", lambda entry: entry["level"] == level)["node"]
        return concat(acc, array(sort_array(concat(parents, input_nodes))))

    node_type = schema(slot=INT, summary=SUMMARY).simpleString()
    leaf_level = array("leaves").cast(f"array<array<{node_type}>>")
    levels = aggregate(sequence(lit(1), lit(TOP_LEVEL)), leaf_level, append_level)
    by_level = per_ticker.select("ticker", posexplode(levels).alias("level", "nodes"))
    return by_level.select("ticker", "level", inline("nodes"))


def get_stale_nodes_and_siblings(changes: DataFrame) -> DataFrame:
    """Return the keys of nodes invalidated by changed bars (``is_stale``) and of their siblings.

    The new leaves and the non-stale siblings are sufficient to recompute the stale nodes.
    """
    leaves = changes.select("ticker", _date_to_slot(col("date")).alias("leaf"))
    paths = leaves.select("*", explode(sequence(lit(0), lit(TOP_LEVEL))).alias("level"))
    path_slot = expr("shiftright(leaf, level)")
    with_siblings = paths.withColumn(
        "slot", explode(array(path_slot, path_slot.bitwiseXOR(1)))
    )
    return with_siblings.groupBy(*NODE_KEY).agg(
        bool_or(col("slot") == path_slot).alias("is_stale")
    )


def covering_nodes(requests: DataFrame) -> DataFrame:
    """Expand each distinct request to one row per node (``level``, ``slot``) covering its period.

    A period runs from ``first_date`` to ``last_date``; a null date leaves that end unbounded. A
    period that ends before it starts yields one row with a null level and slot.
    """
    start = greatest(_date_to_slot(col("first_date")), lit(0))
    stop = coalesce(_date_to_slot(date_add("last_date", 1)), lit(1 << TOP_LEVEL))
    # At each level, an odd bound marks a node whose sibling is outside the period, so its parent
    # cannot be used.
    low = "-shiftright(-_start, level)"
    high = "shiftright(_stop, level)"
    edge_slots = (
        f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
    )
    bounded = requests.distinct().withColumns({"_start": start, "_stop": stop})
    # Generators and filters support codegen, whereas higher-order array functions are interpreted.
    levels = explode_outer(expr(f"if(_start < _stop, sequence(0, {TOP_LEVEL}), NULL)"))
    by_level = bounded.withColumn("level", levels).filter(
        f"level IS NULL OR {low} < {high}"
    )
    slots = explode_outer(expr(f"if(level IS NULL, NULL, {edge_slots})"))
    cover = by_level.withColumn("slot", slots).filter(
        "level IS NULL OR slot IS NOT NULL"
    )
    return cover.select(*requests.columns, "level", "slot")


def boundary_nodes(requests: DataFrame) -> DataFrame:
    """Return keys for each requested ticker's root and a leaf in each partially covered month.

    Only partially covered months have :func:`covering_nodes` below ``MONTH_LEVEL``.
    """
    first = col("first_date")
    last = col("last_date")
    boundaries = when(dayofmonth(first) > 1, first), when(last < last_day(last), last)
    return requests.select(
        "ticker", explode(array(lit(None), *boundaries)).alias("cut")
    ).select(
        "ticker",
        when(col("cut").isNull(), TOP_LEVEL).otherwise(0).alias("level"),
        zeroifnull(_date_to_slot(col("cut"))).alias("slot"),
    )


def query_periods(
    cover: DataFrame, nodes: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the bar count, return and maximum drawdown per request of :func:`covering_nodes`.

    Return and drawdown are unrounded percentages, and null for periods with fewer than two bars.

    Pass ``num_partitions`` when the number of requests per ticker is bounded. Requests and nodes
    are then unioned and grouped by ticker, which needs no shuffle if they are co-partitioned by it.
    """
    request_cols = cover.drop("level", "slot").columns
    keyed_summary = struct(expr("shiftleft(slot, level)"), "summary")
    sorted_nodes = sort_array(
        collect_list(when(col("summary").isNotNull(), keyed_summary))
    )
    joined = (
        _join_node_summaries(cover, nodes, num_partitions)
        if num_partitions
        else cover.join(nodes, list(NODE_KEY), "left")
    )
    per_request = joined.groupBy(*request_cols).agg(
        sorted_nodes["summary"].alias("_parts")
    )
    merged = aggregate(
        F.slice("_parts", 2, 2 * TOP_LEVEL), get("_parts", 0), merge_summaries
    )
    summary = col("_whole")
    return per_request.withColumn("_whole", merged).select(
        *request_cols,
        zeroifnull(summary["bars"]).alias("bar_count"),
        when(
            summary["bars"] > 1, 100 * change(summary["last"], summary["first"])
        ).alias("total_return_pct"),
        (100 * (summary["worst"] - 1)).alias("max_drawdown_pct"),
    )


def month_periods(nodes: DataFrame) -> DataFrame:
    """Build a request for every pair of months (start <= end) in which a ticker has bars."""
    months = nodes.filter(col("level") == MONTH_LEVEL).groupBy("ticker")
    starts = months.agg(sort_array(collect_list(first_day())).alias("months")).select(
        "*", posexplode("months").alias("place", "first_date")
    )
    end_month = explode(F.slice("months", col("place") + 1, size("months")))
    periods = starts.select("ticker", "first_date", end_month.alias("last_date"))
    return periods.withColumn("last_date", last_day("last_date"))


def count_month_periods(nodes: DataFrame) -> int:
    """Count the requests :func:`month_periods` would return, without generating them."""
    months = nodes.filter(col("level") == MONTH_LEVEL).groupBy("ticker")
    count = col("count")
    return months.count().select(zeroifnull(F.sum(count * (count + 1)))).first()[0] // 2


def first_day() -> Column:
    """Return the start date of the node at ``level`` and ``slot``, clamped to its month's end."""
    leaf = expr("shiftleft(slot, level)")
    months = shiftright(leaf, MONTH_LEVEL)
    month = make_date(floor(months / 12).cast("int"), pmod(months, 12) + 1, lit(1))
    return least(
        date_add(month, leaf - shiftleft(months, MONTH_LEVEL)), last_day(month)
    )


def no_bars() -> Column:
    """Return an empty summary. Prepend it to include another's first bar in the drawdown."""
    return _summary_struct(lit(0), *(lit(None) for _ in SUMMARY.names[1:]))


def merge_summaries(early: Column, late: Column) -> Column:
    """Merge the summaries of two consecutive ranges of bars."""
    late_trough = least(late["first"], late["trough"])
    late_min_ratio = least(late["worst"], try_divide(late_trough, late["first"]))
    return _summary_struct(
        early["bars"] + late["bars"],
        early["first"],
        late["last"],
        greatest(early["peak"], late["first"], late["peak"]),
        least(early["trough"], late_trough),
        least(early["worst"], late_min_ratio, try_divide(late_trough, early["peak"])),
    )


def _join_node_summaries(
    cover: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the matching node's ``summary`` to each row of ``cover``, or null if there is no match."""
    unioned = cover.withColumn("_is_asked", lit(True)).unionByName(
        nodes, allowMissingColumns=True
    )
    summary = F.first("summary", ignorenulls=True).over(Window.partitionBy(*NODE_KEY))
    return (
        unioned.repartition(num_partitions, "ticker")
        .withColumn("summary", summary)
        .filter("_is_asked")
    )


def _date_to_slot(day: Column) -> Column:
    return (
        shiftleft(year(day) * 12 + F.month(day) - 1, MONTH_LEVEL) + dayofmonth(day) - 1
    )


def _summary_struct(*values: Column) -> Column:
    return struct(*values).cast(SUMMARY)


def _node_struct(slot: Column, summary: Column) -> Column:
    return struct(slot.alias("slot"), summary.alias("summary"))


def _build_parent_nodes(nodes: Column) -> Column:
    """Build the parents of one level's nodes, which must be sorted by slot."""

    def build_parent(node: Column, index: Column) -> Column:
        slot = shiftright(node["slot"], 1)
        next_node = get(nodes, index + 1)
        has_left_sibling = shiftright(get(nodes, index - 1)["slot"], 1).eqNullSafe(slot)
        has_right_sibling = shiftright(next_node["slot"], 1) == slot
        merged = when(
            has_right_sibling, merge_summaries(node["summary"], next_node["summary"])
        )
        return when(
            ~has_left_sibling, _node_struct(slot, merged.otherwise(node["summary"]))
        )

    return array_compact(transform(nodes, build_parent))

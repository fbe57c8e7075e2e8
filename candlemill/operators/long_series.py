"""Window calculations over series that may be too long for one task.

Sampling identifies series with more than one task's share of the rows and splits them into
contiguous ranges. Window functions then run per range. Cross-range state, such as running totals
and lag or lead values, comes from one summary row per range. Other series are not split, and if
none needs splitting, the query plan is that of a plain window. Split points affect only how the
work is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from candlemill.execution import shuffle_partitions
from candlemill.functions.columns import search_sorted
from candlemill.operators.ranking import latest_per_key
from candlemill.operators.series import Series
from candlemill.operators.smoothing import DecayingSum, add_decaying_sums

# Name of the range number column. Its value is null for series that are not split.
RANGE = "range_no"

# Session config for the target rows per range. Defaults to a quarter of the average rows per
# shuffle partition, with a minimum of _MIN_RANGE_ROWS.
RANGE_ROWS_SETTING = "spark.candlemill.rangeRows"

# Maximum number of split points, regardless of input size. Bounds the points collected to the
# driver and, at two ranges per split point, the range summaries that are broadcast.
MAX_SPLIT_POINTS = 16_384

_MIN_RANGE_ROWS = 20_000
_SAMPLES_PER_RANGE = 32
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class Scan(NamedTuple):
    """A window function's within-range and cross-range parts, and the function that merges them."""

    inside_range: Column
    from_other_ranges: Column
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class SplitSeries:
    """A series with expressions for whether a row's series is split and for its range number.

    Both expressions are None if no series is split.
    """

    series: Series
    is_cut: Column | None = None
    range_no: Column | None = None

    @property
    def ranges(self) -> Series:
        """The series with the range number added to its partition keys."""
        return Series((*self.series.keys, RANGE), self.series.order)

    @property
    def _summaries(self) -> Series:
        return Series(self.series.keys, (RANGE,))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the range column required by the other methods."""
        if self.range_no is None:
            return df.withColumn(RANGE, lit(None).cast("int"))
        return df.withColumn(RANGE, when(self.is_cut, self.range_no))

    def running_sum(self, value: Column) -> Scan:
        """Return a scan for the cumulative sum of a non-null value, including the current row."""
        return Scan(
            F.sum(value).over(self.ranges.so_far),
            F.sum(F.sum(value)).over(self._summaries.earlier),
            lambda range_sum, prior_sum: coalesce(prior_sum + range_sum, range_sum),
        )

    def position(self) -> Scan:
        """Return a scan for the 1-based row number within each series."""
        return self.running_sum(lit(1))

    def running_max(self, value: Column) -> Scan:
        """Return a scan for the cumulative maximum, including the current row."""
        return Scan(
            F.max(value).over(self.ranges.so_far),
            F.max(F.max(value)).over(self._summaries.earlier),
            greatest,
        )

    def length(self) -> Scan:
        """Return a scan for the total row count of each series."""
        return Scan(
            count("*").over(self.ranges.whole),
            F.sum(count("*")).over(self._summaries.whole),
            lambda range_count, total_count: coalesce(total_count, range_count),
        )

    def previous(self, value: Column) -> Scan:
        """Return a scan for the previous row's ``value`` (lag), which must be non-null."""
        last_value = max_by(value, struct(*self.series.order))
        return Scan(
            self.ranges.previous(value), self._summaries.previous(last_value), coalesce
        )

    def following(self, value: Column) -> Scan:
        """Return a scan for the next row's ``value`` (lead), which must be non-null."""
        first_value = min_by(value, struct(*self.series.order))
        return Scan(
            self.ranges.following(value),
            self._summaries.following(first_value),
            coalesce,
        )

    def with_columns(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan, equivalent to its window function over the whole series."""
        partial_df = df.withColumns(
            {name: scan.inside_range for name, scan in scans.items()}
        )
        if self.range_no is None:
            return partial_df
        summary_columns = {name: scan.from_other_ranges for name, scan in scans.items()}
        merged_columns = {
            name: scan.merge(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            self._with_summaries(partial_df, df, summary_columns)
            .withColumns(merged_columns)
            .drop("_carried")
        )

    def with_decaying_sums(self, df: DataFrame, **sums: DecayingSum) -> DataFrame:
        """Add exponentially decaying sums over the whole series.

        Every earlier range contributes, decayed by its exact distance in rows.
        """
        numbered_df = df.withColumn("_age", self.ranges.position())
        partial_df = add_decaying_sums(numbered_df, self.ranges, "_age", sums)
        if self.range_no is None:
            return partial_df.drop("_age")
        range_ends = collect_list(F.max(struct("_age", *sums))).over(
            self._summaries.earlier
        )

        def sum_prior_ranges(name: str, rate: float) -> Column:
            def accumulate(acc: Column, range_end: Column) -> Column:
                return acc * F.pow(rate, range_end["_age"]) + range_end[name]

            return aggregate(range_ends, lit(0.0), accumulate)

        summary_columns = {
            name: sum_prior_ranges(name, rate) for name, (_, rate) in sums.items()
        }
        merged_columns = {
            name: col(name)
            + coalesce(col("_carried")[name] * F.pow(rate, "_age"), lit(0.0))
            for name, (_, rate) in sums.items()
        }
        joined_df = self._with_summaries(partial_df, partial_df, summary_columns)
        return joined_df.withColumns(merged_columns).drop("_age", "_carried")

    def _with_summaries(
        self, df: DataFrame, source_df: DataFrame, summary_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Join per-range summaries of the split series in ``source_df`` as struct ``_carried``."""
        summary_struct = struct(
            *(value.alias(name) for name, value in summary_columns.items())
        )
        # Struct comparison is null-safe, so series with null keys still match in the join.
        range_key = struct(*self.ranges.keys)
        summaries = (
            source_df.filter(self.is_cut)
            .groupBy(*self.ranges.keys)
            .agg(summary_struct.alias("_carried"))
            .select(range_key.alias("_range"), "_carried")
        )
        joined_df = df.join(broadcast(summaries), range_key == col("_range"), "left")
        return joined_df.drop("_range")

    def with_lead_in(self, df: DataFrame, length: int) -> DataFrame:
        """Prepend copies of the preceding ``length`` rows to each range, flagged ``is_lead_in``.

        A calculation with a lookback of at most ``length`` can then run on each range independently.
        """
        original_df = df.withColumn("is_lead_in", lit(False))
        if self.range_no is None:
            return original_df
        tails = (
            latest_per_key(
                df.filter(self.is_cut), self.ranges.keys, self.series.order, length
            )
            .groupBy(*self.ranges.keys)
            .agg(collect_list(struct(*df.drop(RANGE).columns)).alias("tail"))
            .withColumn("tail_end", F.sum(size("tail")).over(self._summaries.so_far))
        )
        # A range shorter than the lookback fits entirely in its tail, so it is contiguous with
        # the previous range's tail.
        lookback_window = self._summaries.whole.orderBy("tail_end").rangeBetween(
            1 - length, 0
        )
        lead_ins = tails.select(
            flatten(collect_list("tail").over(lookback_window)).alias("lead_in"),
            self._summaries.following(RANGE).alias(RANGE),
        ).filter(col(RANGE).isNotNull())
        overlap_df = lead_ins.select(
            inline("lead_in"), RANGE, lit(True).alias("is_lead_in")
        )
        return original_df.unionByName(overlap_df)


def split_long_series(df: DataFrame, series: Series) -> SplitSeries:
    """Choose split points by counting and sampling ``df``, which should be cheap to scan."""
    total_rows = df.count()
    range_rows = _rows_per_range(df, total_rows)
    if total_rows <= range_rows:
        return SplitSeries(series)

    series_id = xxhash64(*series.keys)
    sort_key = struct(series_id.alias("series_id"), *series.order)
    stride = min(_SAMPLES_PER_RANGE, range_rows)
    sample_df = df.sample(stride / range_rows, seed=1).select(sort_key.alias("point"))
    sampled_series = Series(("point.series_id",), ("point",))
    boundary_rows = (
        sample_df.withColumn("place", sampled_series.position())
        .filter(pmod("place", lit(stride)) == 0)
        .select("point.series_id", to_json("point", _JSON_OPTIONS).alias("text"))
        .take(MAX_SPLIT_POINTS)
    )
    if not boundary_rows:
        return SplitSeries(series)

    # Spark constant-folds the parsed JSON into one array literal, which is far cheaper than
    # building a literal for each split point.
    points_schema = f"array<{sample_df.schema['point'].dataType.simpleString()}>"
    points_json = lit(f"[{','.join(row.text for row in boundary_rows)}]")
    split_points = sort_array(from_json(points_json, points_schema, _JSON_OPTIONS))
    is_split = series_id.isin(sorted({row.series_id for row in boundary_rows}))
    return SplitSeries(
        series, is_split, search_sorted(sort_key, split_points, len(boundary_rows))
    )


def _rows_per_range(df: DataFrame, total_rows: int) -> int:
    default_rows = max(total_rows // shuffle_partitions(df) // 4, _MIN_RANGE_ROWS)
    target_rows = df.sparkSession.conf.get(RANGE_ROWS_SETTING, None) or default_rows
    return max(int(target_rows), total_rows // MAX_SPLIT_POINTS + 1)


def collapse_runs(
    df: DataFrame,
    split: SplitSeries,
    value_columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Return the first row of each run of consecutive rows with null-safe equal ``value_columns``.

    Adds ``run_no`` (1-based), ``run_length`` and ``next_run`` (the order columns of the next run's
    first row, or null). A run that fails the ``keep`` predicate still ends the previous run, but is
    neither numbered nor returned.
    """
    state = struct(*value_columns)
    keep = lit(True) if keep is None else keep
    numbered_df = split.with_columns(
        split.assign(df),
        row_no=split.position(),
        series_length=split.length(),
        state_before=split.previous(state),
    )
    runs = split.with_columns(
        numbered_df.filter(~state.eqNullSafe(col("state_before"))),
        run_no=split.running_sum(keep.cast("int")),
        next_run=split.following(struct(*split.series.order, "row_no")),
    )
    run_end = coalesce("next_run.row_no", col("series_length") + 1)
    return runs.filter(keep).select(
        *df.columns,
        col("run_no").cast("int").alias("run_no"),
        (run_end - col("row_no")).alias("run_length"),
        col("next_run").dropFields("row_no").alias("next_run"),
    )

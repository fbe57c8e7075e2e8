"""Backfill return summaries as the daily job would have built them on the first of each month."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, sequence, trunc

from candlemill.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    is_weekday,
    weekdays_between,
)
from candlemill.operators.indicators import add_returns
from candlemill.operators.quality import DEFAULT_LIMITS
from candlemill.operators.series import Series
from candlemill.operators.summaries import summarize_returns
from candlemill.schemas import DATE, DOUBLE, LONG, STRING, schema
from candlemill.sources.tables import StoredTable
from candlemill.sources.write_log import Partition

MONTHLY_RETURNS = schema(
    run_date=DATE,
    ticker=STRING,
    bar_count=LONG,
    sharpe_ratio=DOUBLE,
    annualized_vol=DOUBLE,
    total_return_pct=DOUBLE,
    max_drawdown_pct=DOUBLE,
)

_MIN_WEEKDAYS_PER_MONTH = 20


class ReturnsBackfill:
    """Backfills the return summary table at ``path``, partitioned by run date."""

    def __init__(
        self, spark: SparkSession, path: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> None:
        self.table = StoredTable(spark, path, MONTHLY_RETURNS, col("run_date"))
        self.lookback_days = lookback_days

    def run_all(self, bars: DataFrame) -> None:
        """Backfill every month start up to the latest bar in a single pass."""
        max_date = bars.select(F.max("date")).first()[0]
        self.table.replace(
            self._summaries(bars).filter(col("run_date") <= lit(max_date))
        )

    def rerun(self, bars: DataFrame, run_dates: Collection[date]) -> None:
        """Recompute the given month-start run dates, overwriting only their partitions."""
        if not run_dates or any(run_date.day != 1 for run_date in run_dates):
            raise ValueError("Give at least one run date, each the first of a month.")
        first_day = Lookback(min(run_dates), self.lookback_days).first_day
        summaries = self._summaries(
            bars.filter(col("date").between(first_day, max(run_dates)))
        )
        rerun_summaries = summaries.filter(col("run_date").isin(*run_dates))
        self.table.replace_partitions(rerun_summaries, list(map(Partition, run_dates)))

    def _summaries(self, bars: DataFrame) -> DataFrame:
        months = sequence(
            lit(1), lit(self.lookback_days // _MIN_WEEKDAYS_PER_MONTH + 1)
        )
        # Repartition first so each bar is shuffled once, then explode it into the runs covering it.
        bars_by_run = (
            bars.filter(is_weekday("date"))
            .repartition("ticker")
            .withColumn("months_ahead", explode(months))
            .withColumn("run_date", add_months(trunc("date", "month"), "months_ahead"))
            .filter(weekdays_between("date", "run_date") <= self.lookback_days)
        )
        run_series = Series(("ticker", "run_date"), ("date",))
        summaries = summarize_returns(add_returns(bars_by_run, run_series), run_series)
        return summaries.filter(col("bar_count") >= DEFAULT_LIMITS.min_rows)

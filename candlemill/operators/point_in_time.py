"""Point-in-time views of the bar table and the signals derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_first,
    get,
    greatest,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from candlemill.execution import estimate_task_count, round_up_task_count
from candlemill.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    date_literal,
    to_utc,
    timestamp_literal,
    is_weekday,
)
from candlemill.functions.numeric import deviation
from candlemill.functions.signals import rsi_label
from candlemill.operators import indicators
from candlemill.operators.deliveries import get_valid_deliveries
from candlemill.operators.quality import DEFAULT_LIMITS
from candlemill.operators.ranking import top_per_key
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEY, DAILY_BARS

# A bar's closes for this many runs take about as much memory as its features.
_RUNS_PER_FEATURE_ROW = 16


def get_bars_as_of(
    history: DataFrame, deliveries: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest version of each bar ingested by ``as_of``, or overall if it is omitted.

    Versions are the stored bars and the valid deliveries. Ties go to the stored bar, whose
    ``bar_id`` is null, then to the highest ``bar_id``.
    """
    versions = _union_versions(history, deliveries)
    if as_of:
        versions = versions.filter(col("ingested_at") <= timestamp_literal(as_of))
    return _get_latest_versions(versions, BAR_KEY)


def replay_signals(
    history: DataFrame,
    deliveries: DataFrame,
    run_times: Sequence[datetime],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare the point-in-time signal with the signal from the final bars, per run and ticker.

    Both sets of bars are first filtered to the run's lookback window. Tickers with too few known
    bars to pass the quality gate are excluded.
    """
    keys = ("ticker", "run_date")
    known, final = col("known"), col("final")
    closes = (
        _closes_per_run(_union_versions(history, deliveries), run_times, lookback_days)
        .withColumns({"is_late": known.isNull(), "is_restated": known != final})
        .select("*", F.expr("stack(2, true, known, false, final) AS (is_known, close)"))
        .dropna(subset="close")
    )
    signals = compute_latest_signals(
        closes,
        (*keys, "is_known"),
        late_bars=count_if("is_late"),
        restated_bars=count_if("is_restated"),
    )

    def pivot_value(is_known: bool, name: str) -> Column:
        return F.max(when(col("is_known") == is_known, col(name))).alias(name)

    return (
        signals.groupBy("run_date", "ticker")
        .agg(
            *(pivot_value(True, name) for name in ("bar_count", "latest_date")),
            pivot_value(True, "close").alias("latest_close"),
            pivot_value(True, "overall_signal").alias("known_signal"),
            pivot_value(False, "overall_signal").alias("final_signal"),
            *(pivot_value(False, name) for name in ("late_bars", "restated_bars")),
        )
        .filter(col("bar_count") >= DEFAULT_LIMITS.min_rows)
        .withColumn("is_revised", col("known_signal") != col("final_signal"))
    )


def compute_latest_signals(
    closes: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute indicators and signals for the latest bar of each series, plus any ``extra_aggs``.

    Only the latest values are needed, so each is a single weighted sum rather than a running sum.
    """
    series = Series(tuple(keys), ("date",))
    price_change = col("move")
    age = col("age")
    zero = lit(0.0)
    with_age = closes.withColumns(
        {
            "move": coalesce(col("close") - series.previous("close"), zero),
            "age": count("*").over(series.whole) - series.position(),
        }
    )

    def sum_with_decay(term: Column, rate: float) -> Column:
        return F.sum(term * F.pow(rate, age))

    rsi_decay = 1 - 1 / indicators.RSI_PERIOD
    band_close = when(age < indicators.BAND_BARS, col("close"))
    aggs = {
        "bar_count": count("*"),
        "latest_date": F.max("date"),
        "close": max_by("close", "date"),
        "fast_moves": sum_with_decay(
            price_change, indicators.ema_decay(indicators.FAST_SPAN)
        ),
        "slow_moves": sum_with_decay(
            price_change, indicators.ema_decay(indicators.SLOW_SPAN)
        ),
        "gains": sum_with_decay(greatest(price_change, zero), rsi_decay),
        "losses": sum_with_decay(greatest(-price_change, zero), rsi_decay),
        "middle": avg(band_close),
        "reach": deviation(band_close) * indicators.BAND_DEVIATIONS,
    }
    bar_count = col("bar_count")
    middle = col("middle")
    half_width = col("reach")
    position = indicators.band_position(middle - half_width, middle + half_width)
    rsi = when(bar_count > indicators.RSI_PERIOD, indicators.relative_strength_index())
    latest_bars = with_age.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (aggs | extra_aggs).items())
    )
    return indicators.add_overall_signal(
        latest_bars.withColumns(
            {
                "macd": indicators.exponential_averages()["macd"],
                "rsi_signal": rsi_label(rsi),
                "bb_pct_rank": when(bar_count >= indicators.BAND_BARS, position),
            }
        )
    )


def _union_versions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    valid_deliveries = get_valid_deliveries(deliveries).select(
        *DAILY_BARS.names, "bar_id"
    )
    return history.select(*DAILY_BARS.names).unionByName(
        valid_deliveries, allowMissingColumns=True
    )


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    order_by = [desc("ingested_at"), desc_nulls_first("bar_id")]
    return top_per_key(versions, keys, order_by, 1).drop("place")


def _closes_per_run(
    versions: DataFrame, run_times: Sequence[datetime], lookback_days: int
) -> DataFrame:
    """Return each bar's ``known`` and ``final`` close for every run whose lookback includes it."""
    times = sorted(map(to_utc, run_times))
    lookbacks = [Lookback.before(time, lookback_days) for time in times]
    if not times or len(set(lookbacks)) < len(times):
        raise ValueError(
            "Give at least one run time, and no more than one for any date."
        )
    runs = [
        struct(
            lit(index).alias("run"),
            date_literal(lookback.first_day).alias("first_day"),
            date_literal(lookback.run_date).alias("run_date"),
        )
        for index, lookback in enumerate(lookbacks)
    ]
    day = col("date")
    in_range = (day >= date_literal(lookbacks[0].first_day)) & (
        day < lookbacks[-1].run_date
    )
    earlier_runs = F.filter(
        array(*map(timestamp_literal, times)), lambda time: time < col("ingested_at")
    )
    # Deduplicating on first_run leaves at most one version of a bar between consecutive runs.
    with_first_run = versions.filter(in_range & is_weekday(day)).withColumn(
        "first_run", size(earlier_runs)
    )
    closes = sort_array(collect_list(struct("first_run", "close")), asc=False)
    known_versions = F.filter("closes", lambda version: version.first_run <= col("run"))
    weight = min(len(runs), lookback_days) / _RUNS_PER_FEATURE_ROW
    return (
        _get_latest_versions(with_first_run, (*BAR_KEY, "first_run"))
        .repartition(
            estimate_task_count(versions, weight) or round_up_task_count(versions, 1),
            "ticker",
        )
        .groupBy(*BAR_KEY)
        .agg(closes.alias("closes"))
        .select("*", inline(array(*runs)))
        .filter((day >= col("first_day")) & (day < col("run_date")))
        .withColumns(
            {"known": get(known_versions, 0).close, "final": col("closes")[0].close}
        )
    )

"""Test data builders and comparison helpers with floating-point tolerance."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.schemas import DAILY_BARS, DATASETS
from candlemill.sources import filesystem

NOON = datetime(2025, 6, 13, 12, tzinfo=timezone.utc)
LAST_DAY = date(2025, 6, 12)

# Precision of columns stored rounded. On a rounding tie, two valid results can differ by one step.
ROUNDING_STEPS = {
    "rsi_14": 1e-2,
    "return_zscore": 1e-3,
    "volume_zscore": 1e-3,
    "vwap_20d": 1e-4,
    "bb_pct_rank": 1e-4,
}


@contextmanager
def override_spark_conf(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def at(minutes=0.0, days=0):
    return NOON + timedelta(days=days, minutes=minutes)


def weekdays(count, last=LAST_DAY):
    return np.busday_offset(last, np.arange(1 - count, 1), roll="backward").tolist()


def history(ticker, closes, last=LAST_DAY, volumes=None, **columns):
    """Build bars for consecutive weekdays with open = close and high/low = close +/- 1."""
    closes = [float(close) for close in closes]
    volumes = [1000] * len(closes) if volumes is None else volumes
    return [
        {
            "ticker": ticker,
            "date": day,
            "open": close,
            "high": close + 1,
            "low": close - 1,
            "close": close,
            "volume": int(volume),
            "sector": "Tools",
            "source": "feed",
            "ingested_at": NOON,
        }
        | columns
        for day, close, volume in zip(weekdays(len(closes), last), closes, volumes)
    ]


def compound_returns(returns, start=100.0):
    return start * np.cumprod([1.0, *(1 + np.asarray(returns))])


def random_walk(count, seed, step=0.02):
    return compound_returns(
        np.random.default_rng(seed).normal(0, step, count - 1)
    ).round(4)


def make_delivery(bar_id, **columns):
    return {
        "bar_id": bar_id,
        "extract_id": 1,
        "ticker": "AAA",
        "date": "2025-06-12",
        "open": 10.0,
        "high": 99.0,
        "low": 1.0,
        "close": 10.0,
        "volume": 100,
        "source": "feed",
        "ingested_at": NOON,
    } | columns


def make_live_slice(slice_id, minutes, delay=1.0, **columns):
    return {
        "slice_id": slice_id,
        "ticker": "AAA",
        "bar_time": at(minutes),
        "open": 10.0,
        "high": 11.0,
        "low": 9.0,
        "close": 10.0,
        "volume": 100,
        "source": "feed",
        "ingested_at": at(minutes + delay),
    } | columns


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=DAILY_BARS):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_bars_from_returns(spark, returns, extra_bars=()):
    """Create a DataFrame of bars from a ticker-by-day matrix of returns."""
    bars = [
        bar
        for n, row in enumerate(returns)
        for bar in history(f"T{n:03d}", compound_returns(row))
    ]
    return create_df(spark, [*bars, *extra_bars])


def records(df, *order_by):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df, name, *order_by):
    return [row[name] for row in records(df, *(order_by or [name]))]


def collect_by_key(df, key):
    return {row[key]: row for row in records(df)}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _normalize_for_comparison(values):
    if pa.types.is_timestamp(values.type):
        return values.cast(pa.timestamp("us"))
    if pa.types.is_list(values.type):
        return pc.binary_join(values.cast(pa.list_(pa.string())), "\x1f")
    return values


def _sort_for_comparison(data):
    """Return an Arrow table sorted by non-float columns first, so float error cannot reorder it."""
    data = data if isinstance(data, pa.Table) else data.toArrow()
    table = pa.table(
        list(map(_normalize_for_comparison, data.columns)), data.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_mismatches(name, actual, expected):
    if not pa.types.is_floating(actual.type):
        is_equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    else:
        x, y = actual.to_numpy(), expected.to_numpy()
        is_equal = np.isclose(x, y, rtol=1e-9, atol=1e-10, equal_nan=True)
        if name in ROUNDING_STEPS and np.count_nonzero(~is_equal) <= len(x) / 1000:
            is_equal |= np.isclose(
                np.abs(x - y), ROUNDING_STEPS[name], rtol=1e-5, atol=0
            )
    return np.flatnonzero(
        ~is_equal | pc.xor(actual.is_null(), expected.is_null()).to_numpy()
    )


def assert_same_rows(actual, expected):
    """Assert that DataFrames or Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = _find_mismatches(name, actual[name], expected[name])[:3]
        actual_rows, expected_rows = (
            table.take(mismatches).to_pylist() for table in (actual, expected)
        )
        assert (
            not actual_rows
        ), f"{name} differs:\n{actual_rows}\ninstead of\n{expected_rows}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df, path_part):
    """Execute ``df`` and count rows output by Parquet scans of paths containing ``path_part``."""
    with override_spark_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scan_row_counts = [
        leaf.metrics().apply("numOutputRows").value()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
        and path_part in leaf.relation().location().rootPaths().toString()
    ]
    assert scan_row_counts
    return sum(scan_row_counts)


@contextmanager
def inject_commit_failure(path_part):
    """Fail commits to table paths containing ``path_part`` and assert that the block raises."""
    publish_text = filesystem.publish_text

    def failing_publish_text(spark, path, text):
        if path_part in path:
            raise OSError("storage went away")
        publish_text(spark, path, text)

    with patch.object(filesystem, "publish_text", failing_publish_text):
        with pytest.raises(Exception, match="storage went away"):
            yield

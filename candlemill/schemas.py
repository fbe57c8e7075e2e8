"""Schemas for the input datasets and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "date")
REQUIRED_COLUMNS = (*BAR_KEY, *MEASURE_COLUMNS)
LISTING_COLUMNS = ("company_name", "sector", "exchange")

# Placeholder for a missing sector, exchange or feed name.
UNKNOWN = "Unknown"


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([source_schema[name] for name in names])


OHLCV = schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)
BARS = schema(*schema(ticker=STRING, date=DATE), *OHLCV)
_PROVENANCE_SCHEMA = schema(sector=STRING, source=STRING, ingested_at=TIMESTAMP)
_LISTING_SCHEMA = schema(company_name=STRING, sector=STRING, exchange=STRING)

DAILY_BARS = schema(*BARS, *_PROVENANCE_SCHEMA)
RAW_BARS = schema(
    *schema(bar_id=LONG, extract_id=LONG, ticker=STRING, date=STRING),
    *OHLCV,
    *_PROVENANCE_SCHEMA,
)
QUARANTINE = schema(*RAW_BARS, reasons=ArrayType(STRING))
TYPED_DELIVERIES = schema(*schema(bar_id=LONG, extract_id=LONG), *DAILY_BARS)
INTRADAY_BARS = schema(
    *schema(slice_id=LONG, ticker=STRING, bar_time=TIMESTAMP),
    *OHLCV,
    source=STRING,
    ingested_at=TIMESTAMP,
)
FEED_FILES = schema(
    file_id=LONG,
    file_name=STRING,
    file_format=STRING,
    received_at=TIMESTAMP,
    file_text=STRING,
)
UNIVERSES = schema(
    universe_id=LONG, universe_name=STRING, lookback_days=INT, tickers=ArrayType(STRING)
)
EXTRACT_RUNS = schema(
    extract_id=LONG, universe_id=LONG, source=STRING, started_at=TIMESTAMP
)
TICKER_SECTORS = schema(ticker=STRING, sector=STRING)
TICKER_META = schema(*schema(ticker=STRING), *_LISTING_SCHEMA)
TICKER_CHANGES = schema(
    *schema(change_id=LONG, ticker=STRING, changed_at=TIMESTAMP, is_deleted=BOOLEAN),
    *_LISTING_SCHEMA,
)
CORPORATE_ACTIONS = schema(
    action_id=LONG,
    ticker=STRING,
    ex_date=DATE,
    kind=STRING,
    split_ratio=DOUBLE,
    cash_amount=DOUBLE,
    new_ticker=STRING,
)

DATASETS = {
    "raw_bars": RAW_BARS,
    "daily_bars": DAILY_BARS,
    "intraday_bars": INTRADAY_BARS,
    "feed_files": FEED_FILES,
    "universes": UNIVERSES,
    "extract_runs": EXTRACT_RUNS,
    "ticker_sectors": TICKER_SECTORS,
    "ticker_meta": TICKER_META,
    "ticker_changes": TICKER_CHANGES,
    "corporate_actions": CORPORATE_ACTIONS,
}

FEATURES = schema(
    daily_return=DOUBLE,
    log_return=DOUBLE,
    daily_range=DOUBLE,
    daily_range_pct=DOUBLE,
    dollar_volume=DOUBLE,
    gap_open=DOUBLE,
    is_up_day=INT,
    sma_10=DOUBLE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    macd=DOUBLE,
    vol_20d=DOUBLE,
    above_sma20=INT,
    above_sma50=INT,
    rsi_14=DOUBLE,
    rsi_signal=STRING,
    typical_price=DOUBLE,
    vwap_20d=DOUBLE,
    bb_mid=DOUBLE,
    bb_upper=DOUBLE,
    bb_lower=DOUBLE,
    bb_width=DOUBLE,
    bb_pct_rank=DOUBLE,
    return_zscore=DOUBLE,
    volume_zscore=DOUBLE,
    is_price_anomaly=INT,
    is_volume_anomaly=INT,
    is_any_anomaly=INT,
)
STAGING = schema(*DAILY_BARS, *FEATURES, job_version=STRING, transformed_at=TIMESTAMP)

# Features stored in the fact table, in column order.
FACT_FEATURES = (
    "dollar_volume",
    "daily_return",
    "daily_range",
    "daily_range_pct",
    "gap_open",
    "is_up_day",
    "sma_10",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "macd",
    "vol_20d",
    "rsi_14",
    "rsi_signal",
    "vwap_20d",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "bb_pct_rank",
    "return_zscore",
    "volume_zscore",
    "is_price_anomaly",
    "is_volume_anomaly",
    "is_any_anomaly",
    "above_sma20",
    "above_sma50",
)

FACT_DAILY_PRICES = schema(
    *BARS,
    *select_fields(FEATURES, *FACT_FEATURES),
    job_version=STRING,
    loaded_at=TIMESTAMP,
)
DIM_TICKERS = schema(*TICKER_META, loaded_at=TIMESTAMP)
ANALYTICS_RETURNS = schema(
    ticker=STRING,
    avg_daily_return=DOUBLE,
    return_std=DOUBLE,
    sharpe_ratio=DOUBLE,
    total_return_pct=DOUBLE,
    max_drawdown_pct=DOUBLE,
    annualized_vol=DOUBLE,
    up_days=LONG,
    down_days=LONG,
    win_rate=DOUBLE,
    avg_dollar_volume=DOUBLE,
    loaded_at=TIMESTAMP,
)
ANALYTICS_SECTOR = schema(
    sector=STRING,
    ticker_count=LONG,
    avg_return=DOUBLE,
    avg_volatility=DOUBLE,
    total_dollar_volume=DOUBLE,
    loaded_at=TIMESTAMP,
)
ANALYTICS_SIGNALS = schema(
    ticker=STRING,
    latest_close=DOUBLE,
    latest_rsi=DOUBLE,
    rsi_signal=STRING,
    latest_macd=DOUBLE,
    macd_signal=STRING,
    bb_pct_rank=DOUBLE,
    bb_signal=STRING,
    anomaly_days=LONG,
    overall_signal=STRING,
    loaded_at=TIMESTAMP,
)

WAREHOUSE = {
    "fact_daily_prices": FACT_DAILY_PRICES,
    "dim_tickers": DIM_TICKERS,
    "analytics_returns": ANALYTICS_RETURNS,
    "analytics_sector": ANALYTICS_SECTOR,
    "analytics_signals": ANALYTICS_SIGNALS,
}

"""Ticker segmentation using k-means clustering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log,
    try_divide,
)

from candlemill.execution import cached
from candlemill.functions.bars import dollar_volume
from candlemill.functions.numeric import annualize, deviation, flag
from candlemill.operators.indicators import get_bars_with_returns
from candlemill.operators.quality import DEFAULT_LIMITS
from candlemill.sources.scratch import materialize

_ROWS_PER_PARTITION = 250_000
_MAX_ATTEMPTS = 20


def _standardized(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of z-scores for ``columns``. Constant columns and nulls map to 0."""
    stats = df.select(*(array(avg(name), deviation(name)) for name in columns)).first()
    scaled = (
        try_divide(col(name) - lit(mean), lit(stddev or 0.0))
        for name, (mean, stddev) in zip(columns, stats)
    )
    return array(*(coalesce(value, lit(0.0)) for value in scaled))


def _add_cluster(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    k: int,
    rank_by: Callable[[np.ndarray], float],
) -> DataFrame:
    """Add a deterministic ``cluster`` column, numbered from 1 by each centroid's ``rank_by`` value.

    All ``k`` clusters are non-empty if there are at least ``k`` distinct points.
    """
    df = materialize(df)
    features = _standardized(df, feature_cols)
    num_rows, num_distinct = df.select(count("*"), count_distinct(features)).first()
    k = min(k, num_distinct)
    if k < 2:
        return df.withColumn("cluster", lit(1))

    points = df.withColumn("features", array_to_vector(features))
    # Initialization samples each partition, so fix partitioning and row order for reproducibility.
    training = points.repartition(
        num_rows // _ROWS_PER_PARTITION + 1, key
    ).sortWithinPartitions(key)
    with cached(training):
        for attempt in range(_MAX_ATTEMPTS):
            kmeans = KMeans(
                k=k, seed=attempt, initSteps=2 + attempt, maxIter=500, tol=1e-3
            )
            model = kmeans.fit(training)
            if np.count_nonzero(model.summary.clusterSizes) == k:
                break
        else:
            raise ArithmeticError(f"K-means kept leaving one of {k} clusters empty.")
    cluster_ids = (
        np.argsort(np.argsort([rank_by(center) for center in model.clusterCenters()]))
        + 1
    )
    cluster = lit(cluster_ids.tolist())[col("prediction")]
    return model.transform(points).select(*df.columns, cluster.alias("cluster"))


def segment_tickers(bars: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster tickers by volatility, turnover and share of up days. Segment 1 is least volatile."""
    features = {
        "volatility": annualize(deviation("daily_return")),
        "log_turnover": log(avg(dollar_volume())),
        "win_share": avg(flag(col("daily_return") > 0)),
    }
    profiles = (
        get_bars_with_returns(bars)
        .groupBy("ticker")
        .agg(
            F.max("bar_no").alias("bars"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(col("bars") >= DEFAULT_LIMITS.min_rows)
        .drop("bars")
    )
    clustered = _add_cluster(
        profiles, "ticker", list(features), num_segments, lambda center: center[0]
    )
    return clustered.withColumnRenamed("cluster", "segment")

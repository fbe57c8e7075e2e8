"""Select the top N or latest rows per key.

Spark applies a ``row_number`` limit of up to 1,000 both before and after the shuffle. Each task
shuffles only its local top rows, so these operators tolerate key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the last ``limit`` rows per key by ``order_by``, where nulls sort as oldest.

    Rows are returned intact, including any null values.
    """
    return top_per_key(df, keys, [desc(name) for name in order_by], limit).drop("place")

"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the datasets in :data:`candlemill.schemas.DATASETS` as ``<name>.parquet``.
Queries that write tables accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql.py`` with equivalent DuckDB
reference queries for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.queries import (
    features,
    feeds,
    live,
    maintenance,
    market,
    models,
    portfolios,
    quality,
    research,
    warehouse,
)

TOPICS = (
    warehouse,
    features,
    feeds,
    quality,
    maintenance,
    market,
    portfolios,
    research,
    live,
    models,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of query names to query functions."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }

"""Fuzzy join for mistyped tickers, using deletion neighbourhoods (Bocek et al., 2007).

If two strings are within edit distance ``k``, deleting at most ``k`` characters from each makes
them equal. An equi-join on these deletion variants therefore finds every match with few false
positives, and the Levenshtein distance is computed only for those candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    translate,
)

from candlemill.operators.joins import join_lookup
from candlemill.sources.scratch import materialize

MAX_DISTANCE = 2

# The deletion property also holds for fixed-length prefixes. Using a prefix loses no matches and
# bounds the number of variants for very long strings.
_VARIED_CHARS = 24


def suggest_matches(
    source_dfs: Iterable[DataFrame],
    lookups: Mapping[str, DataFrame],
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Find all nearest matches for each ``ticker`` in ``source_dfs`` missing from a ``lookup``.

    Returns each ``suggestion`` with its ``distance`` and the ``candidate_count`` for that lookup
    and ticker. The distance is the Levenshtein distance over code points, ignoring ASCII case.
    Tickers that are null, empty or have no match within ``max_distance`` are omitted.

    The search distance grows by one edit per pass, and only for tickers that are still unmatched.
    """
    join_keys = ["lookup", "ticker"]
    reference = _union_all(
        df.select(lit(name).alias("lookup"), "ticker") for name, df in lookups.items()
    )
    tickers = (
        _union_all(df.select("ticker") for df in source_dfs)
        .filter(col("ticker") != "")
        .distinct()
    )
    queries = tickers.withColumn("lookup", explode(lit(list(lookups))))
    unmatched = materialize(queries.join(reference, join_keys, "left_anti"))
    matches = []
    for distance in range(max_distance + 1):
        matches.append(materialize(find_fuzzy_matches(unmatched, reference, distance)))
        unmatched = unmatched.join(matches[-1], join_keys, "left_anti")
    nearest_matches = _union_all(matches)
    counts = nearest_matches.groupBy(*join_keys).agg(
        count("*").alias("candidate_count")
    )
    return join_lookup(nearest_matches, counts, join_keys, "suggestion")


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Match each ``ticker`` to every ``suggestion`` in its ``lookup`` within ``max_distance``.

    The number of tickers per variant is bounded by the alphabet size rather than the table size,
    unless the tickers differ only after their first 24 characters.
    """

    def explode_variants(df: DataFrame, ticker_alias: str) -> DataFrame:
        variants = _deletion_variants(
            left(_ascii_upper("ticker"), lit(_VARIED_CHARS)), max_distance
        )
        return df.select("lookup", "ticker", explode(variants)).toDF(
            "lookup", ticker_alias, "variant"
        )

    distance = levenshtein(
        _ascii_upper("ticker"), _ascii_upper("suggestion"), max_distance
    )
    return (
        explode_variants(queries, "ticker")
        .join(explode_variants(reference, "suggestion"), ["lookup", "variant"])
        .select("lookup", "ticker", "suggestion", distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _ascii_upper(column: str) -> Column:
    return translate(column, ascii_lowercase, ascii_uppercase)


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return ``text`` and all distinct variants with up to ``max_deletions`` characters deleted."""

    def delete_up_to_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, lit(1)))

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_up_to_one_char)))
    return variants

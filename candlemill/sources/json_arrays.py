"""Read and write pretty-printed JSON array files, for consumers that do not support JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    replace,
    rtrim,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from candlemill.functions.numeric import is_finite
from candlemill.operators.long_series import SplitSeries
from candlemill.operators.series import Series
from candlemill.sources.filesystem import escape_glob_path
from candlemill.sources.formats import JSON
from candlemill.sources.named_files import get_published_folder, write_named_files

# Matches only top-level records: newlines in strings are escaped and nested objects indent further.
_RECORD_START = "\n  {"


def write_json_arrays(
    df: DataFrame, path: str, stem: Column, order_by: Sequence[str]
) -> None:
    """Atomically publish one ``<stem>.json`` file at ``path`` for each value of ``stem``.

    Each row becomes an object with all its columns, and objects are sorted by ``order_by``. JSON
    has no NaN or infinity, so those become null. Rows are serialized in the JVM before the shuffle;
    the single task for each file only sorts them, spilling if needed, and streams them out. Use a
    finer-grained ``stem`` to limit the size of that task.
    """
    json_options = {**JSON.write_options, "pretty": True}
    record = to_json(struct(*map(_to_json_compatible, df.schema)), json_options)
    serialized_df = df.select(
        format_string("%s.json", url_encode(stem)).alias("file_name"),
        struct(*order_by).alias("place"),
        replace(concat(lit("\n"), record), lit("\n"), lit("\n  ")).alias("record"),
    )
    file_series = Series(("file_name",), ("place",))
    prefix = when(file_series.previous("file_name").isNull(), "[").otherwise(",")
    suffix = when(file_series.following("file_name").isNull(), "\n]\n").otherwise("")
    content = concat(prefix, "record", suffix).alias("content")
    write_named_files(serialized_df.select("file_name", content), path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows last published at ``path``, prepending ``record_no`` and ``file_name``.

    Record numbers start at 1. Spark's JSON reader would load a whole array in one task, so this
    splits large files at record boundaries instead. An object that does not match ``schema`` raises
    an error.
    """
    reader = spark.read.option("lineSep", _RECORD_START)
    fragments_df = reader.text(
        escape_glob_path(get_published_folder(spark, path))
    ).filter(col("value") != "[")
    records_df = fragments_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        expr("_metadata.file_block_length < _metadata.file_size").alias("is_split"),
        monotonically_increasing_id().alias("read_no"),
        concat(lit("{"), rtrim("value", lit(",]\n"))).alias("text"),
    )
    file_series = SplitSeries(
        Series(("file_name",), ("read_no",)), col("is_split"), col("split")
    )
    parsed_df = records_df.withColumn(
        "record", from_json("text", schema, {"mode": "FAILFAST"})
    )
    numbered_df = file_series.with_columns(
        file_series.assign(parsed_df), record_no=file_series.position()
    )
    return numbered_df.select(col("record_no").cast("int"), "file_name", "record.*")


def _to_json_compatible(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, DoubleType | FloatType):
        return when(is_finite(value), value).alias(field.name)
    return value

"""Shared utilities for corpus operators: document keys, batched Arrow kernels and scratch tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.execution import enable_conf
from candlemill.sources.scratch import materialize, materialized

# Composite key used to identify and sort documents. Neither column is ever null.
DOC_KEY = ["doc_rank", "text_hash"]
NULL_ID_RANK = 2**63 - 1

# Kernels allocate several array elements per input byte, so their input is sliced to this size.
MAX_SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PassthroughColumns = Sequence[str | Column]
Materializer = Callable[[DataFrame], DataFrame]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute the :data:`DOC_KEY` columns."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK)).alias("doc_rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Unpack a :func:`row_struct`, replacing ``text`` and recomputing ``n_chars`` if present.

    Null texts stay null.
    """
    docs = wrapped_df.select(
        col("row")
        .withField("text", when(col("row.text").isNotNull(), text))
        .alias("row")
    ).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch[: batch.num_rows // 2], max_bytes)
        yield from slice_batch(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch


def map_column(
    rows: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Iterable],
    output_ddl: str,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` in batches and append its output to the ``carry`` columns.

    ``output_ddl`` declares the output columns. The kernel returns one sequence of values for each.
    """
    input_df = rows.select(*carry, input_col.alias("kernel_input"))
    kernel_schema = StructType.fromDDL(output_ddl)
    schema = StructType(input_df.schema.fields[:-1] + kernel_schema.fields)
    names = schema.names
    types = to_arrow_schema(kernel_schema).types

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                *passthrough, values = batch_slice.columns
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, kernel(values), types)], names
                )

    return input_df.mapInArrow(apply_kernel, schema)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[list[bytes]], Iterable],
    output_ddl: str,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Apply :func:`map_column` to the document texts, passed to the kernel as UTF-8 bytes."""
    utf8 = text_or_empty().cast("binary")
    return map_column(
        docs, utf8, lambda texts: kernel(texts.to_pylist()), output_ddl, carry
    )


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing malformed bytes (which Spark allows in strings) with U+FFFD."""
    return data.decode(errors="replace")


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its offset within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    with enable_conf(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING):
        return materialize(rows)


@contextmanager
def scratch_tables(compression: str | None = None) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with enable_conf(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING):
                return stack.enter_context(materialized(rows, compression))

        yield store

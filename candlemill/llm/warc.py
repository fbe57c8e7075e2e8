"""Read and write WARC archives, storing duplicate payloads as revisit records."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial, reduce
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.functions.dates import to_utc
from candlemill.llm.corpus import (
    MAX_SLICE_BYTES,
    Materializer,
    slice_batch,
    scratch_tables,
    stored,
    text_or_empty,
)
from candlemill.llm.warc_format import (
    Record,
    compute_digest,
    build_http_header,
    pack_record,
    parse_records,
)
from candlemill.operators.joins import join_lookup, salted_join
from candlemill.sources.filesystem import escape_glob_path
from candlemill.sources.named_files import (
    is_published,
    get_published_folder,
    write_named_files,
)

# Target archive size. A read task loads one whole archive into memory at a time.
ARCHIVE_BYTES = 32 << 20

RECORD_COLUMNS = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to_record string, payload binary"
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NOT_IN_A_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row's ``page_id``, ``url`` and ``html`` to archives in ``folder``.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records. Null ids sort lowest, the URL breaks
    ties, and only one copy of a duplicate row becomes the response. Null HTML is written as an
    empty payload, and a page without a URL gets a URN. Other columns are not read.

    Only headers are shuffled by digest, and revisits are written from headers alone. Each payload
    is shuffled at most once, keyed by its page, so a very common payload does not cause skew. Tasks
    write the files, which are published together at the end, so a failed write is safe to retry.
    """
    date = to_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in slice_batch(batch)
            for row in part.to_pylist()
        )
        for index, chunk in _archives(
            (_serialize_record(row, date) for row in rows), date, archive_bytes
        ):
            name = f"part-{TaskContext.get().partitionId():05d}-{index:04d}.warc.gz"
            yield pa.record_batch(
                {"file_name": [name], "content": pa.array([chunk], pa.binary())}
            )

    with scratch_tables() as store:
        records = _deduplicate_payloads(_build_captures(pages), min_bytes, store)
        # Sort deterministically so that a retried task produces the same files.
        sorted_records = records.sortWithinPartitions("capture", "copy")
        write_named_files(
            sorted_records.mapInArrow(
                serialize_partition, "file_name string, content binary"
            ),
            folder,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    The schema is :data:`RECORD_COLUMNS`. A response's digest is computed from its payload. A
    revisit has its declared digest and a null payload. A corrupt archive fails the job. Raises
    ``FileNotFoundError`` if the folder has neither published :func:`write_archives` output nor
    archive files of its own.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            archive.as_py() for batch in batches for archive in batch["content"]
        )
        rows, buffered_bytes = [], 0
        for record in (
            record for archive in archives for record in parse_records(archive)
        ):
            if record.fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(record))
                buffered_bytes += len(record.block) + sum(
                    map(len, record.fields.values())
                )
            if buffered_bytes > MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    published = is_published(spark, folder)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(
        escape_glob_path(get_published_folder(spark, folder) if published else folder)
    )
    if not published and files.isEmpty():
        raise FileNotFoundError(f"No finished archives at {folder}")
    return files.select("content").mapInArrow(parse_partition, RECORD_COLUMNS)


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit from :func:`read_archives` to its response on the payload digest.

    Adds ``payload_bytes``, the size of the full payload, and for revisits ``refers_to``, the
    response's page id. If several responses match, the one with the largest id is used; if none
    does, both columns are null. The ``payload`` column is dropped before any shuffle unless
    ``with_payloads`` is set, in which case revisits get their response's payload.
    """
    with_sizes = records.withColumn("payload_bytes", length("payload").cast("long"))
    with_sizes = stored(with_sizes if with_payloads else with_sizes.drop("payload"))
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    responses = with_sizes.where(col("record_type") == "response")
    original = F.max(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
        "original"
    )
    originals = responses.groupBy("payload_digest").agg(original)
    resolved = salted_join(
        with_sizes.where(col("record_type") == "revisit").drop(*payload_cols),
        originals.select("payload_digest", "original.*"),
        ["payload_digest"],
        spread_by="record_id",
        how="left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return pages with payload digests and a ``capture`` key shared only by duplicate rows."""
    page_id = col("page_id").cast("long")
    urn = concat_ws(":", lit("urn:page"), page_id)
    with_digests = pages.select(
        page_id,
        coalesce(nullif(text_or_empty("url"), lit("")), urn).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"digest": unhex(sha1("payload")), "payload_bytes": length("payload")}
    )
    return with_digests.withColumn(
        "capture", md5(to_json(struct("page_id", "url", "digest")))
    )


def _deduplicate_payloads(
    captures: DataFrame, min_bytes: int, store: Materializer
) -> DataFrame:
    """Return each capture with either its ``payload`` or a reference to the ``original``.

    ``copy`` distinguishes duplicate rows, and is 0 for responses that revisits can refer to.
    """
    is_eligible = col("payload_bytes") >= min_bytes
    eligible = captures.where(is_eligible)
    copy_id = monotonically_increasing_id() + 1
    headers = store(eligible.drop("payload").withColumn("copy", copy_id))
    latest = F.max(struct("page_id", "url", "capture", "copy")).alias("original")
    originals = headers.groupBy("digest").agg(latest, count("*").alias("captures"))
    duplicate_digests = store(originals.where("captures > 1").drop("captures"))
    duplicates = join_lookup(headers, duplicate_digests, ["digest"], "copy")
    revisits = store(duplicates.where("copy != original.copy"))

    revisit_keys = store(
        revisits.where("capture != original.capture").select("capture").distinct()
    )
    responses = eligible.dropDuplicates(["capture"]).join(
        revisit_keys, "capture", "left_anti"
    )
    parts = [responses.withColumn("copy", lit(0)), revisits]
    if min_bytes > 0:
        parts.append(captures.where(~is_eligible).withColumn("copy", copy_id))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _record_id(*parts: object) -> str:
    """Build a deterministic id, so retries reproduce it and revisits can derive their target's."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _encode_uri(url: str) -> str:
    return _NOT_IN_A_URI.sub(lambda match: quote(match[0]), url)


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["capture"], page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(date, original["capture"], 0),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return pack_record(
        fields, build_http_header(page["payload_bytes"]) + (page["payload"] or b"")
    )


def _archives(
    records: Iterable[bytes], date: str, archive_bytes: int
) -> Iterator[tuple[int, bytearray]]:
    """Group records into archives of about ``archive_bytes``; yield ``(archive_index, chunk)``."""
    records = iter(records)
    for archive_index, first_record in enumerate(records):
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(date, compute_digest(first_record)),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = b"software: candlemill\r\nformat: WARC File Format 1.1\r\n"
        chunk = bytearray(pack_record(fields, warcinfo) + first_record)
        flushed_bytes = 0
        while flushed_bytes + len(chunk) < archive_bytes and (
            record := next(records, None)
        ):
            if len(chunk) > MAX_SLICE_BYTES:
                yield archive_index, chunk
                chunk, flushed_bytes = bytearray(), flushed_bytes + len(chunk)
            chunk += record
        yield archive_index, chunk


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    payload = record.payload if fields["warc-type"] == "response" else None
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": (
            declared_digest if payload is None else compute_digest(payload)
        ),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }

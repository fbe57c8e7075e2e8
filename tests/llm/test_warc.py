import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from candlemill.llm import queries, warc
from candlemill.llm.warc import read_archives, resolve_revisits, write_archives
from candlemill.llm.warc_format import parse_records
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import NOON, records

# Synthetic payload that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archive(spark, output_dir, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(with_conflicting_columns(pages), str(output_dir), NOON, **options)
    return records(
        resolve_revisits(read_archives(spark, str(output_dir)), True), "page_id"
    )


@pytest.mark.parametrize("min_bytes", [0, 7])
def test_payloads_round_trip_and_duplicates_refer_to_max_page_id(
    spark, tmp_path, min_bytes
):
    pages = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADER,
        generate_text(1, 50_000),
        *EDGE_CASE_TEXTS,
        *["common page"] * 60,
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(pages)]
    actual = round_trip_archive(
        spark, tmp_path / "run[1]", rows, min_bytes=min_bytes, archive_bytes=3_000
    )
    max_id_by_html = {html or "": n for n, html in enumerate(pages)}
    for (n, url, html), record in zip(rows, actual, strict=True):
        payload = (html or "").encode()
        original_id = (
            max_id_by_html[html or ""]
            if len(payload) >= min_bytes and max_id_by_html[html or ""] != n
            else None
        )
        assert (record["url"], record["payload"], record["refers_to"]) == (
            url,
            payload,
            original_id,
        )
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            digest(html),
        )
        assert record["record_type"] == (
            "response" if original_id is None else "revisit"
        )
        assert record["refers_to_record"] == (
            original_id and actual[original_id]["record_id"]
        )


def test_null_and_duplicate_rows_get_distinct_records(spark, tmp_path):
    rows = [
        *[(1, "http://a/ b\r\nWARC-Type: x", "same")] * 3,
        (None, None, "same"),
        (1, "", "other"),
    ]
    actual = round_trip_archive(spark, tmp_path / "out", rows)
    assert Counter(
        (row["url"], row["record_type"], row["refers_to"]) for row in actual
    ) == {
        ("http://a/%20b%0D%0AWARC-Type:%20x", "response", None): 1,
        ("http://a/%20b%0D%0AWARC-Type:%20x", "revisit", 1): 2,
        ("urn:page", "revisit", 1): 1,
        ("urn:page:1", "response", None): 1,
    }
    assert len({row["record_id"] for row in actual}) == 5


def test_failed_write_is_rejected_by_readers_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    rows = [(n, "u", generate_text(n, 50)) for n in range(250)]
    original_archives = warc._archives

    def fail_on_fourth_archive(*args):
        for archive_index, chunk in original_archives(*args):
            if archive_index == 3:
                raise OSError("storage went away")
            yield archive_index, chunk

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(warc, "_archives", fail_on_fourth_archive)
        round_trip_archive(spark, tmp_path, rows, archive_bytes=3_000)
    with pytest.raises(FileNotFoundError, match="No finished archives"):
        read_archives(spark, str(tmp_path))
    assert len(round_trip_archive(spark, tmp_path, rows, archive_bytes=3_000)) == 250


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_archive(spark, tmp_path / "out", []) == []


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    pages = ["<b>twice</b>", "<b>twice</b>", "<p>" * 6_000_000]
    round_trip_archive(
        spark, tmp_path / "out", [(n, "u", html) for n, html in enumerate(pages)]
    )
    members = []
    for file in (tmp_path / "out").glob("*/*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    type_counts = Counter(
        record.fields["warc-type"]
        for (record,) in map(parse_records, filter(None, members))
    )
    assert (type_counts["response"], type_counts["revisit"]) == (2, 1) and type_counts[
        "warcinfo"
    ]
    assert b"".join(members).count(b"<b>twice</b>") == 1


def test_reads_third_party_archives_and_keeps_unresolved_revisits(spark, tmp_path):
    # Synthetic records with a folded header field and no extension fields.
    response = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: dns:\r\n a\r\n"
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\n"
    (tmp_path / "a.warc").write_bytes(response + b"Content-Length: 2\r\n\r\nhi\r\n\r\n")
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(revisit + b"Content-Length: 0\r\n\r\n")
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path))).orderBy(
        "record_type"
    )
    assert resolved_df.select("url", "payload_digest", "payload_bytes").collect() == [
        ("dns: a", digest("hi"), 2),
        (None, "ABC", None),
    ]


@pytest.mark.parametrize(
    "damaged", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", b"WARC/1.1\r\n", b"x"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(parse_records(damaged))


def test_warc_revisits_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    pages = records(queries.read_corpus(spark, data_dir, "pages"), "page_id")
    max_id_by_html = {page["html"]: page["page_id"] for page in pages}
    assert records(queries.warc_revisits(spark, data_dir), "page_id") == [
        {
            "page_id": page["page_id"],
            "payload_bytes": len(page["html"].encode()),
            "payload_digest": digest(page["html"]),
            "record_type": (
                "response"
                if max_id_by_html[page["html"]] == page["page_id"]
                else "revisit"
            ),
            "refers_to": (
                None
                if max_id_by_html[page["html"]] == page["page_id"]
                else max_id_by_html[page["html"]]
            ),
        }
        for page in pages
    ]

"""Test that array files are valid JSON, round-trip their values and are published atomically."""

import json
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from candlemill.plans.daily_job import DailyJob
from candlemill.schemas import RAW_BARS
from candlemill.sources.named_files import get_published_folder, write_named_files
from candlemill.sources.snapshots import export_extracts
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_delivery,
    create_df,
    history,
    records,
    override_spark_conf,
)

# Synthetic strings that mimic array file delimiters or exercise JSON serialization edge cases.
TEXTS = [None, "", " a ", '"', "\\", "\n  {", "},\n]\n", "a\r\nb", "\0", "é😀 ", "["]
PRICES = [None, -0.0, 5e-324, 0.1 + 0.2, 1e7, 1.7976931348623157e308]


def read_published_files(spark, path):
    return {
        file.name: file.read_bytes()
        for file in Path(get_published_folder(spark, path)).iterdir()
    }


def test_exports_each_extract_as_valid_json_array(spark, tmp_path):
    rows = [
        make_delivery(2**63 - 1 - n, ticker=text, date=text)
        for n, text in enumerate(TEXTS)
    ]
    metadata = {"extract_id": -2, "ingested_at": NOON + timedelta.resolution}
    rows += [
        make_delivery(n, close=price, **metadata) for n, price in enumerate(PRICES)
    ] * 2
    non_finite_row = make_delivery(9, open=nan, high=inf, low=-inf)
    with override_spark_conf(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        deliveries_df = create_df(spark, [*rows, non_finite_row], RAW_BARS)
        snapshot = export_extracts(deliveries_df, f"{tmp_path}/a [1]", NOON)
    rows.append(non_finite_row | dict.fromkeys(["open", "high", "low"]))
    assert_same_rows(snapshot.read(), create_df(spark, rows, RAW_BARS))

    files = read_published_files(spark, f"{tmp_path}/a [1]/20250613_120000/json_arrays")
    assert files.keys() == {"extract_1.json", "extract_-2.json"}
    for name, content in files.items():
        assert content.startswith(b'[\n  {\n    "bar_id"') and content.endswith(
            b"\n  }\n]\n"
        )
        assert json.loads(content, parse_constant=pytest.fail) == [
            row | {"sector": None, "ingested_at": f"{row['ingested_at']:%FT%T.%fZ}"}
            for row in sorted(rows, key=lambda row: row["bar_id"])
            if name == f"extract_{row['extract_id']}.json"
        ]


def test_large_file_is_read_in_splits_and_other_runs_are_preserved(spark, tmp_path):
    df = create_df(
        spark, [make_delivery(n, extract_id=n // 900) for n in range(1000)], RAW_BARS
    )
    snapshot = export_extracts(df, str(tmp_path), NOON)
    assert (
        export_extracts(df.limit(0), str(tmp_path), at(days=1)).read().collect() == []
    )
    with override_spark_conf(spark, "spark.sql.files.maxPartitionBytes", "20011"):
        numbered_rows = records(snapshot.records(), "bar_id")
    assert [row["record_no"] for row in numbered_rows] == [
        n % 900 + 1 for n in range(1000)
    ]


def test_failed_task_publishes_nothing_and_rerun_overwrites_output(spark, tmp_path):
    def make_chunks(count, failing_id=-1):
        file_name = when(col("id") == failing_id, "../outside").otherwise(
            expr("string(id div 2)")
        )
        content = col("id").cast("string").alias("content")
        return spark.range(0, count, 1, 2).select(file_name.alias("file_name"), content)

    with pytest.raises(Exception, match="Not a usable file name"):
        write_named_files(make_chunks(40, failing_id=39), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        get_published_folder(spark, str(tmp_path))
    write_named_files(make_chunks(40), str(tmp_path))
    with pytest.raises(Exception, match="Not a usable file name"):
        write_named_files(make_chunks(4, failing_id=3), str(tmp_path))
    assert len(read_published_files(spark, str(tmp_path))) == 20
    write_named_files(make_chunks(4), str(tmp_path))
    assert read_published_files(spark, str(tmp_path)) == {"0": b"01", "1": b"23"}


def test_daily_job_writes_json_array_snapshot_and_publishes_tables(spark, tmp_path):
    job = DailyJob(spark, str(tmp_path), database="audited", json_arrays=1)
    job.run(create_df(spark, history("AAA", range(2, 32))), ["AAA"], NOON)
    (content,) = read_published_files(
        spark, f"{tmp_path}/raw/20250613_120000/json_arrays"
    ).values()
    assert [bar["close"] for bar in json.loads(content)] == list(range(2, 32))
    assert spark.table("audited.fact_daily_prices").count() == 30

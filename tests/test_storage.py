from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error, trunc

from candlemill.schemas import DATE, INT, RAW_BARS, schema
from candlemill.sources import filesystem
from candlemill.sources.scratch import materialize, materialized, get_shared_root
from candlemill.sources.snapshots import write_audit_copies
from candlemill.sources.tables import StoredTable, read_table
from candlemill.sources.write_log import Partition
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    column,
    make_delivery,
    create_df,
    override_spark_conf,
)

NUMBERS = schema(date=DATE, n=INT)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def numbers(spark, day, *values):
    return create_df(spark, [{"date": day, "n": n} for n in values], NUMBERS)


@pytest.fixture(params=["plain", "by month"])
def table(request, spark, tmp_path):
    period = trunc("date", "month") if request.param == "by month" else None
    return StoredTable(
        spark, str(tmp_path / "run[1] {a,b}*" / "numbers"), NUMBERS, period
    )


def test_create_replace_append_and_compact(spark, table):
    table.create_if_absent()
    assert (table.read().schema, table.read().count()) == (NUMBERS, 0)
    table.replace(numbers(spark, MAY, 1, 2))
    snapshot_df = table.read()
    table.replace(numbers(spark, JUNE, 3))
    table.append(numbers(spark, JUNE, 4), "last")
    table.create_if_absent()
    assert (column(table.read(), "n"), column(snapshot_df, "n")) == ([3, 4], [1, 2])
    assert_same_rows(read_table(spark, table.path), table.read())
    table.compact()
    assert (column(table.read(), "n"), table.label()) == ([3, 4], "last")
    expired = [Path(path) for path in table.expired_paths()]
    assert [path.is_dir() for path in expired] == [True] * 4 + [False] * 4


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(numbers(spark, MAY, 1), "first")
    failing_df = table.read().withColumn("n", raise_error(lit("lost executor")))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(failing_df, "second")
    assert (column(table.read(), "n"), table.label()) == ([1], "first")
    table.replace(numbers(spark, MAY, 2), "second")
    assert column(table.read(), "n") == [2]


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), NUMBERS, trunc("date", "month"))
    table.replace(numbers(spark, MAY, 1).union(numbers(spark, JUNE, 2)))
    may_files = table.read([Partition(MAY)]).inputFiles()
    table.upsert(numbers(spark, JUNE, 3), ["date"])
    assert (column(table.read(), "n"), table.read([Partition(MAY)]).inputFiles()) == (
        [1, 3],
        may_files,
    )
    table.replace_partitions(numbers(spark, MAY), [Partition(MAY)])
    assert column(table.read(), "n") == [3]


def test_appends_trigger_auto_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("candlemill.sources.tables.COMPACTION_FAN_IN", 2)
    for n in range(7):
        table.append(numbers(spark, MAY, n), f"batch_{n}")
    reopened = StoredTable(spark, table.path, NUMBERS, table.period)
    assert (column(reopened.read(), "n"), len(reopened.folders())) == (
        list(range(7)),
        3,
    )
    assert (column(reopened.last_written(), "n"), reopened.label()) == ([6], "batch_6")


def test_storage_calls_per_batch_do_not_grow_with_commit_log(spark, table, monkeypatch):
    def count_storage_calls(batch):
        latest_commit = table._log.newest()
        for version in range(latest_commit.number + 1, batch):
            table._log.add(latest_commit._replace(number=version))
        accessed_paths = []
        with monkeypatch.context() as patch:
            locate = filesystem._locate
            patch.setattr(
                filesystem,
                "_locate",
                lambda *args: accessed_paths.append(args[1]) or locate(*args),
            )
            table.label()
            table.upsert(numbers(spark, MAY, batch), ["date"])
        assert not any(path.endswith("_commits/*") for path in accessed_paths)
        return len(accessed_paths)

    table.replace(numbers(spark, MAY, 1))
    assert count_storage_calls(10) == count_storage_calls(1_000)
    assert (column(read_table(spark, table.path), "n"), table.version()) == (
        [1_000],
        1_000,
    )


def test_table_preserves_bucket_count_and_reads_commits_from_other_writers(
    spark, tmp_path
):
    first, second = (
        StoredTable(spark, str(tmp_path), NUMBERS, bucket_key="n", buckets=n)
        for n in (3, 5)
    )
    first.replace(numbers(spark, MAY, *range(20)))
    second.upsert(numbers(spark, JUNE, *range(20)), ["n"])
    assert (column(first.read(), "date"), len(first.partitions())) == ([JUNE] * 20, 3)


def test_audit_copies_round_trip_losslessly(spark, tmp_path):
    # Edge-case strings for CSV and JSON parsing.
    texts = [None, "", " ", " a ", 'a,"b"', '""', "\\", '\\"', "\\N", "#"]
    texts += ["a\r\nb", "\r", "\0", "é😀"]
    prices = [None, nan, inf, -inf, -0.0, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [
        make_delivery(2**63 - 1, ticker=text, date=text, source=text) for text in texts
    ]
    rows += [
        make_delivery(1, close=price, ingested_at=NOON + timedelta.resolution)
        for price in prices
    ]
    original_df = create_df(spark, [*rows, rows[0], {}], RAW_BARS)
    with override_spark_conf(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        copies = write_audit_copies(original_df, str(tmp_path), NOON)
        write_audit_copies(original_df.limit(1), str(tmp_path), at(days=1))
        for copy in copies.values():
            assert_same_rows(copy.read(), original_df)
    assert {path.name for path in tmp_path.iterdir()} == {
        "20250613_120000",
        "20250614_120000",
    }
    json_parts = Path(copies["json"].path).glob("*/*.json")
    assert any('"ticker":null' in part.read_text() for part in json_parts)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in path for path in materialized_df.inputFiles()
    )
    assert column(materialized_df, "id") == [0, 1, 2]


def test_materialized_deletes_its_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

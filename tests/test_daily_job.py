import csv
import json

import pytest

from candlemill import cli
from candlemill.operators.features import stage
from candlemill.operators.quality import QualityGateError
from candlemill.plans.daily_job import DailyJob
from candlemill.plans.feature_store import FeatureStore
from candlemill.plans.warehouse import TABLES, Warehouse
from candlemill.queries.warehouse import quality_gate
from candlemill.schemas import RAW_BARS, REQUIRED_COLUMNS, STAGING, WAREHOUSE
from candlemill.sources.datasets import read_bars
from candlemill.sources.tables import read_table
from tests.awkward_data import write_datasets
from tests.support import (
    NOON,
    at,
    collect_by_key,
    column,
    make_delivery,
    create_df,
    history,
    random_walk,
    records,
)

TICKERS = ["AAA", "BBB", "CCC"]
SOURCE_BARS = [
    bar
    for seed, name in enumerate(TICKERS)
    for bar in history(name, random_walk(40, seed))
]
AS_TEXT = [
    {name: bar[name] for name in REQUIRED_COLUMNS} | {"date": str(bar["date"])}
    for bar in SOURCE_BARS
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("job")


@pytest.fixture(scope="module")
def job(spark, root):
    return DailyJob(spark, str(root))


@pytest.fixture(scope="module")
def report(spark, job):
    return job.run(
        create_df(spark, SOURCE_BARS), ["BBB", "AAA", "NOWHERE"], NOON, lookback_days=25
    )


def list_files(*directories):
    return sorted(path for directory in directories for path in directory.rglob("*"))


def test_run_loads_lookback_window_for_universe_and_returns_report(report):
    assert dict(report.row_counts.collect()) == dict(zip(TABLES, [50, 2, 2, 1, 2]))
    assert [row.ticker for row in report.signal_board.collect()] == ["AAA", "BBB"]
    assert column(report.top_sharpe, "place", "sharpe_ratio") == [2, 1]
    assert (report.quality.row_count, report.quality.ticker_count) == (50, 2)
    assert report.staged_rows == 50


@pytest.mark.usefixtures("report")
def test_staging_files_have_header_and_sorted_rows(root):
    files = root.glob("staging/20250613_120000/**/*.csv")
    rows_by_file = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert sum(len(rows) - 1 for rows in rows_by_file) == 50
    assert all(
        rows[0] == STAGING.names and rows[1:] == sorted(rows[1:])
        for rows in rows_by_file
    )


@pytest.mark.usefixtures("report")
def test_failed_quality_gate_writes_only_audit_output(spark, root, job):
    files_before = list_files(root / "staging", root / "warehouse")
    with pytest.raises(QualityGateError, match="minimum_row_count"):
        job.run(create_df(spark, SOURCE_BARS), TICKERS, at(days=1), lookback_days=10)
    with pytest.raises(QualityGateError, match="schema_completeness"):
        job.run(create_df(spark, SOURCE_BARS).drop("date"), TICKERS, at(days=2))
    assert list_files(root / "staging", root / "warehouse") == files_before
    audit_dirs = {path.name for path in (root / "raw/20250614_120000").iterdir()}
    assert audit_dirs == {"csv", "json", "findings", "bad_keys"}
    findings = read_table(spark, f"{root}/raw/20250614_120000/findings")
    short_history_df = findings.filter("kind = 'short_ticker'").select(
        "subject", "amount"
    )
    assert (dict(short_history_df.collect()), findings.count()) == (
        dict.fromkeys(TICKERS, 9),
        7 + 3,
    )


def test_invalid_keys_are_quarantined_and_counted_without_failing_run(spark, tmp_path):
    invalid_overrides = [
        {"date": "soon"},
        {"date": "soon", "ticker": "BBB"},
        {"ticker": None},
    ]
    source_df = create_df(
        spark,
        [*AS_TEXT, *(AS_TEXT[0] | override for override in invalid_overrides)],
        RAW_BARS,
    )
    assert (
        DailyJob(spark, str(tmp_path)).run(source_df, ["AAA"], NOON).staged_rows == 40
    )
    bad_keys = read_table(spark, f"{tmp_path}/raw/20250613_120000/bad_keys")
    assert column(bad_keys, "ticker", "reason") == ["AAA", None]
    findings = read_table(spark, f"{tmp_path}/raw/20250613_120000/findings")
    assert sorted(findings.filter("amount > 0").collect()) == [
        ("bad_key", "bad_date", 1, True),
        ("bad_key", "null_ticker", 1, True),
    ]


def test_interrupted_load_resumes_from_persisted_state(spark, tmp_path, monkeypatch):
    staged_df = stage(create_df(spark, SOURCE_BARS), NOON)
    Warehouse(spark, str(tmp_path)).load(
        staged_df.filter("ticker = 'AAA'"), at(days=-1)
    )
    load_table = Warehouse.load_table

    def fail_on_signals_table(warehouse, name, *args):
        if name == "analytics_signals":
            raise OSError("storage went away")
        load_table(warehouse, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "load_table", fail_on_signals_table)
        Warehouse(spark, str(tmp_path)).load(staged_df, NOON)

    restarted = Warehouse(spark, str(tmp_path))
    fact_files = list_files(tmp_path / "fact_daily_prices")
    assert restarted.pending(NOON) == ["analytics_signals"]
    restarted.resume(staged_df, NOON)
    status = collect_by_key(restarted.status(), "table_name")
    assert [status[name]["row_count"] for name in TABLES] == [120, 3, 3, 1, 3]
    assert {row["oldest_loaded_at"] for row in status.values()} == {NOON}
    assert list_files(tmp_path / "fact_daily_prices") == fact_files


def test_fact_table_loads_missing_features_as_null(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_table("fact_daily_prices", create_df(spark, SOURCE_BARS[:1]), NOON)
    (fact,) = records(warehouse.read("fact_daily_prices"))
    assert (fact["close"], fact["macd"], fact["loaded_at"]) == (100, None, NOON)


def test_catalog_tables_reflect_new_load_after_reregistration(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.register("market")
    assert all(
        spark.table(f"market.{name}").schema == WAREHOUSE[name] for name in TABLES
    )
    warehouse.load_table("dim_tickers", create_df(spark, SOURCE_BARS), NOON)
    assert spark.table("market.dim_tickers").isEmpty()
    warehouse.register("market")
    assert column(spark.table("market.dim_tickers"), "ticker") == TICKERS


def test_clean_raw_layer_passes_quality_gate_and_overwrites_fact_table(spark, tmp_path):
    raw_bars = [
        *AS_TEXT[:40],
        AS_TEXT[0] | {"ticker": None},
        AS_TEXT[0] | {"date": "soon"},
    ]
    data_dir = write_datasets(
        tmp_path, {"daily_bars": SOURCE_BARS, "raw_bars": raw_bars}
    )
    assert quality_gate(spark, data_dir, run_time=NOON).collect() == [
        (True, [], 42, 40, 40)
    ]


def test_cli_runs_job_on_csv_input(spark, tmp_path):
    with (tmp_path / "bars.csv").open("w") as file:
        writer = csv.DictWriter(file, REQUIRED_COLUMNS[::-1])
        writer.writeheader()
        writer.writerows(AS_TEXT)
    command = [
        "run",
        file.name,
        "--format",
        "csv",
        "--output",
        str(tmp_path),
        "--tickers",
        "CCC",
    ]
    assert cli.main([*command, "--run-time", "2025-06-13T12:00"]) == 0
    assert cli.main([*command, "--run-time", "2025-07-13T12:00"]) == 1
    dimension = Warehouse(spark, str(tmp_path / "warehouse")).read("dim_tickers")
    assert [list(row.values()) for row in records(dimension)] == [
        ["CCC", "CCC", "Unknown", "Unknown", NOON]
    ]


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "top_sharpe" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_sharpe",
            str(data_root / "sf0.001"),
            "--save",
            str(tmp_path / "best"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 5


def test_cli_runs_table_maintenance_commands(spark, tmp_path):
    late_bar = make_delivery(1, date="2025-06-13", source="other")
    data_dir = write_datasets(
        tmp_path, {"daily_bars": SOURCE_BARS, "raw_bars": [late_bar]}
    )
    daily_path, raw_path = (
        f"{data_dir}/{name}_bars.parquet" for name in ("daily", "raw")
    )
    cli.main(["merge", f"{tmp_path}/history", raw_path, "--start-from", daily_path])
    assert column(read_table(spark, f"{tmp_path}/history/returns"), "bar_count") == [
        40,
        40,
        41,
    ]

    history_bars = read_table(spark, f"{tmp_path}/history/bars")
    FeatureStore(spark, data_dir).update(history_bars, run_no=1)
    cli.main(["withdraw", data_dir, "other", data_dir, "--run-no", "2"])
    assert column(read_table(spark, f"{data_dir}/withdrawals"), "action") == ["deleted"]

    Warehouse(spark, data_dir).load_table("fact_daily_prices", history_bars, NOON)
    cli.main(["recluster", data_dir])
    blocks = read_table(spark, f"{data_dir}/fact_daily_prices_blocks")
    assert sum(column(blocks, "row_count")) == 121


def test_read_bars_preserves_source_columns_for_json_and_jsonl(spark, tmp_path):
    (tmp_path / "array").write_text(json.dumps(AS_TEXT, indent=2))
    (tmp_path / "lines").write_text("\n".join(map(json.dumps, AS_TEXT)))
    for name, file_format in (("array", "json"), ("lines", "jsonl")):
        bars = read_bars(spark, str(tmp_path / name), file_format)
        assert records(bars, "ticker", "date") == AS_TEXT

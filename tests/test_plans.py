"""Physical plans retain the properties needed to scale."""

import re

import pytest

from candlemill.functions.dates import Lookback
from candlemill.operators.deliveries import get_latest_bars
from candlemill.operators.extract import extract_bars
from candlemill.operators.features import stage
from candlemill.operators.market import top_movers
from candlemill.operators.quality import quality_summary
from candlemill.operators.return_vectors import build_return_vectors
from candlemill.operators.summaries import summarize_returns, summarize_signals
from candlemill.operators.universes import explode_universe_members
from candlemill.sources.datasets import read_dataset
from tests.support import NOON, get_physical_plan, override_spark_conf


@pytest.fixture
def read(spark, data_root):
    return lambda name: read_dataset(spark, str(data_root / "sf0.001"), name)


def test_features_and_summaries_use_one_shuffle_and_no_python_udfs(read):
    staged = stage(read("daily_bars"), NOON)
    for df in (staged, summarize_returns(staged), summarize_signals(staged)):
        plan = get_physical_plan(df)
        assert plan.count("Exchange") == 1
        assert "Python" not in plan and "Arrow" not in plan


def test_codegen_methods_stay_below_jit_size_limit(spark, read, capsys):
    with override_spark_conf(spark, "spark.sql.adaptive.enabled", "false"):
        stage(read("daily_bars"), NOON).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_unused_features_and_columns_are_pruned(read):
    plan = get_physical_plan(
        stage(read("daily_bars"), NOON).select("ticker", "daily_return")
    )
    assert plan.count("Window ") == 1
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in plan


def test_universe_and_lookback_filters_are_pushed_down(spark, read):
    with override_spark_conf(spark, "spark.sql.maxMetadataStringLength", "1000"):
        extract_plan = get_physical_plan(
            extract_bars(read("daily_bars"), ["A", "B"], NOON)
        )
        vectors_plan = get_physical_plan(
            build_return_vectors(read("daily_bars"), Lookback.before(NOON))
        )
    assert "In(ticker, [A,B])" in extract_plan
    assert all(
        "GreaterThanOrEqual(date,2025-02-07)" in plan
        for plan in (extract_plan, vectors_plan)
    )


def test_unbounded_lookup_tables_are_not_force_broadcast(spark, read):
    universe = explode_universe_members(read("universes"))
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        extract = extract_bars(
            read("daily_bars"), universe, NOON, sectors=read("ticker_sectors")
        )
        assert "Broadcast" not in get_physical_plan(extract)


def test_all_quality_checks_share_one_scan(read):
    assert (
        get_physical_plan(quality_summary(read("raw_bars"), NOON)).count("FileScan")
        == 1
    )


def test_rankings_apply_window_group_limit_before_shuffle(read):
    for df in (get_latest_bars(read("raw_bars")), top_movers(read("daily_bars"))):
        plan_lines = get_physical_plan(df).splitlines()
        assert any(
            "WindowGroupLimit" in line and line.endswith("Partial")
            for line in plan_lines
        )

"""Every named query that has a DuckDB statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from importlib import import_module

import pytest

from candlemill.operators.long_series import RANGE_ROWS_SETTING
from candlemill.queries import catalog
from tests.awkward_data import generate_edge_case_market, write_datasets
from tests.support import assert_same_rows, run_sql, override_spark_conf

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Force the large-input code paths and use a time zone far from UTC.
LARGE_INPUT_SETTINGS = {
    RANGE_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    """Run the selected queries concurrently and yield the data directory and a future per query."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ExitStack() as stack:
        if request.param == "sample":
            data_dir = str(data_root / "sf0.01")
        elif request.param == "empty":
            data_dir = write_datasets(tmp_path_factory.mktemp("empty"), {})
        else:
            data_dir = write_datasets(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_market()
            )
            for key, value in LARGE_INPUT_SETTINGS.items():
                stack.enter_context(override_spark_conf(spark, key, value))

        def run_query(name):
            return QUERIES[name](spark, data_dir).toArrow()

        pool = ThreadPoolExecutor(max_workers=4)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield data_dir, {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_its_sql(results, name):
    data_dir, futures = results
    actual = futures[name].result()
    if name in STATEMENTS:
        assert_same_rows(actual, run_sql(data_dir, STATEMENTS[name]))

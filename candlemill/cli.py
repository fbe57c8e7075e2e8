"""Command-line interface to run the daily job, maintain stored tables, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.dates import DEFAULT_LOOKBACK_DAYS
from candlemill.operators.quality import QualityGateError
from candlemill.operators.universes import explode_universe_members
from candlemill.plans.daily_job import DEFAULT_DATABASE, DailyJob
from candlemill.plans.summary_store import SummaryStore
from candlemill.plans.warehouse import FACT, Warehouse
from candlemill.plans.withdrawal import FeedWithdrawal
from candlemill.queries import catalog
from candlemill.session import build_session
from candlemill.sources.clustering import ClusteredBars, BlockLayout
from candlemill.sources.datasets import BAR_FILE_FORMATS, read_bars, read_datasets

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="extract, check, transform and load one day's run"
    )
    run.set_defaults(command=_run)
    run.add_argument("source", nargs="+", help="files or folders of daily bars")
    run.add_argument("--format", choices=BAR_FILE_FORMATS, default="parquet")
    run.add_argument(
        "--output", required=True, help="folder for everything the run writes"
    )
    universe_group = run.add_mutually_exclusive_group(required=True)
    universe_group.add_argument("--tickers", nargs="+")
    universe_group.add_argument("--universes", help="Parquet table of ticker lists")
    run.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS)
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; default: now"
    )
    run.add_argument("--sectors", help="Parquet lookup of ticker and sector")
    run.add_argument("--companies", help="Parquet lookup behind the ticker dimension")
    run.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where SQL finds the tables"
    )
    run.add_argument(
        "--json-arrays",
        type=int,
        default=0,
        metavar="FILES",
        help="audit copy as JSON arrays",
    )
    run.add_argument(
        "--conventional", action="store_true", help="use the textbook edge cases"
    )

    recluster = subparsers.add_parser(
        "recluster", help="rewrite a fact table in Z-order"
    )
    recluster.set_defaults(command=_recluster)
    recluster.add_argument("warehouse", help="the warehouse folder of a run's output")
    recluster.add_argument("--ticker-bias", type=int, default=BlockLayout.ticker_bias)

    merge = subparsers.add_parser(
        "merge", help="merge deliveries into a history and its summaries"
    )
    merge.set_defaults(command=_merge)
    merge.add_argument("store", help="folder of the history and its summaries")
    merge.add_argument("deliveries", help="Parquet table of raw deliveries")
    merge.add_argument(
        "--start-from", help="Parquet table of gated bars to start afresh from"
    )

    withdraw = subparsers.add_parser(
        "withdraw", help="purge a feed from a feature store"
    )
    withdraw.set_defaults(command=_withdraw)
    withdraw.add_argument("store", help="folder of the feature store")
    withdraw.add_argument("source", help="the feed's name")
    withdraw.add_argument(
        "data_dir", help="folder with the daily and raw bars to fall back on"
    )
    withdraw.add_argument(
        "--run-no", type=int, required=True, help="stamp for recomputed rows"
    )

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of datasets"
    )
    query.set_defaults(command=_query)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="folder for the tables that the query stores, if any"
    )
    query.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time, if it takes one"
    )
    query.add_argument(
        "--save", help="new folder for the result as Parquet; default: print a page"
    )

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )
    return parser


def _read_optional_parquet(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    companies = _read_optional_parquet(spark, args.companies)
    options = {
        name: getattr(args, name)
        for name in ("conventional", "database", "json_arrays")
    }
    job = DailyJob(spark, args.output, companies, **options)
    job.run(
        read_bars(spark, args.source, args.format),
        args.tickers or explode_universe_members(spark.read.parquet(args.universes)),
        args.run_time or datetime.now(timezone.utc),
        args.lookback_days,
        _read_optional_parquet(spark, args.sectors),
    ).log()


def _recluster(args: argparse.Namespace) -> None:
    fact_table = ClusteredBars(Warehouse(build_session(), args.warehouse).tables[FACT])
    fact_table.recluster(BlockLayout(ticker_bias=args.ticker_bias))
    fact_table.blocks().drop("file_name").show(truncate=False)


def _merge(args: argparse.Namespace) -> None:
    spark = build_session()
    summary_store = SummaryStore(spark, args.store)
    if args.start_from:
        summary_store.load(read_bars(spark, args.start_from))
    summary_store.merge(read_bars(spark, args.deliveries))


def _withdraw(args: argparse.Namespace) -> None:
    spark = build_session()
    fallback_dfs = read_datasets(spark, args.data_dir, "daily_bars", "raw_bars")
    FeedWithdrawal(spark, args.store).withdraw(args.source, *fallback_dfs, args.run_no)


def _query(args: argparse.Namespace) -> None:
    query = catalog()[args.name]
    options = {
        name: value for name in ("output", "run_time") if (value := getattr(args, name))
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no {', '.join(sorted(unsupported_options))}"
        )
    result = query(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _list_queries(args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:27}{inspect.getdoc(query)}" for name, query in catalog().items()
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an extract fails the quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        args.command(args)
    except QualityGateError as error:
        log.error("%s", error)
        return 1
    return 0

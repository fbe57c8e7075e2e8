"""Withdrawing a feed produces the same history as if it had never been ingested."""

from candlemill.operators.features import add_features
from candlemill.operators.point_in_time import get_bars_as_of
from candlemill.plans.withdrawal import FeedWithdrawal
from candlemill.schemas import DAILY_BARS, RAW_BARS
from tests.support import (
    assert_same_rows,
    at,
    make_delivery,
    inject_commit_failure,
    create_df,
    history,
    random_walk,
)


def test_sequential_feed_withdrawals_recover_from_commit_failure(spark, tmp_path):
    mixed_source_bars = history("AAA", random_walk(120, 1), source="north")
    for index in (0, 60):
        mixed_source_bars[index]["source"] = "south"
    other_bars = history("GONE", [1, 2], source="south") + history(
        "NONE", range(1, 40), source=None
    )
    stored_df = create_df(spark, [*mixed_source_bars, *other_bars])
    restated = [
        make_delivery(1, close=50.0, source="east", ingested_at=at(1)),
        make_delivery(2, close=60.0, source="south", ingested_at=at(2)),
    ]
    deliveries_df = create_df(spark, restated, RAW_BARS)
    job = FeedWithdrawal(spark, str(tmp_path))
    job.features.update(
        get_bars_as_of(stored_df, deliveries_df).select(*DAILY_BARS.names), run_no=1
    )

    def assert_matches_recompute_without(*sources):
        source_filter = f"source IS NULL OR source NOT IN {('', *sources)}"
        features_df = job.features.read().drop("computed_in_run")
        bars_df = get_bars_as_of(
            stored_df.filter(source_filter), deliveries_df.filter(source_filter)
        )
        assert_same_rows(
            features_df, add_features(bars_df).select(*features_df.columns)
        )

    with inject_commit_failure("/features/"):
        job.withdraw("south", stored_df, deliveries_df, run_no=2)
    assert job.features.table.version() == 1
    for _ in range(2):
        FeedWithdrawal(spark, str(tmp_path)).withdraw(
            "south", stored_df, deliveries_df, run_no=2
        )
    assert job.features.table.version() == 2
    assert_matches_recompute_without("south")
    outcome_df = (
        job.outcome("south").groupBy("ticker", "action", "computed_in_run").count()
    )
    assert sorted(outcome_df.collect()) == [
        ("AAA", "deleted", None, 2),
        ("AAA", "kept", 2, 117),
        ("AAA", "replaced", 2, 1),
        ("GONE", "deleted", None, 2),
        ("NONE", "kept", 1, 39),
    ]
    job.withdraw("east", stored_df, deliveries_df, run_no=3)
    assert_matches_recompute_without("south", "east")

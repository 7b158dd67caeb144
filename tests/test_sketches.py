"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adfunnel import schemas
from adfunnel.operators import sketches
from adfunnel.queries import estimates
from adfunnel.queries.shared_sql import FEED_CTES
from tests.builders import parse_utc, read_snapshot_rows
from tests.compare import collect_dicts, run_sql


def assert_reach_within_tolerance(estimate: int, user_ids: list[str]) -> None:
    assert estimate == pytest.approx(len(set(user_ids)), rel=0.05, abs=2)


def assert_quantiles_within_tolerance(
    estimates_by_quantile: dict, values: list
) -> None:
    for quantile, estimate in estimates_by_quantile.items():
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def assert_heavy_users_within_tolerance(
    heavy_hitters: list[dict], user_ids: list[str]
) -> None:
    exact_counts = Counter(user_ids)
    total = len(user_ids)
    reported_ids = {row["user_id"] for row in heavy_hitters}
    assert len(reported_ids) == len(heavy_hitters)
    assert {
        user_id
        for user_id, event_count in exact_counts.items()
        if event_count > total / 1000
    } <= reported_ids
    for row in heavy_hitters:
        assert (
            exact_counts[row["user_id"]] >= total / 2000
            and row["total_events"] == total
        )
        assert (
            abs(row["estimated_events"] - exact_counts[row["user_id"]]) <= total / 2000
        )


def read_events_by_type(data_dir: str, event_type: str) -> list[dict]:
    return [
        row
        for row in read_snapshot_rows(data_dir, "events")
        if row["event_type"] == event_type
    ]


def test_reach_at_every_aggregation_level(spark, data_dir):
    users_by_group = defaultdict(list)
    for row in read_events_by_type(data_dir, "ad_impression"):
        campaign = row["campaign_id"]
        channel = row["channel"]
        group_keys = [
            ("pair", campaign, channel),
            ("campaign", campaign, None),
            ("channel", None, channel),
        ]
        for group_key in [*group_keys, ("all", None, None)]:
            users_by_group[group_key].append(row["user_id"])
    for row in collect_dicts(estimates.approx_reach(spark, data_dir)):
        user_ids = users_by_group.pop(
            (row["level"], row["campaign_id"], row["channel"])
        )
        assert row["impressions"] == len(user_ids) and row["reach"] > 0
        assert_reach_within_tolerance(row["reach"], user_ids)
    assert not users_by_group


def test_rolling_reach_from_stored_sketches(spark, data_dir):
    users_by_campaign_day = defaultdict(list)
    for row in read_events_by_type(data_dir, "ad_impression"):
        users_by_campaign_day[row["campaign_id"], row["ts"].date()].append(
            row["user_id"]
        )
    rows = collect_dicts(estimates.approx_rolling_reach(spark, data_dir))
    assert sorted((row["campaign_id"], row["day"]) for row in rows) == sorted(
        users_by_campaign_day
    )
    for row in rows:
        daily_users = [
            users_by_campaign_day.get(
                (row["campaign_id"], row["day"] - timedelta(days=days_ago)), []
            )
            for days_ago in range(7)
        ]
        assert row["impressions"] == len(daily_users[0])
        assert_reach_within_tolerance(row["reach_1d"], daily_users[0])
        assert_reach_within_tolerance(row["reach_7d"], sum(daily_users, []))


def test_click_cost_quantiles(spark, data_dir):
    costs_by_group = defaultdict(list)
    for row in read_events_by_type(data_dir, "ad_click"):
        if row["cost"] is not None:
            costs_by_group[row["campaign_id"], row["channel"]].append(row["cost"])
    for row in collect_dicts(estimates.approx_click_cost_quantiles(spark, data_dir)):
        costs = costs_by_group.pop((row["campaign_id"], row["channel"]))
        assert (row["clicks"], row["min_cost"], row["max_cost"]) == (
            len(costs),
            min(costs),
            max(costs),
        )
        assert_quantiles_within_tolerance(
            {0.5: row["p50_cost"], 0.9: row["p90_cost"], 0.99: row["p99_cost"]}, costs
        )
    assert not costs_by_group


def test_arrival_delay_quantiles(spark, data_dir):
    delays_by_group = defaultdict(list)
    for row in collect_dicts(run_sql(data_dir, f"WITH {FEED_CTES} FROM first_valid")):
        delay = (row["received_at"] - row["ts"]) // timedelta(microseconds=1)
        delays_by_group[row["channel"], row["received_at"].date()].append(delay)
    for row in collect_dicts(estimates.approx_arrival_delay(spark, data_dir)):
        delays = delays_by_group.pop((row["channel"], row["day"]))
        assert row["events"] == len(delays)
        assert_quantiles_within_tolerance(
            {0.5: row["p50_micros"], 0.95: row["p95_micros"], 0.99: row["p99_micros"]},
            delays,
        )
    assert not delays_by_group


def test_heavy_users(spark, data_dir):
    user_ids = [row["user_id"] for row in read_snapshot_rows(data_dir, "events")]
    assert_heavy_users_within_tolerance(
        collect_dicts(estimates.approx_heavy_users(spark, data_dir)), user_ids
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    row_id = col("id")
    user_id_expr = (
        when(row_id % 997 == 1, "just heavy")
        .when(row_id % 2003 == 1, "just light")
        .when(row_id % 3 == 0, "")
    )
    events_df = spark.range(300_000, numPartitions=12).select(
        user_id_expr.otherwise(row_id.cast("string")).alias("user_id"),
        lit("A").alias("campaign_id"),
        lit("search").alias("channel"),
        lit(parse_utc("10:00")).alias("ts"),
        (F.hash("id") / 1000).cast(schemas.MONEY).alias("cost"),
    )
    user_ids, costs = (
        events_df.toArrow()[name].to_pylist() for name in ("user_id", "cost")
    )
    assert_heavy_users_within_tolerance(
        collect_dicts(sketches.find_heavy_hitters(events_df)), user_ids
    )

    sketches_df = sketches.build_daily_audience_sketches(
        events_df.withColumn("event_type", lit("ad_impression"))
    )
    assert len(sketches_df.first().audience) < 17_000
    assert_reach_within_tolerance(
        sketches.estimate_rolling_reach(sketches_df).first().reach_7d, user_ids
    )

    quantiles = sketches.estimate_click_cost_quantiles(
        events_df.withColumn("event_type", lit("ad_click"))
    ).first()
    assert_quantiles_within_tolerance(
        {0.5: quantiles.p50_cost, 0.9: quantiles.p90_cost, 0.99: quantiles.p99_cost},
        costs,
    )

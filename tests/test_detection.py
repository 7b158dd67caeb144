"""Tests for drop detection and the alert log, using hand-crafted hourly histories."""

from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from adfunnel import schemas
from adfunnel.functions.drops import alert_dedup_key
from adfunnel.operators import alerts, detection
from adfunnel.queries.alerts import ctr_drop_clean_baseline
from adfunnel.queries.snapshot import Snapshot
from adfunnel.session import overridden
from tests.builders import parse_utc, make_df, make_hourly_row, read_snapshot_rows
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

AS_OF = parse_utc("11:10")

# Campaign ID -> list of (offset in hours from the evaluated hour, clicks, impressions).
HISTORIES = {
    "drop": [(-72, 90, 100), (-71, 4, 100), (-1, 60, 1000), (0, 2, 100), (1, 99, 100)],
    "on the threshold": [(-1, 30, 1000), (0, 21, 1000)],
    "mild": [(-1, 5, 100), (0, 4, 100)],
    "zero baseline": [(-1, 0, 100), (0, 0, 100)],
    "new": [(0, 1, 100)],
    "silent": [(-3, 5, 100), (2, 5, 100)],
    "long gone": [(-72, 5, 100)],
    "no impressions": [(-1, 5, 100), (0, 1, 0)],
}


@pytest.fixture(scope="module")
def hourly(spark):
    rows = [
        make_hourly_row(*entry, campaign_id=campaign_id)
        for campaign_id, history in HISTORIES.items()
        for entry in history
    ]
    return make_df(spark, rows, schemas.HOURLY)


def test_drop_baseline_is_unweighted_mean_of_previous_71_hours(hourly):
    drops_df = detection.detect_last_hour_drops(hourly, AS_OF).select(
        "campaign_id", "baseline_value", "relative_drop"
    )
    expected = [
        ("drop", 0.05, 0.6),
        ("on the threshold", 0.03, 0.3),
        ("no impressions", 0.05, 1.0),
    ]
    assert_same_rows(collect_tuples(drops_df), expected)


@pytest.mark.parametrize(
    ("threshold", "baseline_hours"), [(0.3, 72), (0.2, 2), (0.9, 73)]
)
def test_backfill_matches_last_hour_detection(hourly, threshold, baseline_hours):
    backfill_df = detection.detect_all_drops(
        hourly, ["ctr"], threshold, baseline_hours
    ).filter(col("hour") == parse_utc("10:00"))
    assert_same_rows(
        collect_tuples(backfill_df),
        collect_tuples(
            detection.detect_last_hour_drops(hourly, AS_OF, threshold, baseline_hours)
        ),
    )


def test_baseline_requires_at_least_two_hours(hourly):
    with pytest.raises(ValueError, match="at least 2"):
        detection.ctr_baseline(hourly, AS_OF, baseline_hours=1)


def test_alert_message_describes_drop(hourly):
    drops_df = detection.detect_last_hour_drops(hourly, AS_OF).filter(
        "campaign_id = 'drop'"
    )
    assert detection.build_alerts(drops_df, 0.3, lit(AS_OF)).first().message == (
        "CTR drop detected for campaign drop on channel search: "
        "baseline avg CTR=0.0500, last hour CTR=0.0200, drop=60.00%"
    )


def test_inactive_pair_detection_uses_only_lookback_window(hourly):
    assert collect_tuples(detection.find_inactive_pairs(hourly, AS_OF)) == [
        ("silent", "search", parse_utc("07:00"), 3, 1, 100.0)
    ]


def test_alert_dedup_key_avoids_delimiter_collisions(spark):
    pairs = [
        ("a", "b,c"),
        ("a,b", "c"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("", "abc"),
        ("abc", ""),
    ]
    rows = [
        make_hourly_row(0, 1, 1, campaign_id=campaign, channel=channel)
        for campaign, channel in pairs
    ]
    drops_df = make_df(spark, rows, schemas.HOURLY).withColumn(
        "metric", lit("ctr_drop")
    )
    assert drops_df.select(alert_dedup_key()).distinct().count() == len(pairs)


@pytest.mark.parametrize(("limit", "clamped"), [(0, 1), (7, 7), (500, 200)])
def test_recent_alerts_clamps_limit_and_sorts_newest_first(
    spark, sample_dir, limit, clamped
):
    page = collect_dicts(
        alerts.recent_alerts(Snapshot(spark, sample_dir).alerts(), limit)
    )
    assert [row["position"] for row in page] == list(range(1, clamped + 1))
    assert page == sorted(
        page, key=lambda row: (-row["triggered_at"].timestamp(), row["alert_id"])
    )


def test_clean_baselines_match_brute_force_across_arrow_batches(spark, data_dir):
    clean_history, expected = defaultdict(list), []
    for row in sorted(
        read_snapshot_rows(data_dir, "hourly"), key=lambda row: row["hour"]
    ):
        pair = row["campaign_id"], row["channel"]
        rates = [
            prior_row["ctr"]
            for prior_row in clean_history[pair]
            if row["hour"] - prior_row["hour"] <= timedelta(hours=71)
        ]
        baseline = fmean(rates) if rates else None
        alerted = bool(baseline) and round(1 - row["ctr"] / baseline, 9) >= 0.3
        expected.append((*pair, row["hour"], row["ctr"], baseline, len(rates), alerted))
        if not alerted:
            clean_history[pair].append(row)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_same_rows(
            collect_tuples(ctr_drop_clean_baseline(spark, data_dir)), expected
        )

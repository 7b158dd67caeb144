"""Tests for physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adfunnel.operators import ranges, rollups
from adfunnel.operators.timeline import Timeline, total
from adfunnel.plans import serving
from adfunnel.queries.catalog import QUERIES
from adfunnel.queries.snapshot import Snapshot
from adfunnel.sources import inputs, tables
from tests.builders import parse_utc, make_event, make_df

# Maximum number of shuffles allowed for each query.
EXPECTED_SHUFFLE_COUNTS = {
    "recent_alerts": 0,
    "hourly_last_hour": 1,
    "daily_from_hourly": 1,
    "hourly_series_filled": 1,
    "health_status_spells": 1,
    "ctr_baseline": 1,
    "silent_campaigns": 1,
    "conversion_drop_backfill": 1,
    "learned_anomaly_scores": 1,
    "orphan_conversions": 1,
    "last_click_attribution": 1,
    "click_bursts": 1,
    "user_funnel": 2,
    "ctr_by_exposure": 2,
    "conversion_paths": 2,
    "detector_backtest": 2,
    "funnel_all_windows": 2,
    "late_event_loss": 2,
    "approx_reach": 2,
}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, sample_dir, name
):
    operators = get_plan_operators(QUERIES[name](spark, sample_dir))
    assert (
        operators.count("Scan") == 1
        and operators.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert not [
        op
        for op in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
    ]


def test_chained_window_passes_over_split_keys_add_no_log_scans_or_shuffles(
    spark, awkward_dir, tiny_pieces
):
    timeline = Timeline.of(
        Snapshot(spark, awkward_dir).events(), ["user_id"], ["ts", "event_id"]
    )
    one_pass = timeline.look_back(first=total(lit(1)))
    three_passes = one_pass.look_back(second=total(col("first"))).look_ahead(
        ["channel"], third=total(col("second"))
    )
    assert timeline.has_cuts
    assert [
        get_physical_plan(result.rows).count("raw_events")
        for result in (one_pass, three_passes)
    ] == [1, 1]
    assert get_plan_operators(three_passes.rows).count(
        "Exchange"
    ) == get_plan_operators(one_pass.rows).count("Exchange")


def test_realtime_funnel_pushes_down_time_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["realtime_funnel"](spark, sample_dir))
    assert "GreaterThanOrEqual(ts," in plan
    assert (
        "ReadSchema: struct<ts:timestamp,event_type:string,campaign_id:string,channel:string>"
        in plan
    )


def test_hourly_rollup_does_not_read_other_date_partitions(spark, tmp_path):
    tables.event_log(spark, str(tmp_path)).append(
        make_df(spark, [make_event(ts="23:30"), make_event(ts="2025-01-02")])
    )
    for file in tmp_path.glob("event_date=2025-01-02/*.parquet"):
        file.write_text("Corrupted on purpose: reading this file would fail the test.")
    last_hour_df = ranges.filter_last_full_hour(
        inputs.read_events(spark, str(tmp_path)), "ts", parse_utc("2025-01-02 00:10")
    )
    assert rollups.compute_hourly_metrics(last_hour_df).first().impressions == 1


def test_date_partitions_are_pruned_before_file_listing(spark, tmp_path):
    days = ["2024-12-31", "2025-01-01", "2037-01-01"]
    tables.event_log(spark, str(tmp_path)).append(
        make_df(spark, [make_event(ts=day) for day in days])
    )
    assert (
        len(inputs.read_events(spark, str(tmp_path), date(2025, 1, 1)).inputFiles())
        == 2
    )
    assert inputs.read_events(spark, str(tmp_path), date(2040, 1, 1)).isEmpty()
    assert (
        serving.realtime_funnel(spark, str(tmp_path), 360, parse_utc("06:00"))
        .first()
        .impressions
        == 2
    )


@pytest.mark.parametrize(
    "name", ["events_parse_json", "events_parse_batch", "ingest_receipts"]
)
def test_request_body_is_parsed_once(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(QUERIES["top_campaigns_per_channel"](spark, sample_dir)),
    )

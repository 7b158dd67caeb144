"""Tests for rollups, dashboard panels and KPI lookups against hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, explode

from adfunnel import schemas
from adfunnel.functions import text
from adfunnel.functions.clock import last_full_hour
from adfunnel.operators import dashboard, kpis, ranges, rollups
from adfunnel.queries import reports, reports_sql
from adfunnel.queries.snapshot import LAST_JOB_RUN_TIME
from adfunnel.session import overridden
from tests.builders import (
    parse_utc,
    make_event,
    make_df,
    make_hourly_row,
    read_snapshot_rows,
)
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_dicts,
    run_sql,
    collect_tuples,
)

AS_OF = parse_utc("11:10")
FUNNEL_SCHEMA = "campaign_id string, channel string, impressions long, clicks long, signups long, activations long"


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        make_event("ad_impression", "09:59:59.999999"),
        make_event("ad_impression", "10:00", cost="0.10"),
        *(make_event("ad_impression", time) for time in ("10:05", "10:10", "10:15")),
        make_event("ad_click", "10:20", cost="0.90"),
        make_event("ad_click", "10:25", cost="0.60"),
        make_event("signup", "10:30"),
        make_event("signup", "10:35"),
        make_event("activation", "10:40", cost=None),
        make_event("ad_impression", "10:45", channel="social"),
        make_event("ad_click", "10:50", campaign_id="B", channel="social", cost="0.25"),
        make_event("activation", "10:55", campaign_id="B", channel="social"),
        make_event("ad_click", "11:00", cost="0.50"),
    ]
    return make_df(spark, rows)


def test_hourly_metrics_use_half_open_interval_and_click_costs_only(events):
    hour = parse_utc("10:00")
    click_cost = Decimal("0.25")
    assert sorted(
        collect_tuples(
            rollups.compute_hourly_metrics(
                ranges.filter_last_full_hour(events, "ts", AS_OF)
            )
        )
    ) == [
        ("A", "search", hour, 4, 2, 2, 1, Decimal("1.5"), Decimal("1.5"), 0.5, 1, 0.5),
        ("A", "social", hour, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        ("B", "social", hour, 0, 1, 0, 1, click_cost, click_cost, 0, 0, 0),
    ]


def test_daily_total_cost_includes_all_event_types(events):
    first_row, *_ = sorted(collect_tuples(rollups.compute_daily_metrics(events)))
    assert first_row == (
        "A",
        "search",
        date(2025, 1, 1),
        5,
        3,
        2,
        1,
        2,
        Decimal("2.1"),
        0.6,
        2 / 3,
        0.5,
    )


def test_hourly_to_daily_rollup_matches_daily_metrics(events):
    rollup_df = rollups.daily_from_hourly(rollups.compute_hourly_metrics(events)).drop(
        "total_cost", "hours_present"
    )
    assert_same_rows(
        collect_tuples(rollup_df),
        collect_tuples(rollups.compute_daily_metrics(events).drop("total_cost")),
    )


def test_scorecard_sorts_by_clicks_descending_and_allows_infinite_rates(events):
    assert collect_tuples(
        dashboard.campaign_scorecard(dashboard.compute_trailing_funnel(events, AS_OF))
    ) == [
        ("A", "search", "Healthy", 2, 3, 2, 1, 1.5, 0.667, 0.5),
        ("B", "social", "Healthy", 0, 1, 0, 1, math.inf, 0, math.inf),
        ("A", "social", "At Risk", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_health_status_uses_unrounded_rates(spark):
    counts = [
        ("below", "", 10_000, 196, 10, 4),
        ("on both floors", "", 100, 2, 10, 4),
        ("tie", "", 16, 1, 10, 3),
    ]
    scorecard_df = dashboard.campaign_scorecard(
        spark.createDataFrame(counts, FUNNEL_SCHEMA)
    )
    assert collect_tuples(scorecard_df.select("status", "ctr")) == [
        ("At Risk", 0.02),
        ("Healthy", 0.02),
        ("At Risk", 0.062),
    ]


def test_kpi_cards_use_thousands_separators_for_counts_only(spark):
    totals_df = dashboard.compute_funnel_totals(
        spark.createDataFrame([("A", "", 3, 1_234_567, 800, 1)], FUNNEL_SCHEMA)
    )
    values = [row["value"] for row in collect_dicts(dashboard.kpi_cards(totals_df))]
    assert values == ["3", "1,234,567", "800", "1", "41152233.33%", "0.12%"]


@pytest.mark.parametrize("decimals", [2, 4])
def test_format_fixed_matches_python_float_rounding(spark, decimals):
    values_df = spark.range(6000).select(
        explode(array(col("id") / 20_000, col("id") / 1600)).alias("value")
    )
    for value, formatted in collect_tuples(
        values_df.select("value", text.format_fixed(col("value"), decimals))
    ):
        assert formatted == f"{value:.{decimals}f}"


@pytest.mark.parametrize(
    ("minutes", "clamped", "clicks"), [(1, 5, 1), (40, 40, 3), (1000, 360, 4)]
)
def test_trailing_window_length_is_clamped(events, minutes, clamped, clicks):
    funnel_df = dashboard.compute_trailing_funnel(events, parse_utc("11:05"), minutes)
    assert collect_tuples(funnel_df.groupBy("window_minutes").sum("clicks")) == [
        (clamped, clicks)
    ]


def test_trailing_window_has_no_upper_bound_by_default(events):
    as_of = parse_utc("10:22")
    assert (
        dashboard.compute_funnel_totals(
            dashboard.compute_trailing_funnel(events, as_of)
        )
        .first()
        .clicks
        == 4
    )
    assert (
        dashboard.compute_funnel_totals(
            dashboard.compute_trailing_funnel(events, as_of, until=as_of)
        )
        .first()
        .clicks
        == 1
    )


@pytest.mark.parametrize("hours", [0, 169])
def test_kpis_reject_out_of_range_lookback(spark, hours):
    with pytest.raises(ValueError, match="1 to 168"):
        kpis.get_campaign_kpis(make_df(spark, [], schemas.HOURLY), "A", AS_OF, hours)


def test_kpis_use_unaligned_cutoff_and_sort_oldest_first(spark):
    hourly_df = make_df(
        spark, [make_hourly_row(offset, 1, 10) for offset in (5, 0, 1)], schemas.HOURLY
    )
    assert [
        row["hour"]
        for row in collect_dicts(kpis.get_campaign_kpis(hourly_df, "A", AS_OF, 1))
    ] == [parse_utc("11:00"), parse_utc("15:00")]


def test_last_full_hour_is_utc_regardless_of_input_timezone():
    half_hour_offset_tz = timezone(timedelta(hours=5, minutes=30))
    assert last_full_hour(
        datetime(2025, 1, 1, 16, 40, tzinfo=half_hour_offset_tz)
    ) == parse_utc("10:00")
    assert last_full_hour(datetime(2025, 1, 1, 11, 0)) == parse_utc("10:00")


def test_results_are_utc_regardless_of_session_timezone(spark, awkward_dir):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        profile = reports.hour_of_week_profile(spark, awkward_dir).toArrow()
    assert_same_table(profile, run_sql(awkward_dir, reports_sql.HOUR_OF_WEEK_PROFILE))


def test_realtime_funnel_sorts_by_clicks_descending(spark, sample_dir):
    clicks = [
        row.clicks for row in reports.realtime_funnel(spark, sample_dir).collect()
    ]
    assert clicks == sorted(clicks, reverse=True)


def test_json_lines_match_funnel_rows(spark, data_dir):
    expected = collect_dicts(run_sql(data_dir, reports_sql.REALTIME_FUNNEL))
    expected_by_pair = {(row["campaign_id"], row["channel"]): row for row in expected}
    for row in collect_dicts(reports.result_json(spark, data_dir)):
        assert (
            json.loads(row.pop("json_line"))
            == row
            == expected_by_pair.pop((row["campaign_id"], row["channel"]))
        )
    assert not expected_by_pair


def test_kpi_json_export_round_trips_hourly_rows(spark, data_dir):
    exported = []
    for row in collect_dicts(reports.kpi_json_export(spark, data_dir)):
        document = json.loads(row["document"], parse_float=Decimal)
        hours = [datetime.fromisoformat(record["hour"]) for record in document["rows"]]
        assert document == {
            "campaign_id": row["campaign_id"],
            "hours": 24,
            "rows": document["rows"],
        }
        assert hours == sorted(hours) and "\n" not in row["document"]
        assert (row["row_count"], row["first_hour"], row["last_hour"]) == (
            len(hours),
            hours[0],
            hours[-1],
        )
        for record, hour in zip(document["rows"], hours):
            record |= {"hour": hour} | {
                name: float(record[name]) for name in schemas.HOURLY.names[-3:]
            }
            exported.append(tuple(record[name] for name in schemas.HOURLY.names))
    recent_rows = [
        row
        for row in read_snapshot_rows(data_dir, "hourly")
        if row["hour"] >= LAST_JOB_RUN_TIME - timedelta(hours=24)
    ]
    assert len(exported) == len(recent_rows) and set(exported) == {
        tuple(row.values()) for row in recent_rows
    }

"""Query tests on small inputs, with expected results calculated by hand from each query's definition."""

import math
from datetime import date, timedelta

import pytest

from adfunnel.queries.catalog import QUERIES
from tests.builders import (
    alert,
    parse_utc,
    make_delivery,
    make_event,
    make_hourly_row,
    make_measures,
    write_snapshot,
)
from tests.compare import assert_same_rows, collect_tuples

SHOWN = "ad_impression"
CLICK = "ad_click"
SIGNUP = "signup"
ACTIVE = "activation"
CAMPAIGN_CHANNEL = ("A", "search")
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        assert_same_rows(
            collect_tuples(
                QUERIES[query_name](spark, write_snapshot(tmp_path, **tables))
            ),
            expected,
        )

    return assert_query_result


def make_user_journey(user_id: str, *steps: tuple[str, str], **fields) -> list[dict]:
    return [
        make_event(event_type, ts, user_id=user_id, **fields)
        for event_type, ts in steps
    ]


def make_daily_row(day: str, clicks: int, impressions: int, **fields) -> dict:
    return make_measures(clicks, impressions, day=date.fromisoformat(day), **fields)


def test_user_funnel_requires_stages_in_order_without_skipping(check):
    events = make_user_journey(
        "all at once",
        *((event_type, "10:00") for event_type in (ACTIVE, SIGNUP, CLICK, SHOWN)),
    )
    events += make_user_journey(
        "clicked too early", (CLICK, "09:00"), (SHOWN, "10:00"), (SIGNUP, "11:00")
    )
    events += make_user_journey(
        "skipped the signup", (SHOWN, "10:00"), (CLICK, "10:01"), (ACTIVE, "10:02")
    )
    events += make_user_journey(
        "active too early",
        (SHOWN, "10:00"),
        (CLICK, "10:01"),
        (ACTIVE, "10:02"),
        (SIGNUP, "10:03"),
    )
    check(
        "user_funnel",
        [(*CAMPAIGN_CHANNEL, 4, 3, 2, 1, 0.25)],
        events=events + make_user_journey("never reached", (CLICK, "10:00")),
    )


def test_stage_lags_are_measured_from_latest_event_of_previous_stage(check):
    steps = (
        (CLICK, "08:00"),
        (SHOWN, "09:00"),
        (SHOWN, "10:00"),
        *((CLICK, f"10:00:{s:02}") for s in (0, 10, 20, 50)),
    )
    check(
        "stage_lags",
        [("search", CLICK, 4, 20.0, 10.0, 50.0)],
        events=make_user_journey("u", *steps),
    )


def test_orphan_conversion_counts_as_predecessor_for_next_stage(check):
    orphan_click = make_event(CLICK, "10:00", event_id="orphan", cost=None)
    events = [
        orphan_click,
        make_event(SIGNUP, "10:00"),
        make_event(SHOWN, "10:01"),
        make_event(SHOWN, "09:00", channel="mail"),
    ]
    check(
        "orphan_conversions",
        [("orphan", parse_utc("10:00"), CLICK, "u", *CAMPAIGN_CHANNEL, None, SHOWN)],
        events=events,
    )


def test_ctr_by_exposure_counts_exposures_across_channels_and_matches_clicks_within_channel(
    check,
):
    events = make_user_journey(
        "u", (CLICK, "09:00"), (SHOWN, "10:00"), (CLICK, "10:30"), (CLICK, "10:31")
    )
    events += make_user_journey(
        "u",
        *((SHOWN, f"10:{minute:02}") for minute in range(1, 12)),
        (CLICK, "10:11"),
        channel="mail",
    )
    unclicked_rows = [("mail", exposure, 1, 0, 0.0) for exposure in range(2, 10)]
    check(
        "ctr_by_exposure",
        [("search", 1, 1, 1, 1.0), *unclicked_rows, ("mail", 10, 3, 1, 1 / 3)],
        events=events,
    )


def test_signup_cohort_is_assigned_by_first_signup(check):
    events = make_user_journey("late", (SIGNUP, "23:59")) + make_user_journey(
        "never", (ACTIVE, "09:00"), (SIGNUP, "10:00")
    )
    events += make_user_journey(
        "late", (SIGNUP, "2025-01-02"), (ACTIVE, "2025-01-03"), channel="mail"
    )
    expected = [
        (NEW_YEAR, "search", offset, 2, int(offset >= 2), (offset >= 2) / 2)
        for offset in range(8)
    ]
    check("signup_cohorts", expected, events=events)


def test_click_burst_detection_and_impact(check):
    offsets_seconds = [0, 0, 30, 60, 90, 120.000001, 121, 122, 123]
    clicks = [
        make_event(
            CLICK,
            parse_utc("10:00") + timedelta(seconds=s),
            cost=None if s == 30 else 5,
        )
        for s in offsets_seconds
    ]
    events = clicks + [make_event(SHOWN, "10:00:45") for _ in range(10)]
    check(
        "click_bursts",
        [("u", *CAMPAIGN_CHANNEL, parse_utc("10:00"), parse_utc("10:01:30"), 5, 20)],
        events=events,
    )
    check(
        "click_burst_impact",
        [(*CAMPAIGN_CHANNEL, 10, 9, 40, 1, 4, 16.0, 0.9, 0.5)],
        events=events,
    )


def test_last_click_attribution_credits_latest_click_within_seven_day_lookback(check):
    events = [
        make_event(CLICK, event_id="a"),
        make_event(CLICK, event_id="b", campaign_id="B"),
    ]
    events += [
        make_event(SIGNUP, "2025-01-08 10:00", event_id="s"),
        make_event(SIGNUP, "2025-01-08 10:00:01", event_id="t"),
    ]
    attributed_row = (
        "s",
        "u",
        parse_utc("2025-01-08 10:00"),
        "b",
        "B",
        "search",
        604800.0,
    )
    check(
        "last_click_attribution",
        [attributed_row, ("t", "u", parse_utc("2025-01-08 10:00:01"), *[None] * 4)],
        events=events,
    )


def test_linear_attribution_splits_credit_equally_across_touchpoints(check):
    events = make_user_journey(
        "u",
        (SHOWN, "10:00"),
        (CLICK, "11:00"),
        (SIGNUP, "12:00"),
        (SIGNUP, "2025-01-08 11:00"),
    )
    events += make_user_journey(
        "u", (SHOWN, "12:00"), campaign_id="B"
    ) + make_user_journey("untouched", (SIGNUP, "12:00"))
    check(
        "linear_attribution",
        [(*CAMPAIGN_CHANNEL, 2 / 3 + 1 / 2, 2), ("B", "search", 1 / 3 + 1 / 2, 2)],
        events=events,
    )


def test_conversion_path_collapses_repeated_channels_and_ends_at_first_signup(check):
    events = [
        make_event(SIGNUP, "12:00"),
        make_event(SHOWN, "13:00"),
        make_event(SIGNUP, user_id="no path"),
    ]
    for user_id in "uv":
        events += make_user_journey(
            user_id, (SHOWN, "10:00"), (CLICK, "11:00")
        ) + make_user_journey(user_id, (SHOWN, "12:00"), channel="mail")
    check("conversion_paths", [("search > mail", 2, 1, 0.5)], events=events)


def test_sessions_split_only_when_inactivity_gap_exceeds_30_minutes(check):
    events = [
        make_event("other", "23:45", event_id="a", campaign_id="B", cost=None),
        make_event(SHOWN, "23:45", event_id="b"),
    ]
    events += [
        make_event(CLICK, "2025-01-02 00:15", cost=-2),
        make_event(SIGNUP, "2025-01-02 00:45:00.000001", channel=""),
    ]
    signup_ts = events[-1]["ts"]
    first_session = (
        "u",
        1,
        parse_utc("23:45"),
        parse_utc("2025-01-02 00:15"),
        "B",
        "search",
        3,
        2,
        1,
        1,
        0,
        0,
        -2,
    )
    check(
        "user_sessions",
        [first_session, ("u", 2, signup_ts, signup_ts, "A", "", 1, 1, 0, 0, 1, 0, 0)],
        events=events,
    )


def test_ctr_drop_is_significant_only_with_sufficient_sample_size(check):
    hourly = [make_hourly_row(-1, 100, 1000), make_hourly_row(0, 50, 1000)]
    hourly += [
        make_hourly_row(-1, 10, 100, channel="mail"),
        make_hourly_row(0, 5, 100, channel="mail"),
    ]
    z_score = (75 - 50) / math.sqrt(150 / 4)
    check(
        "ctr_drop_significant",
        [(*CAMPAIGN_CHANNEL, parse_utc("10:00"), 1000, 50, 0.05, 0.1, 0.5, z_score)],
        hourly=hourly,
    )


def test_alert_incidents_count_each_hour_once(check):
    resolved_fields = {"resolved_at": parse_utc("20:00")}
    alerts = [
        alert(0, **resolved_fields),
        alert(0, current_value=0.005),
        alert(1, **resolved_fields),
        alert(3, **resolved_fields),
    ]
    first_incident = (
        "ctr_drop",
        *CAMPAIGN_CHANNEL,
        parse_utc("10:00"),
        parse_utc("11:00"),
        2,
        3,
        0.005,
        True,
        30,
        3,
        3,
    )
    second_incident = (
        "ctr_drop",
        *CAMPAIGN_CHANNEL,
        parse_utc("13:00"),
        parse_utc("13:00"),
        1,
        1,
        0.01,
        False,
        0,
        0,
        0,
    )
    hourly = [
        make_hourly_row(0, 1, 10),
        make_hourly_row(1, 2, 20),
        make_hourly_row(2, 4, 40),
    ]
    check(
        "alert_incidents",
        [first_incident, second_incident],
        alerts=alerts,
        hourly=hourly,
    )


def test_rejected_batch_salvage_excludes_stored_and_redelivered_events(check):
    rejected_batch = [
        make_event(event_id=event_id, cost=None)
        for event_id in ("stored", "resent", "lost", "lost")
    ] + [make_event(ts=None)]
    feed = [
        make_delivery("10:00", row, 1, pos) for pos, row in enumerate(rejected_batch)
    ]
    feed.append(make_delivery("11:00", make_event(event_id="resent"), 2))
    expected = [("lost", parse_utc("10:00"), SHOWN, "u", *CAMPAIGN_CHANNEL, 0, 1, 2)]
    check(
        "rejected_batch_salvage",
        expected,
        feed=feed * 2,
        events=[make_event(event_id="stored")],
    )


def test_redelivery_conflicts_report_only_differing_columns(check):
    delivered_events = [
        make_event(event_id="a"),
        make_event(ts="11:00", event_id="a", channel="Search", cost=3),
        make_event(event_id="unknown"),
    ]
    feed = [
        make_delivery("12:00", row, 1, pos)
        for pos, row in enumerate([*delivered_events, make_event("bad", event_id="a")])
    ]
    stored_events = [make_event(event_id="a", cost=None)]
    check(
        "redelivery_conflicts",
        [(1, 1, "a", "ts,channel,cost", 3)],
        feed=feed * 2,
        events=stored_events,
    )


def test_rollup_reconciliation_detects_each_discrepancy_type(check):
    hours = [parse_utc(f"2025-03-10 0{hour}:00") for hour in range(4)]
    events = [
        *(make_event(CLICK, hour, cost=1) for hour in hours[:3]),
        make_event(ts="2025-03-09"),
    ]
    hourly = [
        make_measures(clicks, 0, hour=hour) for clicks, hour in enumerate(hours[1:], 1)
    ]
    expected = [
        (*CAMPAIGN_CHANNEL, hours[0], "missing", 0, 1, 0, 0, 1),
        (*CAMPAIGN_CHANNEL, hours[2], "differs", 0, -1, 0, 0, -1),
        (*CAMPAIGN_CHANNEL, hours[3], "unsupported", 0, -3, 0, 0, -3),
    ]
    check("rollup_reconciliation", expected, events=events, hourly=hourly)


def test_daily_reconciliation_reports_days_without_hourly_rows_and_unchecked_days(
    check,
):
    hourly = [
        make_hourly_row(0, 1, 5),
        make_hourly_row(1, 1, 5),
        make_hourly_row(48, 1, 5),
        make_hourly_row(72, 1, 5),
    ]
    daily = [
        make_daily_row(day, 2, 10)
        for day in ("2024-12-31", "2025-01-01", "2025-01-02", "2025-01-03")
    ]
    expected = [
        (*CAMPAIGN_CHANNEL, date(2024, 12, 31), "unchecked", *[None] * 5),
        (*CAMPAIGN_CHANNEL, date(2025, 1, 2), "unsupported", -10, -2, 0, 0, -2),
        (*CAMPAIGN_CHANNEL, date(2025, 1, 3), "differs", -5, -1, 0, 0, -1),
        (*CAMPAIGN_CHANNEL, date(2025, 1, 4), "missing", 5, 1, 0, 0, 1),
    ]
    check("daily_reconciliation", expected, hourly=hourly, daily=daily)


def test_health_status_period_ends_on_status_change_or_date_gap(check):
    clicks_by_day = {1: 2, 2: 3, 3: 1, 5: 1}
    daily = [
        make_daily_row(f"2025-01-0{day}", clicks, 100, signups=5, activations=2)
        for day, clicks in clicks_by_day.items()
    ]
    status_periods = [
        (1, 2, "Healthy", 2, 5),
        (3, 3, "At Risk", 1, 1),
        (5, 5, "At Risk", 1, 1),
    ]
    expected = [
        (*CAMPAIGN_CHANNEL, date(2025, 1, start_day), date(2025, 1, end_day), *rest)
        for start_day, end_day, *rest in status_periods
    ]
    check("health_status_spells", expected, daily=daily)


def test_acquisition_costs_at_each_aggregation_level(check):
    events = [
        make_event(CLICK, cost=2),
        make_event(CLICK, cost=None),
        make_event(SIGNUP, cost=4),
        make_event(channel="mail", cost=2),
    ]
    search_metrics = (0, 2, 1, 0, 6, 1.0, 6.0, None, 0.75)
    mail_metrics = (1, 0, 0, 0, 2, None, None, None, 0.25)
    total_metrics = (1, 2, 1, 0, 8, 1.0, 8.0, None, 1.0)
    expected = [
        ("pair", *CAMPAIGN_CHANNEL, *search_metrics),
        ("pair", "A", "mail", *mail_metrics),
        ("campaign", "A", None, *total_metrics),
    ]
    expected += [
        ("channel", None, "search", *search_metrics),
        ("channel", None, "mail", *mail_metrics),
        ("all", None, None, *total_metrics),
    ]
    check("acquisition_costs", expected, events=events)


def test_top_campaigns_click_share_denominator_includes_campaigns_outside_top_n(check):
    events = [
        make_event(CLICK, campaign_id=campaign_id) for campaign_id in "zzzzaFEDCB"
    ]
    top_campaigns = [
        (1, "z", 4, 0.4),
        *((rank, campaign_id, 1, 0.1) for rank, campaign_id in enumerate("BCDE", 2)),
    ]
    check(
        "top_campaigns_per_channel",
        [(NEW_YEAR, "search", *row) for row in top_campaigns],
        events=events,
    )


def test_week_over_week_compares_only_consecutive_weeks(check):
    daily = [
        make_daily_row(f"2025-01-{day:02}", clicks, 10)
        for day, clicks in [(6, 1), (12, 3), (13, 5), (27, 2)]
    ]
    expected = [
        (
            *CAMPAIGN_CHANNEL,
            date(2025, 1, 6),
            2,
            20,
            4,
            0,
            0,
            4,
            0.2,
            None,
            None,
            None,
            None,
        ),
        (*CAMPAIGN_CHANNEL, date(2025, 1, 13), 1, 10, 5, 0, 0, 5, 0.5, 4, 4, 0.2, 0.25),
        (
            *CAMPAIGN_CHANNEL,
            date(2025, 1, 27),
            1,
            10,
            2,
            0,
            0,
            2,
            0.2,
            None,
            None,
            None,
            None,
        ),
    ]
    check("week_over_week", expected, daily=daily)


def test_hour_of_week_profile_aggregates_across_dates_and_normalizes_by_channel_ctr(
    check,
):
    events = make_user_journey(
        "u",
        (SHOWN, "10:00"),
        (CLICK, "2025-01-08 10:59"),
        *[(SHOWN, "2025-01-05 23:00")] * 3,
    )
    expected = [
        ("search", 3, 10, 1, 1, 0, 0, 1.0, 0.0, 0.0, 4.0),
        ("search", 7, 23, 3, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    check("hour_of_week_profile", expected, events=events)


def test_rate_and_mix_effects_sum_to_overall_change(spark, tmp_path):
    daily = [
        make_daily_row("2025-02-24", 10, 100),
        make_daily_row("2025-03-09", 20, 100),
        make_daily_row("2025-02-23", 99, 100),
    ]
    daily.append(make_daily_row("2025-03-03", 120, 300, campaign_id="new"))
    drivers_df = QUERIES["rate_change_drivers"](
        spark, write_snapshot(tmp_path, daily=daily)
    )
    # Overall CTR rose from 10 / 100 to 140 / 400, a change of 0.25 = 0.0625 - 0.0375 + 0.225.
    existing_campaign_metrics = (0.1, 0.2, 1.0, 0.25, 0.0625, -0.0375)
    new_campaign_metrics = (0.0, 0.4, 0.0, 0.75, 0.0, 0.225)
    assert_same_rows(
        collect_tuples(drivers_df.filter("metric = 'ctr'")),
        [
            ("ctr", *CAMPAIGN_CHANNEL, *existing_campaign_metrics),
            ("ctr", "new", "search", *new_campaign_metrics),
        ],
    )

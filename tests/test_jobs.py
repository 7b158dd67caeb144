"""Tests for batch job outputs, including idempotency and recovery after a failure."""

import json
from datetime import date
from functools import partial

import pytest

from adfunnel import schemas
from adfunnel.files import Location
from adfunnel.plans import alerting, end_to_end, ingest, maintenance, rollups, serving
from adfunnel.queries import alerts_sql, ingest_sql, reports_sql
from adfunnel.queries.ingest import concurrent_ingest
from adfunnel.queries.snapshot import SNAPSHOT_TIME, Snapshot
from adfunnel.sources import tables
from adfunnel.sources.editions import Edition
from adfunnel.sources.tables import Table
from tests.builders import (
    alert,
    parse_utc,
    make_delivery,
    make_event,
    make_df,
    make_hourly_row,
    make_post,
    write_rows,
)
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.faults import corrupted, stopping_at

AS_OF = parse_utc("11:10")


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


def read_sorted_rows(spark, table_path: str, *columns: str) -> list[tuple]:
    return sorted(collect_tuples(spark.read.parquet(table_path).select(*columns)))


def make_payload(event_id: str, **overrides) -> dict:
    return (
        make_event(event_id=event_id)
        | {"ts": "2025-01-01T10:00:00Z", "cost": 1}
        | overrides
    )


@pytest.mark.parametrize("write", [1, 2, 3])
def test_batch_ingestion_recovers_from_failure_at_any_write(
    spark, tmp_path, path, write
):
    bodies = [
        [make_payload("a"), make_payload("a", cost=2)],
        [make_payload("b"), make_payload("c", ts="soon")],
    ]
    posts_path = write_rows(
        tmp_path / "posts",
        [make_post(json.dumps(body), i) for i, body in enumerate(bodies)],
        schemas.POST,
    )
    job_paths = posts_path, path("log"), path("rejected"), path("receipts")
    with stopping_at(Table, "append", call=write):
        ingest.ingest_event_batches(spark, *job_paths)
    for _ in range(2):
        assert collect_tuples(
            ingest.ingest_event_batches(spark, *job_paths).select("event_id", "cost")
        ) == [("a", 1)]
    assert read_sorted_rows(
        spark, path("receipts"), "request_id", "accepted", "ingested"
    ) == [(0, True, 2), (1, False, 0)]
    assert read_sorted_rows(spark, path("rejected"), "body", "faults") == [
        (json.dumps(bodies[1]), [{"pos": 1, "field": "ts", "reason": "invalid"}])
    ]


def test_single_and_batch_requests_with_same_id_are_both_quarantined(
    spark, tmp_path, path
):
    posts_path = write_rows(
        tmp_path / "posts",
        [make_post("not json", 1), make_post(json.dumps(make_payload("a")), 2)],
        schemas.POST,
    )
    for _ in range(2):
        daily_df = end_to_end.posts_to_daily(
            spark, posts_path, posts_path, path("log"), path("rejected"), path("daily")
        )
        assert collect_tuples(daily_df.select("day", "impressions", "total_cost")) == [
            (date(2025, 1, 1), 1, 1)
        ]
    assert read_sorted_rows(spark, path("rejected"), "kind", "request_id") == [
        ("batch", 1),
        ("batch", 2),
        ("single", 1),
    ]


def test_reloading_event_log_appends_only_new_events(spark, tmp_path, path):
    first_event = make_event()
    second_event = make_event(ts="1970-01-01", cost=None)
    ingest.load_event_log(
        spark, write_rows(tmp_path / "part", [first_event]), path("log")
    )
    totals_df = ingest.load_event_log(
        spark, write_rows(tmp_path / "whole", [first_event, second_event]), path("log")
    )
    assert sorted(collect_tuples(totals_df.select("events", "null_costs"))) == [
        (1, 0),
        (1, 1),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path, path):
    event_log = tables.event_log(spark, path("log"))
    for _ in range(3):
        event_log.append(make_df(spark, [make_event(), make_event(ts="2025-01-02")]))
    rows_before = collect_tuples(event_log.read())
    maintenance.compact_table(spark, "events", path("log"), date(2025, 1, 1))
    assert_same_rows(collect_tuples(event_log.read()), rows_before)
    assert len(list(tmp_path.glob("log/event_date=*/*.parquet"))) == 1 + 3


@pytest.mark.parametrize("write", [2, 3, 4], ids=["ingestion", "hourly", "alerts"])
def test_end_to_end_pipeline_recovers_from_failure_at_any_stage(
    spark, tmp_path, path, write
):
    valid_batch = [
        make_event("ad_impression", "09:00"),
        make_event("ad_click", "09:01"),
        make_event("ad_impression", "10:00"),
    ]
    invalid_batch = [make_event("ad_click", "10:01"), make_event("ad_click", None)]
    rows = [
        make_delivery("10:30", row, batch_id, pos)
        for batch_id, batch in enumerate([valid_batch, invalid_batch])
        for pos, row in enumerate(batch)
    ]
    feed_path = write_rows(tmp_path / "feed", rows * 2, schemas.DELIVERY)
    job_paths = feed_path, path("log"), path("rejected"), path("hourly"), path("alerts")
    with stopping_at(Table, "append", call=write):
        end_to_end.feed_to_alerts(spark, *job_paths, AS_OF)
    for _ in range(2):
        result_df = end_to_end.feed_to_alerts(spark, *job_paths, AS_OF)
        assert collect_tuples(result_df) == [
            ("A", "search", parse_utc("10:00"), 1, 0, 0.0, 1.0, True)
        ]
    assert read_sorted_rows(spark, path("log"), "event_id") == [
        (row["event_id"],) for row in valid_batch
    ]
    assert read_sorted_rows(spark, path("hourly"), "hour", "clicks") == [
        (parse_utc("09:00"), 1),
        (parse_utc("10:00"), 0),
    ]
    assert read_sorted_rows(spark, path("alerts"), "hour", "triggered_at") == [
        (parse_utc("10:00"), AS_OF)
    ]
    assert read_sorted_rows(spark, path("rejected"), "reason") == [
        ("another row of the batch is invalid",),
        ("ts is null",),
    ]


def test_hourly_refresh_reads_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path, path
):
    event_log = tables.event_log(spark, path("log"))
    refresh = partial(rollups.refresh_hourly, spark, path("log"), path("hourly"))
    event_log.append(
        make_df(
            spark,
            [
                make_event("ad_click", "10:10"),
                make_event("ad_click", "2025-01-02 10:10"),
            ],
        )
    )
    refresh()
    event_log.append(make_df(spark, [make_event("ad_click", "10:20")]))
    with corrupted(tmp_path.glob("log/event_date=2025-01-02/*.parquet")):
        with stopping_at(Table, "upsert"):
            refresh()
        refresh()
    with corrupted(tmp_path.glob("log/event_date=*/*.parquet")):
        refresh()
    assert read_sorted_rows(spark, path("hourly"), "hour", "clicks") == [
        (parse_utc("10:00"), 2),
        (parse_utc("2025-01-02 10:00"), 1),
    ]


def test_recent_alerts_pushes_down_filter_and_includes_backfilled_alerts(spark, path):
    rows = [
        alert(
            24 * day,
            alert_id=f"day{day}",
            resolved_at=parse_utc("2025-02-01") if day else None,
        )
        for day in range(10)
    ]
    rows += [alert(0, alert_id="backfilled", triggered_at=rows[8]["triggered_at"])]
    tables.alert_log(spark, path("alerts")).append(make_df(spark, rows, schemas.ALERT))
    recent_df = serving.recent_alerts(spark, path("alerts"), 2)
    assert [row.alert_id for row in recent_df.collect()] == ["day9", "backfilled"]
    assert (
        "GreaterThanOrEqual(triggered_at"
        in recent_df._jdf.queryExecution().executedPlan().toString()
    )
    unresolved_df = serving.recent_alerts(
        spark, path("alerts"), 2, unresolved_only=True
    )
    assert [row.alert_id for row in unresolved_df.collect()] == ["backfilled", "day0"]


@pytest.mark.parametrize("method", ["_replace_dates", "append"])
def test_restatement_recovers_from_failure_between_table_writes(
    spark, tmp_path, path, method
):
    tables.event_log(spark, path("log")).append(
        make_df(spark, [make_event("ad_click", "10:10")])
    )
    stale_df = make_df(
        spark, [make_hourly_row(0, 1, 0), make_hourly_row(1, 9, 9)], schemas.HOURLY
    )
    tables.hourly_table(spark, path("hourly")).append(stale_df)
    deliveries = [
        make_delivery("11:55:00.000001", make_event("ad_click", "10:30")),
        make_delivery("12:55", make_event("ad_click", "11:30")),
    ]
    job_paths = (
        write_rows(tmp_path / "feed", deliveries, schemas.DELIVERY),
        path("log"),
        path("hourly"),
    )
    with stopping_at(Table, method):
        rollups.restate_late_events(spark, *job_paths, only_new=True)
    restated_df = rollups.restate_late_events(spark, *job_paths, only_new=True)
    assert collect_tuples(
        restated_df.select("hour", "clicks", "late_events", "replaced")
    ) == [(parse_utc("10:00"), 2, 1, True)]
    assert rollups.restate_late_events(spark, *job_paths, only_new=True).isEmpty()
    assert read_sorted_rows(spark, path("hourly"), "hour", "clicks") == [
        (parse_utc("10:00"), 2),
        (parse_utc("11:00"), 9),
    ]
    assert len(read_sorted_rows(spark, path("log"), "event_id")) == 3


def test_catch_up_completes_partially_written_hour(spark, tmp_path, path):
    log_path = write_rows(
        tmp_path / "log",
        [
            make_event(campaign_id="A"),
            make_event(campaign_id="B"),
            make_event(ts="11:00"),
        ],
    )
    with stopping_at(Table, "_replace_dates"):
        rollups.catch_up_hourly(spark, log_path, path("hourly"), AS_OF)
    # Simulate a partial commit in which only one file was moved into the table.
    write_rows(
        tmp_path / "hourly/day=2025-01-01/span=1000_1000/part-0.parquet",
        [make_hourly_row(0, 0, 1)],
        schemas.HOURLY,
    )
    result_df = rollups.catch_up_hourly(spark, log_path, path("hourly"), AS_OF)
    assert sorted(collect_tuples(result_df.select("campaign_id", "hour"))) == [
        ("A", parse_utc("10:00")),
        ("B", parse_utc("10:00")),
    ]


def test_alert_is_raised_once_and_resolved_when_ctr_recovers(spark, tmp_path, path):
    history = [
        make_hourly_row(offset, clicks, 100)
        for offset, clicks in enumerate([10, 2, 7, 8], start=-1)
    ]
    hourly_path = write_rows(tmp_path / "hourly", history, schemas.HOURLY)
    assert (
        alerting.raise_ctr_alerts(spark, hourly_path, path("alerts"), AS_OF).count()
        == 1
    )
    assert alerting.raise_ctr_alerts(
        spark, hourly_path, path("alerts"), parse_utc("11:25")
    ).isEmpty()
    assert alerting.backfill_ctr_alerts(spark, hourly_path, path("alerts")).count() == 1

    def resolve(as_of: str) -> list[tuple]:
        alerts_df = alerting.resolve_alerts(
            spark, hourly_path, path("alerts"), parse_utc(as_of)
        )
        return collect_tuples(alerts_df.select("triggered_at", "resolved_at"))

    assert resolve("12:59") == [(AS_OF, None)]
    with stopping_at(Table, "_replace_dates"):
        resolve("13:00")
    assert resolve("13:00") == resolve("20:00") == [(AS_OF, parse_utc("13:00"))]
    assert alerting.raise_ctr_alerts(
        spark, hourly_path, path("alerts"), AS_OF
    ).isEmpty()


def test_dashboard_refresh_overwrites_all_panels(spark, awkward_dir, empty_dir, path):
    def refresh(data_dir: str, minutes: int) -> list[dict]:
        snapshot = Snapshot(spark, data_dir)
        totals_df = serving.refresh_dashboard(
            spark,
            snapshot.path("events"),
            snapshot.path("alerts"),
            path(""),
            minutes,
            SNAPSHOT_TIME,
        )
        return collect_dicts(totals_df)

    sql_by_panel = {
        "kpi_cards": reports_sql.KPI_CARDS,
        "funnel_stages": reports_sql.FUNNEL_STAGES,
        "clicks_by_campaign_channel": reports_sql.CLICKS_BY_CAMPAIGN_CHANNEL,
        "alert_feed": alerts_sql.ALERT_FEED,
    }
    read_panel = partial(serving.dashboard_panel, spark, path(""))
    refresh(awkward_dir, 5)
    refresh(awkward_dir, 360)
    refresh(awkward_dir, 60)
    for name, sql in sql_by_panel.items():
        assert_same_table(read_panel(name).toArrow(), run_sql(awkward_dir, sql))
    expected_funnel = run_sql(awkward_dir, reports_sql.REALTIME_FUNNEL).drop_columns(
        "window_minutes"
    )
    assert_same_rows(
        collect_tuples(
            read_panel("campaign_scorecard").select(*expected_funnel.column_names)
        ),
        collect_tuples(expected_funnel),
    )

    assert refresh(empty_dir, 60) == []
    assert all(
        read_panel(name).isEmpty() for name in [*sql_by_panel, "campaign_scorecard"]
    )


def test_failed_dashboard_refresh_preserves_previous_panels(
    spark, awkward_dir, empty_dir, path
):
    panel_names = [
        "kpi_cards",
        "funnel_stages",
        "campaign_scorecard",
        "clicks_by_campaign_channel",
        "alert_feed",
    ]

    def refresh(snapshot: Snapshot) -> None:
        serving.refresh_dashboard(
            spark,
            snapshot.path("events"),
            snapshot.path("alerts"),
            path(""),
            as_of=SNAPSHOT_TIME,
        )

    def read_panels() -> list[list[tuple]]:
        return [
            collect_tuples(serving.dashboard_panel(spark, path(""), name))
            for name in panel_names
        ]

    refresh(Snapshot(spark, awkward_dir))
    panels_before = read_panels()
    for failing_call in range(1, len(panel_names) + 1):
        with stopping_at(Edition, "write", failing_call):
            refresh(Snapshot(spark, empty_dir))
        assert all(panels_before) and read_panels() == panels_before


def test_concurrent_ingest_jobs_write_each_event_once(spark, data_dir):
    reference_queries = (
        ingest_sql.INGEST_SINGLE_EVENTS,
        ingest_sql.INGEST_EVENT_BATCHES,
    )
    candidates = {
        row
        for sql in reference_queries
        for row in collect_tuples(run_sql(data_dir, sql))
    }
    ingested_rows = collect_tuples(concurrent_ingest(spark, data_dir))
    assert set(ingested_rows) <= candidates and sorted(
        row[0] for row in ingested_rows
    ) == sorted({row[0] for row in candidates})


@pytest.mark.parametrize(
    ("owner", "method", "call"), [(Table, "upsert", 2), (Location, "move_to", 3)]
)
def test_archiving_recovers_from_failure_without_losing_or_duplicating_events(
    spark, path, owner, method, call
):
    event_log = tables.event_log(spark, path("log"))
    archive = tables.event_log(spark, path("archive"))
    archive.append(make_df(spark, [make_event(event_id="moved before")]))
    event_log.append(
        make_df(
            spark,
            [
                make_event(event_id="a"),
                make_event(ts="2024-12-31", event_id="straggler"),
            ],
        )
    )
    event_log.append(
        make_df(
            spark,
            [make_event(event_id="b"), make_event(ts="2025-01-02", event_id="stays")],
        )
    )
    job_args = (
        *map(path, ["log", "archive", "hourly", "daily"]),
        date(2025, 1, 1),
        date(2025, 1, 2),
    )
    with stopping_at(owner, method, call):
        maintenance.archive_events(spark, *job_args)
    assert event_log.read().count() + archive.read().count() == 5
    for _ in range(2):
        totals_df = maintenance.archive_events(spark, *job_args).orderBy("day")
        counts_df = totals_df.select(
            "log_events", "archived_events", "hourly_rows", "impressions"
        )
        assert collect_tuples(counts_df) == [(0, 1, 0, 0), (0, 3, 1, 3), (1, 0, 0, 0)]


def test_alert_json_export_includes_null_resolved_at(spark, awkward_dir, path):
    alerts_path = Snapshot(spark, awkward_dir).path("alerts")
    lines_df = serving.export_alerts_json(
        spark, alerts_path, path("out"), unresolved_only=True
    )
    exported = [json.loads(line) for (line,) in collect_tuples(lines_df)]
    expected = run_sql(awkward_dir, alerts_sql.UNRESOLVED_ALERTS).select(
        ["position", "alert_id", "resolved_at"]
    )
    assert_same_rows(
        [(row["position"], row["alert_id"], row["resolved_at"]) for row in exported],
        collect_tuples(expected),
    )


def test_audiences_are_stored_incrementally_by_day(spark, tmp_path, path):
    visits = [
        ("a", "2025-01-01"),
        ("a", "2025-01-02"),
        ("b", "2025-01-02"),
        ("c", "2025-01-03"),
    ]
    log_path = write_rows(
        tmp_path / "log", [make_event(ts=day, user_id=user) for user, day in visits]
    )
    for day in (1, 2, 2):
        serving.store_audiences(spark, log_path, path("audiences"), date(2025, 1, day))
    assert sorted(
        collect_tuples(
            serving.rolling_reach(spark, path("audiences"), days=2).drop("campaign_id")
        )
    ) == [
        (date(2025, 1, 1), 1, 1, 1),
        (date(2025, 1, 2), 2, 2, 2),
    ]


def test_rejected_kpi_requests_are_stored_with_reason(spark, tmp_path, path):
    base_request = {"requested_at": AS_OF, "campaign_id": "A"}
    request_rows = [
        base_request | {"request_id": i, "lookback_hours": hours}
        for i, hours in enumerate([None, 169, 1])
    ]
    requests_path = write_rows(tmp_path / "requests", request_rows, schemas.KPI_REQUEST)
    hourly_path = write_rows(
        tmp_path / "hourly",
        [make_hourly_row(0, 1, 9), make_hourly_row(1, 1, 9)],
        schemas.HOURLY,
    )
    responses_df = serving.answer_kpi_requests(
        spark, requests_path, hourly_path, path("out")
    )
    assert collect_tuples(responses_df.select("request_id", "hours", "hour")) == [
        (0, 24, parse_utc("10:00"))
    ]
    assert read_sorted_rows(
        spark, path("out/refused_kpi_requests"), "request_id", "reason"
    ) == [(1, "the look-back must be 1 to 168 hours")]

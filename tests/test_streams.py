"""Test streaming queries across input pauses, failures, restarts and replayed micro-batches."""

import json
import os
import time
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.streaming import StreamingQuery

from adfunnel import schemas
from adfunnel.files import Location
from adfunnel.operators import requests
from adfunnel.plans import serving
from adfunnel.plans.ingest import ingest_feed
from adfunnel.plans.rollups import restate_late_events
from adfunnel.session import overridden
from adfunnel.sources import tables
from adfunnel.sources.editions import Edition
from adfunnel.sources.tables import Table
from adfunnel.streaming import (
    alerts,
    arrivals,
    conversions,
    dashboard,
    ingest,
    intake,
    metrics,
    runtime,
)
from adfunnel.streaming.arrivals import Arrivals
from adfunnel.streaming.inbox import mark_complete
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
from tests.compare import collect_tuples
from tests.faults import corrupted, stopping_at

INGEST_DIRS = "inbox", "log", "rejected", "receipts", "checkpoint"
FEED_INGEST_DIRS = "inbox", "log", "rejected", "checkpoint"


class StreamHarness:
    """Manage one test's directories. Each run restarts a stream from its checkpoint and awaits termination."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.landings = count()

    def path(self, name: str) -> str:
        return str(self.root / name)

    def land(
        self,
        rows: list[dict],
        schema=schemas.DELIVERY,
        complete: bool = True,
        inbox: str = "inbox",
    ) -> str:
        file_path = write_rows(
            self.root / inbox / f"{next(self.landings)}.parquet", rows, schema
        )
        if complete:
            mark_complete(
                self.spark, self.path(inbox), max(row["received_at"] for row in rows)
            )
        return file_path

    def run(self, start_query, *dir_names: str) -> StreamingQuery:
        query = start_query(self.spark, *map(self.path, dir_names))
        query.awaitTermination()
        return query

    def deliver(self, *rows: dict, complete: bool = True) -> None:
        self.land(list(rows), complete=complete)
        self.run(intake.start_intake, "inbox", "intake")

    def consume(self, start_query, *output_dirs: str) -> StreamingQuery:
        return self.run(start_query, "intake", *output_dirs, start_query.__name__)

    def read(self, dir_name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_tuples(
                self.spark.read.parquet(self.path(dir_name)).select(*columns)
            )
        )

    def outcomes(self, *columns: str) -> list[tuple]:
        intake_df = self.spark.read.schema(intake.INTAKE_SCHEMA).parquet(
            self.path("intake")
        )
        return sorted(
            collect_tuples(
                intake_df.filter(intake_df.outcome != intake.TICK).select(*columns)
            )
        )


@pytest.fixture
def streams(spark, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield StreamHarness(spark, tmp_path)


def get_state_row_count(query: StreamingQuery) -> int:
    return query.lastProgress.stateOperators[0].numRowsTotal


def make_payload(event_id: str, cost: int) -> dict:
    return make_event(event_id=event_id) | {"ts": "2025-01-01T10:00:00Z", "cost": cost}


def make_batch_request(
    request_id: int, received_at: str, **costs_by_event_id: int
) -> dict:
    return make_post(
        json.dumps([make_payload(*item) for item in costs_by_event_id.items()]),
        request_id,
        received_at,
    )


def test_ingest_writes_events_exactly_once_after_failure(streams):
    streams.land(
        [
            make_batch_request(2, "10:01", a=2),
            make_batch_request(1, "10:00", a=1),
            make_post("[1]", 3, "10:02"),
        ],
        schemas.POST,
    )
    with stopping_at(Table, "append", call=2, afterwards=True):
        streams.run(ingest.start_ingest, *INGEST_DIRS)
    streams.land([make_batch_request(4, "2030-01-01", a=3, b=4)], schemas.POST)
    streams.run(ingest.start_ingest, *INGEST_DIRS)
    assert streams.read("log", "event_id", "cost") == [("a", 1), ("b", 4)]
    assert streams.read("receipts", "request_id", "ingested") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 2),
    ]
    assert streams.read("rejected", "request_id") == [(3,)]


def test_deduplication_keeps_first_request_across_restarts_and_inboxes(streams):
    (streams.root / "singles").mkdir()
    streams.land(
        [make_batch_request(2, "10:00", a=2, b=2)], schemas.POST, complete=False
    )
    streams.run(ingest.start_ingest, *INGEST_DIRS, "singles")
    streams.land([make_batch_request(1, "10:00", a=1)], schemas.POST)
    streams.run(ingest.start_ingest, *INGEST_DIRS, "singles")
    streams.land(
        [
            make_post(json.dumps(make_payload("b", 9)), 9, "10:00"),
            make_post("{", 1, "10:00"),
        ],
        schemas.POST,
        inbox="singles",
    )
    streams.run(ingest.start_ingest, *INGEST_DIRS, "singles")
    assert streams.read("log", "event_id", "cost") == [("a", 1), ("b", 9)]
    assert streams.read("rejected", "kind", "request_id") == [("single", 1)]


def test_single_and_batch_ingest_write_to_same_log_concurrently(spark, streams):
    streams.land([make_batch_request(1, "10:00", a=1, b=1)], schemas.POST)
    streams.land(
        [
            make_post(json.dumps(make_payload(event_id, 1)), request_id)
            for request_id, event_id in enumerate("bc")
        ],
        schemas.POST,
        inbox="singles",
    )
    batch_query = ingest.start_ingest(spark, *map(streams.path, INGEST_DIRS))
    streams.run(
        ingest.start_single_ingest, "singles", "log", "rejected", "second checkpoint"
    )
    batch_query.awaitTermination()
    assert streams.read("log", "event_id") == [("a",), ("b",), ("c",)]


def test_later_micro_batch_deduplicates_without_rereading_old_log_files(spark, streams):
    tables.event_log(spark, streams.path("log")).append(
        make_df(spark, [make_event(event_id="old")])
    )
    old_files = list(streams.root.glob("log/*/*.parquet"))
    streams.land([make_delivery("10:00", make_event(event_id="a"))])
    streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    streams.run(intake.start_intake, "inbox", "intake", "log")
    streams.land(
        [
            make_delivery("11:00", make_event(ts="2037-01-01", event_id=event_id))
            for event_id in ("old", "a", "b")
        ]
    )
    with corrupted(old_files):
        streams.run(intake.start_intake, "inbox", "intake", "log")
        streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    assert streams.read("log", "event_id", "ts") == [
        ("a", parse_utc("10:00")),
        ("b", parse_utc("2037-01-01")),
        ("old", parse_utc("10:00")),
    ]
    assert streams.outcomes("event_id", "outcome") == [
        ("a", "stored"),
        ("b", "kept"),
        ("old", "stored"),
    ]


def test_deduplicates_against_log_without_staging_a_row_per_logged_id(
    spark, streams, monkeypatch
):
    original_staged = arrivals.staged
    staged_row_counts = []

    @contextmanager
    def staged_spy(df):
        with original_staged(df) as staged_df:
            staged_row_counts.append(staged_df.count())
            yield staged_df

    monkeypatch.setattr(arrivals, "staged", staged_spy)
    existing_events = [make_event(event_id=f"old{i}") for i in range(200)]
    tables.event_log(spark, streams.path("log")).append(make_df(spark, existing_events))
    for request in (
        make_batch_request(1, "10:00", old7=1, a=1),
        make_batch_request(2, "11:00", old8=2, a=2, b=2),
    ):
        streams.land([request], schemas.POST)
        query = streams.run(ingest.start_ingest, *INGEST_DIRS)
    assert streams.read("log", "event_id", "cost") == [
        ("a", 1),
        ("b", 2),
        *sorted((e["event_id"], 0) for e in existing_events),
    ]
    deduplicated_rows = 2
    request_and_marker_rows = 2
    log_file_rows = 1
    assert (
        staged_row_counts
        == [deduplicated_rows + request_and_marker_rows + log_file_rows] * 2
    )
    assert len(query.lastProgress.sources) == 2


def test_requests_in_one_file_are_validated_once_and_spread_across_tasks(
    spark, streams, monkeypatch
):
    original_check = requests.check_batch_posts
    task_accumulators = [spark.sparkContext.accumulator(0) for _ in range(3)]

    @udf
    def count_validation(body):
        task_accumulators[TaskContext.get().partitionId() % 3].add(1)
        return body

    monkeypatch.setattr(runtime, "stream_tasks", lambda _: 3)
    monkeypatch.setattr(
        requests,
        "check_batch_posts",
        lambda posts_df: original_check(
            posts_df.withColumn("body", count_validation("body"))
        ),
    )
    valid_requests = [make_batch_request(i, "10:00", **{f"e{i}": 1}) for i in range(29)]
    streams.land(
        [*valid_requests, make_post("[1]", 29, "10:01")], schemas.POST, complete=False
    )
    streams.run(ingest.start_ingest, *INGEST_DIRS)
    validation_counts = [accumulator.value for accumulator in task_accumulators]
    assert sum(validation_counts) == 30 and min(validation_counts) > 0
    assert (
        len(streams.read("log", "event_id")),
        len(streams.read("receipts", "request_id")),
    ) == (29, 30)
    assert streams.read("rejected", "body") == [("[1]",)]


def test_pending_event_stored_by_another_writer_is_not_duplicated(spark, streams):
    streams.land(
        [make_batch_request(1, "10:00", a=1, b=1)], schemas.POST, complete=False
    )
    streams.run(ingest.start_ingest, *INGEST_DIRS)
    tables.event_log(spark, streams.path("log")).append(
        make_df(spark, [make_event(event_id="a", cost=7)])
    )
    streams.run(ingest.start_ingest, *INGEST_DIRS)
    mark_complete(spark, streams.path("inbox"), parse_utc("10:00"))
    streams.run(ingest.start_ingest, *INGEST_DIRS)
    assert streams.read("log", "event_id", "cost") == [("a", 7), ("b", 1)]


def test_event_stored_by_another_writer_during_micro_batch_is_not_duplicated(
    spark, streams, monkeypatch
):
    original_store = Arrivals.store

    def store_after_concurrent_write(batch: Arrivals, log: Table) -> None:
        log.append_new(make_df(spark, [make_event(event_id="a", cost=7)]))
        original_store(batch, log)

    monkeypatch.setattr(Arrivals, "store", store_after_concurrent_write)
    streams.land(
        [make_delivery("10:00", make_event(event_id=event_id)) for event_id in "ab"]
    )
    streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    assert streams.read("log", "event_id", "cost") == [("a", 7), ("b", 0)]


@pytest.mark.parametrize("published", [False, True])
def test_intake_emits_events_exactly_once_after_failure(streams, published):
    original = make_delivery("10:00", make_event(event_id="a", cost=1))
    duplicate = make_delivery("10:01", make_event(event_id="a", cost=2))
    streams.land(
        [
            duplicate,
            original,
            make_delivery("10:00", make_event(event_id="b", user_id=None)),
        ]
    )
    with stopping_at(Location, "move_to", afterwards=published):
        streams.run(intake.start_intake, "inbox", "intake")
    streams.deliver(
        make_delivery("2030-01-01", make_event(event_id="a", cost=3)),
        make_delivery("2030-01-01", make_event(event_id="b")),
    )
    assert streams.outcomes("event_id", "outcome", "cost", "received_at", "reason") == [
        ("a", "kept", 1, parse_utc("10:00"), None),
        ("b", "invalid", 0, parse_utc("10:00"), "user_id is null"),
        ("b", "kept", 0, parse_utc("2030-01-01"), None),
    ]


def test_restart_between_tied_arrival_times_does_not_affect_deduplication_or_hour_close(
    spark, streams
):
    tables.hourly_table(spark, streams.path("hourly")).append(
        make_df(spark, [make_hourly_row(-1, 1, 1)], schemas.HOURLY)
    )
    input_batches = [
        [
            make_delivery("10:00", make_event()),
            make_delivery(
                "11:55", make_event("signup", event_id="a", cost=9), batch_id=2
            ),
        ],
        [make_delivery("11:55", make_event("signup"))],
        [
            make_delivery(
                "11:55", make_event("ad_click", event_id="a", cost=1), batch_id=1
            )
        ],
        [make_delivery("11:55:00.000001", make_event(ts=None))],
    ]
    for rows in input_batches:
        streams.deliver(*rows, complete=False)
        streams.consume(alerts.start_alerts, "hourly", "alerts")
    assert streams.read("hourly", "hour", "clicks", "signups", "cost")[1:] == [
        (parse_utc("10:00"), 1, 1, 1)
    ]
    assert tables.alert_log(spark, streams.path("alerts")).read().isEmpty()


def test_month_old_file_is_not_skipped(streams):
    streams.land([make_delivery("2025-02-01", make_event(event_id="new"))])
    streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    streams.run(intake.start_intake, "inbox", "intake")
    month_ago = time.time() - 31 * 24 * 3600
    os.utime(
        streams.land([make_delivery("10:00", make_event(event_id="old"))]),
        (month_ago, month_ago),
    )
    streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    streams.run(intake.start_intake, "inbox", "intake")
    streams.consume(metrics.start_late_events, "late")
    assert (
        streams.read("log", "event_id")
        == streams.read("late", "event_id")
        == [("new",), ("old",)]
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, streams):
    for hour in ("10", "20"):
        rows = [
            make_delivery(f"{hour}:0{minute}", make_event(ts=f"{hour}:00"))
            for minute in range(5)
        ]
        streams.land(rows)
        for logged_row in rows[3:]:
            write_rows(
                streams.root / "log" / f"{logged_row['event_id']}.parquet", [logged_row]
            )
    with overridden(spark, {runtime.BATCH_BYTES_SETTING: "1"}):
        assert (
            streams.run(
                intake.start_intake, "inbox", "intake", "log"
            ).lastProgress.batchId
            == 3
        )
        streams.consume(metrics.start_hourly, "hourly")
    assert streams.read("hourly", "hour", "impressions") == [
        (parse_utc("10:00"), 3),
        (parse_utc("20:00"), 3),
    ]


def test_hourly_window_allows_55_minutes_of_lateness_regardless_of_clock_skew(streams):
    streams.deliver(
        make_delivery("10:30", make_event(ts="10:30")),
        make_delivery("10:31", make_event(ts="2037-01-01")),
    )
    with stopping_at(Table, "upsert", afterwards=True):
        streams.consume(metrics.start_hourly, "hourly")
    late_delivery = make_delivery("11:55:00.000001", make_event(ts="10:30"))
    streams.deliver(
        make_delivery("11:55", make_event(ts="10:30")),
        late_delivery,
        make_delivery("15:00", make_event(ts="2037-01-01")),
    )
    streams.consume(metrics.start_hourly, "hourly")
    for received_at in ("16:00", "16:01"):
        streams.deliver(make_delivery(received_at, make_event(ts="2037-01-01")))
        query = streams.consume(metrics.start_hourly, "hourly")
    assert streams.read("hourly", "hour", "impressions") == [
        (parse_utc("10:00"), 2),
        (parse_utc("2037-01-01"), 4),
    ]
    assert get_state_row_count(query) == 1

    streams.consume(metrics.start_late_events, "late")
    assert streams.read("late", "event_id") == [(late_delivery["event_id"],)]


@pytest.mark.parametrize("logged_by", ["job, first", "stream, last"])
def test_restatement_adds_late_event_to_on_time_count(spark, streams, logged_by):
    rows = [
        *(make_delivery("10:10", make_event(ts="10:10")) for _ in range(5)),
        make_delivery("13:00", make_event(ts="10:30")),
    ]
    table_paths = list(map(streams.path, ["late", "log", "hourly"]))
    if logged_by == "job, first":
        feed_path = write_rows(streams.root / "feed", rows, schemas.DELIVERY)
        ingest_feed(spark, feed_path, streams.path("log"), streams.path("rejected"))
    streams.deliver(*rows)
    streams.consume(metrics.start_hourly, "hourly")
    streams.consume(metrics.start_late_events, "late")
    if logged_by == "stream, last":
        restate_late_events(spark, *table_paths)
        streams.run(ingest.start_feed_ingest, *FEED_INGEST_DIRS)
    assert streams.read("hourly", "impressions") == [(5,)]
    restate_late_events(spark, *table_paths)
    assert (
        streams.read("hourly", "impressions") == [(6,)]
        and len(streams.read("log", "event_id")) == 6
    )


def test_hourly_table_matches_log_after_late_events_and_compaction(spark, streams):
    log = tables.event_log(spark, streams.path("log"))
    dir_names = ("log", "hourly", "checkpoint")
    log.append(
        make_df(
            spark, [make_event(), make_event(ts="12:00"), make_event(ts="0001-01-01")]
        )
    )
    with stopping_at(Table, "upsert", afterwards=True):
        streams.run(metrics.start_hourly_from_log, *dir_names)
    log.append(make_df(spark, [make_event(ts="10:59")]))
    log.compact(parse_utc("10:00").date())
    streams.run(metrics.start_hourly_from_log, *dir_names)
    assert streams.read("hourly", "hour", "impressions") == [
        (parse_utc("0001-01-01"), 1),
        (parse_utc("10:00"), 2),
        (parse_utc("12:00"), 1),
    ]


def test_files_discovered_in_separate_micro_batches_are_restated_in_one_upsert(
    spark, streams, monkeypatch
):
    log = tables.event_log(spark, streams.path("log"))
    original_upsert = Table.upsert
    upsert_calls = []
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, df: upsert_calls.append(original_upsert(table, df)),
    )
    log.append(make_df(spark, [make_event(), make_event(ts="12:00")]))
    query = metrics.start_hourly_from_log(
        spark, *map(streams.path, ["log", "hourly", "checkpoint"]), "0 seconds"
    )
    try:
        query.processAllAvailable()
        with log.writing():
            log.append(make_df(spark, [make_event(ts="10:30")]))
            while (
                query.isActive
                and not (streams.root / "checkpoint" / "offsets" / "1").exists()
            ):
                time.sleep(0.05)
            log.append(make_df(spark, [make_event(ts="10:40"), make_event(ts="11:00")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert streams.read("hourly", "hour", "impressions") == [
        (parse_utc("10:00"), 3),
        (parse_utc("11:00"), 1),
        (parse_utc("12:00"), 1),
    ]
    assert len(upsert_calls) == 2


def test_hourly_stream_processes_log_backlog_in_multiple_micro_batches(spark, streams):
    days = ["2025-01-01", "2025-01-02"]
    tables.event_log(spark, streams.path("log")).append(
        make_df(spark, [make_event(ts=day) for day in days])
    )
    with overridden(spark, {runtime.BATCH_BYTES_SETTING: "1"}):
        assert (
            streams.run(
                metrics.start_hourly_from_log, "log", "hourly", "checkpoint"
            ).lastProgress.batchId
            == 1
        )
    assert streams.read("hourly", "hour", "impressions") == [
        (parse_utc(day), 1) for day in days
    ]


def test_dashboard_updates_from_feed_and_recovers_from_failed_refresh(spark, streams):
    dir_names = "inbox", "log", "rejected", "alerts", "dashboard", "checkpoint"

    def read_panel(panel: str, column: str) -> list[tuple]:
        return collect_tuples(
            serving.dashboard_panel(spark, streams.path("dashboard"), panel).select(
                column
            )
        )

    alert_log = tables.alert_log(spark, streams.path("alerts"))
    streams.land(
        [
            make_delivery("10:00", make_event()),
            make_delivery("10:30", make_event(ts="10:30")),
        ]
    )
    streams.run(dashboard.start_dashboard, *dir_names)
    alert_log.append(make_df(spark, [alert(0)], schemas.ALERT))
    streams.land([make_delivery("11:30", make_event("unknown"))])
    with stopping_at(Edition, "write", call=3):
        streams.run(dashboard.start_dashboard, *dir_names)
    assert (
        read_panel("campaign_scorecard", "impressions"),
        read_panel("alert_feed", "position"),
    ) == ([(2,)], [])
    streams.run(dashboard.start_dashboard, *dir_names)
    assert (
        read_panel("campaign_scorecard", "impressions"),
        read_panel("alert_feed", "position"),
    ) == ([(1,)], [(1,)])
    assert streams.read("rejected", "reason") == [("event_type is unknown",)]


def test_recent_alerts_cache_does_not_reread_old_files(spark, tmp_path):
    log = tables.alert_log(spark, str(tmp_path))
    get_recent_alerts = dashboard.RecentAlertsCache(spark, str(tmp_path))
    log.append(make_df(spark, map(alert, range(0, 24, 2)), schemas.ALERT))
    get_recent_alerts()
    with corrupted(tmp_path.glob("*/*.parquet")):
        log.append(make_df(spark, [alert(1), alert(21)], schemas.ALERT))
        actual = sorted(collect_tuples(get_recent_alerts().select("hour")))
    assert actual == [
        (alert(hour_offset)["hour"],) for hour_offset in (*range(6, 22, 2), 21, 22)
    ]


def test_daily_rollup_includes_arbitrarily_late_events(streams):
    for received_at in ("10:00", "2026-01-01", "2027-01-01"):
        streams.deliver(make_delivery(received_at, make_event(cost=2)))
        streams.consume(metrics.start_daily, "daily")
    assert streams.read("daily", "impressions", "cost", "total_cost") == [(3, 0, 6)]


def test_event_counts_only_in_open_windows_without_rewriting_other_window_files(
    streams,
):
    for received_at, ts in [
        ("10:00", "10:00"),
        ("10:50", "10:05"),
        ("20:00", "10:00"),
        ("21:00", "20:05"),
    ]:
        existing_files = set(streams.root.glob("windows/day=*/*/*.parquet"))
        streams.deliver(make_delivery(received_at, make_event(ts=ts)))
        streams.consume(metrics.start_funnel, "windows")
    window_counts = [
        f"{window_end:%H:%M}={impressions}"
        for window_end, impressions in streams.read(
            "windows", "window_end", "impressions"
        )
    ]
    assert window_counts == [
        "10:10=1",
        "10:20=1",
        "10:30=1",
        "10:40=1",
        "10:50=2",
        "11:00=2",
        "21:00=1",
    ]
    assert existing_files and all(file.exists() for file in existing_files)


@pytest.mark.parametrize(
    "closer",
    [make_event(ts=None), make_event(event_id="first")],
    ids=["invalid", "resent"],
)
def test_invalid_or_duplicate_delivery_closes_hour_and_alert_fires_once(
    spark, streams, closer
):
    tables.hourly_table(spark, streams.path("hourly")).append(
        make_df(spark, [make_hourly_row(-71, 1, 2)], schemas.HOURLY)
    )
    streams.deliver(
        make_delivery("10:00", make_event(event_id="first")),
        make_delivery("11:54:59.999999", make_event(ts="11:00")),
    )
    streams.consume(alerts.start_alerts, "hourly", "alerts")
    assert len(streams.read("hourly", "hour")) == 1

    streams.deliver(make_delivery("11:55:00.000001", closer), complete=False)
    with stopping_at(Table, "append", afterwards=True):
        streams.consume(alerts.start_alerts, "hourly", "alerts")
    query = streams.consume(alerts.start_alerts, "hourly", "alerts")
    assert streams.read("alerts", "hour", "baseline_value", "triggered_at") == [
        (parse_utc("10:00"), 0.5, parse_utc("11:55"))
    ]
    assert len(streams.read("hourly", "hour")) == 2
    assert get_state_row_count(query) == 1


def test_conversion_join_matches_clicks_up_to_a_day_late_then_evicts_state(streams):
    def make_unrelated_deliveries(ts: str) -> list[dict]:
        return [
            make_delivery(ts, make_event(event_type, ts, user_id=event_type))
            for event_type in ("ad_click", "signup")
        ]

    input_batches = [
        [
            make_delivery("11:00", make_event("signup", "11:00", event_id="s")),
            make_delivery("11:00", make_event("ad_click", "2037-01-01")),
        ],
        make_unrelated_deliveries("2025-01-02 09:58"),
        [
            make_delivery(
                "2025-01-02 09:59", make_event("ad_click", "09:59:59.999999")
            ),
            make_delivery(
                "2025-01-02 10:00", make_event("ad_click", "10:00", event_id="c")
            ),
            make_delivery("2025-01-02 10:31", make_event("ad_click", "10:30")),
            *make_unrelated_deliveries("2025-01-09"),
        ],
        make_unrelated_deliveries("2025-01-09 00:01"),
        make_unrelated_deliveries("2025-01-09 00:02"),
    ]
    for rows in input_batches:
        streams.deliver(*rows)
        query = streams.consume(conversions.start_conversions, "matches")
    assert streams.read(
        "matches", "signup_event_id", "click_event_id", "lag_seconds"
    ) == [("s", "c", 3600.0)]
    clicks_in_state, signups_in_state = 4, 3
    assert (
        get_state_row_count(query)
        == 2 * clicks_in_state + conversions.NUM_SALT_BUCKETS * signups_in_state
    )


def test_hot_user_clicks_are_distributed_across_state_partitions(spark, streams):
    streams.deliver(
        *(make_delivery("10:00", make_event("ad_click")) for _ in range(300)),
        make_delivery("10:01", make_event("signup")),
    )
    streams.consume(conversions.start_conversions, "matches")
    assert (
        len(set(streams.read("matches", "click_event_id")))
        == len(streams.read("matches", "lag_seconds"))
        == 300
    )
    click_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(streams.path("start_conversions"))
    )
    assert click_state_df.select("partition_id").distinct().count() == 3

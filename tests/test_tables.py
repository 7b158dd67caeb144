"""Tests for keyed writes to Parquet tables and recovery from interrupted writes."""

import shutil
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from adfunnel import schemas, scratch
from adfunnel.files import Location
from adfunnel.operators import merge
from adfunnel.plans.parallel import run_concurrently
from adfunnel.session import overridden
from adfunnel.sources import lease, tables
from adfunnel.sources.exports import export_parquet
from tests.builders import parse_utc, make_event, make_df, make_hourly_row, write_rows
from tests.compare import collect_tuples
from tests.faults import stopping_at


def make_hourly_df(spark, *rows):
    return make_df(spark, rows, schemas.HOURLY)


def read_clicks_by_hour(table) -> dict:
    return dict(collect_tuples(table.read().select("hour", "clicks")))


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.glob("*=*/**/*.parquet"))


@pytest.fixture
def hourly(spark, tmp_path):
    table = tables.hourly_table(spark, str(tmp_path))
    table.upsert(
        make_hourly_df(
            spark,
            make_hourly_row(0, 1, 9),
            make_hourly_row(1, 2, 9),
            make_hourly_row(24, 3, 9),
        )
    )
    return table


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path, hourly
):
    unaffected_files = set((tmp_path / "day=2025-01-02").rglob("*.parquet"))
    hourly.upsert(
        make_hourly_df(spark, make_hourly_row(1, 7, 9), make_hourly_row(2, 8, 9))
    )
    assert read_clicks_by_hour(hourly) == {
        parse_utc("10:00"): 1,
        parse_utc("11:00"): 7,
        parse_utc("12:00"): 8,
        parse_utc("2025-01-02 10:00"): 3,
    }
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    assert not list((tmp_path / tables.REDO_LOG_DIR).iterdir())


def test_upsert_rewrites_only_overlapping_span_partitions(spark, tmp_path, hourly):
    hourly.upsert(
        make_hourly_df(
            spark,
            make_hourly_row(-3, 4, 9),
            make_hourly_row(3, 5, 9),
            make_hourly_row(5, 6, 9),
        )
    )
    unaffected_files = {
        file
        for file in list_data_files(tmp_path)
        if file.parent.name != "span=1300_1500"
    }
    hourly.upsert(
        make_hourly_df(
            spark,
            make_hourly_row(4, 7, 9),
            make_hourly_row(5, 8, 9),
            make_hourly_row(6, 9, 9),
        )
    )
    spans = sorted(
        span_dir.name for span_dir in (tmp_path / "day=2025-01-01").iterdir()
    )
    assert spans == [
        "span=0700_0700",
        "span=1000_1100",
        "span=1300_1500",
        "span=1600_1600",
    ]
    assert len(unaffected_files) == 3 and unaffected_files <= list_data_files(tmp_path)
    hourly.compact(parse_utc("10:00").date())
    assert [
        clicks
        for _, clicks in sorted(collect_tuples(hourly.read().select("hour", "clicks")))
    ] == [4, 1, 2, 5, 7, 8, 9, 3]


def test_in_memory_merge_matches_table_upsert(spark, hourly):
    updates_df = make_hourly_df(
        spark, make_hourly_row(0, 7, 9), make_hourly_row(48, 8, 9)
    )
    expected = collect_tuples(merge.upsert_rows(hourly.read(), updates_df, hourly.key))
    hourly.upsert(updates_df)
    assert sorted(collect_tuples(hourly.read())) == sorted(expected)


def test_next_writer_recovers_upsert_interrupted_during_partition_replacement(
    spark, tmp_path, hourly
):
    with stopping_at(tables.Table, "_replace_dates"):
        hourly.upsert(make_hourly_df(spark, make_hourly_row(1, 7, 9)))
    shutil.rmtree(
        tmp_path / "day=2025-01-01"
    )  # Worst case: the old partition is deleted before its replacement is in place.
    reopened_table = tables.hourly_table(spark, str(tmp_path))
    assert read_clicks_by_hour(reopened_table) == {
        parse_utc("10:00"): 1,
        parse_utc("11:00"): 7,
        parse_utc("2025-01-02 10:00"): 3,
    }

    reopened_table.upsert(make_hourly_df(spark, make_hourly_row(1, 8, 9)))
    assert (
        read_clicks_by_hour(tables.hourly_table(spark, str(tmp_path)))[
            parse_utc("11:00")
        ]
        == 8
    )


def test_upsert_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, hourly
):
    files_before = list_data_files(tmp_path)
    with stopping_at(Location, "touch"):
        hourly.upsert(make_hourly_df(spark, make_hourly_row(1, 7, 9)))
    assert (
        read_clicks_by_hour(tables.hourly_table(spark, str(tmp_path)))[
            parse_utc("11:00")
        ]
        == 2
    )
    assert list_data_files(tmp_path) == files_before


def test_append_new_deduplicates_event_ids_across_partitions(spark, tmp_path):
    event_log = tables.event_log(spark, str(tmp_path))
    event_log.append_new(make_df(spark, [make_event(event_id="a", cost=None)]))
    event_log.append_new(
        make_df(
            spark,
            [
                make_event(ts="2030-01-01", event_id="a"),
                make_event(ts="0001-01-01", event_id="b"),
            ],
        )
    )
    stored_rows = collect_tuples(event_log.read().select("event_id", "ts", "cost"))
    assert sorted(stored_rows) == [
        ("a", parse_utc("10:00"), None),
        ("b", parse_utc("0001-01-01"), 0),
    ]


def test_concurrent_writers_do_not_duplicate_event_ids(spark, tmp_path):
    def append_events(writer_id: int) -> None:
        rows = [
            make_event(event_id=event_id, cost=writer_id)
            for event_id in ("shared", str(writer_id))
        ]
        tables.event_log(spark, str(tmp_path)).append_new(make_df(spark, rows))

    run_concurrently(
        spark, *(partial(append_events, writer_id) for writer_id in range(4))
    )
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path)).select("event_id"))
    ) == [*zip("0123"), ("shared",)]


def test_stale_lease_blocks_writers_until_it_expires(spark, tmp_path):
    event_log = tables.event_log(spark, str(tmp_path))
    heartbeat_file = tmp_path / lease.LEASE_DIR / "dead" / lease.HEARTBEAT_FILE
    heartbeat_file.parent.mkdir(parents=True)
    heartbeat_file.touch()
    with overridden(spark, {lease.LEASE_TTL_CONF: "3"}), event_log.writing():
        assert time.time() - heartbeat_file.stat().st_mtime >= 3


def test_writer_renews_lease_and_aborts_if_lease_is_lost(spark, tmp_path, monkeypatch):
    event_log = tables.event_log(spark, str(tmp_path))
    with overridden(spark, {lease.LEASE_TTL_CONF: "3"}), event_log.writing():
        time.sleep(3.5)
    monkeypatch.setattr(lease.Lease, "_keep_alive", lambda _: None)
    with pytest.raises(lease.LeaseLostError), overridden(
        spark, {lease.LEASE_TTL_CONF: "0.1"}
    ), event_log.writing():
        time.sleep(0.1)
        event_log.append(make_df(spark, [make_event()]))
    assert event_log.read().isEmpty()


def test_existing_keys_are_filtered_when_batch_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)
    event_log = tables.event_log(spark, str(tmp_path))
    event_log.append(make_df(spark, [make_event(event_id="a")]))
    assert collect_tuples(
        event_log.unknown(
            make_df(spark, [make_event(event_id=event_id) for event_id in "ab"])
        ).select("event_id")
    ) == [("b",)]


def test_append_does_not_commit_leftover_task_output_from_killed_job(spark, tmp_path):
    row = make_event()
    write_rows(
        tmp_path
        / "_temporary/0/task_1_0001_m_000000/event_date=2025-01-01/part-0.parquet",
        [row],
    )
    event_log = tables.event_log(spark, str(tmp_path))
    event_log.append_new(make_df(spark, [row]))
    assert event_log.read().count() == 1


def test_event_log_rejects_unpartitioned_directory(spark, tmp_path):
    write_rows(tmp_path / "export.parquet", [make_event()])
    with pytest.raises(ValueError, match="import it first"):
        tables.event_log(spark, str(tmp_path))


def test_export_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_parquet(spark.range(5), str(tmp_path), "numbers")
    assert export_parquet(spark.range(0), str(tmp_path), "numbers").isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_rows(tmp_path / "numbers" / "precious.parquet", [make_event()])
    with pytest.raises(FileExistsError, match="precious.parquet"):
        export_parquet(spark.range(5), str(tmp_path), "numbers")


def test_staged_data_is_written_under_scratch_root_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = Location(spark, staged_df.inputFiles()[0])
        assert (
            staged_df.count() == 3
            and scratch.get_scratch_root(spark).removeprefix("file:")
            in staged_file.path
        )
    assert not staged_file.exists()


def test_local_session_gets_default_checkpoint_dir_when_unset():
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    ] == checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))

"""End-to-end CLI tests, from table import to report output."""

import pytest

from adfunnel import cli, schemas
from adfunnel.streaming.intake import read_clean_feed
from tests.builders import make_delivery, make_event, write_rows


def run(command: str) -> None:
    cli.main(command.split())


def test_import_rollup_and_kpi_lookup(spark, tmp_path, capsys):
    source_path = write_rows(
        tmp_path / "export.parquet",
        [make_event(), make_event(), make_event("ad_click"), make_event(ts="11:00")],
    )
    run(
        f"import-table --kind events --source-path {source_path} --table-path {tmp_path}/log"
    )
    run(
        f"hourly-rollup --log-path {tmp_path}/log --hourly-path {tmp_path}/hourly --as-of 2025-01-01T12:10+01:00"
    )
    assert capsys.readouterr().out == ""
    run(
        f"campaign-kpis --hourly-path {tmp_path}/hourly --campaign-id A --hours 2 --as-of 2025-01-01T11:10"
    )
    assert "|2025-01-01 10:00:00|2          |1     |" in capsys.readouterr().out


def test_stream_without_trigger_interval_stops_after_processing_available_data(
    spark, tmp_path
):
    write_rows(
        tmp_path / "inbox" / "first.parquet",
        [make_delivery("10:00", make_event())],
        schemas.DELIVERY,
    )
    run(f"mark-complete --inbox-dir {tmp_path}/inbox --through 2025-01-01T10:00")
    run(f"start-intake --inbox-dir {tmp_path}/inbox --intake-dir {tmp_path}/intake")
    assert read_clean_feed(spark, f"{tmp_path}/intake").count() == 1


def test_query_result_can_be_saved(spark, sample_dir, tmp_path):
    run(
        f"query --name funnel_stages --data-dir {sample_dir} --save-to {tmp_path}/stages --show 0"
    )
    assert spark.read.parquet(f"{tmp_path}/stages").count() == 4


def test_unknown_query_error_lists_available_queries(spark, sample_dir):
    with pytest.raises(ValueError, match="campaign_scorecard"):
        run(f"query --name scorecard --data-dir {sample_dir}")


def test_missing_required_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("daily-rollup --log-path a --daily-path b")
    assert "--day" in capsys.readouterr().err

"""Command-line interface for batch jobs, streaming jobs and snapshot queries.

Each command wraps a library function. Options are generated from the function's signature, so the two stay
in sync: ``hourly_rollup(spark, log_path, ...)`` becomes ``adfunnel hourly-rollup --log-path ...``.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adfunnel.plans import alerting, end_to_end, ingest, maintenance, rollups, serving
from adfunnel.queries.catalog import QUERIES
from adfunnel.session import build_session
from adfunnel.streaming.alerts import start_alerts
from adfunnel.streaming.conversions import start_conversions
from adfunnel.streaming.dashboard import start_dashboard
from adfunnel.streaming.inbox import mark_complete
from adfunnel.streaming.ingest import (
    start_feed_ingest,
    start_ingest,
    start_single_ingest,
)
from adfunnel.streaming.intake import start_intake
from adfunnel.streaming.metrics import (
    start_daily,
    start_funnel,
    start_hourly,
    start_hourly_from_log,
    start_late_events,
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a snapshot of the tables."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(QUERIES)}"
        )
    return QUERIES[name](spark, data_dir)


JOBS = (
    maintenance.import_table,
    maintenance.compact_table,
    maintenance.archive_events,
    ingest.load_event_log,
    ingest.ingest_single_events,
    ingest.ingest_event_batches,
    ingest.ingest_feed,
    ingest.quarantine_invalid,
    ingest.salvage_rejected,
    rollups.hourly_rollup,
    rollups.daily_rollup,
    rollups.rebuild_hourly,
    rollups.refresh_hourly,
    rollups.rebuild_daily,
    rollups.catch_up_hourly,
    rollups.restate_late_events,
    alerting.raise_ctr_alerts,
    alerting.backfill_ctr_alerts,
    alerting.resolve_alerts,
    alerting.collapse_alerts,
    end_to_end.feed_to_alerts,
    end_to_end.posts_to_daily,
    serving.refresh_dashboard,
    serving.export_funnel_json,
    serving.export_kpi_json,
    serving.export_alerts_json,
    serving.store_audiences,
)
REPORTS = (
    serving.campaign_kpis,
    serving.recent_alerts,
    serving.realtime_funnel,
    serving.dashboard_panel,
    serving.answer_kpi_requests,
    serving.rolling_reach,
    query,
)
STREAMS = (
    start_ingest,
    start_single_ingest,
    start_feed_ingest,
    start_dashboard,
    start_hourly_from_log,
    start_intake,
    start_hourly,
    start_late_events,
    start_daily,
    start_funnel,
    start_alerts,
    start_conversions,
    mark_complete,
)

MAX_REPORT_ROWS = 50
ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adfunnel", description="Advertising funnel analytics on Spark. Times are UTC."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*JOBS, *REPORTS, *STREAMS):
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(function=function)
        _add_parameters(subparser, function)
        if function not in STREAMS:
            default_rows = MAX_REPORT_ROWS if function in REPORTS else 0
            subparser.add_argument(
                "--show",
                type=int,
                default=default_rows,
                help="result rows to print (default: %(default)s)",
            )
            subparser.add_argument(
                "--save-to", help="a new folder for the whole result, as Parquet"
            )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, function: Callable) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        parse = ARGUMENT_PARSERS.get(param_type, param_type)
        if param_type is bool:
            subparser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(option, type=parse, required=True)
        else:
            subparser.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adfunnel").setLevel(logging.INFO)
    function, show, save_to = (
        arguments.pop(name, None) for name in ("function", "show", "save_to")
    )
    result = function(build_session(f"adfunnel {function.__name__}"), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if save_to:
        result.write.parquet(save_to)
    if show:
        result.show(show, truncate=False)

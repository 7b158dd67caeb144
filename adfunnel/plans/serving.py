"""Serving-layer entry points: KPI, alert and funnel lookups, the dashboard refresh and exports."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from adfunnel.files import Location
from adfunnel.functions.clock import to_utc
from adfunnel.functions.funnel import COUNT_COLUMNS
from adfunnel.functions.text import to_json_object
from adfunnel.operators import alerts, dashboard, kpis, ranges, sketches
from adfunnel.plans.parallel import run_concurrently
from adfunnel.schemas import AUDIENCE_SKETCH, PAIR_KEY
from adfunnel.scratch import checkpoint_reliably
from adfunnel.sources import inputs, tables
from adfunnel.sources.editions import Edition, get_current_version, next_edition
from adfunnel.sources.exports import export_lines, export_parquet

LATEST_ALERT_DATES = 7


def campaign_kpis(
    spark: SparkSession,
    hourly_path: str,
    campaign_id: str,
    hours: int = kpis.DEFAULT_LOOKBACK_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a campaign's recent hourly metrics, oldest first. Raise an error if ``hours`` is outside 1 to 168."""
    return kpis.get_campaign_kpis(
        inputs.read_hourly(spark, hourly_path), campaign_id, as_of, hours
    )


def recent_alerts(
    spark: SparkSession,
    alerts_path: str,
    limit: int = alerts.DEFAULT_LIMIT,
    unresolved_only: bool = False,
) -> DataFrame:
    """Return the most recent alerts. ``limit`` is clamped to between 1 and 200."""
    return alerts.recent_alerts(
        _read_recent_alerts(spark, alerts_path, limit, unresolved_only),
        limit,
        unresolved_only,
    )


def _read_recent_alerts(
    spark: SparkSession, alerts_path: str, limit: int, unresolved_only: bool = False
) -> DataFrame:
    """Read the alert log, skipping rows known to be too old for the first page.

    If the latest partitions alone fill the page, the ``triggered_at`` of its last row is a lower bound for the result.
    An old partition can still contain a recently triggered alert, so the bound is applied to all partitions, and
    predicate pushdown skips older row groups using Parquet statistics.
    """
    alert_log = inputs.read_alerts(spark, alerts_path)
    partition_dates = sorted(inputs.list_date_partitions(Location(spark, alerts_path)))
    if len(partition_dates) <= LATEST_ALERT_DATES:
        return alert_log
    latest_alerts = inputs.read_alerts(
        spark, alerts_path, partition_dates[-LATEST_ALERT_DATES]
    )
    page = alerts.recent_alerts(latest_alerts, limit, unresolved_only)
    cutoff_row = (
        page.filter(col("position") == alerts.clamp_page_size(limit))
        .select(unix_micros("triggered_at"))
        .first()
    )
    return (
        alert_log
        if cutoff_row is None
        else alert_log.filter(
            col("triggered_at") >= timestamp_micros(lit(cutoff_row[0]))
        )
    )


def _load_trailing_funnel(
    spark: SparkSession, log_path: str, minutes: int, as_of: datetime | None
) -> DataFrame:
    as_of = to_utc(as_of)
    earliest_start = as_of - timedelta(minutes=dashboard.MAX_MINUTES)
    return dashboard.compute_trailing_funnel(
        inputs.read_events(spark, log_path, earliest_start.date()), as_of, minutes
    )


def realtime_funnel(
    spark: SparkSession,
    log_path: str,
    minutes: int = dashboard.DEFAULT_WINDOW_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the trailing-window funnel, sorted by clicks descending. ``minutes`` is clamped to between 5 and 360."""
    return dashboard.sort_by_clicks(
        _load_trailing_funnel(spark, log_path, minutes, as_of)
    )


def refresh_dashboard(
    spark: SparkSession,
    log_path: str,
    alerts_path: str,
    output_dir: str,
    minutes: int = dashboard.DEFAULT_WINDOW_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Atomically replace the data for all dashboard panels. Return the summary totals."""
    alert_log = _read_recent_alerts(spark, alerts_path, alerts.FEED_LIMIT)
    totals, version = publish_dashboard(
        spark, log_path, alert_log, output_dir, minutes, to_utc(as_of)
    )
    alert_summary = struct(
        count("*").alias("alerts_shown"), F.max("triggered_at").alias("newest_alert_at")
    )
    return totals.withColumn(
        "shown", version.read("alert_feed").agg(alert_summary).scalar()
    ).select(*totals.columns, "shown.*")


def publish_dashboard(
    spark: SparkSession,
    log_path: str,
    alert_log: DataFrame,
    output_dir: str,
    minutes: int,
    as_of: datetime,
) -> tuple[DataFrame, Edition]:
    """Publish the panels as a new version. Return the summary totals and the published version.

    The event log is read once and the funnel is checkpointed, so all panels reflect the same events.
    """
    funnel = checkpoint_reliably(_load_trailing_funnel(spark, log_path, minutes, as_of))
    totals = dashboard.compute_funnel_totals(funnel)
    panels = {
        "kpi_cards": dashboard.kpi_cards(totals),
        "funnel_stages": dashboard.funnel_stages(totals),
        "campaign_scorecard": dashboard.campaign_scorecard(funnel),
        "clicks_by_campaign_channel": dashboard.clicks_by_campaign_channel(funnel),
        "alert_feed": alerts.alert_feed(alert_log),
    }
    with next_edition(Location(spark, output_dir), as_of) as version:
        run_concurrently(
            spark, *(partial(version.write, name, df) for name, df in panels.items())
        )
    return totals, version


def dashboard_panel(spark: SparkSession, output_dir: str, panel: str) -> DataFrame:
    """Read one panel from the latest published version.

    To read several panels from the same version, use ``get_current_version``.
    """
    version = get_current_version(Location(spark, output_dir))
    if version is None:
        raise FileNotFoundError(f"no dashboard has been published in {output_dir}")
    return version.read(panel)


def export_funnel_json(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    minutes: int = dashboard.DEFAULT_WINDOW_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export the trailing funnel as JSON lines. Return each line with the fields parsed from it."""
    funnel = _load_trailing_funnel(spark, log_path, minutes, as_of).select(
        *PAIR_KEY, "window_minutes", *COUNT_COLUMNS
    )
    lines = export_lines(
        funnel.select(to_json_object("*").alias("json_line")), output_dir, "funnel_json"
    )
    return lines.withColumn("parsed", from_json("json_line", funnel.schema)).select(
        "parsed.*", "json_line"
    )


def export_kpi_json(
    spark: SparkSession,
    hourly_path: str,
    output_dir: str,
    hours: int = kpis.DEFAULT_LOOKBACK_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export every campaign's recent hourly metrics as one JSON document per line. Return the documents."""
    documents = checkpoint_reliably(
        kpis.build_kpi_documents(inputs.read_hourly(spark, hourly_path), as_of, hours)
    )
    export_lines(documents.select("document"), output_dir, "kpi_json")
    return documents


def export_alerts_json(
    spark: SparkSession,
    alerts_path: str,
    output_dir: str,
    limit: int = alerts.DEFAULT_LIMIT,
    unresolved_only: bool = False,
) -> DataFrame:
    """Export the most recent alerts as JSON lines. Return the lines."""
    page = recent_alerts(spark, alerts_path, limit, unresolved_only)
    return export_lines(
        page.select(to_json_object("*").alias("json_line")), output_dir, "alerts_json"
    )


def answer_kpi_requests(
    spark: SparkSession, requests_path: str, hourly_path: str, output_dir: str
) -> DataFrame:
    """Return point-in-time results for a table of KPI requests, and export the invalid requests."""
    requests = inputs.read_kpi_requests(spark, requests_path)
    export_parquet(
        kpis.find_invalid_requests(requests), output_dir, "refused_kpi_requests"
    )
    return kpis.answer_requests(requests, inputs.read_hourly(spark, hourly_path))


def store_audiences(
    spark: SparkSession, log_path: str, audiences_path: str, day: date | None = None
) -> DataFrame:
    """Upsert an audience sketch per campaign for one day, or for every day in the log. Return the table."""
    events = inputs.read_events(spark, log_path, day)
    sketch_table = tables.audience_sketches_table(spark, audiences_path)
    sketch_table.upsert(
        sketches.build_daily_audience_sketches(
            events if day is None else ranges.filter_day(events, "ts", day)
        )
    )
    return sketch_table.read()


def rolling_reach(spark: SparkSession, audiences_path: str, days: int = 7) -> DataFrame:
    """Estimate each campaign's daily and rolling reach using only the stored audience sketches."""
    return sketches.estimate_rolling_reach(
        inputs.read_parquet(spark, audiences_path, AUDIENCE_SKETCH), days
    )

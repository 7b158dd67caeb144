"""Reporting queries: dashboard panels, KPI lookups and campaign comparisons."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.clock import DAY
from adfunnel.operators import dashboard, kpis, trends
from adfunnel.plans import serving
from adfunnel.queries.snapshot import LAST_JOB_RUN_TIME, SNAPSHOT_TIME, Snapshot

MAIN_CAMPAIGN = "cmp_evergreen_core"


def _load_snapshot_funnel(
    spark: SparkSession, data_dir: str, minutes: int = dashboard.DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    return dashboard.compute_trailing_funnel(
        Snapshot(spark, data_dir).events(), SNAPSHOT_TIME, minutes
    )


def realtime_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel stage counts per campaign/channel for the last 60 minutes, sorted by clicks descending."""
    return serving.realtime_funnel(
        spark, Snapshot(spark, data_dir).path("events"), as_of=SNAPSHOT_TIME
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard panel for the last 60 minutes and return the summary totals."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = snapshot.output("dashboard")
    return serving.refresh_dashboard(
        spark,
        snapshot.path("events"),
        snapshot.path("alerts"),
        output_dir,
        as_of=SNAPSHOT_TIME,
    )


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health status, counts and rates of each campaign/channel over the last six hours."""
    return dashboard.campaign_scorecard(
        _load_snapshot_funnel(spark, data_dir, dashboard.MAX_MINUTES)
    )


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and pooled rates for the last 60 minutes without writing any panels."""
    return dashboard.compute_funnel_totals(_load_snapshot_funnel(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's six KPI cards for the last 60 minutes."""
    return dashboard.kpi_cards(funnel_totals(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel chart's four stage totals for the last 60 minutes."""
    return dashboard.funnel_stages(funnel_totals(spark, data_dir))


def clicks_by_campaign_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks in the last 60 minutes by campaign/channel pair, by campaign and by channel."""
    return dashboard.clicks_by_campaign_channel(_load_snapshot_funnel(spark, data_dir))


def funnel_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing funnel for each of the 36 window sizes on the dashboard's slider."""
    return dashboard.compute_slider_funnels(
        Snapshot(spark, data_dir).events(), SNAPSHOT_TIME
    )


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the funnel for the last 60 minutes as JSON Lines and read it back."""
    snapshot = Snapshot(spark, data_dir)
    return serving.export_funnel_json(
        spark, snapshot.path("events"), snapshot.output("exports"), as_of=SNAPSHOT_TIME
    )


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main campaign's hourly metrics, starting 24 hours before the last job run."""
    return serving.campaign_kpis(
        spark,
        Snapshot(spark, data_dir).path("hourly"),
        MAIN_CAMPAIGN,
        as_of=LAST_JOB_RUN_TIME,
    )


def kpi_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document of hourly metrics per campaign, starting 24 hours before the last job run."""
    snapshot = Snapshot(spark, data_dir)
    return serving.export_kpi_json(
        spark,
        snapshot.path("hourly"),
        snapshot.output("exports"),
        as_of=LAST_JOB_RUN_TIME,
    )


def kpi_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged KPI request, returning the matching hourly rows as of its request time."""
    snapshot = Snapshot(spark, data_dir)
    return serving.answer_kpi_requests(
        spark,
        snapshot.path("kpi_requests"),
        snapshot.path("hourly"),
        snapshot.output("exports"),
    )


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series per campaign/channel for the week before the last job run."""
    return kpis.fill_hourly_gaps(Snapshot(spark, data_dir).hourly(), LAST_JOB_RUN_TIME)


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour totals and rates per campaign and hour."""
    return kpis.compute_rolling_kpis(Snapshot(spark, data_dir).hourly())


def health_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days with the same health status for each campaign/channel."""
    return trends.find_health_streaks(Snapshot(spark, data_dir).daily())


def acquisition_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per click, signup and activation at the pair, campaign, channel and overall levels."""
    return trends.acquisition_costs(Snapshot(spark, data_dir).events())


def top_campaigns_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by clicks for each channel and day."""
    return trends.rank_top_campaigns(Snapshot(spark, data_dir).events())


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign/channel's weekly totals with the previous week."""
    return trends.week_over_week(Snapshot(spark, data_dir).daily())


def rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each overall rate's change in the last stored week into rate and mix effects per campaign/channel."""
    return trends.rate_change_drivers(
        Snapshot(spark, data_dir).daily(), LAST_JOB_RUN_TIME.date() - 7 * DAY
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's traffic and conversion rates by weekday and hour of day."""
    return trends.hour_of_week_profile(Snapshot(spark, data_dir).events())

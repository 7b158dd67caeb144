"""Streaming queries that replay the snapshot's input in arrival order until all of it is processed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from adfunnel import schemas
from adfunnel.files import Location
from adfunnel.functions.funnel import COUNT_COLUMNS
from adfunnel.queries.snapshot import Snapshot
from adfunnel.sources import tables
from adfunnel.sources.editions import get_current_version
from adfunnel.streaming import alerts, conversions, dashboard, ingest, intake, metrics
from adfunnel.streaming.replay import StreamReplay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batch requests into an empty event log and return the resulting log."""
    data = Snapshot(spark, data_dir)
    inbox, log, rejected, receipts = (
        data.output(name) for name in ("inbox", "events", "rejected", "receipts")
    )
    with StreamReplay(spark, inbox) as replay:
        replay.start(
            ingest.start_ingest,
            inbox,
            log,
            rejected,
            receipts,
            data.output("checkpoint"),
        )
        replay.play(data.batch_posts())
    return tables.event_log(spark, log).read()


def stream_posts_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream batch and single-event requests into the event log and return hourly metrics for the whole log."""
    data = Snapshot(spark, data_dir)
    batches, singles, rejected, receipts = map(
        data.output, ["batches", "singles", "rejected", "receipts"]
    )
    log = data.working_copy("events")
    hourly = data.output("hourly")
    with StreamReplay(spark, batches, singles) as replay:
        replay.start(
            ingest.start_ingest,
            batches,
            log,
            rejected,
            receipts,
            data.output("checkpoints/ingest"),
            singles,
        )
        replay.start(
            metrics.start_hourly_from_log,
            log,
            hourly,
            data.output("checkpoints/hourly"),
        )
        replay.play(data.batch_posts(), data.single_posts())
    return tables.hourly_table(spark, hourly).read()


def stream_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed into the event log and dashboard, and return the latest published scorecard."""
    data = Snapshot(spark, data_dir)
    inbox, rejected, output, checkpoint = map(
        data.output, ["inbox", "rejected", "dashboard", "checkpoint"]
    )
    log = data.working_copy("events")
    with StreamReplay(spark, inbox) as replay:
        replay.start(
            dashboard.start_dashboard,
            inbox,
            log,
            rejected,
            data.path("alerts"),
            output,
            checkpoint,
        )
        replay.play(data.feed())
    version = get_current_version(Location(spark, output))
    scorecard = (
        version.read("campaign_scorecard")
        if version
        else spark.createDataFrame([], schemas.FUNNEL_WINDOW)
    )
    as_of = lit(version and version.as_of).cast("timestamp")
    return scorecard.select(
        as_of.alias("as_of"), *schemas.PAIR_KEY, *COUNT_COLUMNS, "status"
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, keeping the first arrival of each valid event not already in the event log."""
    data = Snapshot(spark, data_dir)
    inbox = data.output("inbox")
    clean_feed = data.output("intake")
    with StreamReplay(spark, inbox) as replay:
        replay.start(intake.start_intake, inbox, clean_feed, data.path("events"))
        replay.play(data.feed())
    return intake.read_clean_feed(spark, clean_feed).select(
        *schemas.EVENT.names, "received_at"
    )


def _replay_feed(
    data: Snapshot, consumers: Mapping[Callable[..., StreamingQuery], Sequence[str]]
) -> None:
    """Replay the feed through the intake stream and run each downstream consumer with its given paths."""
    inbox = data.output("inbox")
    clean_feed = data.output("intake")
    with StreamReplay(data.spark, inbox) as replay:
        replay.start(intake.start_intake, inbox, clean_feed)
        for start_query, paths in consumers.items():
            replay.start(
                start_query,
                clean_feed,
                *paths,
                data.output(f"checkpoints/{start_query.__name__}"),
            )
        replay.play(data.feed())


def stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into hourly metrics. Events that arrive too late are written to a separate output."""
    data = Snapshot(spark, data_dir)
    hourly = data.output("hourly")
    _replay_feed(
        data,
        {
            metrics.start_hourly: [hourly],
            metrics.start_late_events: [data.output("late")],
        },
    )
    return tables.hourly_table(spark, hourly).read()


def stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into daily metrics, updating earlier days when late events arrive."""
    data = Snapshot(spark, data_dir)
    _replay_feed(data, {metrics.start_daily: [data.output("daily")]})
    return tables.daily_table(spark, data.output("daily")).read()


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and health per campaign and channel over 60-minute windows sliding every 10 minutes."""
    data = Snapshot(spark, data_dir)
    _replay_feed(data, {metrics.start_funnel: [data.output("windows")]})
    return tables.funnel_windows_table(spark, data.output("windows")).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR alerts triggered as each hourly window of the live feed closes."""
    data = Snapshot(spark, data_dir)
    _replay_feed(
        data,
        {alerts.start_alerts: [data.working_copy("hourly"), data.output("alerts")]},
    )
    alerts_df = tables.alert_log(spark, data.output("alerts")).read()
    return alerts_df.select(
        *schemas.PAIR_HOUR_KEY,
        "metric",
        "current_value",
        "baseline_value",
        "threshold_value",
    )


def stream_click_to_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each signup in the live feed to the preceding hour's clicks with the same user, campaign and channel."""
    data = Snapshot(spark, data_dir)
    _replay_feed(data, {conversions.start_conversions: [data.output("matches")]})
    return conversions.read_matches(spark, data.output("matches"))

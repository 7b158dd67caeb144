"""Streaming pipeline that ingests the delivery feed into the event log and refreshes the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adfunnel import schemas
from adfunnel.operators.alerts import FEED_LIMIT, recent_alerts
from adfunnel.operators.dashboard import DEFAULT_WINDOW_MINUTES
from adfunnel.operators.deliveries import ARRIVAL_ORDER
from adfunnel.operators.merge import upsert_rows
from adfunnel.plans.serving import publish_dashboard
from adfunnel.sources import inputs
from adfunnel.streaming import arrivals
from adfunnel.streaming.arrivals import Arrivals, instant
from adfunnel.streaming.ingest import make_feed_writer
from adfunnel.streaming.intake import build_feed_sources


class RecentAlertsCache:
    """Caches the most recent alerts, refreshing incrementally so that each alert log file is read once."""

    def __init__(self, spark: SparkSession, alerts_path: str):
        self._spark, self._path = spark, alerts_path
        self._seen: set[str] = set()
        self._newest = (
            inputs.read_alerts(spark, alerts_path).select(*schemas.ALERT.names).limit(0)
        )

    def __call__(self) -> DataFrame:
        files = set(inputs.read_alerts(self._spark, self._path).inputFiles())
        if new_files := files - self._seen:
            new_alerts_df = _get_alert_page(
                self._spark.read.schema(schemas.ALERT).parquet(*new_files)
            )
            self._newest = self._spark.createDataFrame(
                _get_alert_page(
                    upsert_rows(self._newest, new_alerts_df, ["alert_id"])
                ).toArrow()
            )
        self._seen = files
        return self._newest


def _get_alert_page(alerts_df: DataFrame) -> DataFrame:
    return recent_alerts(alerts_df, FEED_LIMIT).drop("position")


def start_dashboard(
    spark: SparkSession,
    inbox_dir: str,
    log_path: str,
    rejected_path: str,
    alerts_path: str,
    output_dir: str,
    checkpoint_dir: str,
    minutes: int = DEFAULT_WINDOW_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write deduplicated events to the log and, after each micro-batch, publish all panels as of the latest arrival."""
    write_batch = make_feed_writer(spark, log_path, rejected_path)
    alerts_cache = RecentAlertsCache(spark, alerts_path)

    def write_and_publish(batch: Arrivals) -> None:
        write_batch(batch)
        if as_of := instant(batch.after.newest):
            publish_dashboard(
                spark, log_path, alerts_cache(), output_dir, minutes, as_of
            )

    sources = build_feed_sources(spark, inbox_dir)
    return arrivals.start(
        sources, ARRIVAL_ORDER, log_path, write_and_publish, checkpoint_dir, interval
    )

"""Access to a read-only snapshot of all tables in one directory, and the as-of timestamps used to query it."""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adfunnel.files import Location
from adfunnel.scratch import create_scratch_dir
from adfunnel.sources import inputs, tables

# When the snapshot was taken, when its scheduled jobs last ran, and how far back its event log is complete.
SNAPSHOT_TIME = datetime(2025, 3, 17, 18, 10, tzinfo=timezone.utc)
LAST_JOB_RUN_TIME = datetime(2025, 3, 10, 0, 10, tzinfo=timezone.utc)
LOG_START_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)

TABLE_NAMES = {
    "events": "raw_events",
    "single_posts": "event_posts",
    "batch_posts": "batch_posts",
    "feed": "event_feed",
    "hourly": "campaign_metrics_hourly",
    "daily": "campaign_metrics_daily",
    "alerts": "alerts",
    "kpi_requests": "kpi_requests",
    "trials": "budget_trials",
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in ``data_dir``. Query output goes to a new directory on shared scratch storage."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{TABLE_NAMES[table]}.parquet"

    def events(self) -> DataFrame:
        return inputs.read_events(self.spark, self.path("events"))

    def single_posts(self) -> DataFrame:
        return inputs.read_posts(self.spark, self.path("single_posts"))

    def batch_posts(self) -> DataFrame:
        return inputs.read_posts(self.spark, self.path("batch_posts"))

    def feed(self) -> DataFrame:
        return inputs.read_feed(self.spark, self.path("feed"))

    def hourly(self) -> DataFrame:
        return inputs.read_hourly(self.spark, self.path("hourly"))

    def daily(self) -> DataFrame:
        return inputs.read_daily(self.spark, self.path("daily"))

    def alerts(self) -> DataFrame:
        return inputs.read_alerts(self.spark, self.path("alerts"))

    def trials(self) -> DataFrame:
        return inputs.read_budget_trials(self.spark, self.path("trials"))

    @cached_property
    def _workspace(self) -> Location:
        return create_scratch_dir(self.spark, "query")

    def output(self, name: str) -> str:
        """Return an initially empty output path in the scratch directory."""
        return (self._workspace / name).path

    def working_copy(self, table: str) -> str:
        """Load a writable copy of a table into the scratch directory and return its path."""
        tables.open_main_table(self.spark, table, self.output(table)).load(
            self.path(table)
        )
        return self.output(table)

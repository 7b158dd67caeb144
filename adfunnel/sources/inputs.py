"""Input readers, each with an explicit schema.

A path may be a Parquet file, a directory of Parquet files, or a table managed by ``adfunnel.sources.tables``.
For a managed table, the result includes the date partition column, which time filters use for partition pruning.
Reading a path that does not exist raises an error.
"""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel import schemas
from adfunnel.files import Location
from adfunnel.functions.clock import DATE_PARTITION_COLUMNS
from adfunnel.session import configure_session
from adfunnel.sources.spans import SPAN_COLUMN

DATE_PARTITION_PATTERN = re.compile(
    rf"(?:{'|'.join(DATE_PARTITION_COLUMNS.values())})=(\d\d\d\d-\d\d-\d\d)"
)


def list_date_partitions(table: Location) -> dict[date, Location]:
    matches = filter(None, map(DATE_PARTITION_PATTERN.fullmatch, table.names()))
    return {date.fromisoformat(match[1]): table / match[0] for match in matches}


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_filter: Callable[[date], bool] | None = None,
) -> DataFrame:
    """Read Parquet from ``path``, skipping any date partitions that ``partition_filter`` rejects.

    Spark lists every file of a table before pruning partitions, which on a large log can take longer than a small
    job itself. Unpartitioned input is returned in full, so callers must still apply their own row filters.
    """
    reader = configure_session(spark).read.schema(schema)
    partitions = list_date_partitions(Location(spark, path)) if partition_filter else {}
    if not partitions:
        return reader.parquet(path).drop(SPAN_COLUMN)
    selected_paths = [
        partition.path for day, partition in partitions.items() if partition_filter(day)
    ]
    reader = reader.option("basePath", path)
    df = (
        reader.parquet(*selected_paths)
        if selected_paths
        else reader.parquet(partitions[max(partitions)].path).limit(0)
    )
    return df.drop(SPAN_COLUMN)


def read_events(
    spark: SparkSession, path: str, start_date: date | None = None
) -> DataFrame:
    """Read the event log, one row per ``event_id``. Partitions before ``start_date`` may be pruned."""
    return read_parquet(
        spark,
        path,
        schemas.EVENT,
        None if start_date is None else lambda day: day >= start_date,
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated requests, whose bodies should contain one event or an array of events.

    Parsing a body costs far more than shuffling it, so input with fewer files than cores is repartitioned first.
    """
    posts = read_parquet(spark, path, schemas.POST)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        posts.repartition(num_cores, "request_id")
        if len(posts.inputFiles()) < num_cores
        else posts
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded feed deliveries without validating or deduplicating them."""
    return read_parquet(spark, path, schemas.DELIVERY).select(*schemas.DELIVERY.names)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly metrics, one row per campaign, channel and hour."""
    return read_parquet(spark, path, schemas.HOURLY)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read daily metrics, one row per campaign, channel and day."""
    return read_parquet(spark, path, schemas.DAILY)


def read_alerts(
    spark: SparkSession, path: str, start_date: date | None = None
) -> DataFrame:
    """Read the alert log, one row per ``alert_id``. Alerts for hours before ``start_date`` may be pruned."""
    return read_parquet(
        spark,
        path,
        schemas.ALERT,
        None if start_date is None else lambda day: day >= start_date,
    )


def read_kpi_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read KPI requests, each asking for one campaign's recent hourly metrics."""
    return read_parquet(spark, path, schemas.KPI_REQUEST)


def read_budget_trials(spark: SparkSession, path: str) -> DataFrame:
    """Read one-day trials of a campaign-channel pair on a test audience, each with a randomized budget."""
    return read_parquet(spark, path, schemas.BUDGET_TRIAL)

"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import sketches
from adfunnel.plans import serving
from adfunnel.queries.snapshot import Snapshot


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users reached at each grouping level, from campaign-channel pair to overall."""
    return sketches.estimate_reach(Snapshot(spark, data_dir).events())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per campaign and day, then estimate daily and seven-day reach using only those sketches."""
    snapshot = Snapshot(spark, data_dir)
    serving.store_audiences(
        spark, snapshot.path("events"), snapshot.output("audiences")
    )
    return serving.rolling_reach(spark, snapshot.output("audiences"))


def approx_click_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of click cost for each campaign-channel pair."""
    return sketches.estimate_click_cost_quantiles(Snapshot(spark, data_dir).events())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delay per channel and day, to help tune the allowed lateness for rollups."""
    return sketches.estimate_arrival_delays(Snapshot(spark, data_dir).feed())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with more than 0.1% of all events, who are likely bots."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).events())

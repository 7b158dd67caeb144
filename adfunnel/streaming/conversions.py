"""Live conversion tracking: a stream-stream join of signups with the clicks that shortly precede them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.clock import MICROSECOND, seconds_between
from adfunnel.functions.funnel import CLICK, SIGNUP, is_event_type
from adfunnel.schemas import CLICK_SIGNUP, JOURNEY_KEY
from adfunnel.sources.inputs import read_parquet
from adfunnel.streaming import runtime
from adfunnel.streaming.intake import stream_clean_feed

MAX_LAG = timedelta(minutes=60)
MAX_ARRIVAL_DELAY = timedelta(hours=24)
NUM_SALT_BUCKETS = 16


def join_clicks_to_signups(
    feed_df: DataFrame,
    max_lag: timedelta = MAX_LAG,
    max_delay: timedelta = MAX_ARRIVAL_DELAY,
) -> DataFrame:
    """Join clicks to signups in the same journey that follow within ``max_lag``, regardless of arrival order.

    Events delayed by more than ``max_delay`` are dropped, which allows the join to evict old state.
    To reduce skew, the join key includes a time bucket of length ``max_lag``, so a high-volume user's events are spread
    over many keys and clicks match only signups in the same or next bucket. Salting handles bursts within a bucket: each
    click gets one of ``NUM_SALT_BUCKETS`` salts, and the much rarer signups are replicated across all of them.
    """
    on_time_df = feed_df.filter(col("received_at") <= col("ts") + lit(max_delay))
    time_bucket = floor(unix_seconds("ts") / max_lag.total_seconds())

    def build_join_side(event_type: str, prefix: str) -> DataFrame:
        events_df = on_time_df.filter(is_event_type(event_type)).withColumnRenamed(
            "event_id", f"{prefix}_event_id"
        )
        return runtime.with_arrival_watermark(
            events_df, max_delay + runtime.GRACE, f"{prefix}_ts", col("ts")
        )

    clicks_df = build_join_side(CLICK, "click").select(
        *JOURNEY_KEY,
        explode(array(time_bucket, time_bucket + 1)).alias("span"),
        "click_event_id",
        "click_ts",
        "cost",
    )
    signups_df = build_join_side(SIGNUP, "signup").select(
        *JOURNEY_KEY, time_bucket.alias("span"), "signup_event_id", "signup_ts"
    )
    clicks_df = clicks_df.withColumn(
        "salt", pmod(F.hash("click_event_id"), NUM_SALT_BUCKETS)
    )
    signups_df = signups_df.withColumn(
        "salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
    )
    max_lag_interval = expr(f"INTERVAL {max_lag // MICROSECOND} MICROSECONDS")
    return (
        signups_df.join(clicks_df, [*JOURNEY_KEY, "span", "salt"])
        .filter(
            col("signup_ts").between(
                col("click_ts"), col("click_ts") + max_lag_interval
            )
        )
        .select(
            "signup_event_id",
            "click_event_id",
            *JOURNEY_KEY,
            seconds_between("click_ts", "signup_ts").alias("lag_seconds"),
            col("cost").alias("click_cost"),
        )
    )


def start_conversions(
    spark: SparkSession,
    intake_dir: str,
    matches_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each click-signup match to ``matches_dir`` exactly once, as soon as both events have arrived."""
    writer = join_clicks_to_signups(stream_clean_feed(spark, intake_dir)).writeStream
    return runtime.start(
        spark,
        writer.format("parquet").option("path", matches_dir),
        checkpoint_dir,
        interval,
    )


def read_matches(spark: SparkSession, matches_dir: str) -> DataFrame:
    """Read the click-signup matches written so far."""
    return read_parquet(spark, matches_dir, CLICK_SIGNUP)

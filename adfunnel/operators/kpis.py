"""Serving queries on the hourly table: lookbacks, gap-filled series, rolling totals and JSON documents.

Windows here run over at most one row per clock hour, so their size depends on the time range rather than
the event volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    last,
    lit,
    make_dt_interval,
    map_from_entries,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from adfunnel import schemas
from adfunnel.functions.clock import HOUR, current_hour, to_day, epoch_hour, to_utc
from adfunnel.functions.funnel import (
    COUNT_COLUMNS,
    RATE_DEFINITIONS,
    sum_stage_counts,
    funnel_rates,
    sum_money,
)
from adfunnel.functions.text import to_json_object
from adfunnel.operators.ranges import filter_time_range
from adfunnel.operators.skew import salted_join
from adfunnel.schemas import PAIR_KEY

# Default and limits for the lookback, in hours.
DEFAULT_LOOKBACK_HOURS = 24
MIN_HOURS, MAX_HOURS = 1, 168
LOOKBACK_RANGE_ERROR = f"the look-back must be {MIN_HOURS} to {MAX_HOURS} hours"


def _validate_lookback_hours(hours: int) -> None:
    if not MIN_HOURS <= hours <= MAX_HOURS:
        raise ValueError(f"{LOOKBACK_RANGE_ERROR}, not {hours}")


def _filter_lookback(
    hourly: DataFrame, as_of: datetime | None, hours: int
) -> DataFrame:
    """Filter to the last ``hours``. The cutoff is not aligned to the hour, and there is no upper bound."""
    _validate_lookback_hours(hours)
    return filter_time_range(hourly, "hour", to_utc(as_of) - hours * HOUR).select(
        *schemas.HOURLY.names
    )


def get_campaign_kpis(
    hourly: DataFrame,
    campaign_id: str,
    as_of: datetime | None = None,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Return one campaign's hourly rows for the last ``hours`` on all channels, oldest first."""
    campaign_rows = _filter_lookback(hourly, as_of, hours).filter(
        col("campaign_id") == campaign_id
    )
    return campaign_rows.withColumn("hours", lit(hours)).orderBy("hour", "channel")


def build_kpi_documents(
    hourly: DataFrame,
    as_of: datetime | None = None,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Build one nested JSON document per campaign containing its ``get_campaign_kpis`` result."""
    row_struct = struct(
        "hour", *(name for name in schemas.HOURLY.names if name != "hour")
    )
    sorted_rows = sort_array(collect_list(row_struct)).alias("rows")
    return (
        _filter_lookback(hourly, as_of, hours)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("row_count"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            to_json_object("campaign_id", lit(hours).alias("hours"), sorted_rows).alias(
                "document"
            ),
        )
    )


def _requested_hours() -> Column:
    return coalesce("lookback_hours", lit(DEFAULT_LOOKBACK_HOURS))


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the KPI requests whose lookback is out of range. They are rejected, not clamped."""
    invalid_requests = requests.filter(
        ~_requested_hours().between(MIN_HOURS, MAX_HOURS)
    )
    return invalid_requests.withColumn("reason", lit(LOOKBACK_RANGE_ERROR))


def answer_requests(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join each KPI request to its campaign's hourly rows that fall entirely within its lookback at request time.

    The range join is rewritten as an equi-join on campaign and day, so a request matches at most eight days
    of history. Frequently requested campaigns are salted to handle skew.
    """
    since = col("requested_at") - make_dt_interval(hours="hours")
    request_days = (
        requests.withColumn("hours", _requested_hours())
        .filter(col("hours").between(MIN_HOURS, MAX_HOURS))
        .withColumn("since", since)
        .withColumn("latest", col("requested_at") - lit(HOUR))
        .withColumn("day", explode(sequence(to_day("since"), to_day("latest"))))
        .drop("requested_at", "lookback_hours")
    )
    history = hourly.withColumn("day", to_day("hour"))
    joined = salted_join(request_days, history, ["campaign_id", "day"], fan_out=100)
    in_range = col("hour").between(col("since"), col("latest"))
    return joined.filter(in_range).select("request_id", "hours", *schemas.HOURLY.names)


def fill_hourly_gaps(
    hourly: DataFrame, as_of: datetime | None = None, hours: int = MAX_HOURS
) -> DataFrame:
    """Return a dense hourly series over the last full ``hours`` for each pair active in that range.

    Measures are 0 for missing hours. ``last_ctr`` is forward-filled, from before the range if necessary.
    """
    _validate_lookback_hours(hours)
    until = current_hour(as_of)
    since = until - hours * HOUR
    measures = [*COUNT_COLUMNS, "cost"]
    hour = col("hour")
    in_range_entry = when(hour >= since, struct(hour, struct(*measures, "ctr")))
    active_pairs = (
        filter_time_range(hourly, "hour", until=until)
        .groupBy(*PAIR_KEY)
        .agg(
            map_from_entries(collect_list(in_range_entry)).alias("by_hour"),
            max_by("ctr", when(hour < since, hour)).alias("opening_ctr"),
        )
        .filter(size("by_hour") > 0)
    )
    hour_spine = explode(sequence(lit(since), lit(until - HOUR), lit(HOUR)))
    dense_series = active_pairs.withColumn("hour", hour_spine).withColumn(
        "stored", try_element_at("by_hour", hour)
    )
    latest_ctr = last("stored.ctr", ignorenulls=True).over(
        Window.partitionBy(*PAIR_KEY).orderBy("hour")
    )
    return dense_series.select(
        *PAIR_KEY,
        "hour",
        isnotnull("stored").alias("observed"),
        *(zeroifnull(f"stored.{name}").alias(name) for name in measures),
        coalesce(latest_ctr, "opening_ctr").alias("last_ctr"),
    )


def compute_rolling_kpis(
    hourly: DataFrame, hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Compute rolling totals and pooled rates per campaign over the ``hours`` clock hours ending at each stored hour."""
    _validate_lookback_hours(hours)
    rolling_window = (
        Window.partitionBy("campaign_id")
        .orderBy("hour_number")
        .rangeBetween(1 - hours, 0)
    )
    return (
        hourly.groupBy("campaign_id", "hour")
        .agg(*sum_stage_counts(), sum_money("cost").alias("cost"))
        .withColumn("hour_number", epoch_hour("hour"))
        .select(
            "campaign_id",
            "hour",
            *(F.sum(name).over(rolling_window).alias(name) for name in COUNT_COLUMNS),
            F.sum("cost").over(rolling_window).cast(schemas.MONEY_SUM).alias("cost"),
            count("*").over(rolling_window).alias("active_hours"),
        )
        .withColumns(funnel_rates())
        .select(
            "campaign_id",
            "hour",
            *COUNT_COLUMNS,
            "cost",
            *RATE_DEFINITIONS,
            "active_hours",
        )
    )

"""Detection of hours in which a rate dropped well below its trailing baseline.

A baseline is the unweighted mean of a pair's stored hourly rates. The lookback of ``baseline_hours``
ends with the target hour and excludes that hour, so 72 means the 71 hours before it. Missing hours are
skipped, while a stored 0 is included.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adfunnel import schemas
from adfunnel.functions.clock import HOUR, epoch_hour, last_full_hour, to_utc
from adfunnel.functions.drops import (
    BASELINE_HOURS,
    CTR_DROP,
    DROP_DECIMALS,
    DEFAULT_DROP_THRESHOLD,
    format_alert_message,
    alert_dedup_key,
    relative_drop,
)
from adfunnel.functions.funnel import sum_count, rate
from adfunnel.operators.ranges import filter_time_range
from adfunnel.schemas import PAIR_KEY, PAIR_HOUR_KEY

# The columns of a *drop*: one hour in which one metric breached the threshold.
DROP_COLUMNS = (
    *PAIR_HOUR_KEY,
    "metric",
    "current_value",
    "baseline_value",
    "relative_drop",
)


def history_hours(baseline_hours: int) -> int:
    """Return the number of hours before the target hour that make up its baseline."""
    if baseline_hours < 2:
        raise ValueError(f"baseline_hours must be at least 2, not {baseline_hours}")
    return baseline_hours - 1


def _filter_baseline_range(
    hourly: DataFrame, target_hour: datetime, baseline_hours: int
) -> DataFrame:
    return filter_time_range(
        hourly,
        "hour",
        target_hour - history_hours(baseline_hours) * HOUR,
        target_hour + HOUR,
    )


def _baseline_window(baseline_hours: int) -> WindowSpec:
    return (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("hour_number")
        .rangeBetween(-history_hours(baseline_hours), -1)
    )


def _trailing_mean(rate_column: str, baseline_hours: int) -> Column:
    return avg(rate_column).over(_baseline_window(baseline_hours))


def ctr_baseline(
    hourly: DataFrame,
    as_of: datetime | None = None,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Compute each pair's CTR for the last full hour and its baseline in one aggregation, avoiding a join."""
    target_hour = last_full_hour(as_of)
    is_target_hour = col("hour") == target_hour
    ctr = col("ctr")
    return (
        _filter_baseline_range(hourly, target_hour, baseline_hours)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max(when(is_target_hour, ctr)).alias("current_ctr"),
            avg(when(~is_target_hour, ctr)).alias("baseline_ctr"),
            count_if(~is_target_hour).alias("baseline_rows"),
        )
        .filter(isnotnull("current_ctr"))
        .withColumn("relative_drop", relative_drop("baseline_ctr", "current_ctr"))
    )


def detect_last_hour_drops(
    hourly: DataFrame,
    as_of: datetime | None = None,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Return the pairs whose CTR in the last full hour dropped by at least ``threshold`` relative to its baseline."""
    as_of = to_utc(as_of)
    return (
        ctr_baseline(hourly, as_of, baseline_hours)
        .filter(col("relative_drop") >= threshold)
        .withColumnsRenamed(
            {"current_ctr": "current_value", "baseline_ctr": "baseline_value"}
        )
        .withColumns({"hour": lit(last_full_hour(as_of)), "metric": lit(CTR_DROP)})
        .select(*DROP_COLUMNS)
    )


def detect_all_drops(
    hourly: DataFrame,
    rate_columns: Sequence[str] = ("ctr",),
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Detect drops in each of ``rate_columns`` for every stored hour, in one pass over each pair's history."""
    metric_structs = [
        struct(
            lit(f"{name}_drop").alias("metric"),
            col(name).alias("current_value"),
            _trailing_mean(name, baseline_hours).alias("baseline_value"),
        )
        for name in rate_columns
    ]
    return (
        hourly.withColumn("hour_number", epoch_hour("hour"))
        .select(*PAIR_HOUR_KEY, array(*metric_structs).alias("tests"))
        .select(*PAIR_HOUR_KEY, inline("tests"))
        .withColumn("relative_drop", relative_drop("baseline_value", "current_value"))
        .filter(col("relative_drop") >= threshold)
    )


def detect_significant_drops(
    hourly: DataFrame,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
    min_z: float = 3.0,
) -> DataFrame:
    """Return the statistically significant CTR drops in the stored history.

    The threshold-only check has no minimum volume, so most of its alerts are low-traffic hours that are a
    click or two short. Here the baseline is pooled clicks over pooled impressions, and the shortfall must also
    reach ``min_z`` standard errors under the null hypothesis that both periods have the same CTR.
    """
    clicks = col("clicks")
    impressions = col("impressions")
    baseline_sums = {
        f"past_{name}": F.sum(name).over(_baseline_window(baseline_hours))
        for name in ("clicks", "impressions")
    }
    total_clicks = clicks + col("past_clicks")
    impression_share = impressions / (impressions + col("past_impressions"))
    z_score = try_divide(
        total_clicks * impression_share - clicks,
        sqrt(total_clicks * impression_share * (1 - impression_share)),
    )
    return (
        hourly.filter((impressions > 0) & clicks.isNotNull())
        .withColumn("hour_number", epoch_hour("hour"))
        .withColumns(baseline_sums)
        .withColumns(
            {
                "current_value": clicks / impressions,
                "baseline_value": rate("past_clicks", "past_impressions"),
            }
        )
        .withColumn("relative_drop", relative_drop("baseline_value", "current_value"))
        .withColumn("z_score", F.round(z_score, DROP_DECIMALS))
        .filter((col("relative_drop") >= threshold) & (col("z_score") >= min_z))
        .select(
            *PAIR_HOUR_KEY,
            impressions,
            clicks,
            "current_value",
            "baseline_value",
            "relative_drop",
            "z_score",
        )
    )


def build_alerts(drops: DataFrame, threshold: float, triggered_at: Column) -> DataFrame:
    """Build alert log rows from CTR drops. The alert id is deterministic and depends only on the drop."""
    alert_columns = {
        "alert_id": alert_dedup_key(),
        "triggered_at": triggered_at,
        "threshold_value": lit(float(threshold)),
        "message": format_alert_message(),
        "resolved_at": lit(None).cast("timestamp"),
    }
    return drops.withColumns(alert_columns).select(*schemas.ALERT.names)


def find_inactive_pairs(
    hourly: DataFrame,
    as_of: datetime | None = None,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Return pairs with recent history but no row in the last full hour, which drop detection cannot evaluate."""
    target_hour = last_full_hour(as_of)
    last_seen = F.max("hour")
    return (
        _filter_baseline_range(hourly, target_hour, baseline_hours)
        .groupBy(*PAIR_KEY)
        .agg(
            last_seen.alias("last_seen_hour"),
            (epoch_hour(lit(target_hour)) - epoch_hour(last_seen))
            .cast("int")
            .alias("silent_hours"),
            count("*").alias("active_hours"),
            avg(zeroifnull("impressions")).alias("mean_impressions"),
        )
        .filter(col("silent_hours") > 0)
    )


def backtest_thresholds(
    hourly: DataFrame,
    threshold_percents: Sequence[int] = (20, 30, 40, 50),
    lookbacks: Sequence[int] = (24, 72, 168),
) -> DataFrame:
    """Count the CTR alerts that each combination of threshold and lookback would have raised.

    Each combination stays a column until the final unpivot, so the history is shuffled once and never exploded.
    """
    param_grid = {
        f"alerts_{pct}_{hours}": (pct, hours)
        for pct in threshold_percents
        for hours in lookbacks
    }
    drops = (
        hourly.withColumn("hour_number", epoch_hour("hour"))
        .withColumns(
            {f"baseline_{hours}": _trailing_mean("ctr", hours) for hours in lookbacks}
        )
        .withColumns(
            {
                f"drop_{hours}": relative_drop(f"baseline_{hours}", "ctr")
                for hours in lookbacks
            }
        )
    )
    pair_counts = drops.groupBy(*PAIR_KEY).agg(
        *(count(f"drop_{hours}").alias(f"tested_{hours}") for hours in set(lookbacks)),
        *(
            count_if(col(f"drop_{hours}") >= pct / 100).alias(name)
            for name, (pct, hours) in param_grid.items()
        ),
    )
    result_structs = [
        struct(
            lit(pct).alias("threshold_percent"),
            lit(hours).alias("baseline_hours"),
            sum_count(f"tested_{hours}").alias("tested"),
            sum_count(name).alias("alerts"),
            count_if(col(name) > 0).alias("pairs_alerted"),
        )
        for name, (pct, hours) in param_grid.items()
    ]
    results = pair_counts.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
    return results.withColumn("alert_rate", rate("alerts", "tested"))

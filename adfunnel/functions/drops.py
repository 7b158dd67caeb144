"""Column expressions for rate-drop alerts: relative drop, deduplication key and message."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    sha2,
    to_json,
    unix_seconds,
    when,
)

from adfunnel.functions.text import format_fixed, format_percent

# Detector defaults. The lookback window includes the hour being evaluated, so the baseline is one hour shorter.
DEFAULT_DROP_THRESHOLD = 0.3
BASELINE_HOURS = 72

# In floating point, 0.030 to 0.021 is a drop of 0.29999999999999993. Rounding makes it meet the threshold.
DROP_DECIMALS = 9

# Metric name and message template for CTR alerts.
CTR_DROP = "ctr_drop"
CTR_DROP_MESSAGE = "CTR drop detected for campaign %s on channel %s: baseline avg CTR=%s, last hour CTR=%s, drop=%s"


def relative_drop(baseline: str, current: str) -> Column:
    """Return the drop as a fraction of the baseline: negative for an increase, null unless the baseline is positive."""
    baseline_value = col(baseline)
    current_value = col(current)
    return when(
        baseline_value > 0,
        F.round((baseline_value - current_value) / baseline_value, DROP_DECIMALS),
    )


def alert_dedup_key() -> Column:
    """Hash metric, campaign, channel and hour into a deterministic key. JSON encoding avoids delimiter collisions."""
    key_parts = array(
        "metric", "campaign_id", "channel", unix_seconds("hour").cast("string")
    )
    return sha2(to_json(key_parts), 256)


def format_alert_message() -> Column:
    return format_string(
        CTR_DROP_MESSAGE,
        "campaign_id",
        "channel",
        format_fixed(col("baseline_value"), 4),
        format_fixed(col("current_value"), 4),
        format_percent(col("relative_drop")),
    )

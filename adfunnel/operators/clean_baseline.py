"""Drop detection against a baseline that excludes alerted hours, so a sustained drop cannot lower its own baseline.

Each result depends on the previous results, which no window function can express. Spark collects each pair's
series, which has at most one entry per clock hour. Each task then evaluates many series at once with vectorised NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

from adfunnel.functions.clock import epoch_hour
from adfunnel.functions.drops import (
    BASELINE_HOURS,
    DROP_DECIMALS,
    DEFAULT_DROP_THRESHOLD,
)
from adfunnel.operators.detection import history_hours
from adfunnel.schemas import PAIR_KEY
from adfunnel.shipping import distribute_package


def detect_clean_baseline_drops(
    hourly: DataFrame,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Return every stored hour with its clean baseline and a flag for whether its CTR dropped against it."""
    distribute_package(hourly.sparkSession)
    lookback_hours = history_hours(baseline_hours)

    @arrow_udf(
        "array<struct<baseline_ctr: double, baseline_rows: long, alerted: boolean>>"
    )
    def evaluate_series_udf(hours: pa.Array, rates: pa.Array) -> pa.Array:
        return _evaluate_series(hours, rates, lookback_hours, threshold)

    series_entry = struct("hour", epoch_hour("hour").alias("number"), "ctr")
    return (
        hourly.groupBy(*PAIR_KEY)
        .agg(sort_array(collect_list(series_entry)).alias("series"))
        .withColumn("verdicts", evaluate_series_udf("series.number", "series.ctr"))
        .select(*PAIR_KEY, inline(arrays_zip("series", "verdicts")))
        .select(*PAIR_KEY, "series.hour", "series.ctr", "verdicts.*")
    )


def _evaluate_series(
    hours: pa.ListArray, rates: pa.ListArray, lookback_hours: int, threshold: float
) -> pa.ListArray:
    """Evaluate all series one position at a time. Each baseline spans at most ``lookback_hours`` preceding entries."""
    lengths = hours.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    flat_hours = hours.flatten().to_numpy()
    flat_rates = rates.flatten().to_numpy()
    baseline = np.zeros(len(flat_hours))
    baseline_rows = np.zeros(len(flat_hours), np.int64)
    alerted = np.zeros(len(flat_hours), bool)
    for position in range(1, lengths.max(initial=0)):
        current_idx = offsets[:-1][lengths > position] + position
        history_idx = (
            current_idx - np.arange(min(position, lookback_hours), 0, -1)[:, None]
        )
        in_baseline = (
            flat_hours[history_idx] >= flat_hours[current_idx] - lookback_hours
        ) & ~alerted[history_idx]
        baseline_rows[current_idx] = in_baseline.sum(axis=0)
        baseline[current_idx] = (flat_rates[history_idx] * in_baseline).sum(
            axis=0
        ) / np.maximum(baseline_rows[current_idx], 1)
        current_idx = current_idx[baseline[current_idx] > 0]
        alerted[current_idx] = (
            np.round(
                (baseline[current_idx] - flat_rates[current_idx])
                / baseline[current_idx],
                DROP_DECIMALS,
            )
            >= threshold
        )
    columns = {
        "baseline_ctr": pa.array(baseline, mask=baseline_rows == 0),
        "baseline_rows": baseline_rows,
        "alerted": alerted,
    }
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(columns).to_struct_array()
    )

"""Segment (campaign, channel) pairs by k-means clustering on their three standardised funnel rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from adfunnel.functions.funnel import RATE_DEFINITIONS, sum_stage_counts, funnel_rates
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably


def cluster_funnel_segments(
    daily: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each pair's overall funnel rates and segment, using the lowest-cost model of ``num_runs`` runs."""
    pair_rates = (
        daily.groupBy(*PAIR_KEY).agg(*sum_stage_counts()).withColumns(funnel_rates())
    )
    # Sort within partitions so that seeded centroid initialisation is deterministic.
    pairs = checkpoint_reliably(
        pair_rates.select(*PAIR_KEY, *RATE_DEFINITIONS).sortWithinPartitions(*PAIR_KEY)
    )
    rate_stats = pairs.agg(
        *(struct(avg(name), stddev_pop(name)) for name in RATE_DEFINITIONS)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(RATE_DEFINITIONS, rate_stats)
        if stddev
    ]
    if not z_scores:
        return pairs.withColumn("segment", lit(0))
    features_df = pairs.withColumn("features", array_to_vector(array(*z_scores)))
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment").fit(
            features_df
        )
        for seed in range(num_runs)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )

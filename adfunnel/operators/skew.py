"""Hot key detection and skew-aware joins."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

logger = logging.getLogger(__name__)

# Minimum number of rows per chunk when splitting a hot key, regardless of table size.
MIN_CHUNK_ROWS_CONF = "spark.adfunnel.minPieceRows"
MIN_CHUNK_ROWS = 10_000

# Use several chunks per task so that hash partitioning balances the load.
CHUNKS_PER_TASK = 4
MAX_CHUNKS = 32_768


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_chunk_rows(
    df: DataFrame, key: Sequence[str], weight: int = 1
) -> int | None:
    """Return the chunk size in rows for splitting hot keys, or None if every key fits in one task.

    The size yields at most ``MAX_CHUNKS`` chunks in total. Each row counts as ``weight`` rows of work. Rows are
    counted per hash bucket, which reads only the key columns and gives an upper bound on each key's row count.
    """
    spark = df.sparkSession
    num_chunks = min(CHUNKS_PER_TASK * get_shuffle_partitions(spark), MAX_CHUNKS)
    bucket_counts = df.groupBy(pmod(xxhash64(*key), num_chunks)).count()
    total_rows, max_bucket_rows = bucket_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    chunk_rows = math.ceil(
        max(
            int(spark.conf.get(MIN_CHUNK_ROWS_CONF, str(MIN_CHUNK_ROWS))) / weight,
            total_rows / num_chunks,
        )
    )
    if max_bucket_rows <= chunk_rows * CHUNKS_PER_TASK:
        return None
    logger.info(
        "Up to %d of %d rows share one %s; splitting into pieces of %d",
        max_bucket_rows,
        total_rows,
        list(key),
        chunk_rows,
    )
    return chunk_rows


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Add a rebalance hint to an aggregate for a join in which the other side may have a hot key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small. Otherwise AQE splits the skewed
    partitions, but only if each side of the join reads directly from its own shuffle.
    """
    return aggregated.hint("rebalance")


def salted_join(
    probe_df: DataFrame, build_df: DataFrame, key: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Inner join that salts the hot keys of ``probe_df`` and replicates the matching rows of ``build_df``.

    AQE sizes tasks by the join's input bytes, so it would run a join with modest input and huge output
    on very few tasks. ``fan_out`` is the approximate number of matches per probe row.
    """
    key, num_partitions = list(key), get_shuffle_partitions(probe_df.sparkSession)
    rows_per_salt = estimate_chunk_rows(probe_df, key, fan_out)
    if rows_per_salt is not None:
        salt_counts = probe_df.groupBy(*key).agg(
            ceil(count("*") / rows_per_salt).alias("_salts")
        )
        # Safe to broadcast: each hot key spans more than one chunk, so there are fewer than MAX_CHUNKS hot keys.
        hot_keys = broadcast(salt_counts.filter(col("_salts") > 1))
        num_salts = coalesce("_salts", lit(1))
        probe_df = probe_df.join(hot_keys, key, "left").withColumn(
            "_salt", pmod(xxhash64(*probe_df.columns), num_salts)
        )
        build_df = build_df.join(hot_keys, key, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        key.append("_salt")
    left, right = (
        side.drop("_salts").repartition(num_partitions, *key)
        for side in (probe_df, build_df)
    )
    return left.join(right, key).drop("_salt")

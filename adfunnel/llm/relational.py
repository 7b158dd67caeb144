"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from adfunnel.llm.arrays import lengths_to_offsets
from adfunnel.llm.tasks import prepare_session
from adfunnel.scratch import rewritten

BLOOM_FILTER_WORDS = 1 << 19
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
ROW_NUMBER_BITS = 33


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash of a value for use as a join or grouping key."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def unpack_row_with_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Set ``fields`` on the ``row`` struct and expand it into top-level columns.

    Operators nest the caller's columns in this struct to avoid name collisions with their internal columns.
    """
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``key`` is not in ``keys_df`` ahead of an exact join, without shuffling ``df``.

    Broadcasts a Bloom filter of at most ``BLOOM_FILTER_WORDS`` 64-bit words. Beyond roughly ten million keys the
    filter saturates and its false positive rate rises, but there are never false negatives.
    """
    key_hash = xxhash64(key)
    word_index = key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bit_indices = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_indices],
    )
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


@dataclass(frozen=True)
class PrefixSums:
    """``rows`` holds the input as a ``row`` struct, its zero-based ``rank`` and its exclusive prefix sum ``before``."""

    rows: DataFrame
    total: int


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> PrefixSums:
    """Compute global ranks and exclusive prefix sums in one shuffle, without moving all rows to a single task.

    Rows are range-partitioned and summed within each partition. Only the partition totals are collected, then
    broadcast back as offsets. The partitions are materialised first, so that recomputation after an executor
    failure cannot change the range boundaries.
    """
    spark = prepare_session(df.sparkSession)

    @arrow_udf("long")
    def exclusive_cumsum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for weights in batches:
            sums = running_total + lengths_to_offsets(weights.to_numpy())
            running_total = sums[-1]
            yield pa.array(sums[:-1])

    partitioned_df = rewritten(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            struct("*").alias("row"),
            weight.cast("long").alias("weight"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id()
            .bitwiseAND((1 << ROW_NUMBER_BITS) - 1)
            .alias("rank"),
            exclusive_cumsum.asNondeterministic()(weight.cast("long")).alias("before"),
        )
    )
    totals = partitioned_df.groupBy("range").agg(
        count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    totals = totals.toArrow().sort_by("range")
    ranks, weight_sums = (
        lengths_to_offsets(np.asarray(totals[name], np.int64))
        for name in ("rows", "weight")
    )
    offsets = pa.table(
        {
            "range": totals["range"],
            "first_rank": ranks[:-1],
            "weight_before": weight_sums[:-1],
        }
    )
    ranked_df = partitioned_df.join(
        broadcast(spark.createDataFrame(offsets)), "range"
    ).select(
        "row",
        (col("first_rank") + col("rank")).alias("rank"),
        (col("weight_before") + col("before")).alias("before"),
    )
    return PrefixSums(ranked_df, int(weight_sums[-1]))

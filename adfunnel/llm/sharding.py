"""Split documents into contiguous shards of nearly equal byte size using global prefix sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
)

from adfunnel.llm.relational import compute_prefix_sums, unpack_row_with_fields

RECORD_OVERHEAD_BYTES = 8


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed overhead for the id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` and ``slot`` (the zero-based position within the shard).

    Documents are ordered by ``doc_id``, with shard boundaries at multiples of total size / ``num_shards``. Each
    document is assigned to the shard containing its midpoint, so a shard deviates from the target size by at most
    the size of the largest document. Documents are never split, so a very long one may leave some shards empty,
    as may a small or empty table.

    ``size`` must be positive and defaults to ``record_size``. Null ids sort first, ties are broken by size,
    and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sized_df = docs.withColumn(
        "size", record_size() if size is None else size.cast("long")
    )
    sums = compute_prefix_sums(sized_df, ["doc_id", "size"], col("size"))
    twice_midpoint = (2 * col("before") + col("row.size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * max(sums.total, 1))
    ).cast("int")
    sharded_df = sums.rows.withColumn("shard", shard)
    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    joined_df = sharded_df.join(broadcast(first_ranks_df), "shard")
    return unpack_row_with_fields(
        joined_df, {"shard": col("shard"), "slot": col("rank") - col("first_rank")}
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write Parquet partitioned by ``shard`` to the new directory ``path``, with each file sorted by slot.

    A large shard is written by multiple tasks, and the texts are shuffled only once.
    """
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)

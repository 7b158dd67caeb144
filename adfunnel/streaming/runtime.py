"""Shared streaming utilities: file sources, watermarks and query startup."""

from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline_outer, struct, substring_index
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adfunnel.operators.skew import get_shuffle_partitions
from adfunnel.session import configure_session, overridden

# Retain state this long past its expiry to tolerate slightly out-of-order deliveries.
GRACE = timedelta(hours=1)

# Maximum bytes a micro-batch reads from one source, unless a single file is larger.
BATCH_BYTES_SETTING = "spark.adfunnel.microBatchBytes"
BATCH_BYTES = 64 << 30
# Spark has no "unlimited" value for maxFileAge, so use an age that no file can reach.
ANY_AGE = f"{2**62}ms"

# Keep state on executor disks rather than on the heap, and checkpoint only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so queries must start one at a time.
_start_lock = Lock()


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, bounded: bool = True
) -> DataStreamReader:
    """Build a reader with no file age limit. If ``bounded``, read backlogs in size-limited batches, oldest first."""
    reader = (
        configure_session(spark).readStream.schema(schema).option("maxFileAge", ANY_AGE)
    )
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return reader.option("maxBytesPerTrigger", batch_bytes) if bounded else reader


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, bounded: bool = True
) -> DataFrame:
    """Stream all files of a table. Rows are re-emitted from new files when their date partition is compacted."""
    stream_df = (
        build_file_stream_reader(spark, schema, bounded)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .parquet(path)
    )
    return stream_df.select(*schema.names, "_metadata.file_path", "_metadata.row_index")


def select_file_keys(rows: DataFrame) -> DataFrame:
    """Return one ``log_file`` row, in ``file_key`` format, for each source file of a table stream."""
    first_rows_df = rows.filter(col("row_index") == 0)
    return first_rows_df.select(substring_index("file_path", "/", -2).alias("log_file"))


def file_key(path: str) -> str:
    return "/".join(path.split("/")[-2:])


def repartition_for_reuse(rows: DataFrame, key: str) -> DataFrame:
    """Repartition expensive ``rows`` by ``key`` so all branches reuse one shuffle, since streams cannot be cached.

    Spark only reuses an exchange if its plan is the same in every branch. Packing each row into an array blocks
    predicate pushdown and column pruning, and keeps the shuffle even if the input is already partitioned by ``key``.
    """
    packed_df = rows.select(array(struct(*rows.columns)).alias("_row"))
    return packed_df.repartition(col("_row")[0][key]).select(inline_outer("_row"))


def with_arrival_watermark(
    rows: DataFrame, delay: timedelta, name: str, event_time: Column
) -> DataFrame:
    """Use ``event_time`` as the event time, with a watermark that trails the ingestion ``clock`` by ``delay``.

    With a watermark on client timestamps, a single clock running ahead could close every open window.
    Arrival times are reliable, so they drive the watermark, and its metadata is copied to the column ``name``,
    which controls state eviction. ``clock`` is dropped because a stream can have only one event-time column.
    """
    watermarked_df = rows.withWatermark(
        "clock", f"{delay // timedelta(seconds=1)} seconds"
    )
    other_columns = [column for column in rows.columns if column not in (name, "clock")]
    return watermarked_df.select(
        *other_columns,
        event_time.alias(name, metadata=watermarked_df.schema["clock"].metadata),
    )


def stream_tasks(spark: SparkSession) -> int:
    """Return the streaming shuffle partition count, capped at the default parallelism in local mode.

    Each partition has its own state store and checkpoint files, so extra partitions do not help on one machine.
    """
    sc = spark.sparkContext
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else num_partitions
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
    emits_on_watermark: bool = False,
    counts_state: bool = True,
) -> StreamingQuery:
    """Start a streaming query. No-data micro-batches are skipped unless ``emits_on_watermark`` is set.

    With ``counts_state``, query progress reports the number of state rows, at the cost of an extra lookup per write.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    settings = STATE_SETTINGS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower()
    }
    settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = str(
        counts_state
    ).lower()
    settings["spark.sql.shuffle.partitions"] = str(stream_tasks(spark))
    with _start_lock, overridden(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

"""Landing directories (inboxes) for streaming input.

Files must arrive in ``received_at`` order. Rows within a file may be in any order, and equal timestamps may span
several files. A stream therefore treats a timestamp as complete only once it sees a later row or a *completeness
marker*: a row with only ``received_at`` set.
"""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.files import Location, OwnFolder
from adfunnel.functions.clock import to_utc
from adfunnel.streaming import runtime

STAGING_DIR = "_waiting"


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files under ``inbox_dir``, including its subdirectories."""
    return (
        runtime.build_file_stream_reader(spark, schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox_dir)
    )


def mark_complete(
    spark: SparkSession, inbox_dir: str, through: datetime | None = None
) -> None:
    """Write a marker declaring that all input received up to ``through`` (default: now) is in the inbox.

    Call this at the end of the input, or periodically for an inbox that can go idle.
    """
    inbox = Location(spark, inbox_dir)
    staging_dir = OwnFolder.create(inbox / STAGING_DIR, "mark")
    write_timestamp_file(staging_dir, "received_at", to_utc(through))
    staging_dir.move_to(inbox / staging_dir.name)


def write_timestamp_file(
    output_dir: Location, column: str, timestamp: datetime
) -> Location:
    """Write a single timestamp to a Parquet file, using PyArrow to avoid the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    output_file = output_dir / "instant.parquet"
    pq.write_table(
        pa.table({column: pa.array([timestamp], pa.timestamp("us", "UTC"))}), buffer
    )
    output_file.write_bytes(buffer.getvalue().to_pybytes())
    return output_file

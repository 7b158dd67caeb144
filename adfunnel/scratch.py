"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adfunnel.files import Location, OwnFolder

Materializer = Callable[[DataFrame], DataFrame]

# Scratch tables need no _SUCCESS marker, and no .crc files because Parquet has its own checksums. On a mounted
# file system, Hadoop spawns a process for each of these files when its native library is unavailable.
NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without it gets one until Python exits."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="adfunnel-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty directory in this application's subdirectory of the scratch root."""
    app_dir = (
        Location(spark, get_scratch_root(spark))
        / f"adfunnel-{spark.sparkContext.applicationId}"
    )
    return OwnFolder.create(app_dir, prefix)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def rewritten(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, by default in a new scratch directory, to truncate the lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics. Iterative
    joins need those statistics because size estimates compound with each iteration.
    """
    folder = folder or create_scratch_dir(rows.sparkSession, "step")
    rows.write.options(**NO_SIDECAR_FILE_OPTIONS).mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


class IterationMaterializer:
    """Materializer for loops where each iteration reads only the previous one. Retains only the latest table."""

    def __init__(self):
        self._newest: OwnFolder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._newest = self._newest, create_scratch_dir(
            rows.sparkSession, "pass"
        )
        materialized_df = rewritten(rows, self._newest)
        if previous_dir is not None:
            previous_dir.remove()
        return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose scratch tables are all deleted when the ``with`` block exits."""
    folder = create_scratch_dir(spark, "staged")
    try:
        yield lambda rows: rewritten(rows, OwnFolder.create(folder, "step"))
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch table that is deleted when the ``with`` block exits."""
    with workspace(rows.sparkSession) as materialize:
        yield materialize(rows)

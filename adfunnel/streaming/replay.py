"""Replay archived records through streaming queries to rebuild their output or test a change."""

import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from adfunnel.files import Location, OwnFolder
from adfunnel.functions.clock import from_micros
from adfunnel.streaming.inbox import STAGING_DIR, write_timestamp_file
from adfunnel.streaming.runtime import stream_tasks

NUM_REPLAY_BATCHES = 3


class StreamReplay(AbstractContextManager):
    """Manage inbox directories and the streaming queries that read them. Stops the queries on context exit."""

    def __init__(self, spark: SparkSession, *inbox_dirs: str) -> None:
        self.spark = spark
        self.inboxes = [Location(spark, inbox_dir) for inbox_dir in inbox_dirs]
        self.queries: list[StreamingQuery] = []
        for inbox in self.inboxes:
            inbox.make_folder()

    def __exit__(self, *_) -> None:
        for query in self.queries:
            query.stop()

    def start(self, start_stream: Callable[..., StreamingQuery], *paths: str) -> None:
        """Start a query that triggers as soon as input arrives. Start upstream queries before downstream ones."""
        self.queries.append(start_stream(self.spark, *paths, interval="0 seconds"))

    def play(self, *archives: DataFrame, num_batches: int = NUM_REPLAY_BATCHES) -> None:
        """Replay one archive per inbox in ``received_at`` order, write an end marker, and wait for all queries."""
        end_times = [
            archive.agg(F.max(unix_micros("received_at"))).first()[0]
            for archive in archives
        ]
        if end_times := [
            from_micros(micros) for micros in end_times if micros is not None
        ]:
            staged_batches = [
                _stage_replay_batches(*pair, num_batches, max(end_times))
                for pair in zip(self.inboxes, archives, strict=True)
            ]
            for batch_dirs in zip(*staged_batches):
                for inbox, batch_dir in zip(self.inboxes, batch_dirs):
                    batch_dir.move_to(inbox / batch_dir.name)
                self.queries[0].processAllAvailable()
        for query in self.queries:
            query.processAllAvailable()


def _stage_replay_batches(
    inbox: Location, archive: DataFrame, num_batches: int, end_time: datetime
) -> list[Location]:
    """Split an archive into hidden staging directories of roughly equal size and return them.

    Files cover consecutive time ranges, and their modification times follow the same order. Rows with the same
    timestamp can span partition boundaries, so even a hot timestamp is spread across many files.
    """
    temp_dir = OwnFolder.create(inbox / STAGING_DIR, "draft")
    range_columns = ["received_at", archive.columns[0]]
    num_partitions = max(num_batches, stream_tasks(inbox.spark))
    archive.repartitionByRange(num_partitions, *range_columns).write.mode(
        "append"
    ).parquet(temp_dir.path)
    files = [temp_dir / name for name in temp_dir.names() if name.startswith("part-")]
    files.sort(key=lambda file: int(file.name.split("-")[1]))
    batch_dirs = [
        OwnFolder.create(inbox / STAGING_DIR, "replay") for _ in range(num_batches)
    ]
    base_mtime_ms = time.time_ns() // 1_000_000 - len(files)
    for index, file in enumerate(
        [*files, write_timestamp_file(temp_dir, "received_at", end_time)]
    ):
        file.set_modification_time(base_mtime_ms + index)
        file.move_to(
            batch_dirs[min(index * num_batches // len(files), num_batches - 1)]
            / file.name
        )
    temp_dir.remove()
    return batch_dirs

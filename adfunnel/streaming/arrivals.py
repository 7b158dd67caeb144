"""Streaming deduplication that keeps each event's first copy, regardless of batch boundaries or history length.

State keyed by event ID holds the earliest copy seen so far and whether the event log contains that ID. The log is a
second streaming source, so each of its files is read once and a micro-batch looks up only its own IDs. A copy is
*settled* once every inbox is complete through its ``received_at``. Until then, a copy that sorts earlier may still
arrive, so pending copies are persisted alongside the checkpoint between micro-batches.
"""

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adfunnel import schemas
from adfunnel.files import Location, OwnFolder
from adfunnel.functions.clock import from_micros
from adfunnel.operators.merge import upsert_rows, filter_new_rows
from adfunnel.plans.parallel import run_concurrently
from adfunnel.scratch import staged
from adfunnel.sources.tables import Table
from adfunnel.streaming import runtime

PROGRESS_FILE = "_progress.json"
EVENT_ID = StructType([schemas.EVENT["event_id"]])
# Sentinel timestamp, in epoch microseconds, that precedes every arrival.
NEVER = -(2**63)


@dataclass(frozen=True)
class InboxSource:
    """An inbox stream: all its ``rows``, their valid event ``copies``, and an optional side output (``aside``) per row."""

    rows: DataFrame
    is_mark: Column
    copies: DataFrame
    aside: Column


@dataclass(frozen=True)
class IngestProgress:
    """Per-inbox completeness watermarks and the latest arrival (epoch microseconds), plus log files loaded into state."""

    complete: dict[str, int]
    newest: int = NEVER
    log_files: list[str] = field(default_factory=list)

    @property
    def settled(self) -> int:
        return min(self.complete.values())


@dataclass(frozen=True)
class Arrivals:
    """The settled output of one micro-batch.

    ``events`` holds the deduplicated events, with ``is_stored`` set if their ID was already in the log. ``asides``
    holds the side output of the rows that arrived in this micro-batch.
    """

    micro_batch: int
    events: DataFrame
    asides: DataFrame
    before: IngestProgress
    after: IngestProgress

    def store(self, event_log: Table) -> None:
        """Append the events that are not yet in the log.

        Only files not yet loaded into state are checked for duplicates: those just added by another writer or by a
        failed attempt at this micro-batch.
        """
        new_df = self.events.filter(~col("is_stored"))
        loaded_files = set(self.after.log_files)
        with event_log.writing():
            if new_files := [
                path
                for path in event_log.scan().inputFiles()
                if runtime.file_key(path) not in loaded_files
            ]:
                new_df = filter_new_rows(
                    new_df,
                    new_df.sparkSession.read.schema(EVENT_ID).parquet(*new_files),
                    event_log.key,
                )
            event_log.append(new_df)


def instant(micros: int) -> datetime | None:
    return None if micros == NEVER else from_micros(micros)


def start(
    sources: Mapping[str, InboxSource],
    order: Sequence[str],
    log_path: str | None,
    batch_handler: Callable[[Arrivals], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each ``Arrivals`` to ``batch_handler`` at least once, keeping each event's first copy by ``order``."""
    copies_df = reduce(
        DataFrame.unionByName, (source.copies for source in sources.values())
    )
    passthrough_df = reduce(
        DataFrame.unionByName,
        (_passthrough_rows(name, source) for name, source in sources.items()),
    )
    spark = copies_df.sparkSession
    logged_ids_df = None
    if log_path is not None:
        # Load the whole log before deduplicating. A single source keeps each file in the same batch as all its IDs.
        log_df = runtime.read_table_stream(spark, log_path, EVENT_ID, bounded=False)
        logged_ids_df = log_df.select("event_id")
        passthrough_df = passthrough_df.unionByName(
            runtime.select_file_keys(log_df), allowMissingColumns=True
        )
    deduplicated_df = _deduplicate_stream(copies_df, order, logged_ids_df)
    state_store = _BatchStateStore(
        Location(spark, checkpoint_dir) / "carried",
        IngestProgress(dict.fromkeys(sources, NEVER)),
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        prev_progress, prev_pending_df = state_store.load(
            micro_batch_id, batch_df.select("copy.*", "is_stored")
        )
        is_unsettled = col("is_new") | (
            unix_micros("copy.received_at") > prev_progress.settled
        )
        # The aggregation re-emits a settled copy when its ID is read back from the log. Skip staging those rows.
        with staged(
            batch_df.filter(is_unsettled | isnotnull("inbox") | isnotnull("log_file"))
        ) as staged_df:
            arrival_micros = unix_micros("received_at")
            progress = _advance_progress(prev_progress, staged_df)
            unsettled_df = staged_df.filter(is_unsettled).select("copy.*", "is_stored")
            pending_df = (
                unsettled_df
                if prev_pending_df is None
                else upsert_rows(prev_pending_df, unsettled_df, ["event_id"])
            )
            side_output_df = staged_df.filter(isnotnull("aside")).select("aside.*")
            run_concurrently(
                staged_df.sparkSession,
                lambda: batch_handler(
                    Arrivals(
                        micro_batch_id,
                        pending_df.filter(arrival_micros <= progress.settled),
                        side_output_df,
                        prev_progress,
                        progress,
                    )
                ),
                lambda: state_store.save(
                    micro_batch_id + 1,
                    progress,
                    pending_df.filter(arrival_micros > progress.settled),
                ),
            )

    writer = (
        deduplicated_df.unionByName(passthrough_df, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return runtime.start(spark, writer, checkpoint_dir, interval, counts_state=False)


def _deduplicate_stream(
    copies_df: DataFrame, order: Sequence[str], logged_ids_df: DataFrame | None
) -> DataFrame:
    """Emit, in update mode, the first copy (if any) of each ID in a micro-batch, pre-aggregating before the shuffle.

    IDs are unique for all time, so this state never expires. ``current_timestamp`` is constant within a micro-batch,
    even on replay, so it identifies the micro-batch.
    """
    sortable_copy = struct(
        *order, *(name for name in copies_df.columns if name not in order)
    )
    keyed_df = copies_df.select(
        "event_id", sortable_copy.alias("copy"), lit(False).alias("is_stored")
    )
    if logged_ids_df is not None:
        keyed_df = keyed_df.unionByName(
            logged_ids_df.withColumn("is_stored", lit(True)), allowMissingColumns=True
        )
    batch_timestamp = current_timestamp()
    seen_at = col("seen_at")
    state_df = (
        keyed_df.withColumn("seen_at", batch_timestamp)
        .groupBy("event_id")
        .agg(
            F.min("copy").alias("copy"),
            F.min(when(isnotnull("copy"), seen_at)).alias("first_seen_at"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    return state_df.filter(isnotnull("copy")).select(
        "copy", (col("first_seen_at") == batch_timestamp).alias("is_new"), "is_stored"
    )


def _passthrough_rows(name: str, source: InboxSource) -> DataFrame:
    """Select progress and side-output columns. These rows bypass the state so rejected input does not accumulate."""
    arrival_micros = unix_micros("received_at")
    return source.rows.select(
        lit(name).alias("inbox"),
        arrival_micros.alias("arrival"),
        when(source.is_mark, arrival_micros)
        .otherwise(arrival_micros - 1)
        .alias("complete"),
        when(~source.is_mark, source.aside).alias("aside"),
        lit(None).cast("string").alias("log_file"),
    )


def _advance_progress(progress: IngestProgress, rows: DataFrame) -> IngestProgress:
    watermarks = dict(progress.complete)
    latest_arrival = progress.newest
    log_files = set(progress.log_files)
    summary_df = rows.groupBy("inbox").agg(
        F.max("complete"), F.max("arrival"), collect_set("log_file")
    )
    for inbox, complete_through, max_arrival, files in summary_df.collect():
        log_files.update(files)
        if max_arrival is not None:
            watermarks[inbox], latest_arrival = max(
                watermarks[inbox], complete_through
            ), max(latest_arrival, max_arrival)
    return IngestProgress(watermarks, latest_arrival, sorted(log_files))


class _BatchStateStore:
    """Persists progress and pending copies between micro-batches. The progress file, written last, marks the commit."""

    def __init__(self, root: Location, initial: IngestProgress):
        self._root, self._initial = root, initial
        self._own: deque[OwnFolder] = deque()

    def load(
        self, micro_batch_id: int, template_df: DataFrame
    ) -> tuple[IngestProgress, DataFrame | None]:
        if micro_batch_id == 0:
            return self._initial, None
        progress_path = min(
            self._root.modification_times(f"{micro_batch_id}-*/{PROGRESS_FILE}")
        )
        progress = IngestProgress(
            **json.loads(Location(self._root.spark, progress_path).read_bytes())
        )
        return progress, template_df.sparkSession.read.schema(
            template_df.schema
        ).parquet(progress_path.removesuffix(PROGRESS_FILE))

    def save(
        self, micro_batch_id: int, progress: IngestProgress, pending_df: DataFrame
    ) -> None:
        state_dir = OwnFolder.create(self._root, str(micro_batch_id))
        pending_df.write.mode("append").parquet(state_dir.path)
        (state_dir / "_draft").write_bytes(json.dumps(asdict(progress)).encode())
        (state_dir / "_draft").move_to(state_dir / PROGRESS_FILE)
        self._own.append(state_dir)
        # Retain the previous state directory in case the current micro-batch is retried.
        if len(self._own) > 2:
            self._own.popleft().remove()

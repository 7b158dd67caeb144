"""Keyed, date-partitioned tables on plain Parquet, with idempotent writes.

Writes are serialized by a lease, so any number of jobs can write to one table. Any Parquet reader can read it.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from secrets import randbits

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from adfunnel import schemas
from adfunnel.files import Location, OwnFolder
from adfunnel.functions.clock import DATE_PARTITION_COLUMNS, to_day
from adfunnel.operators.merge import upsert_rows, prefilter_by_keys, filter_new_rows
from adfunnel.operators.ranges import collect_distinct_dates, is_on_dates
from adfunnel.scratch import staged
from adfunnel.session import configure_session
from adfunnel.sources.inputs import list_date_partitions, read_parquet
from adfunnel.sources.lease import holds_lease, leased
from adfunnel.sources.spans import SPAN_COLUMN, SpanIndex

logger = logging.getLogger(__name__)

# Parquet readers skip names that start with an underscore.
REDO_LOG_DIR = "_redo"
READY_MARKER = "_READY"
REPLAYED_MARKER = "_REPLAYED"


@dataclass(frozen=True)
class Table:
    """A table that is unique on ``key`` and partitioned by the UTC date of ``time_column``.

    If the key does not include the time column, it can be in any partition, so key lookups scan all dates.
    With ``with_spans``, each date is subpartitioned as described in ``adfunnel.sources.spans``.
    """

    location: Location
    schema: StructType
    key: Sequence[str]
    time_column: str
    file_order: Sequence[str]
    with_spans: bool = False

    @property
    def date_column(self) -> str:
        return DATE_PARTITION_COLUMNS[self.time_column]

    def open(self) -> "Table":
        """Create the table if it does not exist, and recover any interrupted upsert."""
        configure_session(self.location.spark)
        self.location.make_folder()
        if self.location.holds("*.parquet") or (
            self.with_spans and self.location.holds("*=*/*.parquet")
        ):
            raise ValueError(
                f"{self.location.path} is not split by {self._folder_columns}; import it first"
            )
        if self._unfinished():
            with leased(self.location):
                self._finish_interrupted()
        return self

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the write lease. Every write acquires it; use this to also protect the reads a write depends on."""
        is_outermost = not holds_lease(self.location)
        with leased(self.location):
            if is_outermost:
                self._finish_interrupted()
            yield

    def scan(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), including the date column for partition pruning."""
        fields = [field for field in self.schema if field.name != self.date_column]
        schema = StructType([*fields, StructField(self.date_column, schemas.DATE)])
        partition_filter = None if dates is None else lambda day: day in dates
        df = read_parquet(
            self.location.spark, self.location.path, schema, partition_filter
        )
        return (
            df if dates is None else df.filter(is_on_dates(df, self.time_column, dates))
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), returning only the columns in the table schema."""
        return self._declared(self.scan(dates))

    def unknown(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Return rows whose key is not in the table. ``df`` is evaluated more than once, so stage it if expensive."""
        key = key or self.key
        if self._is_empty():
            return df
        if self.time_column in key:
            return filter_new_rows(
                df, self.read(collect_distinct_dates(df, self.time_column)), key
            )
        return filter_new_rows(df, prefilter_by_keys(df, self.read(), key), key)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys. The caller must ensure they are new.

        Hadoop commits every finished task it finds under the attempt ID, including those of a killed
        job. A random attempt ID prevents this write from committing that orphaned output as duplicates.
        """
        with self.writing():
            writer = self._writer(self._placed(df, self._spans(df)))
            writer.option("mapreduce.job.application.attempt.id", randbits(31)).parquet(
                self.location.path, "append"
            )
        logger.info("Appended to %s", self.location.path)

    def append_new(self, df: DataFrame, key: Sequence[str] | None = None) -> None:
        """Append rows whose key is not in the table (first write wins). ``df`` must be unique on the key.

        Existing files are never modified, so a retry after a failure appends only the missing rows.
        """
        with self.writing():
            self.append(self.unknown(df, key))

    def load(self, source_path: str) -> None:
        """Import missing rows from an export of this table."""
        self.append_new(read_parquet(self.location.spark, source_path, self.schema))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key (last write wins). ``df`` must be unique on the key."""
        with self.writing():
            if not self._is_empty():
                self.upsert_whole(df)
            elif self.with_spans:
                with staged(df) as staged_df:
                    self.append(staged_df)
            else:
                self.append(df)

    def upsert_whole(self, df: DataFrame) -> None:
        """Upsert atomically: after a crash, the next writer sees either all of ``df`` or none of it.

        Only the affected partitions are rewritten. Spark overwrites a partition with a delete followed
        by a rename, and a crash in between would lose rows that cannot be recomputed. The merged partitions
        are therefore written to a redo log first, which the next writer replays if this call does not finish.
        """
        with self.writing(), staged(self._declared(df)) as updates_df:
            span_index = self._spans(updates_df)
            partition_paths = (
                span_index.stored_folders
                if span_index
                else self._date_paths(
                    collect_distinct_dates(updates_df, self.time_column)
                )
            )
            self._rewrite(
                upsert_rows(
                    self._in_folders(partition_paths),
                    self._placed(updates_df, span_index),
                    self.key,
                )
            )

    def compact(self, day: date) -> None:
        """Compact the small files that frequent appends leave in a date partition. Crash-safe, like an upsert."""
        with self.writing():
            self._rewrite(self._in_folders(self._date_paths([day])))

    def move_dates(self, cutoff_date: date, target: "Table") -> None:
        """Move all partitions before ``cutoff_date`` to a compatible table on the same file system.

        Files are renamed rather than copied, so each row is in exactly one table even if the move is interrupted.
        """
        with self.writing(), target.writing():
            for day, partition_dir in list_date_partitions(self.location).items():
                if day < cutoff_date:
                    _move_into(partition_dir, target.location / partition_dir.name)

    @property
    def _folder_columns(self) -> list[str]:
        return (
            [self.date_column, SPAN_COLUMN] if self.with_spans else [self.date_column]
        )

    @property
    def _placed_schema(self) -> StructType:
        fields = [field for field in self.schema if field.name != self.date_column]
        return StructType(
            [
                *fields,
                *map(StructField, self._folder_columns, [schemas.DATE, schemas.STRING]),
            ]
        )

    def _is_empty(self) -> bool:
        return not self.location.holds(f"{self.date_column}=*")

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _spans(self, df: DataFrame) -> SpanIndex | None:
        return (
            SpanIndex(self.location, self.time_column, df) if self.with_spans else None
        )

    def _placed(self, df: DataFrame, span_index: SpanIndex | None) -> DataFrame:
        """Select the schema columns and add the partition columns."""
        dated_df = self._declared(df).withColumn(
            self.date_column, to_day(self.time_column)
        )
        return span_index.label(dated_df) if span_index else dated_df

    def _date_paths(self, dates: Collection[date]) -> list[str]:
        return [
            partition_dir.path
            for day, partition_dir in list_date_partitions(self.location).items()
            if day in dates
        ]

    def _in_folders(self, paths: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(self._placed_schema)
        return reader.option("basePath", self.location.path).parquet(*paths)

    def _rewrite(self, df: DataFrame) -> None:
        redo_dir = OwnFolder.create(self.location / REDO_LOG_DIR, "write")
        df.write.mode("append").parquet(redo_dir.path)
        (redo_dir / READY_MARKER).touch()
        self._replace_dates(redo_dir)
        redo_dir.remove(first=READY_MARKER)

    def _unfinished(self) -> list[Location]:
        redo_dirs = [
            self.location / REDO_LOG_DIR / name
            for name in (self.location / REDO_LOG_DIR).names()
        ]
        return [
            redo_dir
            for redo_dir in redo_dirs
            if (redo_dir / READY_MARKER).exists()
            and not (redo_dir / REPLAYED_MARKER).exists()
        ]

    def _finish_interrupted(self) -> None:
        for redo_dir in self._unfinished():
            logger.warning("Finishing the interrupted write saved in %s", redo_dir.path)
            self._replace_dates(redo_dir)
            (redo_dir / REPLAYED_MARKER).touch()

    def _replace_dates(self, redo_dir: Location) -> None:
        with leased(self.location):
            writer = self._writer(
                redo_dir.spark.read.schema(self._placed_schema).parquet(redo_dir.path)
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.location.path)
        logger.info("Replaced the changed folders of %s", self.location.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a partitioned writer. Rebalancing gives small partitions one file and splits large ones across tasks."""
        return (
            df.hint("rebalance", *self._folder_columns)
            .sortWithinPartitions(*self._folder_columns, *self.file_order)
            .write.partitionBy(*self._folder_columns)
        )


def _move_into(source: Location, target: Location) -> None:
    if not target.exists():
        source.move_to(target)
    else:
        for name in source.names():
            (source / name).move_to(target / name)


def event_log(spark: SparkSession, path: str) -> Table:
    return Table(
        Location(spark, path), schemas.EVENT, ["event_id"], "ts", ["ts"]
    ).open()


def hourly_table(spark: SparkSession, path: str) -> Table:
    key = schemas.PAIR_HOUR_KEY
    return Table(
        Location(spark, path), schemas.HOURLY, key, "hour", key, with_spans=True
    ).open()


def daily_table(spark: SparkSession, path: str) -> Table:
    return Table(
        Location(spark, path),
        schemas.DAILY,
        schemas.PAIR_DAY_KEY,
        "day",
        schemas.PAIR_KEY,
    ).open()


def alert_log(spark: SparkSession, path: str) -> Table:
    return Table(
        Location(spark, path), schemas.ALERT, ["alert_id"], "hour", ["triggered_at"]
    ).open()


def funnel_windows_table(spark: SparkSession, path: str) -> Table:
    key = ["window_start", *schemas.PAIR_KEY]
    return Table(
        Location(spark, path),
        schemas.FUNNEL_WINDOW,
        key,
        "window_start",
        key,
        with_spans=True,
    ).open()


def audience_sketches_table(spark: SparkSession, path: str) -> Table:
    key = ["campaign_id", "day"]
    return Table(
        Location(spark, path), schemas.AUDIENCE_SKETCH, key, "day", ["campaign_id"]
    ).open()


def rejected_requests_table(spark: SparkSession, path: str) -> Table:
    key = ["received_at", "kind", "request_id"]
    return Table(
        Location(spark, path), schemas.REJECTED_REQUEST, key, "received_at", key
    ).open()


def rejected_deliveries_table(spark: SparkSession, path: str) -> Table:
    key = ["received_at", "batch_id", "pos"]
    return Table(
        Location(spark, path), schemas.REJECTED_DELIVERY, key, "received_at", key
    ).open()


def receipt_log(spark: SparkSession, path: str) -> Table:
    key = ["received_at", "request_id"]
    return Table(Location(spark, path), schemas.RECEIPT, key, "received_at", key).open()


MAIN_TABLES = {
    "events": event_log,
    "hourly": hourly_table,
    "daily": daily_table,
    "alerts": alert_log,
}


def open_main_table(spark: SparkSession, kind: str, path: str) -> Table:
    """Open the table of the given ``kind``, which must be a key of ``MAIN_TABLES``."""
    if kind not in MAIN_TABLES:
        raise ValueError(f"kind must be one of {', '.join(MAIN_TABLES)}, not {kind!r}")
    return MAIN_TABLES[kind](spark, path)

"""Time-range subpartitions of a date partition, so that updating one hour or window does not rewrite the whole day.

A *span* is a subpartition such as ``span=0900_1100`` that holds the periods starting within that inclusive range.
Periods first written in the same batch share a span, so a bulk load creates one subpartition per date and a stream
creates one per hour or window. The partition for any period can be determined from the directory names alone.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, floor, unix_seconds

from adfunnel.files import Location
from adfunnel.functions.clock import DATE_PARTITION_COLUMNS

SPAN_COLUMN = "span"
MINUTES_PER_DAY = 24 * 60


class SpanIndex:
    """Maps each period in ``rows`` to its span in a table. Stores one entry per period, regardless of row count."""

    def __init__(self, table: Location, time_column: str, rows: DataFrame):
        self._time_column, self._span_of = time_column, {}
        self.stored_folders: list[str] = []
        period_starts = sorted(rows.agg(collect_set(self._minute())).first()[0])
        for day, minutes in groupby(
            period_starts, lambda minute: minute // MINUTES_PER_DAY
        ):
            day_dir = (
                table
                / f"{DATE_PARTITION_COLUMNS[time_column]}={date(1970, 1, 1) + timedelta(days=day)}"
            )
            existing = [
                name.partition("=")[2]
                for name in day_dir.names()
                if name.startswith(SPAN_COLUMN)
            ]
            assigned = _assign_spans(minutes, existing)
            self._span_of |= assigned
            self.stored_folders += [
                (day_dir / f"{SPAN_COLUMN}={s}").path
                for s in existing
                if s in assigned.values()
            ]

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the span partition column to the rows that this index was built from."""
        minutes = pa.array(self._span_of.keys(), pa.int64())
        spans = pa.array(self._span_of.values(), pa.string())
        lookup_df = rows.sparkSession.createDataFrame(
            pa.table({"_minute": minutes, SPAN_COLUMN: spans})
        )
        return rows.join(broadcast(lookup_df), self._minute() == col("_minute")).drop(
            "_minute"
        )

    def _minute(self) -> Column:
        return floor(unix_seconds(self._time_column) / 60)


def _assign_spans(minutes: Iterable[int], existing: list[str]) -> dict[int, str]:
    """Map one day's sorted minutes to the existing spans that contain them, or to one new span per gap."""

    def to_hhmm(minute: int) -> str:
        return f"{minute // 60 % 24:02}{minute % 60:02}"

    def count_started_and_ended(minute: int) -> tuple[int, int]:
        return sum(s[:4] <= to_hhmm(minute) for s in existing), sum(
            s[5:] < to_hhmm(minute) for s in existing
        )

    assigned = {}
    for (started, ended), run in groupby(minutes, count_started_and_ended):
        run = list(run)
        assigned |= dict.fromkeys(
            run,
            (
                existing[ended]
                if started > ended
                else f"{to_hhmm(run[0])}_{to_hhmm(run[-1])}"
            ),
        )
    return assigned

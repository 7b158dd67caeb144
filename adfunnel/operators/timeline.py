"""Skew-tolerant running aggregates over the ordered rows of each key.

A plain window sends all rows of a key to one task. A ``Timeline`` first range-partitions hot keys into
consecutive slices of about equal size. The window then runs within each slice, and its result is combined
with the aggregate of the preceding slices. Slice boundaries are rows sampled by hash, so they adapt to the
data's distribution over time. They affect only partitioning, never the result.

Hot-key rows are materialized before each window pass, which reads them twice. All other keys stay in a
single plan, where any number of passes share one scan and one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adfunnel.operators.skew import MAX_CHUNKS, CHUNKS_PER_TASK, estimate_chunk_rows
from adfunnel.scratch import rewritten

SLICE_COLUMN = "_slice"
SAMPLES_PER_SLICE = 16

SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 if there are no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_count(condition: Column) -> RunningAggregate:
    return total(condition.cast("long"))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value``, which is null if there are no non-null values."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum of ``value``, which is null if there are no non-null values."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``. Avoid ties, which cannot be split across slices.

    ``whole`` holds the rows of keys that fit in one task. ``cut`` holds the sliced rows of hot keys, if any.
    """

    whole: DataFrame
    cut: DataFrame | None
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline. Eagerly scans ``df`` to detect hot keys, and again to find slice boundaries if needed."""
        boundaries = _find_slice_boundaries(df, key, order)
        if not boundaries:
            return cls(df, None, key, order)
        hot_keys = broadcast(df.sparkSession.createDataFrame(boundaries))
        sliced_df = _assign_slices(
            df.join(hot_keys, list(key)), max(map(len, boundaries["_cuts"])), order
        )
        return cls(df.join(hot_keys, list(key), "left_anti"), sliced_df, key, order)

    @property
    def has_cuts(self) -> bool:
        return self.cut is not None

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole.unionByName(self.cut, allowMissingColumns=True)
            if self.has_cuts
            else self.whole
        )

    @property
    def slice_key(self) -> list[str]:
        """Columns that partition ``rows`` into groups small enough for one task."""
        return [*self.key, SLICE_COLUMN] if self.has_cuts else list(self.key)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a row-wise transformation, such as a filter or a new column."""
        return replace(
            self, whole=func(self.whole), cut=func(self.cut) if self.has_cuts else None
        )

    def look_back(
        self, within: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> "Timeline":
        """Add columns that aggregate the preceding rows with the same key and ``within`` values."""
        return self._sweep(asc, within, aggregates)

    def look_ahead(
        self, within: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> "Timeline":
        """Add columns that aggregate the following rows with the same key and ``within`` values."""
        return self._sweep(desc, within, aggregates)

    def join_per_key(self, lookup: DataFrame) -> "Timeline":
        """Inner join ``lookup``, which has one row per key, replicating that row to each slice of a hot key."""
        sliced_df = self.cut
        if self.has_cuts:
            sliced_df = sliced_df.join(
                lookup.join(
                    sliced_df.select(*self.slice_key).distinct(), list(self.key)
                ),
                self.slice_key,
            )
        return replace(
            self, whole=self.whole.join(lookup, list(self.key)), cut=sliced_df
        )

    def _sweep(
        self,
        direction: SortDirection,
        within: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> "Timeline":
        def apply_window(
            df: DataFrame,
            partition_columns: Sequence[str],
            get_carry: Callable[[str], Column],
        ) -> DataFrame:
            window = _preceding_rows_window(
                [*partition_columns, *within], self.order, direction
            )
            df = df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(window)
                    for name, agg in aggregates.items()
                }
            )
            return df.withColumns(
                {
                    name: agg.combine(col(name), get_carry(name))
                    for name, agg in aggregates.items()
                }
            )

        unsliced_df = apply_window(self.whole, self.key, lambda _: lit(None))
        if not self.has_cuts:
            return replace(self, whole=unsliced_df)
        sliced_df = rewritten(self.cut)
        sliced_df = sliced_df.join(
            self._passed_slices(sliced_df, direction, within, aggregates),
            [*self.slice_key, *within],
            "left",
        )
        sliced_df = apply_window(
            sliced_df, self.slice_key, lambda name: col(f"_carried.{name}")
        )
        return replace(self, whole=unsliced_df, cut=sliced_df.drop("_carried"))

    def _passed_slices(
        self,
        sliced_df: DataFrame,
        direction: SortDirection,
        within: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """For each slice of a hot key, aggregate all slices that precede it in the sort direction."""
        group_columns = [*self.slice_key, *within]
        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        window = _preceding_rows_window([*self.key, *within], [SLICE_COLUMN], direction)
        carry_aggs = [
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            sliced_df.groupBy(*group_columns)
            .agg(*slice_aggs)
            .select(*group_columns, struct(*carry_aggs).alias("_carried"))
        )


def _preceding_rows_window(
    partition_columns: Sequence[str], order: Sequence[str], direction: SortDirection
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _find_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Sample slice boundaries for each key too large for one task, up to ``MAX_CHUNKS`` boundaries in total."""
    slice_rows = estimate_chunk_rows(df, key)
    if slice_rows is None:
        return None
    stride = max(1, slice_rows // SAMPLES_PER_SLICE)
    sample_rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.filter(pmod(xxhash64(*key, *order), stride) == 0)
        .select(*key, struct(*order).alias("cut"), sample_rank.alias("place"))
        .filter(col("place") % (slice_rows // stride) == 0)
        .orderBy(xxhash64("cut"))
        .limit(MAX_CHUNKS)
        .groupBy(*key)
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
        .filter(size("_cuts") >= CHUNKS_PER_TASK)
        .toArrow()
    )


def _assign_slices(
    df: DataFrame, max_boundaries: int, order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's boundaries.

    The search is unrolled into projections. That keeps it in whole-stage codegen, where the broadcast array
    is read in place rather than copied for every row.
    """
    df = df.withColumn(SLICE_COLUMN, lit(0))
    sort_key = struct(*order)
    slice_index = col(SLICE_COLUMN)
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        is_past_boundary = get("_cuts", slice_index + (step - 1)) <= sort_key
        df = df.withColumn(
            SLICE_COLUMN, slice_index + when(is_past_boundary, step).otherwise(0)
        )
    return df.drop("_cuts")

"""Helpers for running vectorised NumPy and Arrow code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from adfunnel.llm.arrays import to_binary_array, slice_by_weight
from adfunnel.session import configure_session
from adfunnel.shipping import distribute_package

ARROW_BATCH_BYTES = 4 << 20
TEXT_SLICE_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 256
REDUCE_CHUNK_SIZE = 2048

Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to executors. Called by every operator that runs Python tasks."""
    configure_session(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    distribute_package(spark)
    return spark


def slice_by_text_bytes(
    *columns: pa.Array, limit: int = TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``limit`` text bytes to keep intermediate arrays small. Texts are never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    return slice_by_weight(sizes + ROW_OVERHEAD_BYTES, limit)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = TEXT_SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of rows, sized by the text bytes in its first argument."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_text_bytes(columns[0], limit=limit)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic, or the optimizer inlines the UDF into each filter on its result and evaluates it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def aggregate_array(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialised array, where ``update(total, batch)`` adds each batch in place.

    Each task builds a partial array. The partial arrays are split into chunks and summed by chunk on the executors,
    so the driver collects only one array regardless of the number of tasks.
    """
    size = int(np.prod(shape))
    offsets = np.append(np.arange(0, size, REDUCE_CHUNK_SIZE), size)

    def serialize_chunks(total: np.ndarray) -> pa.RecordBatch:
        nonzero_chunks = np.flatnonzero(
            np.logical_or.reduceat(total != 0, offsets[:-1])
        )
        return pa.record_batch(
            {
                "slab": nonzero_chunks,
                "cells": to_binary_array(total, offsets).take(nonzero_chunks),
            }
        )

    def sum_chunks(batches: Batches) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for chunk_id, values in zip(batch["slab"].to_pylist(), batch["cells"]):
                total[offsets[chunk_id] : offsets[chunk_id + 1]] += np.frombuffer(
                    values.as_buffer()
                )
        return total

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            update(total, batch)
        yield serialize_chunks(total.ravel())

    def merge_partials(batches: Batches) -> Batches:
        yield serialize_chunks(sum_chunks(batches))

    schema = "slab long, cells binary"
    totals_df = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("slab")
        .mapInArrow(merge_partials, schema)
    )
    return sum_chunks(totals_df.toArrow().to_batches()).reshape(shape)

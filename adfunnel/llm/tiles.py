"""Pairwise comparison within buckets, split into bounded-size tiles so that large buckets do not skew tasks.

Each member row has a ``bucket`` and a ``draw``, a hash used as a salt within the bucket. Every member is a target
unless an optional ``target`` column says otherwise. Members flagged as ``probing`` are compared with every target in
their bucket. Pairs are materialised only as array indices inside a task, one batch at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from adfunnel.llm.arrays import slice_by_weight, concat_ranges
from adfunnel.llm.tasks import Batches
from adfunnel.operators.skew import prepare_skew_join_lookup

TILE_SIZE = 128
PAIR_BATCH_SIZE = 1 << 16

TileFunction = Callable[[pa.RecordBatch], Batches]


def compare_all(
    members: DataFrame,
    compare: TileFunction,
    schema: str,
    side: int = TILE_SIZE,
    weight: Column | None = None,
) -> DataFrame:
    """Run ``compare`` on tiles of about ``side`` probes by ``side`` targets, covering each probe-target pair once.

    ``weight`` lets a large member count as several when sizing the tiles.
    """
    weight = lit(1) if weight is None else least(weight, lit(side))
    is_probe = F.col("probing")
    is_target = F.col("target") if "target" in members.columns else lit(True)
    n_probes = F.sum(when(is_probe, weight))
    n_targets = F.sum(when(is_target, weight))
    grid_df = members.groupBy("bucket").agg(
        ceil(n_probes / side).alias("rows"), ceil(n_targets / side).alias("columns")
    )
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    tile = F.col("tile")
    row = pmod("draw", n_rows)
    col = pmod("draw", n_cols)
    target_tiles = sequence(col, n_rows * n_cols - 1, n_cols)
    probe_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    tiles = (
        when(is_probe & is_target, array_union(target_tiles, probe_tiles))
        .when(is_probe, probe_tiles)
        .when(is_target, target_tiles)
    )
    tiled_df = members.join(
        prepare_skew_join_lookup(grid_df.dropna()), "bucket"
    ).withColumn("tile", explode(tiles))
    roles = {
        "probing": is_probe & (floor(tile / n_cols) == row),
        "target": is_target & (tile % n_cols == col),
    }
    return _map_tiles(
        tiled_df.withColumns(roles).drop("rows", "columns"), compare, schema
    )


def compare_within_blocks(
    members: DataFrame, compare: TileFunction, schema: str
) -> DataFrame:
    """Hash-partition each bucket into ``blocks`` blocks and compare members only within the same block."""
    roles = {"tile": pmod("draw", "blocks"), "probing": lit(True), "target": lit(True)}
    return _map_tiles(members.withColumns(roles), compare, schema)


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays of row indices for the probe-target pairs in each tile, excluding self-pairs."""
    tile_ids = np.cumsum(_is_tile_start(batch))
    probes, targets = map(np.flatnonzero, _get_role_masks(batch))
    starts, ends = (
        np.searchsorted(tile_ids[targets], tile_ids[probes], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for chunk in slice_by_weight(counts, PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = targets[concat_ranges(starts[chunk], counts[chunk])]
        yield left[left != right], right[left != right]


def iter_tile_probes_and_targets(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and target row indices of each tile that contains both."""
    role_masks = _get_role_masks(batch)
    for row_indices in np.split(
        np.arange(len(batch)), np.flatnonzero(_is_tile_start(batch))[1:]
    ):
        probes, targets = (row_indices[mask[row_indices]] for mask in role_masks)
        if len(probes) and len(targets):
            yield probes, targets


def _get_role_masks(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[role].to_numpy(zero_copy_only=False) for role in ("probing", "target")
    ]


def _is_tile_start(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))


def _map_tiles(tiled_df: DataFrame, compare: TileFunction, schema: str) -> DataFrame:
    """Apply ``compare`` to batches of many complete tiles, since most tiles have only two or three rows."""

    def compare_complete_tiles(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = int(np.flatnonzero(_is_tile_start(rows))[-1])
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield from compare(rows[:last_tile_start])
        for rows in pending:
            yield from compare(rows)

    sorted_df = (
        tiled_df.drop("draw")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return sorted_df.mapInArrow(compare_complete_tiles, schema)

"""Exact near-duplicate detection for embeddings, using PCA-ordered tiles with early termination.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most of it in
the leading dimensions. They are sorted along the first axis and partitioned into blocks, and two blocks are compared
only if they are close enough on that axis. Each tile accumulates its dot products a few dimensions at a time. By
Cauchy-Schwarz, the remainder of a dot product is at most the product of the two suffix norms, so rows and columns are
pruned once they cannot reach the threshold. Bounds use single precision, with borderline pairs rechecked in double.

There are no false negatives, and matching pairs are never shuffled: each task returns only link counts and a spanning
forest. The trade-off is a cost quadratic in the number of distinct vectors that the first axis cannot separate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from adfunnel.llm.relational import fingerprint, compute_prefix_sums
from adfunnel.llm.tasks import prepare_session, aggregate_array
from adfunnel.operators.components import find_connected_components
from adfunnel.scratch import rewritten, workspace

MIN_COSINE = 0.95
BLOCK_ROWS = 8192
TILE_ROWS = 512
DIMENSION_STEPS = 4
# Widens each block's search range by more than the floating-point error of the rotation.
COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockComparator:
    """Compares vectors within a single block or across a pair of blocks."""

    axes: np.ndarray
    min_cosine: float

    def compare(self, table: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its local ``links`` count (copies included) and local root ``peer``."""
        table = table.sort_by("block")
        copies = table["copies"].to_numpy()
        link_counts = np.zeros(len(table), np.int64)
        parents = np.arange(len(table))
        for left, right in self._linked(
            *_to_padded_matrix(table["vector"].combine_chunks()),
            table["block"].to_numpy(),
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            parents = _union_components(parents, left, right)
        return pa.table(
            {
                "node": table["node"],
                "peer": table["node"].take(parents),
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    def _linked(
        self, vectors: np.ndarray, sizes: np.ndarray, block_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        bound_factors = _build_bound_factors(
            _l2_normalize(vectors) @ self.axes[: vectors.shape[1]]
        )
        # Exceeds the worst-case rounding error. Cosines this close to the threshold are recomputed in double precision.
        margin = (
            2 * (len(self.axes) + 8 * DIMENSION_STEPS) * float(np.finfo(np.float32).eps)
        )
        block_indices = [
            np.flatnonzero(block_ids == block_id)
            for block_id in (block_ids[0], block_ids[-1])
        ]
        for left, right in product(
            *(
                np.split(indices, range(TILE_ROWS, len(indices), TILE_ROWS))
                for indices in block_indices
            )
        ):
            if left[0] <= right[0]:
                left, right, cosines = _prune_tile_pairs(
                    bound_factors, left, right, self.min_cosine - margin
                )
                borderline = np.flatnonzero(cosines < self.min_cosine + margin)
                for start in range(0, len(borderline), TILE_ROWS):
                    pairs = borderline[start : start + TILE_ROWS]
                    cosines[pairs] = _cosine_similarities(
                        vectors[left[pairs]], vectors[right[pairs]]
                    )
                is_match = (cosines >= self.min_cosine) & (sizes[left] == sizes[right])
                yield left[is_match], right[is_match]


def _build_bound_factors(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two matrices per chunk of dimensions, whose product is that chunk's update to the cosine upper bounds.

    Two extra columns add the product of the new suffix norms and subtract the product of the previous ones.
    """
    boundaries = np.unique(
        np.linspace(0, rotated.shape[1], DIMENSION_STEPS + 1).astype(int)
    )
    bound_factors, prev_suffix_norms = [], np.zeros(len(rotated))
    for start, end in pairwise(boundaries):
        suffix_norms = np.linalg.norm(rotated[:, end:], axis=1)
        factors = (
            np.column_stack(
                [rotated[:, start:end], suffix_norms, sign * prev_suffix_norms]
            )
            for sign in (1, -1)
        )
        bound_factors.append(tuple(factor.astype(np.float32) for factor in factors))
        prev_suffix_norms = suffix_norms
    return bound_factors


def _prune_tile_pairs(
    bound_factors: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs in a tile whose upper bound never falls below ``threshold``, with their approximate cosines."""
    upper_bounds = np.zeros((len(left), len(right)), np.float32)
    for left_factor, right_factor in bound_factors:
        upper_bounds += left_factor[left] @ right_factor[right].T
        row_mask, column_mask = (
            upper_bounds.max(axis=axis) >= threshold for axis in (1, 0)
        )
        if not row_mask.any():
            return left[:0], right[:0], np.zeros(0)
        # Copying the tile costs as much as one step, so only compact it when most of it can be pruned.
        if row_mask.mean() * column_mask.mean() < 0.5:
            left, right, upper_bounds = (
                left[row_mask],
                right[column_mask],
                upper_bounds[row_mask][:, column_mask],
            )
    rows, columns = np.nonzero((upper_bounds >= threshold) & (left[:, None] < right))
    return left[rows], right[columns], upper_bounds[rows, columns].astype(np.float64)


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own). Identical vectors are
    deduplicated before comparison.

    A row has no links if its id is null, or its vector is null, empty, all zeros, or has a null or non-finite
    element. Vectors of different lengths never link. Rows with duplicate ids are treated as separate vectors. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vector = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        when(is_valid, fingerprint(vector)).alias("digest"),
    )
    with workspace(prepare_session(embeddings_df.sparkSession)) as materialize:
        # Nodes sort by their minimum id, so each component's root holds the component id.
        node = struct(F.min("vec_id").alias("vec_id"), "digest").alias("node")
        by_digest = vectors_df.filter(col("digest").isNotNull()).groupBy("digest")
        distinct_df = materialize(
            by_digest.agg(
                node, count("*").alias("copies"), first("vector").alias("vector")
            )
        )
        links_df = materialize(
            _compare_blocks(distinct_df.drop("digest"), min_cosine, block_rows)
        )
        per_vector_df = (
            distinct_df.join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                find_connected_components(links_df.select("node", "peer")),
                "node",
                "left",
            )
            .select(
                "digest",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                coalesce("root.vec_id", "node.vec_id").alias("component_id"),
            )
        )
        # Salt invalid rows by id to avoid null-key skew, using a digest that matches nothing in the join.
        salted_digest = fingerprint(struct(lit("unusable"), "vec_id"))
        salted_df = vectors_df.select(
            "vec_id", coalesce("digest", salted_digest).alias("digest")
        )
        results_df = salted_df.join(rewritten(per_vector_df), "digest", "left")
    component_id = coalesce("component_id", "vec_id")
    return results_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _compute_principal_axes(distinct_df: DataFrame, num_dims: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        unit_vectors = _l2_normalize(_to_padded_matrix(batch["vector"])[0])
        moments[: unit_vectors.shape[1], : unit_vectors.shape[1]] += (
            unit_vectors.T @ unit_vectors
        )

    return (
        np.linalg.eigh(
            aggregate_array(
                distinct_df.select("vector"), accumulate_moments, (num_dims, num_dims)
            )
        )
        .eigenvectors[:, ::-1]
        .copy()
    )


def _compare_blocks(
    distinct_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    # A vector with a unique length cannot link, so it must not determine the dimensionality of the axes.
    size = array_size("vector")
    num_dims = (
        distinct_df.groupBy(size.alias("size"))
        .count()
        .filter(col("count") > 1)
        .agg(F.max("size"))
        .first()[0]
        or 1
    )
    distinct_df = distinct_df.filter(size <= num_dims)
    axes = _compute_principal_axes(distinct_df, num_dims)
    first_axis = axes[:, 0].copy()

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(_to_padded_matrix(vectors)[0])
        return pa.array(unit_vectors @ first_axis[: unit_vectors.shape[1]])

    ranked_df = compute_prefix_sums(
        distinct_df.withColumn("leading", project_onto_first_axis("vector")),
        ["leading", "node"],
        lit(1),
    ).rows
    blocks_df = ranked_df.select(
        "row.*", floor(col("rank") / block_rows).alias("block")
    )
    replicated_df = blocks_df.join(
        _candidate_block_ranges(blocks_df, min_cosine), "block"
    ).withColumn("other", explode(sequence("first", "last")))
    replicated_df = replicated_df.select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        *distinct_df.columns,
    )
    node_type = distinct_df.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, peer {node_type}, links long"
    comparator = BlockComparator(axes, min_cosine)
    return replicated_df.groupBy("low", "high").applyInArrow(
        lambda table: comparator.compare(table), schema
    )


def _candidate_block_ranges(blocks_df: DataFrame, min_cosine: float) -> DataFrame:
    """For each block, return the ``first`` and ``last`` block close enough on the first axis to contain a match."""
    bounds_df = blocks_df.groupBy("block").agg(
        F.min("leading").alias("low"), F.max("leading").alias("high")
    )
    block_ids, low, high = (
        column.to_numpy() for column in bounds_df.toArrow().sort_by("block").columns
    )
    upper_limits = high + math.sqrt(2 - 2 * min_cosine + COSINE_TOLERANCE)
    ranges = {
        "block": block_ids,
        "first": np.searchsorted(upper_limits, low),
        "last": np.searchsorted(low, upper_limits, "right") - 1,
    }
    return blocks_df.sparkSession.createDataFrame(pa.table(ranges))


def _to_padded_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded vectors and their lengths. Each is scaled by a power of two so squares cannot overflow."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        sizes,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of linked rows. ``parents`` is fully path-compressed on both input and output."""
    while np.any(is_disjoint := parents[left] != parents[right]):
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            parents,
            np.maximum(parents[left], parents[right]),
            np.minimum(parents[left], parents[right]),
        )
        while np.any(parents != parents[parents]):
            parents = parents[parents]
    return parents

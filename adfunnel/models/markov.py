"""Markov chain attribution by removal effect: the share of signups that would be lost without each channel.

User paths define a first-order Markov chain. A converting walk that visits a channel has exactly one last exit from
it, so the signups that depend on a channel follow from one row of the chain's fundamental matrix. In terms of
counts, with A = diag(visits) - transitions and y the solution of y A = e_c, they equal (y . signups) / y[c].

Channels are assigned to tasks round-robin. Each task receives the sparse transition table, with one row per observed
(source, target), and solves for its channels using sparse matrix-vector products. The dense matrix is never built.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from adfunnel.functions.funnel import rate
from adfunnel.operators.attribution import build_path_steps
from adfunnel.operators.skew import get_shuffle_partitions
from adfunnel.scratch import checkpoint_reliably
from adfunnel.shipping import distribute_package

RESTART_STEPS = 50
RESIDUAL_TOLERANCE = 1e-14


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Return each channel's distinct user count, removal effect and attributed share of converted users."""
    distribute_package(events.sparkSession)
    transitions = checkpoint_reliably(_count_transitions(events))
    num_channels, num_converted = transitions.agg(
        count_distinct("target"),
        zeroifnull(F.sum(when(isnull("target"), col("moves")))),
    ).first()
    num_tasks = max(min(num_channels, get_shuffle_partitions(events.sparkSession)), 1)
    replicated = transitions.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    ).repartition(num_tasks, "task")
    lost_signups = replicated.groupBy("task").applyInArrow(
        lambda table: _compute_lost_signups(table, num_tasks),
        "channel string, users long, signups double",
    )
    effects = checkpoint_reliably(
        lost_signups.select(
            "channel",
            "users",
            rate("signups", lit(num_converted)).alias("removal_effect"),
        )
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "attributed_users", rate("removal_effect", total_effect) * num_converted
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``source`` (null for the start state) to ``target`` (null for a signup).

    The same pass counts distinct ``users`` per target and stores the count on that target's null-source row.
    """
    target = when(~col("is_signup"), col("channel")).alias("target")
    steps = build_path_steps(events).rows.select(
        "user_id", col("previous").alias("source"), target
    )
    grouped = steps.groupingSets(
        [["source", "target"], ["user_id", "target"]], "user_id", "source", "target"
    )
    counts = grouped.agg(count("*").alias("moves"))
    return counts.groupBy("source", "target").agg(
        F.sum(when(isnull("user_id"), col("moves"))).alias("moves"),
        count("user_id").alias("users"),
    )


def _compute_lost_signups(transitions: pa.Table, num_tasks: int) -> pa.Table:
    """For each channel assigned to this task, return its user count and the signups lost if it is removed."""
    channels = transitions["target"].drop_null().unique().sort()
    num_channels = len(channels)
    source, target = (
        pc.index_in(transitions[name], channels).fill_null(num_channels).to_numpy()
        for name in ("source", "target")
    )
    counts, users = (
        transitions[name].fill_null(0).to_numpy() for name in ("moves", "users")
    )

    def sum_by_channel(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, num_channels + 1)[:num_channels]

    # Symmetric scaling normalises diag(visits) to the identity. The start and signup states get zero weight.
    scale = np.append(sum_by_channel(target, counts) ** -0.5, 0)
    weights = counts * scale[source] * scale[target]
    signups = sum_by_channel(source, counts * (target == num_channels))
    assigned_indices = np.arange(
        transitions["task"][0].as_py(), num_channels, num_tasks
    )
    lost_signups = []
    for channel_index in assigned_indices:
        unit_vector = (np.arange(num_channels) == channel_index).astype(float)
        row = scale[:num_channels] * _solve_gcr(
            lambda y: y - sum_by_channel(target, np.append(y, 0)[source] * weights),
            unit_vector,
        )
        lost_signups.append(max(row @ signups / row[channel_index], 0.0))
    user_counts = sum_by_channel(target, users)[assigned_indices].astype(np.int64)
    return pa.table(
        {
            "channel": channels.take(assigned_indices),
            "users": user_counts,
            "signups": np.array(lost_signups),
        }
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by restarted generalised conjugate residuals (Eisenstat, Elman and Schultz, 1983).

    GCR converges whenever the symmetric part of the matrix is positive definite. That holds here because no
    channel's inbound or outbound transitions exceed its visits. Few iterations are needed even for very long walks.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    directions, images = np.zeros((2, RESTART_STEPS, len(rhs)))
    step = 0
    while np.linalg.norm(residual) > RESIDUAL_TOLERANCE:
        direction, image = residual, matvec(residual)
        # Run Gram-Schmidt twice to restore the orthogonality lost to rounding error.
        for _ in range(2):
            projections = images[:step] @ image
            direction = direction - projections @ directions[:step]
            image = image - projections @ images[:step]
        directions[step], images[step] = np.array([direction, image]) / np.linalg.norm(
            image
        )
        step_size = residual @ images[step]
        solution += step_size * directions[step]
        residual -= step_size * images[step]
        step = (step + 1) % min(RESTART_STEPS, len(rhs))
    return solution

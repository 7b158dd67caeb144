"""Campaign reach, frequency and audience overlap. All figures are exact."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from adfunnel.functions.funnel import CLICK, IMPRESSION, is_event_type
from adfunnel.operators.components import find_connected_components
from adfunnel.operators.merge import get_first_per_key
from adfunnel.operators.shared_users import (
    CAMPAIGN_PAIR,
    ROAMING_ABOVE,
    SharedUsers,
    with_other_prefix,
)


def compute_reach_frequency(events: DataFrame) -> DataFrame:
    """Count the users who saw each campaign exactly n times and at least n times.

    The windows run over distinct frequencies, and N impressions yield at most about sqrt(2N) of those.
    """
    campaign_window = Window.partitionBy("campaign_id")
    return (
        events.filter(is_event_type(IMPRESSION))
        .groupBy("campaign_id", "user_id")
        .agg(F.count("*").alias("frequency"))
        .groupBy("campaign_id", "frequency")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "users_at_least",
            F.sum("users").over(campaign_window.orderBy(desc("frequency"))),
        )
        .withColumn("reach", F.sum("users").over(campaign_window))
    )


def _top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark applies the limit within each task before the shuffle."""
    position = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def compute_audience_overlap(
    events: DataFrame, top_n: int = 5, roaming_above: int = ROAMING_ABOVE
) -> DataFrame:
    """Return each campaign's ``top_n`` partner campaigns by shared impression users. Ties go to the lower id."""
    shared_users = SharedUsers.of(
        events.filter(is_event_type(IMPRESSION)),
        partial(pick_best, top_n + 1),
        roaming_above,
    )
    candidates = (
        None
        if shared_users.roaming is None
        else _top_partners_by_heavy_users(shared_users, top_n)
    )
    top_partners = _top_n_per_key(
        shared_users.count(candidates),
        "campaign_id",
        [desc("shared_users"), "other_campaign_id"],
        top_n,
    )
    overlap = (col("shared_users") / col("combined_users")).alias("overlap")
    return shared_users.with_combined(top_partners).select(
        "campaign_id", "position", "other_campaign_id", "shared_users", overlap
    )


def pick_best(
    count: int, scores: np.ndarray, _: np.ndarray | None = None
) -> np.ndarray:
    """Return a boolean mask of the ``count`` highest scores in each row. Ties go to the lower index."""
    mask = np.zeros(scores.shape, bool)
    np.put_along_axis(
        mask, np.argsort(-scores, axis=1, kind="stable")[:, :count], True, axis=1
    )
    return mask


def _top_partners_by_heavy_users(shared_users: SharedUsers, top_n: int) -> DataFrame:
    """Return each campaign's top partners by heavy (roaming) users only, plus one to allow for a self-match.

    Any other campaign that shares no regular user with it ranks below all of these candidates.
    """
    class_members = shared_users.campaigns.filter(isnotnull("class_id")).select(
        "class_id", "campaign_id"
    )
    lowest_ids = _top_n_per_key(class_members, "class_id", ["campaign_id"], top_n + 1)
    candidates = shared_users.roaming.join(
        with_other_prefix(lowest_ids), "other_class_id"
    )
    top_candidates = _top_n_per_key(
        candidates, "class_id", [desc("roaming_users"), "other_campaign_id"], top_n + 1
    )
    return class_members.join(top_candidates, "class_id")


def group_campaigns_by_audience(
    events: DataFrame,
    min_shared: int = 2,
    one_in: int = 20,
    roaming_above: int = ROAMING_ABOVE,
) -> DataFrame:
    """Group campaigns into connected components by the clicking users they share.

    Two campaigns have an edge if they share at least ``min_shared`` users and their Jaccard similarity
    is at least ``1 / one_in``. The group id is the lowest campaign id in the group.
    """
    shared_users = SharedUsers.of(
        events.filter(is_event_type(CLICK)),
        partial(pick_links, min_shared, one_in),
        roaming_above,
    )
    candidates = (
        None
        if shared_users.roaming is None
        else _edges_from_heavy_users(shared_users, min_shared, one_in)
    )
    shared_count = col("shared_users")
    pair_counts = shared_users.with_combined(
        shared_users.count(candidates).filter(shared_count >= min_shared)
    )
    edges = pair_counts.filter(shared_count * one_in >= col("combined_users"))
    components = find_connected_components(edges.select(*CAMPAIGN_PAIR)).toDF(
        "campaign_id", "group_id"
    )
    non_root_counts = components.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    return (
        shared_users.campaigns.join(components, "campaign_id", "left")
        .withColumn("group_id", coalesce("group_id", "campaign_id"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "campaign_id",
            "audience_size",
            "group_id",
            (zeroifnull("followers") + 1).alias("group_size"),
        )
    )


def pick_links(
    min_shared: int, one_in: int, overlaps: np.ndarray, smallest: np.ndarray
) -> np.ndarray:
    """Return a mask of each class's best candidate edge plus a spanning forest over the classes' smallest campaigns."""
    max_partner_size = overlaps * (one_in + 1) - smallest
    adjacency = (overlaps >= max(min_shared, 1)) & (
        max_partner_size >= smallest[:, None]
    )
    mask = adjacency & pick_best(1, np.where(adjacency, max_partner_size, 0))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            frontier_edges = adjacency[frontier] & unvisited
            next_frontier = np.flatnonzero(frontier_edges.any(axis=0))
            mask[
                frontier[frontier_edges[:, next_frontier].argmax(axis=0)], next_frontier
            ] = True
            frontier = next_frontier
    return mask


def _edges_from_heavy_users(
    shared_users: SharedUsers, min_shared: int, one_in: int
) -> DataFrame:
    """Return enough candidate edges to preserve the connectivity due to heavy (roaming) users alone.

    For a given overlap, a smaller audience has a higher Jaccard similarity. So if heavy users link two
    campaigns, the smallest campaigns of their classes are also linked, to them and to each other. It is
    enough to pair the smallest campaigns with each other, and every other campaign with its class's best candidate.
    """
    class_members = shared_users.campaigns.filter(isnotnull("class_id"))
    smallest = get_first_per_key(
        class_members, ["class_id"], ["audience_size", "campaign_id"]
    )
    candidates = shared_users.roaming.filter(col("roaming_users") >= min_shared).join(
        with_other_prefix(smallest), "other_class_id"
    )
    max_partner_size = col("roaming_users") * (one_in + 1) - col("other_audience_size")
    best_candidate_id = max_by(
        "other_campaign_id", struct(max_partner_size, "other_campaign_id")
    )
    best_candidates = candidates.groupBy("class_id").agg(
        best_candidate_id.alias("other_campaign_id")
    )
    edges_between_smallest = smallest.join(candidates, "class_id").select(
        *CAMPAIGN_PAIR
    )
    return edges_between_smallest.unionByName(
        class_members.join(best_candidates, "class_id").select(*CAMPAIGN_PAIR)
    )

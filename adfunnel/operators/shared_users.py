"""Exact audience overlap between campaigns, without a quadratic self-join on high-degree users.

A user seen in n campaigns contributes to n * n overlaps. That is cheap for *regular* users, whose n is bounded,
but prohibitive for a crawler seen in every campaign. These high-degree (*roaming*) users are counted separately.
Campaigns with the same set of roaming users form an *equivalence class*, and the roaming overlap of two
campaigns depends only on their classes. One crawler therefore produces a single class rather than millions
of pairs. The caller supplies the few candidate pairs that could rank highest on roaming users alone, and gets
exact counts for those and for all pairs that share a regular user.

Dozens of crawlers, each with a different large set of campaigns, produce about as many classes as campaigns, so
class pairs are never enumerated as rows. Their overlaps are computed by tiled matrix multiplication, and each task
emits only the entries that are requested or chosen by the caller's selector. A tile is computed for two blocks of
classes only if they have a user in common.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    conv,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    stack,
    substring,
    xxhash64,
    zeroifnull,
)

from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.scratch import checkpoint_reliably
from adfunnel.shipping import distribute_package

# Takes a tile's overlap matrix and each class's minimum audience size, both sorted by class id,
# and returns a boolean mask of the entries to keep.
OverlapSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Users seen in more than this many campaigns are treated as roaming.
ROAMING_ABOVE = 256
BLOCK_CLASSES = 512
USERS_AT_ONCE = 2048
CAMPAIGN_PAIR = ["campaign_id", "other_campaign_id"]
CLASS_PAIR = ["class_id", "other_class_id"]


def with_other_prefix(rows: DataFrame) -> DataFrame:
    """Prefix every column name with ``other_``, for the other side of a self-join."""
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


@dataclass(frozen=True)
class SharedUsers:
    """Audience overlaps, split into regular-user and roaming-user counts.

    ``campaigns``: campaign_id, audience_size, class_id (null if the campaign has no roaming users).
    ``ordinary``: campaign_id, other_campaign_id, shared_users; regular-user overlaps, in both directions.
    ``roaming``: class_id, other_class_id, roaming_users; covers the class pairs needed by ``ordinary`` and those
    chosen by the selector. None if there are no roaming users.
    """

    campaigns: DataFrame
    ordinary: DataFrame
    roaming: DataFrame | None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        selector: OverlapSelector,
        roaming_above: int = ROAMING_ABOVE,
    ) -> "SharedUsers":
        """Compute overlaps, defining each campaign's audience as its distinct users in ``events``."""
        memberships = checkpoint_reliably(
            events.select("user_id", "campaign_id").distinct()
        )
        audience_sizes = memberships.groupBy("campaign_id").agg(
            F.count("*").alias("audience_size")
        )
        roaming_users = (
            memberships.groupBy("user_id").count().filter(col("count") > roaming_above)
        )
        if roaming_users.isEmpty():
            return cls(audience_sizes, _count_regular_user_overlaps(memberships), None)
        roaming_memberships = checkpoint_reliably(
            memberships.join(roaming_users, "user_id", "left_semi")
        )
        regular_overlaps = checkpoint_reliably(
            _count_regular_user_overlaps(
                memberships.join(roaming_users, "user_id", "left_anti")
            )
        )
        campaigns = checkpoint_reliably(
            audience_sizes.join(
                _compute_equivalence_classes(roaming_memberships), "campaign_id", "left"
            )
        )
        requested_pairs = (
            _join_both_campaigns(regular_overlaps, campaigns, "class_id")
            .select(*CLASS_PAIR)
            .dropna()
            .distinct()
        )
        return cls(
            campaigns,
            regular_overlaps,
            checkpoint_reliably(
                _count_class_overlaps(
                    roaming_memberships, campaigns, requested_pairs, selector
                )
            ),
        )

    def count(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return ``shared_users`` for the campaign pairs that share a regular user or are in ``candidates``."""
        pairs = self.ordinary
        if candidates is not None:
            extra_pairs = candidates.select(
                *CAMPAIGN_PAIR, lit(0).alias("shared_users")
            )
            extra_pairs = extra_pairs.filter(
                col("campaign_id") != col("other_campaign_id")
            )
            pairs = (
                pairs.unionByName(extra_pairs)
                .groupBy(*CAMPAIGN_PAIR)
                .agg(F.sum("shared_users").alias("shared_users"))
            )
        if self.roaming is None:
            return pairs
        pairs = _join_both_campaigns(pairs, self.campaigns, "class_id").join(
            self.roaming, CLASS_PAIR, "left"
        )
        total_shared = col("shared_users") + zeroifnull("roaming_users")
        return pairs.select(*CAMPAIGN_PAIR, total_shared.alias("shared_users"))

    def with_combined(self, overlaps: DataFrame) -> DataFrame:
        """Add ``combined_users``, the size of the union of the two audiences."""
        union_size = (
            col("audience_size") + col("other_audience_size") - col("shared_users")
        )
        return _join_both_campaigns(
            overlaps, self.campaigns, "audience_size"
        ).withColumn("combined_users", union_size)


def _join_both_campaigns(
    pairs: DataFrame, campaigns: DataFrame, column: str
) -> DataFrame:
    lookup = campaigns.select("campaign_id", column)
    return pairs.join(with_other_prefix(lookup), "other_campaign_id").join(
        lookup, "campaign_id"
    )


def _count_regular_user_overlaps(memberships: DataFrame) -> DataFrame:
    """Count the regular users shared by each campaign pair.

    Users with identical campaign lists are grouped first, and pair counts are partially aggregated before the shuffle.
    """
    campaign_lists = memberships.groupBy("user_id").agg(
        sort_array(collect_list("campaign_id")).alias("met")
    )
    weighted_lists = (
        campaign_lists.filter(size("met") > 1)
        .groupBy("met")
        .agg(F.count("*").alias("users"))
    )
    remaining_campaigns = F.slice("met", col("place") + 2, size("met"))
    pair_counts = (
        weighted_lists.select("*", posexplode("met").alias("place", "low"))
        .select("low", explode(remaining_campaigns).alias("high"), "users")
        .groupBy("low", "high")
        .agg(F.sum("users").alias("shared_users"))
    )
    return pair_counts.select(
        stack(lit(2), "low", "high", "high", "low").alias(*CAMPAIGN_PAIR),
        "shared_users",
    )


def _compute_equivalence_classes(roaming_memberships: DataFrame) -> DataFrame:
    """Assign the same ``class_id`` to campaigns with the same set of roaming users.

    Sets are compared by a 240-bit fingerprint, so they never have to be collected.
    """
    digest = sha2("user_id", 256)
    hash_parts = [
        bit_xor(conv(substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    ]
    fingerprints = roaming_memberships.groupBy("campaign_id").agg(
        array(*hash_parts).alias("fingerprint")
    )
    class_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("campaign_id").alias("class_id")
    )
    return fingerprints.join(class_ids, "fingerprint").drop("fingerprint")


def _count_class_overlaps(
    roaming_memberships: DataFrame,
    campaigns: DataFrame,
    asked: DataFrame,
    selector: OverlapSelector,
) -> DataFrame:
    """Count the roaming users shared by the class pairs in ``asked`` and those chosen by ``selector``.

    A class id is the id of a representative campaign, whose memberships are used for the whole class.
    """
    distribute_package(roaming_memberships.sparkSession)
    classes = (
        campaigns.dropna()
        .groupBy("class_id")
        .agg(F.min("audience_size").alias("smallest"))
    )
    num_blocks = math.ceil(classes.count() / BLOCK_CLASSES)

    def block_id(class_column: str) -> Column:
        return pmod(xxhash64(class_column), num_blocks)

    def assign_tiles(rows: DataFrame, other_block: Column) -> DataFrame:
        block_pair = block_id("class_id"), other_block
        return rows.withColumn(
            "tile", least(*block_pair) * num_blocks + greatest(*block_pair)
        )

    class_users = roaming_memberships.withColumnRenamed("campaign_id", "class_id").join(
        prepare_skew_join_lookup(classes), "class_id"
    )
    class_users = checkpoint_reliably(
        class_users.withColumn("block", block_id("class_id"))
    )
    user_blocks = class_users.select(
        "user_id", col("block").alias("other_block")
    ).distinct()
    tiled_users = assign_tiles(
        class_users.join(prepare_skew_join_lookup(user_blocks), "user_id"),
        col("other_block"),
    )
    tiles = tiled_users.groupBy("tile").cogroup(
        assign_tiles(asked, block_id("other_class_id")).groupBy("tile")
    )
    schema = "class_id string, other_class_id string, roaming_users long"
    return tiles.applyInArrow(
        lambda class_users, asked: _count_tile_overlaps(class_users, asked, selector),
        schema,
    )


def _count_tile_overlaps(
    class_users: pa.Table, asked: pa.Table, selector: OverlapSelector
) -> pa.Table:
    classes = (
        class_users.group_by(["class_id", "smallest", "block", "other_block"])
        .aggregate([])
        .sort_by("class_id")
    )
    class_ids = classes["class_id"].combine_chunks()
    users = class_users["user_id"].combine_chunks().dictionary_encode()
    row_idx, (chunk_ids, col_idx) = pc.index_in(
        class_users["class_id"], class_ids
    ).to_numpy(), np.divmod(users.indices, USERS_AT_ONCE)
    overlaps = np.zeros((len(class_ids), len(class_ids)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros(
            (len(class_ids), min(len(users.dictionary), USERS_AT_ONCE)), np.float32
        )
        incidence[row_idx[chunk_ids == chunk_id], col_idx[chunk_ids == chunk_id]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    # Class pairs within the same block are counted only in that block's diagonal tile.
    overlaps *= np.equal.outer(
        classes["other_block"].to_numpy(), classes["block"].to_numpy()
    )
    keep_mask = selector(overlaps, classes["smallest"].to_numpy())
    requested_indices = pa.table(
        {name: pc.index_in(asked[name], class_ids) for name in CLASS_PAIR}
    ).drop_null()
    keep_mask[tuple(indices.to_numpy() for indices in requested_indices.columns)] = True
    left_idx, right_idx = np.nonzero(keep_mask & (overlaps > 0))
    return pa.table(
        [
            class_ids.take(left_idx),
            class_ids.take(right_idx),
            overlaps[left_idx, right_idx],
        ],
        [*CLASS_PAIR, "roaming_users"],
    )

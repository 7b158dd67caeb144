"""Test that skew-handling operators match brute-force results and split up the work for hot keys."""

from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)

from adfunnel.operators import audiences, shared_users
from adfunnel.operators.components import find_connected_components
from adfunnel.operators.shared_users import SharedUsers
from adfunnel.operators.skew import salted_join
from adfunnel.operators.timeline import Timeline, running_max, running_min, total
from adfunnel.queries import users_sql
from adfunnel.queries.snapshot import Snapshot
from tests.builders import make_event, make_df, write_snapshot
from tests.compare import assert_same_rows, assert_same_table, run_sql, collect_tuples

NUM_ROWS = 30_000


@pytest.fixture
def lopsided(spark, tiny_pieces):
    """Return a skewed DataFrame: half the rows share one key, and two thirds of those share one time value."""
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        "id",
        when(row_id % 2 == 0, -1).otherwise(row_id % 997).alias("key"),
        when(row_id % 3 > 0, 500).otherwise(pmod(F.hash("id"), 1000)).alias("time"),
        (row_id % 7).alias("kind"),
        when(row_id % 11 == 0, pmod(F.hash("id", lit(1)), 10_000)).alias("value"),
    )


@pytest.mark.parametrize("within", [[], ["kind"]])
@pytest.mark.parametrize(
    ("look", "direction"), [(Timeline.look_back, asc), (Timeline.look_ahead, desc)]
)
def test_timeline_matches_plain_window(lopsided, look, direction, within):
    value = col("value")
    timeline = Timeline.of(lopsided, ["key"], ["time", "id"])
    actual_df = look(
        timeline,
        within,
        sum=total(value),
        max=running_max(value),
        min=running_min(value),
    ).rows
    ordered_window = Window.partitionBy("key", *within).orderBy(
        direction("time"), direction("id")
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = [
        zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(preceding_window),
    ]
    assert sorted(
        collect_tuples(actual_df.select("id", "sum", "max", "min"))
    ) == sorted(collect_tuples(lopsided.select("id", *expected_cols)))


def test_hot_key_is_split_evenly_despite_tied_timestamps(lopsided):
    timeline = Timeline.of(lopsided, ["key"], ["time", "id"])
    slice_sizes = timeline.rows.groupBy(*timeline.slice_key).count().collect()
    assert max(row["count"] for row in slice_sizes) < NUM_ROWS / 16
    assert {
        key
        for key, num_slices in Counter(row.key for row in slice_sizes).items()
        if num_slices > 1
    } == {-1}


def test_timeline_is_not_split_without_hot_keys(lopsided):
    assert not Timeline.of(
        lopsided.filter("key >= 0"), ["key"], ["time", "id"]
    ).has_cuts


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, lopsided):
    right_df = spark.range(-3, 600).select(
        floor(col("id") / 3).alias("key"), col("id").alias("match")
    )
    salted_rows = collect_tuples(
        salted_join(lopsided, right_df, ["key"], 3).select(
            "id", "match", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in salted_rows) == sorted(
        collect_tuples(lopsided.join(right_df, "key").select("id", "match"))
    )
    assert (
        max(Counter(partition_id for *_, partition_id in salted_rows).values())
        < len(salted_rows) / 3
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (400, 401),
        (401, 400),
        (402, 402),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 500) for node in [*range(501, 900), 999]),
        (401, 400),
    ]
    assert_same_rows(
        collect_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "one int, other int")
            )
        ),
        expected,
    )


def make_audience_events(visits):
    event_types = ("ad_impression", "ad_click")
    return [
        make_event(event_type, user_id=user, campaign_id=f"c{campaign:03}")
        for user, campaign in visits
        for event_type in event_types
    ]


@pytest.mark.parametrize(("seed", "roaming_above"), [(0, 0), (1, 3), (2, 3), (3, 12)])
def test_audience_overlap_is_exact_for_any_roaming_threshold(
    spark, tmp_path, tiny_pieces, seed, roaming_above
):
    rng = Random(seed)
    single_campaign_visits = [
        (f"loner{c}-{n}", c)
        for c in range(80)
        for n in range(rng.choice([0, 5, 15, 25, 35, 60]))
    ]
    multi_campaign_visits = [
        (f"user{n}", c)
        for n in range(60)
        for c in rng.sample(range(80), rng.randint(2, 5))
    ]
    campaign_ranges = [
        range(start, start + rng.randint(8, 25))
        for start in rng.choices(range(60), k=7)
    ]
    crawler_visits = [
        (f"crawler{n}", c)
        for n, campaign_range in enumerate(campaign_ranges)
        for c in campaign_range
    ]
    data_dir = write_snapshot(
        tmp_path,
        events=make_audience_events(
            single_campaign_visits + multi_campaign_visits + crawler_visits
        ),
    )
    events_df = Snapshot(spark, data_dir).events()
    overlap_df = audiences.compute_audience_overlap(
        events_df, roaming_above=roaming_above
    )
    groups_df = audiences.group_campaigns_by_audience(
        events_df, roaming_above=roaming_above
    )
    assert_same_table(
        overlap_df.toArrow(), run_sql(data_dir, users_sql.AUDIENCE_OVERLAP)
    )
    assert_same_table(groups_df.toArrow(), run_sql(data_dir, users_sql.AUDIENCE_GROUPS))


def test_crawlers_with_distinct_campaign_sets_give_exact_results_without_pair_explosion(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared_users, "BLOCK_CLASSES", 250)
    rng, num_campaigns = Random(0), 700
    single_campaign_visits = [
        (f"loner{c}-{n}", c)
        for c in range(0, num_campaigns, 5)
        for n in range(rng.choice([20, 120, 250]))
    ]
    multi_campaign_visits = [
        (f"user{n}", c) for n in range(200) for c in rng.sample(range(num_campaigns), 3)
    ]
    crawler_visits = [
        (f"crawler{n}", c)
        for n in range(30)
        for c in rng.sample(range(num_campaigns), 300)
    ]
    data_dir = write_snapshot(
        tmp_path,
        events=make_audience_events(
            single_campaign_visits + multi_campaign_visits + crawler_visits
        ),
    )
    events_df = Snapshot(spark, data_dir).events()
    assert_same_table(
        audiences.compute_audience_overlap(events_df).toArrow(),
        run_sql(data_dir, users_sql.AUDIENCE_OVERLAP),
    )
    for pair_selector in (
        partial(audiences.pick_best, 6),
        partial(audiences.pick_links, 2, 20),
    ):
        assert (
            SharedUsers.of(events_df, pair_selector).roaming.count()
            < num_campaigns**2 / 30
        )

    users_by_campaign = {c: set() for c in range(num_campaigns)}
    for user, campaign in (
        single_campaign_visits + multi_campaign_visits + crawler_visits
    ):
        users_by_campaign[campaign].add(user)
    group_ids = list(range(num_campaigns))
    for a, b in combinations(users_by_campaign, 2):
        num_shared = len(users_by_campaign[a] & users_by_campaign[b])
        if (
            group_ids[a] != group_ids[b]
            and num_shared >= 2
            and 20 * num_shared
            >= len(users_by_campaign[a]) + len(users_by_campaign[b]) - num_shared
        ):
            group_ids = [
                (
                    min(group_ids[a], group_ids[b])
                    if g in (group_ids[a], group_ids[b])
                    else g
                )
                for g in group_ids
            ]
    actual = dict(
        collect_tuples(
            audiences.group_campaigns_by_audience(events_df).select(
                "campaign_id", "group_id"
            )
        )
    )
    assert len(set(group_ids)) > 1 and actual == {
        f"c{c:03}": f"c{g:03}" for c, g in enumerate(group_ids)
    }


def test_crawlers_visiting_every_campaign_produce_one_overlap_row(spark):
    events_df = make_df(
        spark,
        make_audience_events(
            (crawler, campaign) for crawler in "ab" for campaign in range(500)
        ),
    )
    shared = SharedUsers.of(events_df, partial(audiences.pick_best, 6))
    assert shared.ordinary.isEmpty() and collect_tuples(shared.roaming) == [
        ("c000", "c000", 2)
    ]
    assert set(
        collect_tuples(
            audiences.group_campaigns_by_audience(events_df).select(
                "group_id", "group_size"
            )
        )
    ) == {("c000", 500)}

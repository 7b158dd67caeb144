import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, floor, greatest, lit, xxhash64

from adfunnel.llm import near_duplicates, queries
from adfunnel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from adfunnel.llm.probminhash import Shingles, compute_similarity_upper_bounds
from adfunnel.llm.tasks import prepare_session
from adfunnel.llm.tiles import compare_all, iter_tile_pairs
from adfunnel.scratch import rewritten
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    ascii_lower,
    generate_text,
)


def weights(text):
    words = ascii_lower(text).encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def brute_force_clusters(rows):
    bags = [weights(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(row_index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    # Pruning is safe because similarity is bounded above by the shared fraction of either text's weight.
    total_weights = [sum(bag.values()) for bag in bags]
    candidate_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if 2 * sum(map(bags[a].get, bags[a].keys() & bags[b])) >= total_weights[a]
    ]
    edges = [
        (rows[a][0], rows[b][0])
        for a, b in candidate_pairs
        if similarity(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    return reference_connected_components((doc_id for doc_id, _ in rows), edges)


def apply_word_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        (generate_text(1, 300), apply_word_edits(generate_text(1, 300), 1, 6)),
        (generate_text(2, 12), generate_text(2, 9)),
        (
            f"{generate_text(3, 8)} " * 30 + generate_text(4, 20),
            f"{generate_text(3, 8)} " + f"{generate_text(4, 20)} " * 3,
        ),
        (generate_text(5, 20_000), apply_word_edits(generate_text(5, 20_000), 2, 800)),
        (generate_text(6, 50), generate_text(7, 50)),
    ],
    ids=["edited", "short", "weighted", "long", "unrelated"],
)
def test_signatures_approximate_exact_similarity(first, second):
    shingles = Shingles.of(pa.array([first, second]), 5)
    expected = similarity(weights(first), weights(second))
    bags = shingles.bags()
    assert (
        bags[0].similarity(bags[1])
        == pytest.approx(expected)
        == bags[1].similarity(bags[0])
    )
    signatures = shingles.signatures(4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        Shingles.of(pa.array([second]), 5).signatures(4096)[0], signatures[1]
    )


def test_similarity_upper_bound_holds_and_is_exact_without_repeated_shingles():
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(40)
    ]
    non_repetitive_texts = [
        generate_text(0, 3000),
        generate_text(0, 9000),
        apply_word_edits(generate_text(0, 9000), 1, 300),
        generate_text(1, 20),
    ]
    bags = Shingles.of(pa.array(repetitive_texts + non_repetitive_texts), 5).bags()
    exact = np.array(
        [[first.similarity(second) for second in bags[3:]] for first in bags]
    )
    bounds = compute_similarity_upper_bounds(bags, bags[3:])
    assert np.all(bounds >= exact - 1e-12) and np.allclose(
        bounds[-4:, -4:], exact[-4:, -4:]
    )


def test_each_probe_target_pair_is_compared_once_in_small_tiles(spark):
    members_df = (
        prepare_session(spark)
        .range(130)
        .withColumns(
            {
                "bucket": greatest(floor(col("id") / 5), lit(22)),
                "probing": col("id") % 7 < 2,
            }
        )
    )

    def emit_pairs(tiles):
        ids = tiles["id"].to_numpy()
        sizes = np.unique([tiles["bucket"], tiles["tile"]], axis=1, return_counts=True)[
            1
        ]
        for left, right in iter_tile_pairs(tiles):
            yield pa.record_batch(
                {
                    "probe": ids[left],
                    "target": ids[right],
                    "size": np.full(len(left), sizes.max()),
                }
            )

    compared_pairs = compare_all(
        members_df.withColumn("draw", xxhash64("id")),
        emit_pairs,
        "probe long, target long, size long",
        8,
    )
    rows, compared_pairs = members_df.collect(), compared_pairs.collect()
    expected = [
        (a.id, b.id)
        for a in rows
        for b in rows
        if a.probing and a.bucket == b.bucket and a.id != b.id
    ]
    assert (
        sorted(row[:2] for row in compared_pairs) == sorted(expected)
        and max(row.size for row in compared_pairs) < 32
    )


@pytest.mark.parametrize("tile_side", [4, 512])
def test_clusters_match_brute_force(spark, tile_side):
    base_text = generate_text("base", 150)
    edit_chain = [generate_text("chain", 200)]
    for step in range(12):
        edit_chain.append(apply_word_edits(edit_chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[generate_text("copied", 40)] * 60,
        "ONE",
        generate_text("long", 40_000),
        generate_text("long", 39_000),
    ]
    texts += [apply_word_edits(base_text, seed, 1 + seed % 4) for seed in range(70)]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, 6 + seed)}"
        for seed in range(30)
    ]
    texts += [
        generate_text("at the threshold", 104),
        generate_text("at the threshold", 84),
        generate_text("below", 104),
        generate_text("below", 83),
    ]
    rows = list(zip(random.Random(3).sample(range(-100, 900), len(texts)), texts))
    rows += [
        rows[20],
        (1000, generate_text("a", 30)),
        (1001, generate_text("a", 30)),
        (1001, generate_text("b", 9)),
        (1002, generate_text("b", 9)),
    ]

    clusters = cluster_near_duplicates(
        documents(spark, [*rows, (None, base_text)]), tile_side=tile_side
    ).collect()
    assert sorted(map(tuple, clusters)) == sorted(
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_clusters(rows).items()
    )


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def compare_all_spy(members_df, *args):
        pairs_per_bucket_df = members_df.groupBy("bucket").agg(
            count_if("probing") * count_if("target")
        )
        pair_counts.append(sum(count for _, count in pairs_per_bucket_df.collect()))
        return compare_all(members_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_all", compare_all_spy)
    texts = [
        f"{generate_text('template', 104)} {generate_text(seed, 14 + seed % 3)}"
        for seed in range(400)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:10]]))
    clusters = cluster_near_duplicates(documents(spark, rows), tile_side=8).collect()
    assert {row.doc_id: row.class_id for row in clusters} == {
        doc_id: doc_id % 400 for doc_id, _ in rows
    }
    assert max(pair_counts) < len(rows)


def test_bucket_pruning_keeps_every_matching_pair_as_a_candidate(spark):
    texts = [
        f"{generate_text('template', 84 + seed % 3 * 10)} {generate_text(seed, seed % 29)}"
        for seed in range(90)
    ]
    docs_df = documents(prepare_session(spark), enumerate(texts)).select(
        "doc_id", "text"
    )
    is_probe = col("doc_id") % 4 > 0
    member_columns = {
        "bucket": lit(0).cast("long"),
        "group": col("doc_id") * is_probe.cast("long"),
        "probing": is_probe,
    }
    members_df = near_duplicates._prune_bucket_members(
        docs_df.select("doc_id").withColumns(member_columns),
        docs_df,
        SimilarityConfig(),
        rewritten,
    )
    pairs = product(members_df.collect(), repeat=2)
    candidate_pairs = {
        frozenset([a.doc_id, b.doc_id])
        for a, b in pairs
        if a.bucket == b.bucket and a.probing and b.target
    }
    bags = list(map(weights, texts))
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if a % 4 or b % 4
    ]
    matching_pairs = {
        frozenset([a, b])
        for a, b in cross_group_pairs
        if similarity(bags[a], bags[b]) >= 0.8 - 1e-9
    }
    assert (
        matching_pairs
        and matching_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.7 * len(cross_group_pairs)
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_word_edits(text, 1, 1)),
        (3, apply_word_edits(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[1], rows[3], rows[4], rows[6]]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    clusters = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert {row.doc_id: row.class_id for row in clusters} == brute_force_clusters(rows)

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from adfunnel.llm import queries
from adfunnel.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.samples import reference_connected_components


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("extra") for name in ("node", "vector", "digest", "block", "kept")}
    )


def brute_force_dedup(rows, min_cosine=0.95):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return sorted(
        (i, degrees[i], component_id, i == component_id)
        for i, component_id in reference_connected_components(
            unit_vectors, edges
        ).items()
    )


@pytest.mark.parametrize("width, block_rows", [(3, 40), (48, 300), (160, 8192)])
def test_duplicates_match_brute_force(spark, width, block_rows):
    rng = np.random.default_rng(width)
    centers = rng.normal(size=(60, width)) * np.linspace(2, 0.5, width)
    vectors = centers[rng.integers(0, 60, 700)] + rng.normal(
        size=(700, width)
    ) * rng.uniform(0, 0.5, (700, 1))
    vectors = np.concatenate(
        [
            vectors,
            np.repeat(vectors[:1], 150, axis=0),
            3 * vectors[1:20],
            -vectors[20:30],
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, rows), block_rows=block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [0.0, 1.0, 0.0]),
    ]
    rows.append((22, [1.0] * 100_000))
    rows += [
        (12, [1.0, 0.0]),
        (12, [1.0, 0.0]),
        (11, [1e300, 0.0]),
        (10, [1e-300, 0.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id, _ in rows[:12]),
        (10, 3, 10, True),
    ]
    expected += [(vec_id, 3, 10, False) for vec_id in (11, 12, 12)]
    assert Counter(
        map(tuple, find_embedding_duplicates(make_embeddings_df(spark, rows)).collect())
    ) == Counter(expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000000001])]
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, rows), min_cosine=0.8
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_cosines_within_float32_error_of_threshold(spark):
    rng, vectors = np.random.default_rng(0), []
    for cosine in 0.95 + rng.choice([-1, 1], 150) * 10 ** rng.uniform(-12, -4, 150):
        base, orthogonal = np.linalg.qr(rng.normal(size=(96, 2))).Q.T
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    rows = list(enumerate(vectors))
    assert sorted(
        map(tuple, find_embedding_duplicates(make_embeddings_df(spark, rows)).collect())
    ) == brute_force_dedup(rows)


def test_handles_empty_table(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert sorted(
        map(tuple, queries.embedding_components(spark, sample_dir).collect())
    ) == brute_force_dedup(rows)

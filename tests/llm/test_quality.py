import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adfunnel.llm import quality, queries
from adfunnel.llm.network import fit_temperature, train_mlp
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_corrupted_text(seed):
    """Return synthetic, deliberately corrupted text."""
    words = generate_text(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


def test_word_vectors_sum_index_vectors_of_context_words(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(10))]
    expected = np.zeros((quality.NUM_HASH_BUCKETS, quality.EMBEDDING_DIM))
    for text in texts:
        _, buckets = quality._hash_words_to_buckets(pa.array([text], pa.string()))
        for pos, bucket in enumerate(buckets):
            for context_bucket in [
                *buckets[max(pos - 2, 0) : pos],
                *buckets[pos + 1 : pos + 3],
            ]:
                expected[
                    bucket, quality.index_places()[:, context_bucket]
                ] += quality.INDEX_SIGNS
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    assert np.allclose(
        quality.train_word_vectors(documents(spark, enumerate(texts))), expected
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = train_mlp(
        features[:6000], (rng.random(8000) < true_probs)[:6000].astype(int)
    )
    assert (
        np.abs(network.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_filter_drops_corrupted_and_keeps_clean_unlabelled_documents(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 2 else make_corrupted_text(doc_id),
        )
        for doc_id in range(400)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_text(1, 80)),
        rows[301],
        (2000, generate_text("long", 120_000)),
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(300)),
        (1, 0),
        (None, 1),
        (1000, None),
        (9999, 1),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model = quality.train_quality_model(
        docs_df, make_labels_df(spark, label_rows), max_examples=250
    )

    scored_rows = quality.score_quality(
        docs_df.withColumn("score", docs_df.row), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[None] == pytest.approx(scores[1]) and scores[1000] == pytest.approx(
        scores[1001]
    )

    filtered_df = quality.filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert {row.doc_id for row in filtered_df.collect()} & set(range(300, 400)) == set(
        range(301, 400, 2)
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    model = quality.train_quality_model(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    )
    assert quality.score_quality(documents(spark, []), model).collect() == []
    assert model.scores(pa.array(EDGE_CASE_TEXTS)).to_pylist() == pytest.approx(
        [0.5] * len(EDGE_CASE_TEXTS)
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert {doc_id for doc_id in labels if rows_by_id[doc_id].held_out} == held_out_ids
    assert (
        np.mean(
            [rows_by_id[doc_id].predicted == labels[doc_id] for doc_id in held_out_ids]
        )
        >= 0.95
    )

    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows_by_id.items()}
    )

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from adfunnel.scratch import rewritten
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_TEXT = generate_text("item", 25)


def write_input_tables(data_dir, labels):
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )


def collect_stage_results(spark, rows, data_dir):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(rewritten(stage(spark, results[-1], str(data_dir))))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


def test_each_stage_removes_its_target_defect(spark, tmp_path, plain_ids):
    clean_docs = {
        doc_id: f"{generate_text(doc_id, 100)}\n{generate_text(-1 - doc_id, 20)}"
        for doc_id in range(100)
    }
    # Synthetic, deliberately corrupted text.
    corrupted_docs = {
        doc_id: " | ".join(generate_text(doc_id, 60).split())
        for doc_id in range(100, 160)
    }
    injected_docs = {
        200: clean_docs[0],
        201: f"{generate_text('own', 100)}\n{generate_text(-2, 20)}!",
        202: f"{generate_text(2, 100)} reworded\n{generate_text(-3, 20)} reworded",
        203: f"{generate_text('before', 60)} {BENCHMARK_TEXT} {generate_text('after', 40)}",
    }
    write_input_tables(
        tmp_path, {doc_id: int(doc_id in clean_docs) for doc_id in range(20, 150)}
    )
    *stage_results, sequences = collect_stage_results(
        spark, (clean_docs | corrupted_docs | injected_docs).items(), tmp_path
    )

    extra_ids_by_stage = [
        {row.doc_id for row in rows} - clean_docs.keys() for rows in stage_results
    ]
    assert extra_ids_by_stage == [
        {200, 201, 202, 203},
        {201, 202, 203},
        {201, 203},
        {201},
    ]
    expected_docs = clean_docs | {201: generate_text("own", 100)}
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_results[-1]} == {
        k: (v, len(v)) for k, v in expected_docs.items()
    }
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u2")
    assert sorted(token_ids) == sorted(
        token for text in expected_docs.values() for token in [*plain_ids(text), 0]
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    write_input_tables(tmp_path, {})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "same row"),
        (20, "same row"),
        (21, generate_text("long", 30_000)),
    ]
    *stage_results, sequences = collect_stage_results(spark, rows, tmp_path)
    assert [len(stage_rows) for stage_rows in stage_results] == [14, 14, 10, 10]
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        None,
        0,
        *range(4, 10),
        20,
        21,
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_input_tables(tmp_path, {})
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

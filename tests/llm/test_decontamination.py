import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from adfunnel.llm import decontamination, queries, queries_sql
from adfunnel.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    get_executed_plan,
    generate_text,
)

BENCHMARK_ITEMS = [
    (10, generate_text("ten", 30)),
    (9, generate_text("nine", 12)),
    (2, "Short Item, three"),
    (2, "another under one id"),
    (3, generate_text("ten", 30)),
    (None, "without any id"),
    (4, None),
    (5, "?!"),
    (6, "日本語の文章です。"),
]
CORPUS_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (
        20,
        f"{generate_text(1, 50)} {generate_text('ten', 30).upper().replace('É', 'é').replace('Ü', 'ü')} {generate_text(2, 5)}",
    ),
    (21, " -\n".join(generate_text("nine", 12).split()[1:11])),
    (22, " ".join(generate_text("nine", 12).split()[:9])),
    (23, "short item three; short  ITEM three, but short item"),
    (23, "short item three; short  ITEM three, but short item"),
    (24, "ends with short"),
    (25, "item three starts the next one"),
    (None, "Without any id!"),
    (
        26,
        f"{generate_text('long', 150_000)} {generate_text('nine', 12)} another under one id",
    ),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(text):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        match_starts = [
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ]
        matched_positions.update(
            start + offset for start in match_starts for offset in range(ngram_size)
        )
        matched_item_ids.update(
            [str(item_id)] if match_starts and item_id is not None else []
        )
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, broadcast_bytes
):
    result_rows = decontamination.find_contamination(
        documents(spark, CORPUS_ROWS), make_benchmark_df(spark), 10, broadcast_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in CORPUS_ROWS
    )
    assert {(row.row, row.found, row["a.b"]) for row in result_rows} == {("extra",) * 3}


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    index = decontamination.BenchmarkIndex(
        pa.array(["a", "b"]), pa.array(["red fox", "blue jay"]), 10
    )
    empty_spans = pa.array(
        [[]], pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))
    )
    (result,) = index.scan(pa.array(["red jay and blue jay"]), empty_spans).to_pylist()
    assert result["item_ids"] == ["b"]
    assert result["spans"] == [
        {"first_word": 3, "end_word": 5, "first_byte": 12, "end_byte": 20}
    ]


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "Été: short item three. Then (without any id) ends"),
        (2, "clean"),
        (3, None),
        (4, "short item three"),
    ]
    docs = documents(spark, rows)
    redacted_df = decontamination.remove_contaminated_spans(
        docs, make_benchmark_df(spark), filler="[cut]"
    )
    expected = {1: "Été: [cut]. Then ([cut]) ends", 2: "clean", 3: None, 4: "[cut]"}
    assert {row.doc_id: row.text for row in redacted_df.collect()} == expected
    filtered_df = decontamination.drop_contaminated(docs, make_benchmark_df(spark))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]
    assert redacted_df.columns == filtered_df.columns == docs.columns


def test_documents_are_scanned_once_and_never_shuffled(spark):
    plan = get_executed_plan(
        decontamination.drop_contaminated(
            documents(spark, CORPUS_ROWS[:3]), make_benchmark_df(spark)
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_tables(spark):
    assert (
        decontamination.find_contamination(
            documents(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, CORPUS_ROWS[:12]), make_benchmark_df(spark, [])
        ).count()
        == 12
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.benchmark_contamination(spark, sample_dir).collect())
    ) == sorted(expected)

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from adfunnel.llm import queries
from adfunnel.llm.relational import bloom_prefilter
from adfunnel.llm.sharding import assign_shards, write_shards
from adfunnel.session import overridden
from tests.llm.samples import EDGE_CASE_TEXTS, documents, nulls_first_key, generate_text

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((20 + n, generate_text(n, n % 50)) for n in range(300)),
    (None, "no id"),
    *[(25, "tied")] * 3,
]


def brute_force_shard_assignments(rows, num_shards):
    sizes = sorted(
        (nulls_first_key(doc_id), len((text or "").encode()) + 8)
        for doc_id, text in rows
    )
    total_bytes = sum(size for _, size in sizes)
    byte_offset = 0
    next_slot = Counter()
    for (_, doc_id), size in sizes:
        shard = (2 * byte_offset + size) * num_shards // (2 * total_bytes)
        yield doc_id, size, shard, next_slot[shard]
        byte_offset += size
        next_slot[shard] += 1


@pytest.mark.parametrize(
    "rows", [ROWS, [*ROWS, (100, generate_text(0, 50_000))], ROWS[:2], []], ids=len
)
def test_shard_assignments_match_sequential_reference(spark, rows):
    docs_df = documents(spark, rows)
    with overridden(spark, NO_COALESCE_CONF):
        assignments = assign_shards(
            docs_df.withColumn("shard", docs_df.row), 7
        ).collect()
    assert Counter(
        (row.doc_id, row.size, row.shard, row.slot) for row in assignments
    ) == Counter(brute_force_shard_assignments(rows, 7))
    assert all(row.rank == row.row == row["a.b"] == "extra" for row in assignments)


def test_shard_files_contain_all_texts_in_slot_order(spark, tmp_path):
    with overridden(spark, NO_COALESCE_CONF):
        write_shards(documents(spark, ROWS), str(tmp_path / "out"), 3)
    tables = [
        pq.read_table(path) for path in (tmp_path / "out").glob("shard=[012]/*.parquet")
    ]
    assert Counter(
        text for table in tables for text in table["text"].to_pylist()
    ) == Counter(text for _, text in ROWS)
    assert len(tables) > 3 and all(
        table["slot"].to_pylist() == sorted(table["slot"].to_pylist())
        for table in tables
    )


def test_query_balances_shards_by_byte_size(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = sorted(queries.byte_balanced_shards(spark, sample_dir).collect())
    assert [(row.doc_id, row.size, row.shard, row.slot) for row in rows] == list(
        brute_force_shard_assignments(texts.items(), 24)
    )
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 24) <= max(row.size for row in rows)
        for size in shard_sizes
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(100_000), spark.range(0, 100_000, 50), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 50)) and len(candidate_ids) < 2100

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from adfunnel.llm import corpus, queries
from adfunnel.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    tokenize_into_chunks,
    pack,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def reference_bin_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= capacity - sum(bin_items[:-1])
        ]
        if pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                [
                    *(Counter(remaining) - Counter(best_pair)).elements(),
                    bin_items.pop(),
                ],
                reverse=True,
            )
            bin_items += best_pair
        yield sorted(bin_items)


def pack_into_bins(lengths, capacity):
    patterns = pack_best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    ]


def split_into_chunks(token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (chunk_index, max(end - capacity, 0), token_ids[max(end - capacity, 0) : end])
        for chunk_index, end in enumerate(ends)
    ]


def build_expected_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return sequences


def test_two_items_replace_the_smallest_when_they_fit_tighter():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_histogram_packing_matches_per_item_reference():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randint(1, 40)
        )
        assert pack_into_bins(lengths, capacity) == list(
            reference_bin_packing(lengths, capacity)
        )


def test_packing_plan_stays_small_for_a_trillion_chunks():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 10**9, 2048))
    patterns = list(pack_best_two_fit(histogram))
    assert len(patterns) < 4 * 2048
    assert (
        sum(pattern.total() * count for pattern, count in patterns) == histogram.sum()
    )


def test_sequences_preserve_all_token_ids(spark, plain_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, generate_text(n, n % 40)) for n in range(150)),
        (200, generate_text("long", 5000)),
    ]
    rows += [
        (None, "no id"),
        *[(201, "same")] * 70,
        (202, "a" + " a" * 62),
        (203, "a" + " a" * 63),
    ]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), corpus.load_encoding(0), 64
    )
    packed_df = pack(
        chunks_df.withColumns({"key": lit("extra"), "offset": lit("extra")}), 64
    )
    packed_rows = packed_df.collect()
    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_into_chunks((*plain_ids(text), 0), 64)
    ]
    actual = [
        (row.doc_id, row.piece, row.start, tuple(np.frombuffer(row.ids, "<u2")))
        for row in packed_rows
    ]
    assert Counter(actual) == Counter(expected) and {
        row.key for row in packed_rows
    } == {"extra"}

    sequences = build_expected_sequences(packed_rows, 64)
    bins = [sorted(row.length for row in rows) for rows in sequences.values()]
    assert bins == pack_into_bins([row.length for row in packed_rows], 64)
    expected_sequences = {
        sequence_id: ([row.doc_id for row in rows], b"".join(row.ids for row in rows))
        for sequence_id, rows in sequences.items()
    }
    assert {
        row.sequence_id: (row.doc_ids, row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        assemble_sequences(
            pack(
                tokenize_into_chunks(documents(spark, []), corpus.load_encoding(0), 64),
                64,
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack(
            spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"),
            64,
        )


def test_query_packs_within_one_percent_of_lower_bound(spark, sample_dir, plain_ids):
    expected = [
        (
            doc["doc_id"],
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
        for chunk_index, start, token_ids in split_into_chunks(
            [*plain_ids(doc["text"]), 0], 2048
        )
    ]
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(build_expected_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )

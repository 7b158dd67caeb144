import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adfunnel.llm import line_dedup, queries
from adfunnel.llm.edit_distance import (
    PAIRS_PER_EDIT,
    EditDistanceRule,
    Lines,
    is_within_edit_distance,
)
from adfunnel.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.samples import EDGE_CASE_TEXTS, documents, nulls_first_key, generate_text


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(line, num_edits, rng, alphabet="abé語🙂"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "", *alphabet])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def generate_similar_pairs(count):
    rng = random.Random(1)
    for _ in range(count):
        alphabet = rng.choice(["ab", "abé語🙂"])
        line = "".join(rng.choices(alphabet, k=rng.randint(0, 24)))
        yield line, apply_random_edits(line, rng.randint(0, 6), rng, alphabet)


def brute_force_line_dedup(rows, rule):
    def is_near_duplicate(line, other):
        limit = rule.allowed(min(len(line), len(other)))
        return (
            abs(len(line) - len(other)) <= limit and edit_distance(line, other) <= limit
        )

    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: nulls_first_key(row[0])):
        kept_lines, status_counts = [], Counter()
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r")
            status = line and (
                "same"
                if line in seen
                else (
                    "close"
                    if any(is_near_duplicate(line, other) for other in seen)
                    else "new"
                )
            )
            kept_lines += [raw_line] if status in ("", "new") else []
            status_counts[status] += 1
            seen.add(line)
        yield doc_id, text and "\n".join(
            kept_lines
        ), status_counts.total() - status_counts[""], status_counts[
            "same"
        ], status_counts[
            "close"
        ]


def test_banded_edit_distance_matches_full_dp():
    for first, second in generate_similar_pairs(3000):
        lines, distance = Lines.of(pa.array([first, second])), edit_distance(
            first, second
        )
        assert [
            is_within_edit_distance(lines[0], lines[1], limit) for limit in range(5)
        ] == [distance <= limit for limit in range(5)]


@pytest.mark.parametrize(
    "rule", [EditDistanceRule(), EditDistanceRule(4, 3), EditDistanceRule(1, 2)]
)
def test_candidate_filters_have_no_false_negatives(rule):
    for first, second in generate_similar_pairs(1200):
        if (
            0
            < edit_distance(first, second)
            <= rule.allowed(min(len(first), len(second)))
        ):
            left_keys, right_keys = rule.keys(pa.array([first, second])).to_pylist()
            assert any(
                a >> 1 == b >> 1 and (a | b) & 1 for a in left_keys for b in right_keys
            )
            parities = Lines.of(pa.array([first, second])).parities()
            assert np.bitwise_count(
                parities[0] ^ parities[1]
            ) <= PAIRS_PER_EDIT * edit_distance(first, second)


@pytest.mark.parametrize(
    "rule", [EditDistanceRule(), EditDistanceRule(4, 3), EditDistanceRule(1, 2)]
)
def test_blocking_keys_have_no_false_negatives_for_any_split_points(rule):
    rng = random.Random(3)
    for first, second in generate_similar_pairs(2400):
        if (
            0
            < edit_distance(first, second)
            <= rule.allowed(min(len(first), len(second)))
        ):
            split_points = sorted(rng.sample(range(1, 30), rule.max_edits))
            left_keys, right_keys = rule.keys(
                pa.array([first, second]), pa.array([split_points, split_points])
            ).to_pylist()
            assert any(
                a >> 1 == b >> 1 and (a | b) & 1 for a in left_keys for b in right_keys
            )


def test_split_points_divide_the_region_where_lines_differ():
    lines = Lines.of(
        pa.array([f"{'-' * 30}{letter * 9}{'-' * 21}" for letter in "abc"])
    )
    assert EditDistanceRule().telling_cuts([lines[0], lines[1], lines[2]]).tolist() == [
        33,
        36,
    ]
    assert EditDistanceRule().telling_cuts([lines[0]]).tolist() == [1, 2]


def test_templated_lines_form_small_buckets_without_missing_matches(spark, monkeypatch):
    rng = random.Random(4)
    compare_all = line_dedup.compare_all
    max_bucket_sizes = []

    def compare_all_spy(members_df, *args):
        max_bucket_sizes.append(
            max(size for _, size in members_df.groupBy("bucket").count().collect())
        )
        return compare_all(members_df, *args)

    monkeypatch.setattr(line_dedup, "compare_all", compare_all_spy)
    codes = [rng.randbytes(9).hex() for _ in range(1500)] + ["0" * 18]
    variants = [apply_random_edits(code, 2, rng) for code in codes[:300]]
    rows = enumerate(
        f"This page of the long list was put together for visit {code}."
        for code in codes + variants
    )
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(len(codes)))
    assert max_bucket_sizes and max(max_bucket_sizes) < 10


@pytest.mark.parametrize(
    "rule, tile_side",
    [
        (EditDistanceRule(), 512),
        (EditDistanceRule(3, 6), 3),
        (EditDistanceRule(0), 512),
    ],
)
def test_dedup_matches_brute_force(spark, rule, tile_side):
    rng = random.Random(2)
    base_lines = [generate_text(seed, 1 + seed % 6) for seed in range(25)]

    def generate_line():
        pagination_line = f"Page {rng.randrange(10**4):04d} of the same long list"
        variant = apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), rng)
        return rng.choice(["", " Home\r", pagination_line, variant, variant, variant])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(5))) for doc_id in range(60)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 100), (None, base_lines[5])]
    deduped_df = dedup_lines(documents(spark, rows), rule, tile_side)
    actual = deduped_df.select(
        "doc_id", "text", "n_lines", "n_repeated", "n_similar"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_line_dedup(rows, rule))


def test_handles_long_texts_duplicate_rows_and_emptied_documents(spark):
    long_line = generate_text("long", 30_000)
    multiline_text = "\n".join(generate_text(seed, 8) for seed in range(20_000))
    two_edits = f"X{long_line[1:]}Y"
    three_edits = f"Q{long_line[1:90_000]}Q{long_line[90_000:-1]}Q"
    rows = [
        (1, long_line),
        (2, two_edits),
        (3, three_edits),
        (4, "own"),
        (4, "own"),
        (5, None),
        (6, " \n"),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (7, f"{multiline_text}\n{multiline_text}"),
            (8, "shared\nfirst"),
            (8, "shared\nsecond"),
        ],
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    *others, first, second = sorted(row[:2] for row in deduped_df.collect())
    assert others == [rows[0], *rows[2:], (7, multiline_text)]
    assert sorted(f"{first[1]}\n{second[1]}".split()) == ["first", "second", "shared"]


def test_duplicate_row_does_not_match_its_own_lines(spark):
    rows = [(1, "The same opening words, then one ending")] * 3 + [
        (2, "The same opening words but nothing else")
    ]
    assert (
        sorted(row[:2] for row in drop_repeated_lines(documents(spark, rows)).collect())
        == rows
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_removes_duplicate_lines_and_counts_reconcile(spark, sample_dir):
    def count_lines(texts):
        return Counter(
            line
            for text in texts
            for raw_line in text.split("\n")
            if (line := raw_line.strip(" \t\r"))
        )

    before = count_lines(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    )
    rows = queries.line_dedup(spark, sample_dir).collect()
    after = count_lines(row.text for row in rows)
    assert set(after.values()) == {1} and after.keys() <= before.keys()
    assert sum(row.n_repeated for row in rows) == before.total() - len(before)
    assert sum(row.n_similar for row in rows) == len(before) - len(after)

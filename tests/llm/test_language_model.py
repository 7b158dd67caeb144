import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adfunnel.llm import language_model, queries
from adfunnel.llm.language_model import count_words, fit_lattice_model, score_documents
from adfunnel.llm.lattice import Lattice, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    ascii_lower,
    generate_text,
)

TOKEN_WEIGHTS = {
    b" ": 5,
    b" b": 2,
    b" ba": 3,
    b"a": 4,
    b"ab": 1,
    b"aba": 2,
    b"bab": 0.5,
    b"st": 1,
    b"q": 0.01,
}
VOCABULARY = Vocabulary.of(
    {**TOKEN_WEIGHTS, **{syllable.encode(): 2 for syllable in SYLLABLES}}
)
PIECE_TO_ID = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
END_TOKEN = None


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        word[:length]
        for length in range(1, len(word) + 1)
        if word[:length] in PIECE_TO_ID
    ]
    return (
        [
            [PIECE_TO_ID[prefix], *tail]
            for prefix in prefixes
            for tail in enumerate_segmentations(word[len(prefix) :])
        ]
        if word
        else [[]]
    )


def tokenize(text):
    return [*ascii_lower(text).encode().split(), END_TOKEN]


def expected_base_columns(text, counts):
    tokens = tokenize(text)
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    base_score = math.fsum(
        math.log10((counts[token] + 0.1) / denominator) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"bababa", b"a", "sézü".encode(), b"\xff\x00", b"ababstab"]
    counts = np.array([3, 1, 2, 1, 5])
    lattice = Lattice(pa.array(words), VOCABULARY, np.log(VOCABULARY.probabilities))
    piece_counts, expected_piece_counts = np.zeros((2, len(PIECE_TO_ID)))
    lattice.add_expected_uses(piece_counts, counts)
    for word, count, log_marginal in zip(words, counts, lattice.log_marginals()):
        paths = enumerate_segmentations(b" " + word)
        path_probs = np.array([VOCABULARY.probabilities[path].prod() for path in paths])
        assert log_marginal == pytest.approx(math.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_piece_counts, path, count * prob / path_probs.sum())
    assert piece_counts == pytest.approx(expected_piece_counts)


def test_very_long_word_does_not_underflow():
    log_weights = np.log(VOCABULARY.probabilities)
    splittable_log_prob, unsplittable_log_prob = Lattice(
        pa.array([b"q" * 10**6, b"ab" * 2000]), VOCABULARY, log_weights
    ).log_marginals()
    assert splittable_log_prob == pytest.approx(
        log_weights[PIECE_TO_ID[b" "]] + 10**6 * log_weights[PIECE_TO_ID[b"q"]]
    )
    word, forward = b" " + b"ab" * 2000, [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if word[start:end] in PIECE_TO_ID
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + log_weights[PIECE_TO_ID[word[start:end]]]
                    for start in starts
                ]
            )
        )
    assert (
        unsplittable_log_prob == pytest.approx(forward[-1])
        and unsplittable_log_prob < -1000
    )


def test_word_counts_are_correct_when_counter_flushes_early(monkeypatch):
    monkeypatch.setattr(language_model, "COUNTER_BYTES", 500)
    texts = [generate_text(seed, 40) for seed in range(9)]
    total_counts = Counter()
    for batch in language_model._count_partition_words(
        pa.record_batch({"text": [text]}) for text in texts
    ):
        total_counts.update(dict(zip(*batch.to_pydict().values())))
    assert total_counts == Counter(" ".join(texts).encode().split())


@pytest.mark.parametrize("head_words", [0, 40, 10_000])
def test_scores_match_brute_force_for_any_head_size(spark, head_words):
    train_rows = [
        *((n, generate_text(n, 30)) for n in range(20)),
        (20, "baba " * 300),
        (21, None),
        (None, "One BABA"),
    ]
    rows = [
        *train_rows,
        *enumerate(EDGE_CASE_TEXTS, 100),
        (7, "the same id"),
        (7, "the same id"),
        (200, generate_text("long", 9000)),
    ]
    counts_df = count_words(documents(spark, train_rows))
    model = fit_lattice_model(counts_df, VOCABULARY, passes=1)
    piece_probs = np.exp(model.log_weights)
    reference_counts = Counter(
        token for _, text in train_rows for token in tokenize(text)
    )
    assert piece_probs.sum() + math.exp(model.log_end) == pytest.approx(1)

    def brute_force_score(text):
        marginals = [
            sum(
                piece_probs[path].prod()
                for path in enumerate_segmentations(b" " + word)
            )
            for word in tokenize(text)[:-1]
        ]
        return sum(map(math.log10, [*marginals, math.exp(model.log_end)]))

    def to_sorted_array(records):
        return np.array(
            sorted((-1 if row[0] is None else row[0], *row[1:]) for row in records)
        )

    expected = [
        (
            doc_id,
            *expected_base_columns(text, reference_counts),
            brute_force_score(text),
        )
        for doc_id, text in rows
    ]
    actual = score_documents(
        documents(spark, rows), model, counts_df, head_words
    ).collect()
    assert to_sorted_array(actual) == pytest.approx(
        to_sorted_array(expected), rel=1e-10
    )


def test_training_increases_held_out_likelihood(spark):
    counts_df = count_words(
        documents(spark, [(n, generate_text(n, 100)) for n in range(40)])
    )
    held_out_words = pa.array(generate_text("held out", 500).encode().split())
    initial_log_probs, trained_log_probs = (
        fit_lattice_model(counts_df, VOCABULARY, passes).log_marginals(held_out_words)
        for passes in (0, 2)
    )
    assert sum(initial_log_probs.to_pylist()) < sum(trained_log_probs.to_pylist()) < 0


def test_handles_empty_input(spark):
    counts_df = count_words(documents(spark, []))
    model = fit_lattice_model(counts_df, VOCABULARY)
    assert score_documents(documents(spark, []), model, counts_df).collect() == []
    (row,) = score_documents(
        documents(spark, [(1, "baba ke")]), model, counts_df
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -math.inf < row.score < 0


def test_query_fits_on_training_fold_only(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = queries.lattice_likelihood(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_base_columns(texts[row.doc_id], counts)
        )
        assert -math.inf < row.score < 0

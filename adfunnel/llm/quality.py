"""A document quality classifier built on random-indexing word vectors.

Each word has a sparse random index vector, and its embedding is the sum of its neighbours' index vectors over the
whole corpus (Kanerva et al., 2000). A document's word vectors are pooled and scored by a small MLP.

Case is preserved, and runs of symbols or line breaks count as words, since both are strong quality signals. Words are
hashed into ``NUM_HASH_BUCKETS`` rows, which fixes the size of the broadcast model at 8 MB for any corpus.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64

from adfunnel.llm.arrays import to_binary_array, mix64, offsets_to_row_indices
from adfunnel.llm.network import MLPClassifier, train_mlp
from adfunnel.llm.tasks import (
    prepare_session,
    aggregate_array,
    make_text_udf,
    slice_by_text_bytes,
)
from adfunnel.llm.words import ALPHANUMERIC_OR_SYMBOL_TABLE, Words

NUM_HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
INDEX_SIGNS = (1.0, 1.0, -1.0, -1.0)
CONTEXT_WORDS = 2
NUM_FEATURES = 2 * EMBEDDING_DIM
MAX_EXAMPLES = 30_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: MLPClassifier

    def scores(self, texts: pa.Array) -> pa.DoubleArray:
        return pa.array(
            self.network.probabilities(pool_word_vectors(texts, self.word_vectors))
        )


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train one L2-normalised context vector per hash bucket on all texts. Buckets with no neighbours stay zero."""
    prepare_session(docs.sparkSession)
    contexts = aggregate_array(
        docs.select("text"),
        _accumulate_context_vectors,
        (NUM_HASH_BUCKETS, EMBEDDING_DIM),
    ).astype(np.float32)
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    return contexts


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Concatenate each text's mean word vector with a mean that zeroes repeats and so shrinks for repetitive text."""
    words, buckets = _hash_words_to_buckets(texts)
    keys, counts = np.unique(
        offsets_to_row_indices(words.bounds) * NUM_HASH_BUCKETS + buckets,
        return_counts=True,
    )
    weights = np.array([counts, np.ones_like(counts)], np.float32)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_HASH_BUCKETS)
    vectors = word_vectors.take(keys % NUM_HASH_BUCKETS, axis=0)
    sums = np.array(
        [
            weights[:, start:end] @ vectors[start:end]
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    return (
        sums.reshape(len(texts), NUM_FEATURES)
        / np.maximum(words.counts, 1).astype(np.float32)[:, None]
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all ``docs`` and the classifier on ``labels``, with ``doc_id`` and ``quality`` 0 or 1.

    The classifier uses at most ``max_examples`` labelled documents, sampled by id hash. Features come from the text
    only. Null labels and labels with no matching document are skipped, and an id with several labels takes the
    highest. If there are no usable labels, as with an empty table, every text scores 0.5.
    """
    word_vectors = train_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: pa.Array) -> pa.BinaryArray:
        return to_binary_array(
            pool_word_vectors(texts, broadcast_vectors.value).ravel(),
            np.arange(len(texts) + 1) * NUM_FEATURES,
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(_sample_labels(docs, labels, max_examples)), "doc_id")
        .select(
            "doc_id",
            "quality",
            make_text_udf(extract_features, "binary")("text").alias("features"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
    )
    rows = sorted(examples.collect())
    feature_matrix = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, NUM_FEATURES)
    return QualityModel(
        word_vectors, train_mlp(feature_matrix, np.array([row.quality for row in rows]))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, the probability that the whole text is of good quality.

    Rows are scored on their text alone, with no shuffle. Null and empty texts pool to zero and get the same score.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)
    return docs.withColumn(
        "score",
        make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
            "text"
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= min_score).select("row.*")


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labels, prefiltering by hash so the task that applies the limit gets few rows."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_hash = xxhash64("doc_id")
    return (
        matched_labels.filter(
            pmod(doc_hash, max(matched_labels.count(), 1)) < max_examples
        )
        .orderBy(doc_hash)
        .limit(max_examples)
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.of(texts, ALPHANUMERIC_OR_SYMBOL_TABLE, lower=False)
    return words, (words.hashes() % NUM_HASH_BUCKETS).astype(np.int64)


@cache
def index_places() -> np.ndarray:
    """Return the index vectors' nonzero dimensions: ``[s, b]`` is where bucket ``b`` has value ``INDEX_SIGNS[s]``."""
    random_keys = mix64(
        np.arange(1, NUM_HASH_BUCKETS * EMBEDDING_DIM + 1, dtype=np.uint64)
    ).reshape(NUM_HASH_BUCKETS, EMBEDDING_DIM)
    return np.argsort(random_keys)[:, : len(INDEX_SIGNS)].T.astype(np.uint8, order="C")


def _accumulate_context_vectors(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
    flat_contexts = contexts.reshape(-1)
    for text_slice in slice_by_text_bytes(batch["text"]):
        words, buckets = _hash_words_to_buckets(batch["text"][text_slice])
        text_idx = offsets_to_row_indices(words.bounds)
        for distance in range(1, CONTEXT_WORDS + 1):
            is_same_text = text_idx[distance:] == text_idx[:-distance]
            left_buckets = buckets[:-distance][is_same_text]
            right_buckets = buckets[distance:][is_same_text]
            for row_offsets, neighbours in (
                (left_buckets * EMBEDDING_DIM, right_buckets),
                (right_buckets * EMBEDDING_DIM, left_buckets),
            ):
                for dims, sign in zip(index_places(), INDEX_SIGNS):
                    np.add.at(flat_contexts, row_offsets + dims[neighbours], sign)

"""Document likelihood under a unigram subword model, with a word unigram model as the baseline.

Both models lowercase A-Z, split on ASCII whitespace, and append one end token to each document. No piece spans two
words, so a document's lattice is a chain of word lattices, and its marginal probability is the product of their
marginals. The models are therefore trained on corpus word counts, and a lattice is built once per distinct word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from adfunnel.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    row_sums,
)
from adfunnel.llm.lattice import Vocabulary, build_lattices
from adfunnel.llm.tasks import (
    ARROW_BATCH_BYTES,
    Batches,
    prepare_session,
    aggregate_array,
    slice_by_text_bytes,
)
from adfunnel.llm.words import NON_WHITESPACE_TABLE, WordCache, Words
from adfunnel.scratch import rewritten

SMOOTHING = 0.1
COUNTER_BYTES = 8 << 20
# Limits on the broadcast word counts: maximum number of words and maximum bytes per word.
HEAD_WORDS = 1 << 19
HEAD_WORD_BYTES = 48


@dataclass(frozen=True)
class WordCounts:
    """A materialised ``table`` of ``word`` (binary) and ``count``, plus corpus totals that include end tokens."""

    table: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    def head(self, max_words: int) -> pa.Table:
        """Return up to ``max_words`` of the most frequent words, taking only complete log2 frequency buckets."""
        short_words_df = self.table.filter(
            length("word") <= HEAD_WORD_BYTES
        ).withColumn("octave", floor(log2("count")))
        bucket_sizes = sorted(
            short_words_df.groupBy("octave").count().collect(), reverse=True
        )
        num_buckets = np.searchsorted(
            np.cumsum([size for _, size in bucket_sizes]), max_words, "right"
        )
        return (
            short_words_df.filter(
                col("octave").isin([bucket for bucket, _ in bucket_sizes[:num_buckets]])
            )
            .drop("octave")
            .toArrow()
        )


@dataclass(frozen=True)
class LatticeModel:
    """Natural log probabilities of the vocabulary pieces and the end token. The probabilities sum to one."""

    vocabulary: Vocabulary
    log_weights: np.ndarray
    log_end: float

    @classmethod
    def from_uses(
        cls, vocabulary: Vocabulary, piece_counts: np.ndarray, end_count: float
    ) -> "LatticeModel":
        total = piece_counts.sum() + end_count
        return cls(
            vocabulary, np.log(piece_counts / total), math.log(end_count / total)
        )

    def log_marginals(self, words: pa.BinaryArray) -> pa.DoubleArray:
        chunks = [
            lattice.log_marginals()
            for _, lattice in build_lattices(words, self.vocabulary, self.log_weights)
        ]
        return pa.array(np.concatenate([np.zeros(0), *chunks]))


def count_words(docs_df: DataFrame) -> WordCounts:
    """Count words across all rows, including duplicate rows. Null or empty text contributes only an end token."""
    prepare_session(docs_df.sparkSession)
    partial_counts_df = docs_df.select("text").mapInArrow(
        _count_partition_words, "word binary, count long"
    )
    counts_df = rewritten(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct = counts_df.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    num_docs = docs_df.count()
    return WordCounts(
        counts_df, num_docs, num_words + num_docs, num_distinct + (num_docs > 0)
    )


def fit_lattice_model(
    word_counts: WordCounts, vocabulary: Vocabulary, passes: int = 2
) -> LatticeModel:
    """Fit piece probabilities to the corpus with ``passes`` EM iterations, starting from the vocabulary's scores.

    The set of pieces is fixed. The initial scores act as a prior averaging one pseudo-count per piece, so no piece
    gets zero probability. With zero passes or no documents, the model keeps the initial scores.
    """
    prior = vocabulary.probabilities * len(vocabulary.pieces)
    end_count = word_counts.documents + 1
    model = LatticeModel.from_uses(
        vocabulary, prior + vocabulary.probabilities * word_counts.tokens, end_count
    )
    for _ in range(passes):
        model = LatticeModel.from_uses(
            vocabulary,
            prior + _compute_expected_counts(word_counts.table, model),
            end_count,
        )
    return model


def score_documents(
    docs_df: DataFrame,
    model: LatticeModel,
    word_counts: WordCounts,
    max_broadcast_words: int = HEAD_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs_df``.

    ``score`` is the log10 probability of the text, marginalised over all segmentations. ``base_score`` is the log10
    probability under the word unigram model with add-0.1 smoothing, and ``n_known`` counts its in-vocabulary tokens.

    Frequent words (the hot keys) are looked up in a broadcast table of at most ``max_broadcast_words`` entries. All
    other words are joined with the materialised counts, so the result is exact for any vocabulary size.

    Null or empty text is scored as a single end token. Rows with null or duplicate ids are scored independently.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_state = prepare_session(docs_df.sparkSession).sparkContext.broadcast(
        (model, word_counts.head(max_broadcast_words))
    )

    @arrow_udf(
        "n_words long, log_words double, n_known long, log_counts double, rare array<binary>"
    )
    def compute_partial_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice_model, head_counts = broadcast_state.value
        log_marginals = WordCache(lattice_model.log_marginals)
        for texts in batches:
            for chunk in slice_by_text_bytes(texts, limit=2 * ARROW_BATCH_BYTES):
                yield _score_with_head_vocabulary(
                    Words.of(texts[chunk], NON_WHITESPACE_TABLE),
                    log_marginals,
                    head_counts,
                )

    partial_scores_df = docs_df.select(
        "doc_id",
        monotonically_increasing_id().alias("key"),
        compute_partial_scores("text").alias("look"),
    )
    partial_scores_df = rewritten(partial_scores_df.select("doc_id", "key", "look.*"))
    rare_scores_df = (
        partial_scores_df.select("key", explode("rare").alias("word"))
        .join(word_counts.table, "word")
        .groupBy("key")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    n_known_words = col("n_known") + zeroifnull("rare_known")
    log_numerator = (
        col("log_counts")
        + zeroifnull("rare_log_counts")
        + (col("n_words") - n_known_words) * math.log10(SMOOTHING)
        + math.log10(word_counts.documents + SMOOTHING)
    )
    log_denominator = math.log10(
        word_counts.tokens + SMOOTHING * (word_counts.distinct_tokens + 1)
    )
    return partial_scores_df.join(rare_scores_df, "key", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_known_words + int(word_counts.documents > 0)).alias("n_known"),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
        ((col("log_words") + model.log_end) / math.log(10)).alias("score"),
    )


def _count_partition_words(batches: Batches) -> Batches:
    """Pre-aggregate word counts within a partition, flushing when the buffered words exceed ``COUNTER_BYTES``."""
    words = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [words, Words.of(batch["text"], NON_WHITESPACE_TABLE).strings()]
        ).dictionary_encode()
        merged_counts = np.bincount(
            encoded.indices[len(words) :].to_numpy(), minlength=len(encoded.dictionary)
        )
        merged_counts[: len(words)] += counts
        words, counts = encoded.dictionary, merged_counts
        if words.nbytes > COUNTER_BYTES:
            yield pa.record_batch({"word": words, "count": counts})
            words, counts = words[:0], counts[:0]
    yield pa.record_batch({"word": words, "count": counts})


def _compute_expected_counts(counts_df: DataFrame, model: LatticeModel) -> np.ndarray:
    def accumulate_counts(expected_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, lattice in build_lattices(
            batch["word"], model.vocabulary, model.log_weights
        ):
            lattice.add_expected_uses(expected_counts, batch["count"][chunk].to_numpy())

    return aggregate_array(counts_df, accumulate_counts, model.log_weights.shape)


def _score_with_head_vocabulary(
    words: Words, log_marginals: WordCache, head_counts: pa.Table
) -> pa.StructArray:
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = (
        head_counts["count"]
        .take(pc.index_in(encoded.dictionary, head_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[codes]
    rare_offsets = lengths_to_offsets(is_rare)[words.bounds]
    return to_struct_array(
        n_words=words.counts,
        log_words=row_sums(
            log_marginals(encoded.dictionary).to_numpy()[codes], words.bounds
        ),
        n_known=words.counts - np.diff(rare_offsets),
        log_counts=row_sums(
            np.where(counts > 0, np.log10(counts + SMOOTHING), 0)[codes], words.bounds
        ),
        rare=to_list_array(encoded.dictionary.take(codes[is_rare]), rare_offsets),
    )

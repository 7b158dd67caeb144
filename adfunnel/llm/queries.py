"""Corpus operator queries that run on full tables with production settings and summarise results for comparison."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from adfunnel.llm import chat, corpus, language_model, packing, quality, token_store
from adfunnel.llm.corpus import Corpus, is_held_out
from adfunnel.llm.decontamination import find_contamination
from adfunnel.llm.embedding_dedup import find_embedding_duplicates
from adfunnel.llm.lattice import Vocabulary
from adfunnel.llm.line_dedup import dedup_lines
from adfunnel.llm.near_duplicates import cluster_near_duplicates
from adfunnel.llm.sharding import assign_shards, record_size
from adfunnel.llm.tokenization import get_vocabulary_path
from adfunnel.scratch import create_scratch_dir

STORE_END_ID = 2
LANGUAGE_MODEL_FOLDS = 10
NUM_SHARDS = 24


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset and checksum."""
    path = create_scratch_dir(spark, "tokens").path
    encoding = corpus.load_encoding(STORE_END_ID)
    token_store.write_token_store(
        Corpus(spark, data_dir).table("documents"), path, encoding
    )
    stored_df = token_store.read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    tables = Corpus(spark, data_dir)
    return find_contamination(
        tables.table("documents").select("doc_id", "text"), tables.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword and word models trained on 90% of the documents."""
    docs = Corpus(spark, data_dir).table("documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    counts = language_model.count_words(docs.filter(~held_out))
    vocabulary = Vocabulary.from_sentencepiece(get_vocabulary_path(corpus.SUBWORD_FILE))
    return language_model.score_documents(
        docs, language_model.fit_lattice_model(counts, vocabulary), counts
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a classifier trained on 80% of the labels."""
    tables = Corpus(spark, data_dir)
    docs = tables.table("documents")
    return quality.score_quality(
        docs, quality.train_quality_model(docs, tables.training_labels())
    ).select(
        "doc_id",
        is_held_out(corpus.LABEL_FOLDS).alias("held_out"),
        "score",
        (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(Corpus(spark, data_dir).table("documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and count the lines removed from each document."""
    return dedup_lines(
        Corpus(spark, data_dir).table("documents").select("doc_id", "text")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at a cosine similarity of at least 0.95, and its connected component."""
    return find_embedding_duplicates(Corpus(spark, data_dir).table("embeddings"))


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns parsed back from each text and the text selected by its loss mask."""
    loss_texts = transform(
        F.filter("segments", lambda seg: seg.loss),
        lambda seg: template.unescaped(seg.text),
    )
    parsed_df = chat.format_conversations(turns, template).withColumns(
        {"turns": template.parse(col("text")), "learned": array_join(loss_texts, "")}
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "status",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 contiguous shards of nearly equal byte size."""
    checksum = crc32(coalesce("text", lit("")))
    docs = Corpus(spark, data_dir).table("documents")
    sizes_df = docs.select(
        "doc_id", record_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(sizes_df, NUM_SHARDS, col("size")).select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens, and return each chunk's position."""
    encoding = replace(corpus.load_encoding(corpus.PACKING_END_ID), id_bytes=4)
    chunks = packing.tokenize_into_chunks(
        Corpus(spark, data_dir).table("documents"), encoding, corpus.SEQUENCE_LENGTH
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_LENGTH
    )

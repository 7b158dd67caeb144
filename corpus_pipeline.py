"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other corpus
tables. All stages except the last preserve their input columns. Every stage accepts an empty table and passes extra
columns through; see the operator docstrings for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from adfunnel.llm import (
    corpus,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality,
)
from adfunnel.llm.corpus import Corpus
from adfunnel.scratch import rewritten, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if there are no labels."""
    return quality.filter_by_quality(
        docs, quality.train_quality_model(docs, Corpus(spark, sf_dir).training_labels())
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents with no remaining lines, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).table("benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and documents. Null text yields only the EOS token."""
    chunks_df = packing.tokenize_into_chunks(
        docs, corpus.load_encoding(corpus.PACKING_END_ID), corpus.SEQUENCE_LENGTH
    )
    return packing.assemble_sequences(packing.pack(chunks_df, corpus.SEQUENCE_LENGTH))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet and read by the next stage."""
    docs = Corpus(spark, sf_dir).table("documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return rewritten(final_stage(spark, docs, sf_dir))

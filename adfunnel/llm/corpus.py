"""Access to the tables in a corpus directory, and settings shared by the corpus queries and pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from adfunnel.llm.tokenization import Encoding, get_vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
PACKING_END_ID = 0
LABEL_FOLDS = 5


def load_encoding(end_id: int) -> Encoding:
    return Encoding.from_file(get_vocabulary_path(TOKENIZER_FILE), end_id)


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, which is excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


@dataclass(frozen=True)
class Corpus:
    """Reader for corpus tables, each stored in ``data_dir`` as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def training_labels(self) -> DataFrame:
        return self.table("labels").filter(~is_held_out(LABEL_FOLDS))

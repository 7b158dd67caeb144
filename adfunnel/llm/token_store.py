"""Store a corpus as flat binary files of token ids, with Elias-Fano encoded document boundaries.

A store is a directory of token files plus a Parquet ``manifest`` listing them in ``doc_id`` order. Each file contains:

1. the concatenated token ids of its documents, starting at byte 0 so that a trainer can memory-map them;
2. the Elias-Fano encoded document boundaries within that array;
3. the Elias-Fano encoded ``doc_id`` values, relative to the first;
4. a fixed-size footer.

Each task attempt writes to unique file names, and Spark commits manifest rows only for successful attempts,
so orphaned files from a lost executor are never read.
"""

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from adfunnel.files import Location
from adfunnel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_weight,
)
from adfunnel.llm.elias_fano import EliasFano
from adfunnel.llm.relational import compute_prefix_sums, unpack_row_with_fields
from adfunnel.llm.tasks import Batches, prepare_session
from adfunnel.llm.tokenization import Encoding
from adfunnel.scratch import staged

MAGIC = b"TOKENEF1"
# Fields: byte lengths of the token, boundary and doc_id sections; first doc_id; bytes per token id; magic bytes.
FOOTER = struct.Struct("<QIIqB8s")
READ_BATCH_TOKENS = 1 << 20


class TokenFile:
    """Random-access reader for the documents in one token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer = source.read_at(FOOTER.size, max(source.size() - FOOTER.size, 0))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a whole token file")
        (
            array_bytes,
            boundary_bytes,
            doc_id_bytes,
            self._first_doc_id,
            self.id_bytes,
            _,
        ) = FOOTER.unpack(footer)
        self.boundaries = EliasFano.from_bytes(
            source.read_at(boundary_bytes, array_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            source.read_at(doc_id_bytes, array_bytes + boundary_bytes)
        )

    @classmethod
    @contextmanager
    def open(cls, uri: str) -> Iterator["TokenFile"]:
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_file(path) as source:
            yield cls(source)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.ids(self.boundaries[index], self.boundaries[index + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        content = self._source.read_at(
            (stop - start) * self.id_bytes, start * self.id_bytes
        )
        return np.frombuffer(content, f"<u{self.id_bytes}")

    def doc_ids(self) -> pa.Array:
        non_null_ids = self._doc_ids.decode().view(np.int64) + self._first_doc_id
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def write_token_store(
    docs: DataFrame, path: str, encoding: Encoding, file_bytes: int = 256 << 20
) -> None:
    """Tokenize whole documents into a new store at ``path``, rolling over to a new file after ``file_bytes``.

    A null or empty text is stored as just the end-of-document token. Null ids sort first, and rows with a duplicate
    ``doc_id`` are all stored, ordered by text hash. Other columns are ignored. An empty table produces a store with
    no token files.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path).qualified()
    if (store_dir / "manifest").exists():
        raise FileExistsError(f"{path} already holds a token store")
    store_dir.make_folder()
    uri = store_dir.path
    tokenize = encoding.tokenizer(spark)
    id_bytes = encoding.id_bytes

    def write_files(batches: Batches) -> Batches:
        batches = tokenize(batches)
        for file_index, first_batch in enumerate(batches):
            name = f"part-{first_batch['range'][0].as_py():07d}-{file_index:05d}-{uuid4().hex}.tokens"
            n_docs, n_tokens = _write_file(
                f"{uri}/{name}", chain([first_batch], batches), id_bytes, file_bytes
            )
            yield pa.record_batch(
                {"file": [name], "documents": [n_docs], "tokens": [n_tokens]}
            )

    order_by = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    partitioned_df = sorted_df.withColumn("range", spark_partition_id())
    with staged(
        partitioned_df.mapInArrow(
            write_files, "file string, documents long, tokens long"
        )
    ) as files_df:
        manifest_df = unpack_row_with_fields(
            compute_prefix_sums(files_df, ["file"], col("tokens")).rows,
            {"start": col("before")},
        )
        manifest_df.write.parquet((store_dir / "manifest").path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit integers, regardless of the stored width.
    """
    uri = Location(prepare_session(spark), path).qualified().path

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile.open(f"{uri}/{entry['file']}") as file:
                yield from _read_documents(file, entry["start"])

    manifest_df = spark.read.schema("file string, start long").parquet(
        f"{uri}/manifest"
    )
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    return partitioned_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme = urlparse(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(
    uri: str, batches: Batches, id_bytes: int, file_bytes: int
) -> tuple[int, int]:
    """Stream batches into one file until it reaches ``file_bytes``, and return its document and token counts."""
    file_system, path = _resolve_filesystem(uri)
    lengths, doc_ids = [], []
    with file_system.open_output_stream(path) as sink:
        for batch in batches:
            ids, offsets = get_bytes_and_offsets(batch["ids"])
            sink.write(ids)
            lengths.append(np.diff(offsets) // id_bytes)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            if sink.tell() >= file_bytes:
                break
        boundaries = lengths_to_offsets(np.concatenate(lengths))
        non_null_ids = np.concatenate(doc_ids)
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        sections = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (boundaries, non_null_ids - first_doc_id)
        ]
        sink.write(
            b"".join(
                [
                    *sections,
                    FOOTER.pack(
                        sink.tell(), *map(len, sections), first_doc_id, id_bytes, MAGIC
                    ),
                ]
            )
        )
    return len(boundaries) - 1, int(boundaries[-1])


def _read_documents(file: TokenFile, file_start: int) -> Batches:
    boundaries = file.boundaries.decode().astype(np.int64)
    doc_ids = file.doc_ids()
    for chunk in slice_by_weight(np.diff(boundaries), READ_BATCH_TOKENS):
        offsets = boundaries[chunk.start : chunk.stop + 1]
        ids = to_binary_array(
            file.ids(offsets[0], offsets[-1]).astype("<u4"), offsets - offsets[0]
        )
        starts = file_start + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[chunk],
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )

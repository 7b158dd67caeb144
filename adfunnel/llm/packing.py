"""Sequence packing with best-two-fit bin packing (Friesen and Langston, SIAM J. Discrete Math. 1991).

The algorithm depends only on lengths, and chunks of equal length are interchangeable. It therefore runs on a length
histogram, whose size depends on the sequence length rather than the corpus, and Spark assigns the chunks to the
resulting slots. The result is the same as packing the whole corpus on a single machine.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adfunnel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from adfunnel.llm.relational import compute_prefix_sums, unpack_row_with_fields
from adfunnel.llm.tasks import Batches
from adfunnel.llm.tokenization import Encoding
from adfunnel.scratch import rewritten

# A slot range holds the chunks of one length with ranks in [first_rank, end_rank), per_sequence in each sequence.
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_chunks(
    docs: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk holds the remainder and the others
    are full. A null or empty text produces one chunk containing the end-of-text token. Every row is processed, even
    if its id is null or duplicated, and other columns are ignored.
    """
    tokenize = encoding.tokenizer(docs.sparkSession)
    id_bytes = encoding.id_bytes

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in tokenize(batches):
            token_bytes, offsets = get_bytes_and_offsets(batch["ids"])
            token_counts = np.diff(offsets) // id_bytes
            chunk_counts = -(-token_counts // capacity)
            doc_idx = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                token_counts[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_bytes, lengths_to_offsets(lengths) * id_bytes
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_into_chunks, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on chunks that have ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0 and offsets are contiguous. Chunks of equal length are assigned to slots in hash order of
    their ids, which mixes adjacent documents and is independent of partitioning. Duplicate rows each get their own
    slot, and empty input produces empty output. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    keyed_chunks = rewritten(
        chunks.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    lengths = keyed_chunks.select(
        "key", "row.length", xxhash64("row.doc_id", "row.piece").alias("draw")
    )
    slot_ranges = chunks.sparkSession.createDataFrame(
        _build_slot_ranges(_compute_length_histogram(lengths, capacity))
    )
    ranked = compute_prefix_sums(
        lengths, ["length", "draw", "key"], col("length")
    ).rows.select("row.*", "rank")
    slot_idx = col("rank") - col("first_rank")
    assignments = (
        ranked.join(broadcast(slot_ranges), "length")
        .filter((slot_idx >= 0) & (col("rank") < col("end_rank")))
        .select(
            "key",
            (
                col("first_sequence")
                + call_function("div", slot_idx, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + slot_idx % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )
    return unpack_row_with_fields(
        keyed_chunks.join(assignments, "key"),
        {"sequence_id": col("sequence_id"), "offset": col("offset")},
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern, as item counts by length, with the number of consecutive bins that use it.

    ``histogram[n]`` is the number of items of length ``n``, up to the capacity. Each bin is filled greedily with the
    longest item that fits. Its shortest item is then swapped for the best-fitting pair of unpacked items, if that
    leaves less free space.
    """
    remaining = histogram.copy()
    while remaining.any():
        pattern, free_space = _fill_bin_greedily(remaining)
        shortest = min(pattern)
        if pair := _find_best_fit_pair(remaining, shortest + 1, shortest + free_space):
            pattern = pattern - Counter([shortest]) + Counter(pair)
            remaining[shortest] += 1
            np.subtract.at(remaining, list(pair), 1)
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= repeats * count
        yield pattern, 1 + repeats


def _fill_bin_greedily(remaining: np.ndarray) -> tuple[Counter, int]:
    """Fill one bin, decrementing ``remaining`` in place. Return its item counts by length and its free space."""
    pattern = Counter()
    free_space = len(remaining) - 1
    while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(fitting_lengths[-1])
        pattern[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_fit_pair(
    remaining: np.ndarray, min_sum: int, max_sum: int
) -> tuple[int, int] | None:
    """Return the lengths of the two items with the largest sum in ``[min_sum, max_sum]``, or None if no pair fits."""
    lengths = np.repeat(np.arange(max_sum), np.minimum(remaining[:max_sum], 2))
    complement_idx = np.searchsorted(lengths, max_sum - lengths, "right") - 1
    sums = np.where(
        complement_idx > np.arange(len(lengths)), lengths + lengths[complement_idx], 0
    )
    if sums.max(initial=0) < min_sum:
        return None
    # Break ties with the most balanced pair, which saves the short items for small gaps.
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[best_idx]), int(lengths[complement_idx[best_idx]])


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in chunks.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_ranges(histogram: np.ndarray) -> pa.Table:
    """Build the lookup table that maps chunks, ranked by length, to sequence slots.

    Each bin pattern repeats until one of its lengths runs out, so the table size depends only on the capacity.
    """
    next_rank = lengths_to_offsets(histogram)
    sequence_id = 0
    slot_ranges = []
    for pattern, num_bins in pack_best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slot_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
    return pa.table(
        dict(
            zip(
                SLOT_COLUMNS,
                np.array(slot_ranges, np.int64).reshape(-1, len(SLOT_COLUMNS)).T,
            )
        )
    )

"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Texts are lowercased (A to Z only) and tokenized into runs of ASCII letters, digits and non-ASCII characters, so
matching ignores case, punctuation and whitespace. Every ``window`` consecutive words of a benchmark item form an
n-gram, and a shorter item with at least one word forms a single n-gram. The n-gram hashes are broadcast so documents
are scanned without a shuffle, and each hash match is verified word by word to rule out collisions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_union,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from adfunnel.llm.arrays import (
    RangeHasher,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from adfunnel.llm.relational import compute_prefix_sums, unpack_row_with_fields
from adfunnel.llm.tasks import prepare_session, make_text_udf
from adfunnel.llm.words import ALPHANUMERIC_TABLE, Words
from adfunnel.scratch import rewritten

NGRAM_SIZE = 10
BROADCAST_TEXT_BYTES = 16 << 20
SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)


@dataclass(frozen=True)
class WindowSet:
    """Distinct n-grams of length ``width``, sorted by hash, each with its start position and the items containing it.

    ``occupied`` is a bitmap indexed by the low bits of each hash. It rejects most lookups without a binary search.
    """

    width: int
    hashes: np.ndarray
    occupied: np.ndarray
    starts: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, words: Words, width: int, item_indices: np.ndarray) -> "WindowSet":
        ngram_counts = words.counts[item_indices] - width + 1
        starts = concat_ranges(words.bounds[item_indices], ngram_counts)
        hashes = RangeHasher(words.hashes())(starts, starts + width)
        order = np.argsort(hashes, kind="stable")
        starts = starts[order]
        hashes = hashes[order]
        strings = words.strings()
        unique_indices = np.flatnonzero(
            np.append(
                True, ~_ngrams_equal(strings, starts[1:], strings, starts[:-1], width)
            )
        )
        occupied = np.zeros(16 << len(unique_indices).bit_length(), bool)
        occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        items_by_ngram = to_list_array(
            np.repeat(item_indices, ngram_counts)[order],
            np.append(unique_indices, len(order)),
        )
        return cls(
            width,
            hashes[unique_indices],
            occupied,
            starts[unique_indices],
            items_by_ngram,
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash matches as parallel arrays of indices into ``hashes`` and into this set's n-grams."""
        candidates = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
        )
        start, end = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, end - start), concat_ranges(start, end - start)


class BenchmarkIndex:
    """An n-gram index over a set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        widths = np.minimum(words.counts, window)
        self._item_ids = item_ids
        self._words = words.strings()
        self._sets = [
            WindowSet.of(words, width, np.flatnonzero(widths == width))
            for width in set(widths) - {0}
        ]

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, matched spans (merged with ``previous_spans``) and matched item ids."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        hasher = RangeHasher(words.hashes())
        word_to_text = offsets_to_row_indices(words.bounds)
        is_hit = _span_coverage_mask(words, previous_spans)
        text_item_pairs = [np.zeros((2, 0), np.int64)]
        for ngrams in self._sets:
            starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - ngrams.width + 1, 0)
            )
            probes, matches = ngrams.probe(hasher(starts, starts + ngrams.width))
            if len(probes):
                is_verified = _ngrams_equal(
                    words.strings(),
                    starts[probes],
                    self._words,
                    ngrams.starts[matches],
                    ngrams.width,
                )
                hit_starts = starts[probes][is_verified]
                is_hit[hit_starts[:, None] + np.arange(ngrams.width)] = True
                text_indices, ngram_indices = np.unique(
                    [word_to_text[hit_starts], matches[is_verified]], axis=1
                )
                items = ngrams.items.take(ngram_indices)
                text_item_pairs.append(
                    [
                        text_indices[pc.list_parent_indices(items).to_numpy()],
                        items.flatten().to_numpy(),
                    ]
                )
        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs, axis=1), axis=1
        )
        item_ids = to_list_array(
            self._item_ids.take(item_indices),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )
        return to_struct_array(
            n_words=words.counts,
            spans=_spans(words, word_to_text, is_hit),
            item_ids=item_ids,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matching n-gram. ``spans`` are the
    maximal runs of matched words, as end-exclusive word and UTF-8 byte offsets. ``item_ids`` are the matched items'
    ids, as sorted strings. Existing columns with these names are replaced.

    At most ``broadcast_bytes`` of benchmark text, plus one item, are indexed at once; the index is about ten times
    that size. A larger benchmark is processed in multiple passes with the same result.

    Each row is scanned independently and in full, regardless of its id. Null and empty texts have no words, in either
    input. Items that share an id are reported once, and an item with a null id still matches words but is omitted
    from ``item_ids``. An empty benchmark produces no matches.
    """
    prepare_session(docs.sparkSession)
    empty_result = struct(
        array().cast(SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    scanned_df = docs.select(
        struct("*").alias("row"), empty_result.alias("found")
    ).select("row", "found.*")
    for chunk_index, items_df in enumerate(
        _split_benchmark(benchmark, broadcast_bytes)
    ):
        scanned_df = rewritten(scanned_df) if chunk_index else scanned_df
        item_ids = array_union("item_ids", array_compact("found.item_ids"))
        scanned_df = scanned_df.withColumn(
            "found", _build_scan_udf(items_df, window)("row.text", "spans")
        )
        scanned_df = scanned_df.select(
            "row", "found.n_words", "found.spans", item_ids.alias("item_ids")
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    fields = {"n_words": col("n_words"), "n_hit": n_hit, "spans": col("spans")}
    return unpack_row_with_fields(
        scanned_df, {**fields, "item_ids": sort_array("item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no matches, unchanged."""
    scanned_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, window
    )
    return scanned_df.filter(col("n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, filler: str = ""
) -> DataFrame:
    """Replace each matched span with ``filler``, keeping all rows. Null texts and texts without matches are unchanged.

    A filler that contains a word also prevents the words on either side of a span from forming a new n-gram.
    """
    scanned_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, window
    )
    scanned_df = scanned_df.select(
        "row", "spans", col("text").cast("binary").alias("bytes")
    )
    starts = array_prepend("spans.end_byte", lit(0).cast("long"))
    ends = array_append("spans.first_byte", length("bytes").cast("long"))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substr("bytes", start + 1, end - start).cast("string"),
    )
    return unpack_row_with_fields(
        scanned_df,
        {"text": when(col("bytes").isNotNull(), array_join(clean_segments, filler))},
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return [items_df]
    prefix_sums = compute_prefix_sums(items_df, ["item_id", "text"], item_bytes)
    chunk_starts = range(0, prefix_sums.total, max_bytes)
    return [
        prefix_sums.rows.filter(
            col("before").between(start, start + max_bytes - 1)
        ).select("row.*")
        for start in chunk_starts
    ]


def _build_scan_udf(items_df: DataFrame, window: int) -> Callable[..., Column]:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(item_ids, texts, window)
    )
    return_schema = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
    return make_text_udf(
        lambda texts, spans: broadcast_index.value.scan(texts, spans), return_schema
    )


def _ngrams_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    equality_masks = [
        pc.equal(left.take(left_starts + offset), right.take(right_starts + offset))
        for offset in range(width)
    ]
    return np.all(
        [mask.to_numpy(zero_copy_only=False) for mask in equality_masks], axis=0
    )


def _span_coverage_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    starts, ends = (
        spans.flatten().field(name).to_numpy() for name in ("first_word", "end_word")
    )
    is_covered = np.zeros(len(words), bool)
    is_covered[
        concat_ranges(
            np.repeat(words.bounds[:-1], spans.value_lengths()) + starts, ends - starts
        )
    ] = True
    return is_covered


def _spans(words: Words, word_to_text: np.ndarray, is_hit: np.ndarray) -> pa.ListArray:
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    text_indices = word_to_text[first]
    spans = to_struct_array(
        first_word=first - words.bounds[text_indices],
        end_word=last + 1 - words.bounds[text_indices],
        first_byte=words.starts[first] - words.text_starts[text_indices],
        end_byte=words.ends[last] - words.text_starts[text_indices],
    )
    return to_list_array(spans, np.searchsorted(first, words.bounds))

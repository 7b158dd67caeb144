"""Corpus-wide line deduplication, by exact match and by edit distance.

Lines are ordered by ``doc_id`` and then by position in the document. A single pass indexes every line by its
fingerprint and by the segment keys of ``EditDistanceRule``. Exact duplicates are found with an aggregation. Only
distinct lines that share a key are fetched and compared, and a line is skipped once it matches an earlier one. When
many non-matching lines share a segment, as templated lines do, they are re-segmented at the positions that differ.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from adfunnel.llm.edit_distance import (
    PAIRS_PER_EDIT,
    EditDistanceRule,
    Lines,
    is_within_edit_distance,
)
from adfunnel.llm.relational import fingerprint, bloom_prefilter, unpack_row_with_fields
from adfunnel.llm.tasks import Batches, prepare_session, make_text_udf
from adfunnel.llm.tiles import (
    TILE_SIZE,
    compare_all,
    compare_within_blocks,
    iter_tile_pairs,
    iter_tile_probes_and_targets,
)
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.scratch import Materializer, rewritten, workspace

PADDING = " \t\r"
PLACE = "place struct<doc_id: long, version: long, line: int>"


def dedup_lines(
    docs: DataFrame,
    rule: EditDistanceRule = EditDistanceRule(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return all rows of ``docs``, removing from ``text`` each line that matches any earlier line, kept or not.

    Adds or overwrites ``n_lines`` (non-blank input lines), ``n_repeated`` (exact duplicates removed) and
    ``n_similar`` (fuzzy duplicates removed). Text is split on line feeds, and whole lines are compared after trimming
    spaces, tabs and carriage returns. The result is exact, not approximate.

    Blank lines are preserved, so null and empty texts are unchanged. Null ids sort first. Different texts with the
    same id are ordered by hash, while rows with the same id and text count as one document and all get the same
    result. Empty input produces empty output.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), _document_key().alias("document")
    )
    with workspace(prepare_session(docs.sparkSession)) as materialize:
        lines = _explode_lines(docs)
        segment_keys = make_text_udf(rule.keys, "array<long>")("content")
        line_index = materialize(
            lines.select(
                "place",
                fingerprint("content").alias("digest"),
                segment_keys.alias("keys"),
            )
        )
        fuzzy_duplicates = _find_fuzzy_duplicates(
            _find_candidates(line_index, lines, tile_side, materialize),
            rule,
            tile_side,
            materialize,
        )
        duplicates = (
            _find_exact_duplicates(line_index, materialize)
            .withColumn("exact", lit(True))
            .union(fuzzy_duplicates.select("*", lit(False)))
        )
        duplicates_by_doc = rewritten(
            duplicates.groupBy(
                struct("place.doc_id", "place.version").alias("document")
            ).agg(
                collect_set("place.line").alias("removed"),
                count_if("exact").alias("n_repeated"),
            )
        )
    return _remove_duplicate_lines(
        keyed_docs.join(duplicates_by_doc, "document", "left")
    )


def drop_repeated_lines(
    docs: DataFrame, rule: EditDistanceRule = EditDistanceRule()
) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping documents that lose all their lines."""
    deduplicated = dedup_lines(
        docs.select(
            struct("*").withField("text", lit("")).alias("row"), "doc_id", "text"
        ),
        rule,
    )
    has_lines_left = (col("n_lines") == 0) | (
        col("n_lines") > col("n_repeated") + col("n_similar")
    )
    return unpack_row_with_fields(
        deduplicated.filter(has_lines_left), {"text": col("text")}
    )


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(PADDING))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (``place``) and trimmed ``content``."""
    split_docs = docs.select(
        _document_key().alias("document"), split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        "document", posexplode_outer("lines").alias("line", "raw")
    )
    position = struct("document.doc_id", "document.version", "line")
    return lines.select(
        position.alias("place"), _trim_line(col("raw")).alias("content")
    ).filter(col("content") != "")


def _find_exact_duplicates(
    line_index: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the positions of exact duplicate lines, excluding each first occurrence."""
    digest_stats = line_index.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_stats.filter(col("copies") > 1))
    occurrences = bloom_prefilter(line_index, duplicate_digests, "digest").join(
        duplicate_digests, "digest"
    )
    return occurrences.filter(col("place") != col("first")).select("place")


def _find_candidates(
    line_index: DataFrame, lines: DataFrame, tile_side: int, materialize: Materializer
) -> DataFrame:
    """Return each line's first occurrence in every ``bucket`` where a segment matches a key of a different line."""
    entries = line_index.select(
        "place", "digest", explode("keys").alias("key")
    ).withColumns(
        {"bucket": shiftright("key", 1), "is_segment": col("key").bitwiseAND(1) == 1}
    )
    has_candidate_pair = bool_or("is_segment") & (
        F.min("digest.high") != F.max("digest.high")
    )
    members = materialize(
        _filter_buckets(entries, has_candidate_pair, materialize)
        .groupBy("bucket", "digest")
        .agg(F.min("place").alias("place"), bool_or("is_segment").alias("is_segment"))
    )
    block_counts = members.groupBy("bucket").agg(
        ceil(count("*") / tile_side).alias("blocks")
    )
    # Duplicate input rows repeat the same positions. Deduplicate them so that a line cannot match itself.
    contents = bloom_prefilter(lines, members, "place").dropDuplicates(["place"])
    candidates = members.join(prepare_skew_join_lookup(block_counts), "bucket").join(
        contents, "place"
    )
    return materialize(candidates.withColumn("draw", col("digest.low")).drop("digest"))


def _find_fuzzy_duplicates(
    candidates: DataFrame,
    rule: EditDistanceRule,
    tile_side: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the positions of candidates that match an earlier line. A position may appear more than once.

    In a large bucket, most variants of a line match within their own block. Only the rest probe the other blocks.
    """
    compare_fn = partial(_find_matched_positions, rule)
    block_matches = materialize(compare_within_blocks(candidates, compare_fn, PLACE))
    multi_block_candidates = candidates.filter(col("blocks") > 1)
    if multi_block_candidates.isEmpty():
        return block_matches
    flagged_candidates = multi_block_candidates.join(
        block_matches.distinct().withColumn("probing", lit(False)), "place", "left"
    )
    members = _split_skewed_buckets(
        materialize(flagged_candidates.fillna({"probing": True})),
        rule,
        tile_side,
        materialize,
    )
    return block_matches.union(
        materialize(compare_all(members, compare_fn, PLACE, tile_side))
    )


def _split_skewed_buckets(
    members: DataFrame,
    rule: EditDistanceRule,
    tile_side: int,
    materialize: Materializer,
) -> DataFrame:
    """Split each bucket with more than ``tile_side`` probes into sub-buckets, using a segment self-join on its lines.

    Cut points are chosen from one sample block per bucket. They affect sub-bucket sizes, but never which lines match.
    """
    skewed_buckets = (
        members.filter("probing")
        .groupBy("bucket")
        .count()
        .filter(col("count") > tile_side)
    )
    sample_blocks = members.filter(pmod("draw", "blocks") == 0).join(
        skewed_buckets, "bucket", "left_semi"
    )
    cut_points = materialize(
        compare_within_blocks(
            sample_blocks,
            partial(_compute_bucket_cuts, rule),
            "bucket long, cuts array<long>",
        )
    )
    if cut_points.isEmpty():
        return members
    segment_keys = make_text_udf(rule.keys, "array<long>")("content", "cuts")
    resegmented = materialize(
        members.join(cut_points, "bucket").select(
            *members.columns, segment_keys.alias("keys")
        )
    )
    sub_bucket_keys = array_distinct(transform("keys", lambda key: key.bitwiseOR(1)))
    entries = resegmented.withColumn("part", explode(sub_bucket_keys)).withColumns(
        {
            "bucket": xxhash64("bucket", "part"),
            "is_segment": array_contains("keys", col("part")),
        }
    )
    has_candidate_pair = (
        bool_or("is_segment") & bool_or("probing") & (F.min("draw") != F.max("draw"))
    )
    sub_bucket_members = materialize(
        _filter_buckets(entries, has_candidate_pair, materialize).select(
            members.columns
        )
    )
    return members.join(cut_points, "bucket", "left_anti").unionByName(
        sub_bucket_members
    )


def _filter_buckets(
    entries: DataFrame, agg_condition: Column, materialize: Materializer
) -> DataFrame:
    """Keep entries whose bucket satisfies ``agg_condition``. A Bloom filter drops most others before the join."""
    matching_buckets = materialize(
        entries.groupBy("bucket")
        .agg(agg_condition.alias("is_wanted"))
        .filter("is_wanted")
        .select("bucket")
    )
    return bloom_prefilter(entries, matching_buckets, "bucket").join(
        matching_buckets, "bucket"
    )


def _compute_bucket_cuts(rule: EditDistanceRule, tiles: pa.RecordBatch) -> Batches:
    lines = Lines.of(tiles["content"])
    blocks = [rows for rows, _ in iter_tile_probes_and_targets(tiles)]
    cut_points = [rule.telling_cuts([lines[row] for row in rows]) for rows in blocks]
    yield pa.record_batch(
        {
            "bucket": tiles["bucket"].take([rows[0] for rows in blocks]),
            "cuts": cut_points,
        }
    )


def _find_matched_positions(rule: EditDistanceRule, tiles: pa.RecordBatch) -> Batches:
    lines = Lines.of(tiles["content"])
    positions = pa.RecordBatch.from_struct_array(tiles["place"])
    lengths = np.diff(lines.bounds)
    parities = lines.parities()
    is_segment = tiles["is_segment"].to_numpy(zero_copy_only=False)
    order = pc.sort_indices(
        positions,
        [(name, "ascending") for name in positions.column_names],
        null_placement="at_start",
    )
    rank = np.argsort(order.to_numpy())
    is_matched = np.zeros(len(tiles), bool)
    for probes, targets in iter_tile_pairs(tiles):
        max_edits = rule.allowed(np.minimum(lengths[probes], lengths[targets]))
        hamming_distance = np.bitwise_count(parities[probes] ^ parities[targets])
        is_candidate = (rank[targets] < rank[probes]) & (
            is_segment[probes] | is_segment[targets]
        )
        is_candidate &= hamming_distance <= PAIRS_PER_EDIT * max_edits
        closest_first = np.flatnonzero(is_candidate)[
            np.argsort(hamming_distance[is_candidate], kind="stable")
        ]
        for probe, target, limit in zip(
            *(values[closest_first].tolist() for values in (probes, targets, max_edits))
        ):
            is_matched[probe] = is_matched[probe] or is_within_edit_distance(
                lines[probe], lines[target], limit
            )
    yield tiles.select(["place"]).filter(is_matched)


def _remove_duplicate_lines(rows: DataFrame) -> DataFrame:
    removed_indices = coalesce("removed", array().cast("array<int>"))
    split_docs = rows.select(
        "row",
        "n_repeated",
        removed_indices.alias("removed"),
        split("row.text", "\n").alias("lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    n_repeated = zeroifnull("n_repeated")
    fields = {
        "text": array_join(
            transform(retained_indices, lambda index: get("lines", index)), "\n"
        ),
        "n_lines": zeroifnull(
            array_size(F.filter("lines", lambda line: _trim_line(line) != ""))
        ).cast("long"),
        "n_repeated": n_repeated,
        "n_similar": array_size("removed") - n_repeated,
    }
    return unpack_row_with_fields(split_docs, fields)

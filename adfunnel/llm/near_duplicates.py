"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two documents share an edge if the probability Jaccard similarity of their weighted shingles reaches the threshold,
and clusters are the connected components of that graph. Large groups of duplicates take linear work:

1. Documents with identical shingles are collapsed to one representative.
2. Within each LSH bucket, every member is verified against the most central document.
3. If many members remain outside the center's cluster, as with pages built from one template, those with too much
   unique text to reach the threshold are pruned.
4. Only the remaining ones are compared with the rest of the bucket, in tiles, first by signature and then by text.
   A tile emits only the edges that merge clusters.

Bucket sizes and comparisons are not capped. With the defaults, the signature false negative rate is about 1 in 5,000
for a pair exactly at the threshold, and 1 in a million at a similarity of 0.85.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from adfunnel.llm.arrays import to_binary_array, to_struct_array, get_bytes_and_offsets
from adfunnel.llm.probminhash import Bag, Shingles, compute_similarity_upper_bounds
from adfunnel.llm.relational import bloom_prefilter
from adfunnel.llm.tasks import (
    Batches,
    prepare_session,
    make_text_udf,
    slice_by_text_bytes,
)
from adfunnel.llm.tiles import (
    TILE_SIZE,
    compare_all,
    iter_tile_pairs,
    iter_tile_probes_and_targets,
)
from adfunnel.operators.components import find_connected_components
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.scratch import Materializer, rewritten, workspace

REGISTER_BYTES = 2
ROUNDING = 1e-9
# When sizing tiles, a document counts as one extra member for every this many bytes of text.
MEMBER_TEXT_BYTES = 16 << 10
LINK = ["doc_id", "partner"]
LINK_SCHEMA = "doc_id long, partner long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH parameters. A signature has ``bands * band_registers`` registers."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum fraction of matching registers for a candidate pair: four standard deviations below the threshold."""
        return self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles = Shingles.of(texts, self.shingle_words)
        signatures = shingles.signatures(self.registers).ravel()
        offsets = np.arange(len(texts) + 1) * self.registers
        return to_struct_array(
            digest=shingles.digests(), signature=to_binary_array(signatures, offsets)
        )

    def shingle_shares(self, texts: pa.Array) -> pa.ListArray:
        return Shingles.of(texts, self.shingle_words).shares()

    def are_linked(self, first: Bag, second: Bag) -> bool:
        return first.similarity(second) >= self.threshold - ROUNDING

    def verified_spokes(self, batches: Batches) -> Batches:
        for pairs in batches:
            texts = (
                pa.concat_arrays([pairs["text"], pairs["partner_text"]])
                .fill_null("")
                .dictionary_encode()
            )
            bags, pair_indices = (
                self._bags(texts.dictionary),
                texts.indices.to_numpy().reshape(2, -1).tolist(),
            )
            yield pairs.select(LINK).filter(
                pa.array(
                    [self.are_linked(bags[a], bags[b]) for a, b in zip(*pair_indices)]
                )
            )

    def promising_members(self, tiles: pa.RecordBatch) -> Batches:
        """Yield members whose signature is close to one in another cluster. Only their texts need to be fetched."""
        signatures = (
            get_bytes_and_offsets(tiles["signature"])[0]
            .view("<u2")
            .reshape(-1, self.registers)
        )
        cluster_ids = tiles["group"].to_numpy()
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in map(np.array, iter_tile_pairs(tiles)):
            pairs = pairs[:, cluster_ids[pairs[0]] != cluster_ids[pairs[1]]]
            match_counts = (signatures[pairs[0]] == signatures[pairs[1]]).sum(
                axis=1, dtype=np.uint16
            )
            is_candidate[
                pairs[:, match_counts >= self.least_agreement * self.registers]
            ] = True
        yield tiles.select(["bucket", "doc_id"]).filter(is_candidate)

    def joining_links(self, tiles: pa.RecordBatch) -> Batches:
        """Verify pairs whose upper bound reaches the threshold, skipping clusters already merged within the tile."""
        bags, edges = self._bags(tiles["text"]), []
        doc_ids = tiles["doc_id"].to_numpy()
        cluster_ids = tiles["group"].to_numpy()
        for probes, targets in iter_tile_probes_and_targets(tiles):
            upper_bounds = compute_similarity_upper_bounds(
                [bags[row] for row in probes], [bags[row] for row in targets]
            )
            rows = np.concatenate([probes, targets])
            merged_ids = cluster_ids[rows]
            for first, second in (
                np.argwhere(upper_bounds >= self.threshold - ROUNDING)
                + [0, len(probes)]
            ).tolist():
                if merged_ids[first] != merged_ids[second] and self.are_linked(
                    bags[rows[first]], bags[rows[second]]
                ):
                    merged_ids[merged_ids == merged_ids[first]] = merged_ids[second]
                    edges.append(rows[[first, second]])
        yield pa.record_batch(
            list(doc_ids[np.array(edges, int).reshape(-1, 2).T]), LINK
        )

    def _bags(self, texts: pa.Array) -> list[Bag]:
        return [
            bag
            for text_slice in slice_by_text_bytes(texts)
            for bag in Shingles.of(texts[text_slice], self.shingle_words).bags()
        ]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, its cluster's minimum id, and ``kept``, true for that id.

    Whole texts are compared after ASCII lowercasing and splitting on whitespace. A text shorter than one shingle
    matches only texts with the same words, so null, empty and blank texts form one cluster. Rows with the same id
    count as one document, which can match through any of their texts. Rows with a null id are excluded and other
    columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketch_udf = make_text_udf(config.sketch, "digest binary, signature binary")
    with workspace(prepare_session(docs.sparkSession)) as materialize:
        sketches = materialize(
            texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        representatives = materialize(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
            )
        )
        exact_matches = sketches.join(
            representatives.select("digest", col("doc_id").alias("partner")), "digest"
        )
        edges = _find_verified_edges(
            representatives, texts, config, tile_side, materialize
        ).union(exact_matches.select("doc_id", "partner"))
        clusters = _with_component_id(
            sketches.select("doc_id").distinct(), find_connected_components(edges)
        )
        is_canonical = col("doc_id") == col("group")
        return rewritten(
            clusters.select(
                "doc_id", col("group").alias("class_id"), is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster: the lowest id, with ties broken by lowest text.

    All rows with a null id are kept.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, config).filter("kept").select("doc_id")
    )
    canonical_rows = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).join(canonical_ids, "doc_id", "left_semi")
    deduplicated = canonical_rows.groupBy("doc_id").agg(
        min_by("row", struct("row.text")).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _find_verified_edges(
    representatives: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_side: int,
    materialize: Materializer,
) -> DataFrame:
    """Return enough verified edges to give the same connected components as comparing all pairs in every bucket."""
    members = _assign_lsh_buckets(representatives, config, materialize)
    texts = materialize(bloom_prefilter(texts, members, "doc_id"))

    # Score centrality by bucket size, since the document that others were derived from is in the largest buckets.
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    center_id = max_by("doc_id", struct("centrality", "doc_id"))
    centers = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(center_id.alias("partner"))
    )
    center_edges = materialize(
        members.join(prepare_skew_join_lookup(centers), "bucket")
        .select(*LINK)
        .distinct()
    )

    # A center appears in many pairs. Join its text last to avoid shuffling the replicated copies.
    pairs = center_edges.filter(col("doc_id") != col("partner")).join(texts, "doc_id")
    pairs = pairs.join(texts.toDF("partner", "partner_text"), "partner")
    components = find_connected_components(
        pairs.mapInArrow(config.verified_spokes, LINK_SCHEMA)
    )

    # Merge buckets that share a center, since they contain mostly the same documents in every band.
    clustered = _with_component_id(
        _with_component_id(center_edges, components),
        components,
        "partner",
        "center_group",
    )
    is_probe = (col("group") != col("center_group")).alias("probing")
    clustered = materialize(
        clustered.select(col("partner").alias("bucket"), "doc_id", "group", is_probe)
    )
    unresolved = clustered.join(
        prepare_skew_join_lookup(
            clustered.filter("probing").select("bucket").distinct()
        ),
        "bucket",
        "left_semi",
    )
    skewed_buckets = materialize(
        clustered.filter("probing")
        .groupBy("bucket")
        .count()
        .filter(col("count") > tile_side)
    )
    if not skewed_buckets.isEmpty():
        pruned = _prune_bucket_members(
            clustered.join(skewed_buckets, "bucket", "left_semi"),
            texts,
            config,
            materialize,
        )
        unresolved = (
            unresolved.join(skewed_buckets, "bucket", "left_anti")
            .withColumn("target", lit(True))
            .unionByName(pruned)
        )
    doc_hash = xxhash64("doc_id")
    with_signatures = materialize(
        unresolved.join(representatives.select("doc_id", "signature"), "doc_id")
    ).withColumn("draw", doc_hash)
    candidates = compare_all(
        with_signatures, config.promising_members, "bucket long, doc_id long", tile_side
    ).distinct()
    candidate_texts = materialize(
        with_signatures.drop("signature")
        .join(candidates, ["bucket", "doc_id"])
        .join(texts, "doc_id")
    )
    weight = 1 + floor(zeroifnull(octet_length("text")) / MEMBER_TEXT_BYTES)
    return materialize(
        compare_all(
            candidate_texts, config.joining_links, LINK_SCHEMA, tile_side, weight
        )
    ).union(components)


def _prune_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Drop members that cannot match, and assign buckets and probe/target flags that skip only impossible pairs.

    If fractions X and Y of two documents' shingle weights also occur in other clusters, their similarity is at most
    1 / (1 / X + 1 / Y - 1). To reach a threshold t, both must be at least t, and one at least 2t / (1 + t).
    """
    shared_fractions = _compute_shared_weight_fractions(
        members.select("doc_id", "group").distinct().join(texts, "doc_id"),
        config,
        materialize,
    )
    min_fraction = config.threshold - 2 * ROUNDING
    is_probe = col("probing")
    eligible = members.join(
        shared_fractions.filter(col("share") >= min_fraction), "doc_id"
    )
    has_high_overlap = col("share") >= 2 * min_fraction / (1 + min_fraction)
    high_overlap_cols = {"probing": is_probe & has_high_overlap, "target": lit(True)}
    low_overlap_cols = {"bucket": xxhash64("bucket"), "target": has_high_overlap}
    rebucketed = eligible.withColumns(high_overlap_cols).unionByName(
        eligible.filter(is_probe != has_high_overlap).withColumns(low_overlap_cols)
    )
    return rebucketed.drop("share")


def _compute_shared_weight_fractions(
    docs: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the ``share`` of each document's shingle weight that also occurs in another ``group``, omitting zeros."""
    shares_udf = make_text_udf(
        config.shingle_shares, "array<struct<shingle: long, share: double>>"
    )
    shingles = (
        materialize(docs)
        .withColumn("shares", shares_udf("text"))
        .select("doc_id", "group", inline("shares"))
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_common")
    )
    common_shingles = materialize(shingle_flags.filter("is_common").select("shingle"))
    return materialize(
        shingles.join(common_shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
    )


def _assign_lsh_buckets(
    representatives: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and bucket ``size`` for LSH buckets with more than one document."""
    band_bytes = config.band_registers * REGISTER_BYTES
    band_starts = range(1, config.bands * band_bytes, band_bytes)
    band_hashes = [
        xxhash64(lit(start), substring("signature", start, band_bytes))
        for start in band_starts
    ]
    entries = representatives.select(
        "doc_id", explode(array(band_hashes)).alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialize(
        bloom_prefilter(entries, shared_buckets, "bucket").join(
            shared_buckets, "bucket"
        )
    )


def _with_component_id(
    rows: DataFrame, components: DataFrame, key: str = "doc_id", name: str = "group"
) -> DataFrame:
    return rows.join(components.toDF(key, name), key, "left").withColumn(
        name, coalesce(name, key)
    )

"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts are connected by an edge if they share an LSH bucket and their exact weighted Jaccard
similarity meets the threshold. Duplicate classes are the connected components of this graph, and
are computed without enumerating all pairs in a bucket:

1. Collapse exact duplicates into a single node.
2. Prune nodes that have too much of their weight in unique shingles to match any other node.
3. Compare each remaining node with one anchor, the most central node in its buckets. This resolves
   a group of near duplicates of any size with one comparison per node.
4. Compare the unresolved pairs in tiles of two bounded-size blocks, emitting only edges that merge
   components. If there are many blocks, compare adjacent blocks first and treat the nodes they
   connect as resolved too.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    slice_batches,
    small_batches,
)
from crewledger.llm.columns import (
    document_key,
    join_documents,
    restore_input_columns,
    with_working_columns,
)
from crewledger.llm.shingles import Shingles, TfidfWeighting, fit_weighting
from crewledger.llm.weighted_minhash import band_buckets, draw_samples
from crewledger.operators.graphs import connected_components
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze, releasing_shuffles

# Fixed per-node cost added to the shingle count, to cap the number of short texts in a block.
_NODE_OVERHEAD = 64
_LARGE_BLOCK_COUNT = 8
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, a pair shares a bucket with probability 0.9993 at similarity 0.8 and
    0.99999 at 0.85. ``idf_table_size`` limits the data sent to every task and ``block_shingles``
    limits the work per task; neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 6
    idf_table_size: int = 1 << 18
    block_shingles: int = 1 << 17
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``class_id`` and ``representative`` flag for each row.

    The representative has the smallest id in its class, and that id is the ``class_id``. Words are
    case-insensitive alphanumeric runs, and texts are not truncated. A text shorter than a shingle
    forms a single shingle, and a text with no words only matches exact duplicates. Null texts are
    treated as empty.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows are preserved in the
    result. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_representatives(docs, similarity).select(
        "document.doc_id",
        F.col("leader.doc_id").alias("class_id"),
        (F.col("document") == F.col("leader")).alias("representative"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one representative row per class, preserving all columns."""
    representatives = _assign_representatives(docs, similarity).filter(
        F.col("document") == F.col("leader")
    )
    keyed_docs = with_working_columns(docs, document=document_key())
    representative_docs = join_documents(
        keyed_docs, freeze(representatives.select("document").distinct()), "left_semi"
    )
    return restore_input_columns(representative_docs.dropDuplicates(["document"]))


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each row's ``document`` key to the key of its class representative (``leader``)."""
    with small_batches(docs.sparkSession), releasing_shuffles(docs.sparkSession):
        weighting, texts = fit_weighting(
            docs, similarity.shingle_words, similarity.idf_table_size
        )
        signatures = freeze(_compute_signatures(texts, weighting, similarity))
        nodes = freeze(
            signatures.groupBy("digest")
            .agg(
                _min_document_key(F.col("document")).alias("document"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        vectors = freeze(_with_vectors(_find_candidates(nodes), signatures))
        anchored = freeze(_anchor(vectors, similarity.threshold))
        components = connected_components(_build_similarity_edges(anchored, similarity))

    members = freeze(
        nodes.join(components, "node").select("digest", "document", "component")
    )
    representatives = members.groupBy("component").agg(
        _min_document_key(F.col("document")).alias("leader")
    )
    assignments = join_salted(members, representatives, ["component"]).select(
        "digest", "leader"
    )
    digest_lookup = nodes.join(assignments, "digest", "left").select(
        "digest", F.coalesce("leader", "document").alias("leader")
    )
    return join_salted(
        signatures.select("document", "digest"), digest_lookup, ["digest"]
    ).drop("digest")


def _min_document_key(document: Column) -> Column:
    return F.min_by(document, F.struct(F.isnull(document.doc_id), document))


def _compute_signatures(
    texts: DataFrame, weighting: TfidfWeighting, similarity: SimilarityConfig
) -> DataFrame:
    """Replace each text with its ``digest``, LSH ``buckets``, ``shingles`` and ``weights``.

    The arrays are empty if the text has too little weight in shared shingles to meet the threshold.
    """
    num_bands = similarity.bands
    num_samples = similarity.bands * similarity.band_samples

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, weights, frequencies = weighting.weigh(batch)
            lengths = np.diff(shingles.bounds)
            text_indices = np.repeat(np.arange(len(batch)), lengths)
            total_weight = np.bincount(text_indices, weights, len(batch))
            shared_weight = np.bincount(
                text_indices, weights * (frequencies > 1), len(batch)
            )
            can_match = (lengths > 0) & (
                shared_weight
                >= total_weight * (similarity.threshold - 2 * _FLOAT_TOLERANCE)
            )

            shingle_mask = can_match[text_indices]
            offsets = lengths_to_offsets(lengths * can_match)
            shingles = Shingles(
                shingles.hashes[shingle_mask], shingles.counts[shingle_mask], offsets
            )
            samples = draw_samples(
                shingles, weights[shingle_mask], num_samples, similarity.seed
            )
            flat_buckets = band_buckets(samples[can_match], num_bands).ravel()
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "digest": batch["digest"],
                    "buckets": list_array(
                        flat_buckets, lengths_to_offsets(can_match * num_bands)
                    ),
                    "shingles": list_array(shingles.hashes.view(np.int64), offsets),
                    "weights": list_array(weights[shingle_mask], offsets),
                }
            )

    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        compute_batch_signatures,
        f"document {texts.dtypes[0][1]}, digest binary, buckets array<long>, "
        "shingles array<long>, weights array<float>",
    )


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), "node", *columns)


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with the total size of their shared buckets as ``mates``."""
    members = _explode_buckets(nodes)
    shared_buckets = freeze(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members_with_counts = join_salted(members, shared_buckets, ["bucket"], "inner")
    collision_counts = members_with_counts.groupBy("node").agg(
        F.sum("count").alias("mates")
    )
    return nodes.join(collision_counts, "node").drop("digest")


def _with_vectors(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the ``shingles`` and ``weights`` columns to each candidate."""
    vectors = signatures.select("document", "shingles", "weights")
    candidate_vectors = join_documents(vectors, candidates, "inner").dropDuplicates(
        ["document"]
    )
    return candidate_vectors.select("node", "mates", "buckets", "shingles", "weights")


def _find_unmatchable_nodes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return nodes with too little weight in shared shingles to meet the threshold."""
    total_weight = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    entries = vectors.withColumn("total", total_weight).select(
        "node", "total", F.inline(F.arrays_zip("shingles", "weights"))
    )
    shingle_stats = entries.groupBy("shingles").agg(
        F.count("*").alias("nodes"),
        F.max("node").alias("node"),
        F.max(F.col("weights") / F.col("total")).alias("share"),
    )
    unique_shares = (
        shingle_stats.filter(F.col("nodes") == 1)
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return unique_shares.filter(
        1 - F.col("share") < threshold - 2 * _FLOAT_TOLERANCE
    ).select("node")


def _anchor(vectors: DataFrame, threshold: float) -> DataFrame:
    """Assign each matchable node an ``anchor``, with ``settled`` set if the pair meets the threshold."""
    candidates = vectors.select("node", "mates", "buckets")
    candidates = freeze(
        candidates.join(
            _find_unmatchable_nodes(vectors, threshold), "node", "left_anti"
        )
    )
    members = _explode_buckets(candidates, "mates")
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("mates", "node")).alias("centre"), F.count("*").alias("nodes")
    )
    anchors = freeze(
        join_salted(members, centres.filter(F.col("nodes") > 1), ["bucket"], "inner")
        .groupBy("node")
        .agg(F.max("centre").node.alias("anchor"))
    )

    @F.arrow_udf("double")
    def jaccard(*columns: pa.Array) -> pa.Array:
        rows = ([cell.values.to_numpy() for cell in row] for row in zip(*columns))
        return pa.array([weighted_jaccard(*row) for row in rows], pa.float64())

    anchor_vectors = vectors.select("node", "shingles", "weights").toDF(
        "anchor", "others", "other_weights"
    )
    pairs = join_salted(
        vectors.join(anchors, "node"), anchor_vectors, ["anchor"], "inner", "node"
    )
    matches_anchor = (
        jaccard("shingles", "weights", "others", "other_weights")
        >= threshold - _FLOAT_TOLERANCE
    )
    return pairs.withColumn("settled", matches_anchor).drop(
        "mates", "others", "other_weights"
    )


def weighted_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Compute weighted Jaccard similarity: the sum of minimum weights over the sum of maximums."""
    _, indices, other_indices = np.intersect1d(
        shingles, other_shingles, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(weights[indices], other_weights[other_indices]).sum(
        dtype=float
    )
    return overlap / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - overlap
    )


def _build_similarity_edges(
    anchored: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full similarity graph."""
    edges = anchored.filter("settled").select("node", "anchor")
    group_sizes = _group_sizes(anchored, similarity)
    if not group_sizes.filter(
        ~F.col("group.settled") & (F.col("blocks") > _LARGE_BLOCK_COUNT)
    ).isEmpty():
        neighbour_edges = _link_unresolved_nodes(
            anchored, group_sizes, similarity, neighbours_only=True
        )
        edges = connected_components(edges.union(neighbour_edges))
        anchored = freeze(_collapse_large_components(anchored, edges, similarity))
        group_sizes = _group_sizes(anchored, similarity)
    return edges.union(_link_unresolved_nodes(anchored, group_sizes, similarity))


def _count_blocks(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes requires."""
    total_size = F.sum(F.size("weights") + _NODE_OVERHEAD)
    return F.least(F.ceil(total_size / similarity.block_shingles), F.count("*")).alias(
        "blocks"
    )


def _group_sizes(anchored: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    groups = anchored.groupBy(F.struct("anchor", "settled").alias("group"))
    return freeze(groups.agg(_count_blocks(similarity)))


def _collapse_large_components(
    anchored: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collapse each component larger than one block into a single resolved group."""
    nodes = anchored.join(components, "node", "left")
    sizes = (
        nodes.dropna(subset=["component"])
        .groupBy("component")
        .agg(_count_blocks(similarity))
    )
    is_large = F.isnotnull("blocks")
    return (
        join_salted(
            nodes,
            freeze(sizes.filter(F.col("blocks") > 1)),
            ["component"],
            row_id="node",
        )
        .withColumn(
            "anchor", F.when(is_large, F.col("component")).otherwise(F.col("anchor"))
        )
        .withColumn("settled", is_large | F.col("settled"))
        .select(anchored.columns)
    )


def _link_unresolved_nodes(
    anchored: DataFrame,
    group_sizes: DataFrame,
    similarity: SimilarityConfig,
    neighbours_only: bool = False,
) -> DataFrame:
    """Find edges between nodes that share a bucket but were not resolved by the same anchor.

    Each anchor's resolved and unresolved nodes form separate groups, which are hash-partitioned
    into blocks. A node is replicated to one tile per block of each group it shares a bucket with.
    """
    grouped = anchored.withColumn("group", F.struct("anchor", "settled"))
    members = _explode_buckets(grouped, "group")
    bucket_groups = members.select("bucket", F.col("group").alias("other")).distinct()
    candidates = freeze(
        join_salted(members, bucket_groups, ["bucket"], "inner")
        .filter((F.col("group") != F.col("other")) | ~F.col("group.settled"))
        .select("node", "group", "other")
        .distinct()
    )
    candidates = join_salted(candidates, group_sizes, ["group"], "inner")
    candidates = join_salted(
        candidates, group_sizes.toDF("other", "other_blocks"), ["other"], "inner"
    )
    block_id = F.pmod(F.xxhash64("node"), "blocks") + 1
    first, last = (
        (block_id - 1, block_id + 1)
        if neighbours_only
        else (F.lit(1), F.col("other_blocks"))
    )
    candidates = candidates.withColumn("block", F.explode(F.sequence(first, last)))
    block = F.struct("group", block_id.alias("block"))
    other_block = F.struct(F.col("other").alias("group"), "block")
    tile = F.struct(
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    )
    tile_assignments = candidates.select(
        "node",
        F.to_json(tile).alias("tile"),
        (block <= other_block).alias("low"),
        (block >= other_block).alias("high"),
    )

    label = F.when(F.col("settled"), F.col("anchor")).otherwise(F.col("node"))
    nodes = anchored.select(
        "node", label.alias("label"), "buckets", "shingles", "weights"
    )
    tiles = tile_assignments.join(nodes, "node").groupBy("tile")
    return tiles.applyInArrow(
        lambda table: _link_tile(table, similarity), "node long, other long"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's ``low`` nodes with its ``high`` nodes and return a spanning forest."""
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shingles, weights, buckets = (
        tile[name].combine_chunks() for name in ("shingles", "weights", "buckets")
    )
    lengths = shingles.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    weights = weights.flatten().to_numpy().astype(float)
    buckets = buckets.flatten().to_numpy().reshape(len(nodes), -1)
    vocabulary, shingle_ids = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True
    )
    total_weights = np.add.reduceat(weights, offsets[:-1])
    dense_weights = np.zeros(len(vocabulary))

    is_pending = tile["high"].to_numpy().copy()
    edges = []
    for src in np.flatnonzero(tile["low"].to_numpy()):
        is_pending[src] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[src]))
        candidates = candidates[(buckets[candidates] == buckets[src]).any(axis=1)]
        if not len(candidates):
            continue
        src_slice = slice(offsets[src], offsets[src + 1])
        dst_indices = concat_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingle_ids[src_slice]] = weights[src_slice]
        min_weights = np.minimum(
            dense_weights[shingle_ids[dst_indices]], weights[dst_indices]
        )
        dense_weights[shingle_ids[src_slice]] = 0
        overlaps = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths[candidates])[:-1]
        )
        jaccard_scores = overlaps / (
            total_weights[src] + total_weights[candidates] - overlaps
        )
        for dst in candidates[
            jaccard_scores >= similarity.threshold - _FLOAT_TOLERANCE
        ]:
            if labels[dst] != labels[src]:
                labels[labels == labels[dst]] = labels[src]
                edges.append((src, dst))
    endpoints = nodes[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

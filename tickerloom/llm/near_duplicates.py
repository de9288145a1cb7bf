"""Clusters near duplicates using MinHash LSH candidates, Bayesian pruning and exact Jaccard verification.

Documents with identical shingle sets are deduplicated before the search. The pairs in an LSH bucket are never
materialized in full. First, every member is compared with the bucket's minimum id, which labels most of a duplicate
cluster as connected at linear cost. Then all pairs with different labels are compared in tiles of bounded size, so
no candidate that could merge two clusters is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    expand_ranges,
    iter_group_batches,
    slice_batches_by_text_size,
)
from tickerloom.llm.frames import broadcast_if_small, select_texts_with_id
from tickerloom.llm.minhash import (
    SimilarityConfig,
    hashed_shingles,
    numbered_shingles,
    filter_candidate_pairs,
    compute_signatures,
)
from tickerloom.operators.components import find_connected_components
from tickerloom.operators.rows import salted_join, with_group_aggregates
from tickerloom.operators.workers import map_batches
from tickerloom.sources.scratch import materialize, materialize_result

# A document's weight is its shingle count with this floor, which bounds both the text size and pair count of a tile.
_MIN_DOCUMENT_WEIGHT = 512
# In a tile, each document on the left is paired with each on the right.
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for each document.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields one
    shingle; a null or blank text yields none and matches nothing. Long texts are compared in full. Rows with the same
    id are treated as one document, using the largest shingle set. Rows with a null id and other columns are ignored,
    and empty input yields an empty result. Each tile holds two blocks of about ``block_shingles`` shingles; this
    setting does not affect the result.
    """
    texts = select_texts_with_id(documents)
    components = materialize_result(
        documents.sparkSession,
        lambda: _find_components(texts, similarity, block_shingles),
    )
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows, with all columns, of the documents that :func:`find_near_duplicates` marks as ``kept``."""
    duplicate_ids = (
        find_near_duplicates(documents, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    return valid_docs.join(
        broadcast_if_small(duplicate_ids),
        valid_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_components(
    texts: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    signatures = materialize(_compute_document_signatures(texts, similarity))
    docs = signatures.select("doc_id", "n_shingles", "digest")
    docs = materialize(
        with_group_aggregates(
            docs, ["digest"], "doc_id", first=(F.min, F.col("doc_id"))
        ).drop("digest")
    )
    exact_duplicates = docs.filter(
        (F.col("doc_id") != F.col("first")) & (F.col("n_shingles") > 0)
    ).select("doc_id", "first")
    unique_docs = signatures.filter(F.col("n_shingles") > 0).join(
        broadcast_if_small(exact_duplicates), "doc_id", "left_anti"
    )

    members = materialize(_find_shared_buckets(unique_docs, similarity))
    candidates = materialize(_join_candidate_texts(unique_docs, members, texts))
    min_id_edges = materialize(
        _find_verified_edges(
            _build_min_id_tiles(members, block_shingles), candidates, similarity
        )
    )
    labelled_members = materialize(_propagate_labels(members, min_id_edges))
    cross_label_edges = _find_verified_edges(
        _build_cross_label_tiles(labelled_members, block_shingles),
        candidates,
        similarity,
    )

    roots = find_connected_components(
        exact_duplicates.union(min_id_edges).union(cross_label_edges)
    ).toDF("doc_id", "root")
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return docs.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def _compute_document_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``n_shingles``, the shingle set ``digest``, MinHash ``signature`` and text hash (``version``) per id."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_batches_by_text_size(batches):
            shingle_sets = hashed_shingles(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "version": batch["version"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in compute_signatures(shingle_sets, similarity)
                    ],
                }
            )

    schema = (
        "doc_id long, n_shingles long, version long, digest binary, signature binary"
    )
    signatures = map_batches(
        texts.withColumn("version", F.xxhash64("text")),
        compute_batch_signatures,
        schema,
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.max(F.struct(*signatures.columns[1:])).alias("set"))
        .select("doc_id", "set.*")
    )


def _find_shared_buckets(
    unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, each with its bucket's minimum id and total weight."""
    band_bytes = 2 * similarity.band_rows
    bands = unique_docs.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    members = bands.select(
        "doc_id",
        "band",
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_WEIGHT)).alias("weight"),
        F.pmod(F.hash("doc_id"), 64).alias("salt"),
    )
    # Track each bucket's salts in a bitmask, so the salted join replicates its aggregates only to the salts in use.
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.count("*").alias("size"),
        F.sum("weight").alias("bucket_weight"),
        F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    salts = F.explode(
        F.expr("filter(sequence(0, 63), salt -> bit_get(salts, salt) = 1)")
    ).alias("salt")
    shared_buckets = bucket_stats.filter(F.col("size") > 1).select(
        "bucket", "leader", "bucket_weight", salts
    )
    return members.join(shared_buckets, ["bucket", "salt"]).drop("salt")


def _join_candidate_texts(
    unique_docs: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``signature`` and ``text`` for documents sharing a bucket; later stages need no other text."""
    candidate_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").withColumn(
        "version", F.xxhash64("text")
    )
    candidates = unique_docs.join(candidate_ids, "doc_id", "left_semi").join(
        candidate_texts.hint("merge"), ["doc_id", "version"]
    )
    return candidates.dropDuplicates(["doc_id", "version"]).select(
        "doc_id", "signature", "text"
    )


def _build_min_id_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each document once with each distinct minimum id of its buckets."""
    num_blocks = F.ceil(F.max("bucket_weight") / block_shingles).alias("blocks")
    pairs = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("leader", "doc_id")
        .agg(num_blocks)
    )
    tile_id = F.xxhash64(
        "leader", "blocks", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    ).alias("tile")
    assignments = pairs.select(
        tile_id,
        F.explode(F.create_map(F.lit(_LEFT), "leader", F.lit(_RIGHT), "doc_id")),
    )
    unique_assignments = assignments.toDF("tile", "side", "doc_id").distinct()
    return unique_assignments.withColumns({"label": F.col("doc_id"), "band": F.lit(0)})


def _propagate_labels(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` to each member: the id reached after up to two hops, each to the smallest lower-id neighbour."""
    parents = edges.groupBy(F.greatest("a", "b").alias("doc_id")).agg(
        F.min(F.least("a", "b")).alias("parent")
    )
    ancestors = salted_join(
        parents, parents.toDF("parent", "grandparent"), ["parent"], "doc_id", "left"
    )
    label = F.coalesce("grandparent", "parent", "doc_id").alias("label")
    return members.join(ancestors, "doc_id", "left").select(
        "bucket", "band", "doc_id", "weight", label
    )


def _build_cross_label_tiles(
    labelled_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every pair of a bucket's members with different labels.

    A label whose weight exceeds one block (the ``crowd`` column) gets dedicated blocks, which are not paired with each
    other. The remaining labels share blocks. Blocks are numbered consecutively within a bucket, and each member is
    replicated to one tile for every block it must be compared with.
    """
    label_weights = labelled_members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    label_weights = label_weights.withColumn(
        "crowd", F.when(F.col("weight") > block_shingles, F.col("label"))
    )
    num_blocks = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    label_groups = label_weights.groupBy("bucket", "crowd").agg(
        num_blocks, F.count("*").alias("labels")
    )
    cumulative_blocks = F.sum("blocks").over(
        Window.partitionBy("bucket").orderBy("crowd")
    )
    groups_with_offsets = label_groups.withColumn(
        "first", cumulative_blocks - F.col("blocks")
    )
    bucket_layouts = groups_with_offsets.groupBy("bucket").agg(
        F.sum("labels").alias("labels"),
        F.sum("blocks").alias("total"),
        F.sort_array(
            F.collect_list(F.struct("crowd", "first", "blocks")), asc=False
        ).alias("classes"),
    )
    assignments = salted_join(
        labelled_members,
        bucket_layouts.filter(F.col("labels") > 1),
        ["bucket"],
        "doc_id",
    )

    def build_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    member_group = F.expr(
        "filter(classes, class -> class.crowd = label OR class.crowd IS NULL)[0]"
    )
    assignments = assignments.withColumn("class", member_group).select(
        "bucket", "band", "doc_id", "label", "total", "class.*"
    )
    first_block = F.col("first")
    block = F.col("block")
    other_block = F.col("other")
    num_skipped = F.when(F.col("crowd").isNull(), 0).otherwise(F.col("blocks"))
    assignments = assignments.withColumn(
        "block", first_block + F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )
    blocks_to_compare = F.concat(
        build_range(F.lit(0), first_block),
        build_range(first_block + num_skipped, F.col("total")),
    )
    return assignments.withColumn("other", F.explode(blocks_to_compare)).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.when(block < other_block, _LEFT)
        .when(block > other_block, _RIGHT)
        .otherwise(_BOTH)
        .alias("side"),
        "doc_id",
        "label",
        "band",
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the tiles' near-duplicate pairs. Texts are joined only after pruning."""

    def join_and_partition_by_tile(tile_rows: DataFrame, column: str) -> DataFrame:
        joined = tile_rows.join(
            candidates.select("doc_id", column).hint("merge"), "doc_id"
        )
        return joined.repartition("tile").sortWithinPartitions("tile", "doc_id")

    prune = partial(_prune_candidates, similarity, similarity.required_matches())
    filtered_candidates = map_batches(
        join_and_partition_by_tile(tiles, "signature"),
        prune,
        "tile long, doc_id long, label long, partners binary",
    )
    return map_batches(
        join_and_partition_by_tile(filtered_candidates, "text"),
        partial(_verify_candidate_pairs, similarity),
        "a long, b long",
    )


def _prune_candidates(
    similarity: SimilarityConfig, required: list[tuple[int, int]], batches: Batches
) -> Batches:
    """Yield each tile's rows whose pairs pass the Bayesian test, with a ``partners`` bitmask over the yielded rows."""
    for tile in iter_group_batches(batches, "tile"):
        sides = tile["side"].to_numpy()
        labels = tile["label"].to_numpy()
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), "<u2"
        ).reshape(len(sides), -1)
        left = np.flatnonzero(sides & _LEFT)[:, None]
        right = np.flatnonzero(sides & _RIGHT)
        left_indices, right_indices = np.nonzero(
            (labels[left] != labels[right]) & ((sides[left] != _BOTH) | (left < right))
        )
        pairs = np.column_stack([left[left_indices, 0], right[right_indices]])
        # A pair that shares an earlier band is checked in that band's tile.
        bands = signatures.view(f"V{2 * similarity.band_rows}")
        for band in range(tile["band"][0].as_py()):
            pairs = pairs[bands[pairs[:, 0], band] != bands[pairs[:, 1], band]]
            if not len(pairs):
                break
        pairs = filter_candidate_pairs(signatures, pairs, required)
        if len(pairs):
            rows, pairs = np.unique(pairs, return_inverse=True)
            left_rows, left_inverse = np.unique(pairs[:, 0], return_inverse=True)
            adjacency = np.zeros((len(left_rows), len(rows)), bool)
            adjacency[left_inverse, pairs[:, 1]] = True
            masks = dict(
                zip(left_rows.tolist(), map(bytes, np.packbits(adjacency, axis=1)))
            )
            partners = pa.array(
                [masks.get(row) for row in range(len(rows))], pa.binary()
            )
            yield tile.select(["tile", "doc_id", "label"]).take(rows).append_column(
                "partners", partners
            )


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    for tile in iter_group_batches(batches, "tile"):
        shingle_sets = numbered_shingles(tile["text"], similarity.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets(sizes)
        in_current_set = np.zeros(shingles.max() + 1, bool)
        doc_ids, labels, edges = (
            tile["doc_id"].to_numpy(),
            tile["label"].to_numpy().copy(),
            [],
        )
        for row, mask in enumerate(tile["partners"].to_pylist()):
            candidate_rows = np.flatnonzero(
                np.unpackbits(np.frombuffer(mask or b"", np.uint8))
            )
            candidate_rows = candidate_rows[labels[candidate_rows] != labels[row]]
            if not len(candidate_rows):
                continue
            in_current_set[shingle_sets[row]] = True
            is_shared = in_current_set[
                shingles[expand_ranges(offsets[candidate_rows], sizes[candidate_rows])]
            ]
            in_current_set[shingle_sets[row]] = False
            intersection_sizes = np.add.reduceat(
                is_shared,
                lengths_to_offsets(sizes[candidate_rows])[:-1],
                dtype=np.int64,
            )
            matched_rows = candidate_rows[
                100 * intersection_sizes
                >= similarity.percent
                * (sizes[row] + sizes[candidate_rows] - intersection_sizes)
            ]
            matched_labels, first_indices = np.unique(
                labels[matched_rows], return_index=True
            )
            edges += [
                (doc_ids[row], doc_id)
                for doc_id in doc_ids[matched_rows[first_indices]]
            ]
            labels[np.isin(labels, matched_labels)] = labels[row]
        if edges:
            yield pa.record_batch(list(np.array(edges).T.copy()), names=["a", "b"])

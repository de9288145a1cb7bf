"""Mixes sources to target weights and partitions the mix into shuffled shards using a hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order and repeated until its target word count is reached. That
stream is split into fixed-size blocks; the block count is the source's quota. A binary tree over the shards splits
the quotas with a multivariate hypergeometric draw at each node. Each shard is thus assigned a range of each source's
permuted blocks, which it shuffles. The result is a global shuffle that needs no coordination between shards.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import Batches, expand_ranges, splitmix64
from tickerloom.llm.frames import with_offsets
from tickerloom.llm.words import WORD_PATTERN
from tickerloom.operators.workers import map_batches
from tickerloom.sources.scratch import materialize

MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The word spans sampled from each document and their locations in the output shards.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``taken``, the
    sampled word count including repeats. ``spans`` has one row per contiguous span of a document within a block: the
    block's ``shard`` and ``position``, the span's ``offset`` in the block, and ``doc_id``, ``source``, ``size``,
    ``epoch``, ``first_word`` and ``words``.
    """

    documents: DataFrame
    spans: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``volume`` times the corpus word count across sources by weight, capping each at ``max_epochs``.

    ``weights`` is either a mapping from source to weight (default 0) or a function that receives the sources in code
    point order, null last. Each source meets its target to the nearest word. The result depends on ``seed`` but not
    on row order.

    Null is a valid source; more than ``MAX_SOURCES`` sources raise ``ValueError``. Null or blank texts have size 0 and
    are never sampled, and long texts span multiple blocks. Rows with the same id and source are treated as one
    document with their sizes summed. Rows with a null id and other columns are ignored. Empty input yields an empty mix.
    """
    spark = documents.sparkSession
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).alias("size")
    row_sizes = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("source").cast("string"), word_count
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )

    source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(list(source_sizes))
        if callable(weights)
        else [weights.get(source, 0) for source in source_sizes]
    )
    targets = compute_capped_targets(
        list(source_sizes.values()), source_weights, volume, max_epochs
    )
    source_plan = {
        "stream": pa.array(range(len(source_sizes)), pa.int64()),
        "name": pa.array(source_sizes, pa.string()),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "length": pa.array(map(round, targets), pa.int64()),
    }
    docs_with_targets = doc_sizes.join(
        F.broadcast(spark.createDataFrame(pa.table(source_plan))),
        F.col("source").eqNullSafe(F.col("name")),
    )

    quotas = -(-source_plan["length"].to_numpy() // block_words)
    shards = math.ceil(quotas.sum() / shard_blocks)
    assign_blocks = partial(
        _assign_blocks_to_shards, spark.sparkContext.broadcast(quotas), shards, seed
    )
    blocks = map_batches(
        spark.range(shards),
        assign_blocks,
        "shard long, position long, stream long, block long",
    )
    # Force a sort-merge join: Spark would estimate the size of blocks from the small shard range and broadcast it.
    join_keys = ["stream", "block"]
    spans = (
        blocks.hint("merge")
        .join(_compute_block_spans(docs_with_targets, block_words, seed), join_keys)
        .drop(*join_keys)
    )

    sampled_counts = spans.groupBy(
        F.col("doc_id").alias("id"), F.col("source").alias("of")
    ).agg(F.sum("words").alias("taken"))
    join_condition = (F.col("doc_id") == F.col("id")) & F.col("source").eqNullSafe(
        F.col("of")
    )
    summary = docs_with_targets.join(
        sampled_counts.hint("merge"), join_condition, "left"
    )
    return MixPlan(
        summary.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        ).fillna(0, "taken"),
        spans,
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``documents``, with all columns, sampled, repeated and ordered according to ``mix``.

    Documents are not split: each is placed at the position of its middle word, so a source deviates from its target
    by at most half a document.
    """
    midpoint_offset = F.expr("size div 2") - F.col("first_word")
    midpoint_spans = mix.spans.filter(
        (midpoint_offset >= 0) & (midpoint_offset < F.col("words"))
    )
    positions = midpoint_spans.select(
        "shard",
        "position",
        "offset",
        F.col("doc_id").alias("id"),
        F.col("source").alias("of"),
    )
    rows = documents.select(F.struct("*").alias("row"))
    join_condition = (F.col("row.doc_id") == F.col("id")) & F.col(
        "row.source"
    ).eqNullSafe(F.col("of"))
    rows_with_positions = rows.join(positions.hint("merge"), join_condition)
    sort_keys = ["shard", "position", "offset"]
    return (
        rows_with_positions.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row.*")
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Return each source's target word count, redistributing any excess over its cap to the others by weight."""
    if volume < 0 or any(weight < 0 for weight in weights):
        raise ValueError("The volume and the weights must not be negative.")
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[source] = min(
            remaining_words * exact_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to ``shard`` and return its first permuted block and block count per source.

    Each node's draw is seeded by its shard range, so all shards below it compute the same split.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, left_capacity
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement and return the count per category; exact at any population size.

    A binomial draw approximates the sample size, then items are added or removed uniformly at random to correct it.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    surplus = int(sampled_counts.sum()) - sample_size
    candidate_counts = sampled_counts if surplus > 0 else counts - sampled_counts
    correction_indices = rng.choice(candidate_counts.sum(), abs(surplus), replace=False)
    categories = np.searchsorted(
        np.cumsum(candidate_counts), correction_indices, "right"
    )
    return sampled_counts - np.sign(surplus) * np.bincount(
        categories, minlength=len(counts)
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, reapplied to out-of-range results (cycle walking).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(6):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_index) ^ right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources.")
    return dict(source_sizes)


def _assign_blocks_to_shards(
    quotas: Broadcast, shards: int, seed: int, batches: Batches
) -> Batches:
    permutation_keys = np.random.default_rng(seed).integers(
        1 << 63, size=len(quotas.value), dtype=np.uint64
    )
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        starts, counts = compute_shard_quotas(quotas.value, shards, shard, seed)
        stream_ids = np.repeat(np.arange(len(counts)), counts)
        yield pa.record_batch(
            {
                "shard": np.full(len(stream_ids), shard),
                "position": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(stream_ids)
                ),
                "stream": stream_ids,
                "block": permute_indices(
                    expand_ranges(starts, counts),
                    quotas.value[stream_ids],
                    permutation_keys[stream_ids],
                ),
            }
        )


def _compute_block_spans(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each sampled document into word spans at the block boundaries of its source's stream."""
    non_empty_docs = docs_with_targets.filter(F.col("size") > 0).withColumn(
        "lot", F.xxhash64("doc_id", F.lit(seed))
    )
    sampled_docs = with_offsets(
        non_empty_docs, ["stream"], ["lot", "doc_id"], "size"
    ).filter(F.col("offset") < F.col("length"))
    doc_epochs = sampled_docs.withColumn(
        "epoch",
        F.explode(F.expr("sequence(0L, (length - offset - 1) div source_size)")),
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    doc_epochs = doc_epochs.withColumns(
        {"start": doc_start, "end": F.least(doc_start + F.col("size"), "length")}
    )
    overlapping_blocks = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    return doc_epochs.withColumn("block", F.explode(overlapping_blocks)).select(
        "stream",
        "block",
        (span_start - block_start).alias("offset"),
        "doc_id",
        "source",
        "size",
        "epoch",
        (span_start - F.col("start")).alias("first_word"),
        (F.least("end", block_start + block_words) - span_start).alias("words"),
    )

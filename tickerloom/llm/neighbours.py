"""Approximate nearest neighbour search by Euclidean distance, using multi-probe LSH and exact reranking.

Each vector is hashed to one bucket per table, and buckets are partitioned into cells of bounded size; a skewed bucket
is split across several cells. A query is routed only to the cells of the buckets it probes. Exact distances are
computed there, and the top results are merged across cells and tables. A task keeps one cell in memory at a time and
streams that cell's queries.

Runtime is linear in the number of duplicates. Identical queries are searched once, and identical vectors are indexed
only under as many of their smallest ids as fit in a result, since the rest would lose every tie-break.

The slot width is derived from a search radius, estimated from the exact neighbours of a bounded sample of queries.
A query whose neighbours fall outside that radius is retried with wider slots.
"""

import math
from dataclasses import replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import Batches, expand_ranges, iter_group_streams
from tickerloom.llm.frames import broadcast_if_small
from tickerloom.llm.stable_hashing import Hashing, HashTables
from tickerloom.operators.rows import salted_join, with_group_aggregates
from tickerloom.sources.scratch import materialize, materialize_result

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_CELL_ROWS = 1 << 14
_RADIUS_QUANTILE, _RADIUS_MARGIN = 0.9, 1.1


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: Hashing = Hashing(),
    sample_size: int = 64,
    bucket_rows: int = 256,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and matches all other
    vectors if there are fewer than ``k``. The score is the exact double-precision distance; ties go to the smaller id.

    Rows are dropped if the id is null or the embedding is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimension. For duplicate ids, the maximum embedding is used. Other columns are
    ignored, and an empty input returns no rows. ``sample_size`` caps the number of queries used to estimate the radius.
    Buckets larger than ``bucket_rows`` are split, which does not affect the result.
    """

    def search() -> DataFrame:
        valid_vectors, valid_queries = _filter_valid_vectors(vectors, queries)
        # Fetch k + 1 hits, since one may be the query itself.
        indexed, (pending, query_id_map) = _limit_duplicate_vectors(
            valid_vectors, k + 1
        ), _deduplicate_queries(valid_queries)
        expected_count = min(k + 1, indexed.count())
        results = [indexed.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)]
        for attempt in count():
            sample = _sample_queries(pending, sample_size)
            if not len(sample):
                all_hits = salted_join(
                    query_id_map,
                    reduce(DataFrame.union, results),
                    ["query_id"],
                    "asker",
                )
                return _rank_neighbours(
                    all_hits.select(
                        F.col("asker").alias("query_id"), "vec_id", "score"
                    ),
                    k,
                )
            radius = (
                _estimate_search_radius(_search_exact(indexed, sample, k + 1))
                * _RADIUS_MARGIN
                * 1.5**attempt
            )
            tables = HashTables(
                replace(hashing, seed=hashing.seed + attempt),
                len(sample["embedding"][0]),
                radius,
            )
            hits = materialize(
                _select_top_k(
                    _search_multi_probe(indexed, pending, tables, k + 1, bucket_rows),
                    k + 1,
                )
            )
            is_resolved = (F.count("*") == expected_count) & (F.max("score") <= radius)
            resolved = (
                hits.groupBy("query_id")
                .agg(is_resolved.alias("settled"))
                .filter("settled")
            )
            results.append(hits.join(resolved, "query_id", "left_semi").drop("rank"))
            pending = materialize(
                pending.join(
                    resolved, F.col("vec_id") == F.col("query_id"), "left_anti"
                )
            )

    return materialize_result(vectors.sparkSession, search)


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample_size: int = 256,
) -> float:
    """Return recall@k of ``neighbours`` on up to ``sample_size`` queries, or 1 if there are no true neighbours."""
    indexed, valid_queries = _filter_valid_vectors(vectors, queries)
    ground_truth = _rank_neighbours(
        _search_exact(indexed, _sample_queries(valid_queries, sample_size), k + 1), k
    ).select("query_id", "vec_id")
    matched_count, total_count = (
        ground_truth.join(neighbours, ["query_id", "vec_id"], "left")
        .agg(F.count("rank"), F.count("*"))
        .first()
    )
    return matched_count / total_count if total_count else 1.0


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop invalid rows from both inputs and deduplicate them by ``vec_id``."""

    def filter_valid(df: DataFrame) -> DataFrame:
        is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
        is_valid = (
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")

    length_counts = (
        filter_valid(vectors).groupBy(F.size("embedding").alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    has_expected_length = F.size("embedding") == (
        most_common["length"] if most_common else 0
    )
    valid_vectors, valid_queries = (
        materialize(
            filter_valid(df)
            .filter(has_expected_length)
            .groupBy("vec_id")
            .agg(F.max("embedding").alias("embedding"))
        )
        for df in (vectors, queries)
    )
    return valid_vectors, valid_queries


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids of each distinct vector. Only rows with a frequent hash are shuffled."""
    hashed = vectors.withColumn("hash", F.xxhash64("embedding"))
    frequent_hashes = materialize(
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") > max_copies)
        .select("hash")
    )
    frequent_hashes = broadcast_if_small(frequent_hashes)
    # Spark also applies the rank limit before the shuffle, so no single task receives all duplicates of a vector.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    capped = (
        hashed.join(frequent_hashes, "hash", "left_semi")
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_copies)
    )
    infrequent = hashed.join(frequent_hashes, "hash", "left_anti").select(
        vectors.columns
    )
    return infrequent.union(materialize(capped.select(vectors.columns)))


def _deduplicate_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct queries keyed by smallest id, and a mapping from original id (``asker``) to that ``query_id``."""
    grouped = materialize(
        with_group_aggregates(
            queries, ["embedding"], "vec_id", query_id=(F.min, F.col("vec_id"))
        )
    )
    distinct = grouped.filter(F.col("vec_id") == F.col("query_id")).select(
        queries.columns
    )
    return distinct, grouped.select(F.col("vec_id").alias("asker"), "query_id")


def _sample_queries(queries: DataFrame, size: int) -> pa.Table:
    return queries.orderBy(F.xxhash64("vec_id")).limit(size).toArrow()


def _estimate_search_radius(exact_hits: DataFrame) -> float:
    """Return a radius that covers all neighbours of most sampled queries."""
    max_distances = np.array(
        [row[1] for row in exact_hits.groupBy("query_id").agg(F.max("score")).collect()]
    )
    return (
        float(
            np.quantile(
                max_distances[max_distances > 0], _RADIUS_QUANTILE, method="higher"
            )
        )
        if max_distances.any()
        else 1.0
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rank_neighbours(hits: DataFrame, k: int) -> DataFrame:
    return _select_top_k(hits.filter(F.col("query_id") != F.col("vec_id")), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_exact(indexed: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each sampled query in a single scan."""
    queries = sample.to_pylist()

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            ids, matrix = batch["vec_id"].to_numpy(), _matrix(batch)
            yield from _hits_to_batches(
                [
                    _find_k_nearest(
                        q["vec_id"], np.array(q["embedding"]), ids, matrix, k
                    )
                    for q in queries
                ]
            )

    return _select_top_k(indexed.mapInArrow(scan, _HITS_SCHEMA), k)


def _search_multi_probe(
    indexed: DataFrame, queries: DataFrame, tables: HashTables, k: int, bucket_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in every cell it probes, deduplicating hits across tables."""
    embedding_type = indexed.schema["embedding"].dataType.simpleString()
    bucketed = indexed.mapInArrow(
        partial(_with_buckets, tables),
        f"vec_id long, embedding {embedding_type}, buckets array<long>",
    )
    entries = bucketed.select(
        "vec_id", "embedding", F.explode("buckets").alias("bucket")
    )
    bucket_counts = materialize(entries.groupBy("bucket").count())
    num_cells = math.ceil(bucket_counts.agg(F.sum("count")).first()[0] / _CELL_ROWS)
    skewed_buckets = bucket_counts.filter(F.col("count") > bucket_rows)
    skewed_buckets = broadcast_if_small(
        skewed_buckets.select(
            "bucket", F.ceil(F.col("count") / bucket_rows).alias("parts")
        )
    )

    num_salts = F.coalesce("parts", F.lit(1))
    salted_key = F.xxhash64("bucket", "part")
    cell = F.pmod(
        salted_key,
        max(num_cells, 4 * indexed.sparkSession.sparkContext.defaultParallelism),
    ).alias("cell")
    salted_entries = entries.join(skewed_buckets, "bucket", "left").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), num_salts)
    )
    probes = queries.mapInArrow(
        partial(_with_probes, tables), "vec_id long, buckets array<long>"
    )
    probes = probes.select("vec_id", F.explode("buckets").alias("bucket")).join(
        skewed_buckets, "bucket", "left"
    )
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    cell_queries = probes.groupBy("vec_id", cell).agg(
        F.collect_list(salted_key).alias("shelves")
    )
    cell_queries = cell_queries.join(queries.toDF("vec_id", "query"), "vec_id")

    combined = salted_entries.select(
        "vec_id", "embedding", cell, salted_key.alias("shelf")
    ).unionByName(cell_queries, True)
    partitioned = combined.repartition("cell").sortWithinPartitions(
        "cell", F.asc_nulls_last("shelf")
    )
    return (
        partitioned.mapInArrow(partial(_search_cells, k), _HITS_SCHEMA)
        .repartition("query_id")
        .distinct()
    )


def _matrix(batch: pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    return batch[column].flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)


def _with_buckets(tables: HashTables, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "buckets", pa.array(list(tables.buckets(_matrix(batch))))
        )


def _with_probes(tables: HashTables, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            chunk = batch.slice(start, 256)
            buckets = [tables.probe_sequence(vector) for vector in _matrix(chunk)]
            yield pa.record_batch({"vec_id": chunk["vec_id"], "buckets": buckets})


def _search_cells(k: int, batches: Batches) -> Batches:
    """Buffer each cell's vectors, which are sorted first, then search its queries batch by batch."""
    for cell_batches in iter_group_streams(batches, "cell"):
        vector_batches, cell = [], None
        for batch in cell_batches:
            num_vectors = batch.num_rows - batch["shelf"].null_count
            if num_vectors:
                vector_batches.append(batch.slice(0, num_vectors))
            if vector_batches and num_vectors < batch.num_rows:
                cell = cell or _Cell(pa.concat_batches(vector_batches))
                yield from _hits_to_batches(cell.search(batch.slice(num_vectors), k))


class _Cell:
    """In-memory index of one cell's vectors, sorted by salted bucket key (``shelf``)."""

    def __init__(self, vectors: pa.RecordBatch) -> None:
        self._ids = vectors["vec_id"].to_numpy()
        self._shelves = vectors["shelf"].to_numpy()
        self._matrix = _matrix(vectors)

    def search(self, queries: pa.RecordBatch, k: int) -> list[tuple[np.ndarray, ...]]:
        hits = []
        for query_id, query, probe_keys in zip(
            queries["vec_id"].to_pylist(), _matrix(queries, "query"), queries["shelves"]
        ):
            starts, ends = (
                self._shelves.searchsorted(probe_keys.values.to_numpy(), side)
                for side in ("left", "right")
            )
            rows = expand_ranges(starts, ends - starts)
            rows = rows[np.unique(self._ids[rows], return_index=True)[1]]
            hits.append(
                _find_k_nearest(query_id, query, self._ids[rows], self._matrix[rows], k)
            )
        return hits


def _find_k_nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    distances = np.sqrt(np.square(matrix - query).sum(axis=1))
    candidates = (
        np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        if len(ids) > k
        else np.arange(len(ids))
    )
    top_k = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
    return np.full(len(top_k), query_id), ids[top_k], distances[top_k]


def _hits_to_batches(hits: list[tuple[np.ndarray, ...]]) -> Batches:
    if hits:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*hits)],
            names=["query_id", "vec_id", "score"],
        )

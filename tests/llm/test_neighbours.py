"""Tests for LSH probe order and for approximate nearest neighbours against exact distances."""

import math

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import collect_sorted_values
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tickerloom.llm.neighbours import measure_recall, find_nearest_neighbours
from tickerloom.llm.queries import embedding_neighbours
from tickerloom.llm.stable_hashing import Hashing, HashTables

COLUMNS = ["query_id", "rank", "vec_id", "score"]


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        make_df(spark, records, "vec_id long, embedding array<double>").repartition(3)
    )


def reference_neighbours(vectors, query_ids):
    ranked = {
        q: sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)[
            :10
        ]
        for q in query_ids
    }
    return [
        (q, rank, i, score)
        for q, hits in sorted(ranked.items())
        for rank, (score, i) in enumerate(hits, 1)
    ]


def validate_and_compute_recall(actual, vectors, query_ids):
    expected = reference_neighbours(vectors, query_ids)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        score == pytest.approx(math.dist(vectors[q], vectors[i]), rel=1e-12)
        for q, _, i, score in actual
    )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_earlier_probes_have_more_hits_and_distant_vectors_rarely_collide():
    rng = np.random.default_rng(0)
    hits = np.zeros(4)
    near_hits = []
    far_hits = []
    for seed in range(30):
        tables = HashTables(Hashing(seed=seed), 64, radius=1.0)
        query = rng.normal(size=64) * 9
        offsets = rng.normal(size=(100, 64))
        offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
        probes, buckets = tables.probe_sequence(query), tables.buckets(query + offsets)
        assert probes[:3].tolist() == tables.buckets(query[None])[0].tolist() and len(
            set(probes)
        ) == len(probes)
        hits += [np.isin(buckets, quarter).sum() for quarter in np.split(probes, 4)]
        near_hits += np.isin(buckets, probes).any(axis=1).tolist()
        far_hits += (
            np.isin(tables.buckets(query + 3 * offsets), probes).any(axis=1).tolist()
        )
    assert (
        (np.diff(hits) < 0).all()
        and np.mean(near_hits) > 0.92
        and np.mean(far_hits) < 0.02
    )


def test_recall_with_clusters_skewed_duplicates_and_outlier(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24)) * 5
    points = np.vstack(
        [centres.repeat(40, axis=0) + rng.normal(size=(1200, 24)), [centres[0]] * 600]
    )
    vectors = dict(enumerate([*rng.permutation(points).tolist(), [1e6] * 24]))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    neighbours_df = find_nearest_neighbours(embeddings_df, queries_df, bucket_rows=100)
    recall = validate_and_compute_recall(
        collect_sorted_values(neighbours_df, *COLUMNS), vectors, range(0, 1801, 50)
    )
    assert recall >= 0.9 and measure_recall(
        neighbours_df, embeddings_df, queries_df
    ) == pytest.approx(recall)


def test_querying_every_vector_in_large_duplicate_group_returns_lowest_ids(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(1d, if(id % 2 = 0, 0d, -0d)) AS embedding"
    )
    embeddings_df = duplicates_df.union(
        spark.range(1).selectExpr("-1L", "array(1d, 3d)")
    )
    neighbours_df = find_nearest_neighbours(embeddings_df, embeddings_df)
    predicate = "vec_id = rank - if(query_id BETWEEN 0 AND rank - 1, 0, 1) AND score = if(query_id < 0, 3, 0)"
    assert (
        neighbours_df.count()
        == neighbours_df.filter(predicate).select("query_id", "rank").distinct().count()
        == 600_010
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (5, [1.0, 2.0]), (3, [1.0, -2.0]), (4, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows * 2, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_values(neighbours_df, *COLUMNS) == [
        (0, 1, 4, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    neighbours_df = find_nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, [(0, [1.0])])
    )
    assert neighbours_df.columns == COLUMNS and neighbours_df.isEmpty()


def test_embedding_neighbours_meets_recall_target(spark, sample_folder):
    rows = [
        row for row in read_table_rows(sample_folder, "embeddings") if row["embedding"]
    ]
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    actual = collect_sorted_values(embedding_neighbours(spark, sample_folder), *COLUMNS)
    assert (
        validate_and_compute_recall(
            actual, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )

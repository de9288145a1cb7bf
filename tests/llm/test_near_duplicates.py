"""Tests for shingling, MinHash signatures, Bayesian pruning, and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tickerloom.llm.minhash import (
    SimilarityConfig,
    hashed_shingles,
    numbered_shingles,
    filter_candidate_pairs,
    compute_signatures,
)
from tickerloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickerloom.llm.queries import near_duplicate_groups
from tickerloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            roots[a] != roots[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build a near-threshold cluster, two clusters bridged by one pair, a chain, shared passages and boundary cases."""
    rng = random.Random(4)
    base_text = generate_text("base", 150)
    words = generate_text("long", 900).split()
    threshold_cluster = [
        apply_random_edits(base_text, rng.randrange(5), rng) for _ in range(150)
    ]
    spans = [(0, 300), (60, 360)]
    bridged_clusters = [
        " ".join(words[start:end]) + f" {generate_text(seed, 1)}"
        for start, end in spans
        for seed in range(20)
    ]
    bridge = [" ".join(words[15:315]), " ".join(words[45:345])]
    chain = [" ".join(words[start : start + 100]) for start in range(400, 800, 10)]
    shared_passage_texts = [
        f"{generate_text('passage', 60)} {generate_text(seed, 5 + seed % 15)}"
        for seed in range(100, 160)
    ]
    boundary_texts = [
        generate_text("at", 44),
        generate_text("at", 54),
        generate_text("under", 43),
        generate_text("under", 53),
        "Two Words",
        "two\twords",
    ]
    long_texts = [generate_text("huge", 20_000), generate_text("huge", 19_000)]
    texts = [
        *threshold_cluster,
        *bridged_clusters,
        *bridge,
        *chain,
        *shared_passage_texts,
        *boundary_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("sets_of", [hashed_shingles, numbered_shingles])
@pytest.mark.parametrize("width", [1, 3])
def test_shingle_intersection_sizes_match_reference(sets_of, width):
    texts = [
        "",
        " a b ",
        "A b",
        "a b a b a b",
        "b a",
        "b a b c\nd",
        "a",
        " \n",
        *EDGE_CASE_TEXTS[3:],
    ]
    actual = [set(doc_shingles) for doc_shingles in sets_of(pa.array(texts), width)]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_required_matches_are_minimum_to_reach_posterior_bound():
    config = SimilarityConfig(miss_probability=0.01)
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_compared, min_matches in config.required_matches():
        assert (
            posterior(min_matches - 1, num_compared)
            < 0.01 / 5
            <= posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize(("common", "survivors"), [(80, 1000), (30, 0)])
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(common, survivors):
    unions = np.random.default_rng(1).integers(
        1 << 63, size=(1000, 100), dtype=np.uint64
    )
    signatures = compute_signatures(
        [shingle_set for union in unions for shingle_set in (union, union[:common])],
        SimilarityConfig(),
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        common / 100, abs=0.01
    )
    assert (
        len(
            filter_candidate_pairs(
                signatures,
                np.arange(2000).reshape(-1, 2),
                SimilarityConfig().required_matches(),
            )
        )
        == survivors
    )


@pytest.mark.parametrize("block_shingles", [4096, 1 << 17])
def test_clusters_match_brute_force(spark, rows, block_shingles):
    duplicate_rows = [
        *rows[:20],
        (None, rows[0][1]),
        (max(rows, key=lambda row: len(row[1] or ""))[0], "a shorter text"),
    ]
    clusters_df = find_near_duplicates(
        documents(spark, rows + duplicate_rows), block_shingles=block_shingles
    )
    assert collect_sorted_values(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 99)),
            (2, generate_text(1, 100)),
            (3, None),
            (4, None),
            (None, "no id"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_values(
        deduped_df, "doc_id"
    ) == [1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_folder),
        NEAR_DUPLICATE_GROUPS,
        sample_folder,
    )

"""Tests for the bucketed correlation search and ticker grouping, checked against a full correlation matrix."""

import random

import numpy as np
import pytest

from tests.builders import make_df, make_landed_bars_df, make_landed_bar, march_date
from tests.comparing import assert_same_rows, collect_sorted_values
from tickerloom.operators.components import find_connected_components
from tickerloom.operators.correlated_groups import (
    build_ball_cover,
    find_correlated_groups,
)
from tickerloom.operators.correlation import (
    Search,
    find_candidate_pairs,
    find_correlated_pairs,
    build_return_series,
)


@pytest.fixture(scope="module")
def returns():
    """Generate returns for uncorrelated coins, two large clusters, near-threshold pairs and one long chain."""
    rng = np.random.default_rng(5)
    independent = rng.normal(size=(100, 90))
    base = rng.normal(size=90)
    scaled_copies = [base * scale + 3 for scale in range(1, 81)]
    noisy_copies = rng.normal(size=90) + rng.normal(size=(80, 90)) * 0.1
    near_threshold = independent[:40] + rng.normal(size=(40, 90)) * 0.48
    chain = [rng.normal(size=90)]
    for _ in range(19):
        chain.append(0.96 * chain[-1] + 0.28 * rng.normal(size=90))
    return rng.permutation(
        np.vstack([independent, scaled_copies, noisy_copies, near_threshold, chain])
    )


def name(index):
    return f"T{index:03}"


def series(spark, returns):
    rows = [
        {"ticker": name(i), "returns": list(values)} for i, values in enumerate(returns)
    ]
    return make_df(spark, rows, "ticker string, returns array<double>")


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("tile_series", [30, 2048])
def test_pairs_and_groups_match_brute_force(spark, returns, tile_series):
    matrix = np.corrcoef(returns)
    edges = list(zip(*np.nonzero(np.triu(matrix >= 0.9, 1))))
    expected_pairs = [
        {"ticker_a": name(a), "ticker_b": name(b), "correlation": float(matrix[a, b])}
        for a, b in edges
    ]
    assert_same_rows(
        find_correlated_pairs(series(spark, returns), tile_series=tile_series),
        expected_pairs,
    )

    roots = reference_connected_components(range(len(returns)), edges)
    expected_groups = [
        (name(node), name(root), list(roots.values()).count(root))
        for node, root in roots.items()
    ]
    groups_df = find_correlated_groups(series(spark, returns), tile_series=tile_series)
    assert (
        collect_sorted_values(groups_df, "ticker", "group_ticker", "group_size")
        == expected_groups
    )


def test_scaled_copies_form_single_group(spark, returns):
    copies_df = series(spark, [returns[0] * scale for scale in range(1, 51)])
    groups_df = find_correlated_groups(copies_df, tile_series=10)
    assert (
        collect_sorted_values(groups_df, "group_ticker", "group_size")
        == [(name(0), 50)] * 50
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_correlated_pairs(series(spark, [])).isEmpty()
        and find_correlated_groups(series(spark, [])).isEmpty()
    )


def test_finds_edge_between_boundary_members_of_two_balls(spark):
    basis_x = np.tile([1.0, -1, 0], 30) / 2**0.5
    basis_y = np.tile([1.0, 1, -2], 30) / 6**0.5
    vectors = [
        np.cos(angle) * basis_x + np.sin(angle) * basis_y
        for angle in np.radians([0, 26.2, 52.4, 0.3, 25.9, 52.3])
    ]
    assert (
        collect_sorted_values(
            build_ball_cover(series(spark, vectors), 0.9, 100), "size"
        )
        == [2] * 6
    )
    groups = collect_sorted_values(
        find_correlated_groups(series(spark, vectors)), "ticker", "group_ticker"
    )
    assert [group for _, group in groups] == [
        name(index) for index in (0, 0, 2, 0, 0, 2)
    ]


def test_ball_cover_reduces_dense_groups_to_few_leaders(spark, returns):
    assert (
        build_ball_cover(series(spark, returns), 0.9, 2048)
        .filter("ticker = leader")
        .count()
        < len(returns) - 150
    )


def test_uncorrelated_series_rarely_share_bucket_and_exceed_max_distance(spark):
    search = Search.sized_for(2000, 0.9, 1e-4)
    candidates_df = find_candidate_pairs(
        series(spark, np.random.default_rng(1).normal(size=(2000, 90))), search
    )
    distances = collect_sorted_values(candidates_df, "distance")
    assert len(distances) < 0.01 * 2000**2 / 2 and min(distances) > search.max_distance


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = (
        list(zip(path, path[1:]))
        + [(999, n) for n in range(300, 400)]
        + [(500, 501), (501, 502), (502, 500)]
    )
    rows = [{"a": a, "b": b} for a, b in edges + edges + [(7, 7), (600, 600)]]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_values(
            find_connected_components(make_df(spark, rows, "a long, b long")),
            "node",
            "root",
        )
        == expected
    )


def test_return_series_zero_fill_gaps_and_use_last_bar_before_window(spark):
    closes = {
        "GAPPY": {1: 1.0, 2: 8.0, 6: 10.0, 8: 5.0, 9: 10.0, 10: 99.0},
        "STEADY": {5: 1.0, 6: 2.0, 7: 4.0, 8: 8.0, 9: 16.0},
        "ALMOST": {6: 2.0, 7: 4.0, 8: 8.0, 9: 16.0},
        "FEW": {6: 0.0, 7: 1.0, 8: 2.0, 9: 3.0},
    }
    rows = [
        make_landed_bar(ticker, march_date(day), close)
        for ticker, days in closes.items()
        for day, close in days.items()
    ]
    assert collect_sorted_values(
        build_return_series(
            make_landed_bars_df(spark, rows), march_date(9), days=4, min_returns=3
        ),
        "ticker",
        "returns",
    ) == [
        ("ALMOST", [0.0, 100.0, 100.0, 100.0]),
        ("GAPPY", [25.0, 0.0, -50.0, 100.0]),
    ]

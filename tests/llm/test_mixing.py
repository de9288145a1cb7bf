"""Tests for source mixing: capped targets, tree-based shard quotas, block permutations and the resulting mix."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tickerloom.llm.mixing import (
    compute_capped_targets,
    sample_hypergeometric,
    mix_sources,
    apply_mix,
    permute_indices,
    compute_shard_quotas,
)
from tickerloom.llm.queries import source_mix

WEIGHTS = {"hot": 1, "small": 5, None: 1, "blank": 1}
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 40), None, "hot")
    for doc_id in range(10, 310)
]
ROWS += [
    (400, generate_text(0, 700), None, "small"),
    (401, "a b", None, "small"),
    (402, "not weighted", None, "other"),
]
ROWS += [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
    (500, " ", None, "blank")
]


def reference_capped_targets(sizes, weights, total_words, max_epochs):
    """Allocate words by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        uncapped = [source for source in range(len(sizes)) if source not in capped]
        rate = (total_words - sum(max_epochs * sizes[source] for source in capped)) / (
            sum(weights[s] for s in uncapped) or 1
        )
        if not (
            over_cap := {
                source
                for source in uncapped
                if rate * weights[source] > max_epochs * sizes[source]
            }
        ):
            return [
                max_epochs * sizes[s] if s in capped else rate * weights[s]
                for s in range(len(sizes))
            ]
        capped |= over_cap


@pytest.mark.parametrize("volume", [0, 0.5, 1.5, 3])
def test_capped_targets_match_iterative_redistribution(volume):
    sizes = [1000, 10, 0, 300, 45, 7]
    weights = [3, 1, 2, 3, 0, 2]
    assert compute_capped_targets(sizes, weights, volume, 2) == pytest.approx(
        reference_capped_targets(sizes, weights, volume * sum(sizes), 2)
    )


def test_samples_match_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    counts = np.array([50, 0, 30, 20])
    samples = np.array([sample_hypergeometric(rng, counts, 40) for _ in range(5000)])
    proportions = counts / 100
    assert (samples.sum(axis=1) == 40).all() and samples.mean(axis=0) == pytest.approx(
        40 * proportions, abs=0.15
    )
    assert samples.var(axis=0) == pytest.approx(
        40 * proportions * (1 - proportions) * 60 / 99, rel=0.08
    )


@pytest.mark.parametrize("quotas", [[7, 0, 100, 1], [10**10, 3 * 10**9, 5]])
def test_shard_ranges_are_balanced_disjoint_and_sum_to_quotas(quotas):
    allocated = np.zeros(len(quotas), int)
    for shard in range(11):
        offsets, counts = compute_shard_quotas(np.array(quotas), 11, shard, seed=3)
        assert (
            (offsets == allocated).all()
            and (counts >= 0).all()
            and abs(counts.sum() - sum(quotas) / 11) < 1
        )
        allocated += counts
    assert allocated.tolist() == quotas


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_blocks_are_permuted(size):
    permutation = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 9, np.uint64)
    ).tolist()
    assert sorted(permutation) == list(range(size)) and (
        size < 10 or permutation != sorted(permutation)
    )


def test_mix_meets_targets_and_samples_without_replacement_per_epoch(spark):
    options = dict(weights=WEIGHTS, volume=0.8, block_words=16, shard_blocks=50)
    mix = mix_sources(
        documents(spark, [*ROWS, (None, "no id", None, "hot")]), **options
    )
    summary = collect_rows(mix.documents)
    spans = collect_rows(mix.spans)
    assert {row["doc_id"]: row["size"] for row in summary} == {
        row[0]: len(split_words(row[1])) for row in ROWS
    }
    for source in (*WEIGHTS, "other"):
        source_rows = [row for row in summary if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
    assert {row["doc_id"]: row["taken"] for row in summary}.items() >= {
        400: 1400,
        402: 0,
        500: 0,
    }.items()

    sampled_words = Counter(
        (s["doc_id"], s["epoch"], s["first_word"] + i)
        for s in spans
        for i in range(s["words"])
    )
    output_positions = Counter(
        (s["shard"], s["position"], s["offset"] + i)
        for s in spans
        for i in range(s["words"])
    )
    assert (
        len(sampled_words)
        == len(output_positions)
        == sum(row["taken"] for row in summary)
    )
    sources_by_shard = defaultdict(set)
    for span in spans:
        sources_by_shard[span["shard"]].add(span["source"])
    assert len(sources_by_shard) > 5 and all(
        {"hot", "small"} <= sources for sources in sources_by_shard.values()
    )
    rerun_spans_df = mix_sources(
        documents(spark, ROWS[::-1]).repartition(5), **options
    ).spans
    assert collect_sorted_values(
        rerun_spans_df, *rerun_spans_df.columns
    ) == collect_sorted_values(mix.spans, *rerun_spans_df.columns)


def test_apply_mix_returns_whole_documents_and_preserves_columns(spark):
    docs_df = documents(spark, [*ROWS, ROWS[301]])
    mix = mix_sources(docs_df, WEIGHTS, volume=0.8, block_words=16, shard_blocks=50)
    mixed_rows = collect_rows(apply_mix(docs_df, mix))
    input_rows = collect_rows(docs_df)
    assert all(row in input_rows for row in mixed_rows)
    assert (
        Counter(row["doc_id"] for row in mixed_rows).items()
        >= {400: 2, 401: 4, 3: 2}.items()
    )
    target = mix.documents.filter("source = 'hot'").first()["target"]
    assert (
        abs(
            sum(
                len(split_words(row["text"]))
                for row in mixed_rows
                if row["source"] == "hot"
            )
            - target
        )
        <= 23
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "hot")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), WEIGHTS)
    assert mix.spans.isEmpty() and collect_sorted_values(mix.documents, "taken") == [
        0
    ] * len(rows)


def test_report_meets_source_targets(spark, sample_folder):
    rows = read_table_rows(sample_folder, "documents")
    report = collect_rows(source_mix(spark, sample_folder))
    assert {row["doc_id"]: row["size"] for row in report} == {
        r["doc_id"]: len(split_words(r["text"])) for r in rows
    }
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in report)
    sources = sorted(
        {row["source"] for row in rows}, key=lambda source: (source is None, source)
    )
    groups = [[row for row in report if row["source"] == source] for source in sources]
    sizes = [sum(row["size"] for row in group) for group in groups]
    for group, size, target in zip(
        groups,
        sizes,
        reference_capped_targets(sizes, [3, 1, 2] * len(sources), 1.5 * sum(sizes), 2),
    ):
        assert all(
            (row["source_size"], row["target"]) == (size, pytest.approx(target))
            for row in group
        )
        assert abs(sum(row["taken"] for row in group) - target) <= 0.5

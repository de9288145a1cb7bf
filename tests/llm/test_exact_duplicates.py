"""Tests for polynomial fingerprints and exact deduplication, including fingerprint collisions."""

import pytest

from tests.comparing import assert_matches_sql, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tickerloom.llm.exact_duplicates import (
    HASH_BASE,
    HASH_MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tickerloom.llm.queries import exact_duplicate_groups
from tickerloom.llm.queries_sql import EXACT_DUPLICATE_GROUPS

LONG = generate_text(1, 40_000)


def reference_duplicate_groups(rows):
    distinct_docs = {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }
    groups = [
        (
            doc_id,
            [other_id for other_id, other_text in distinct_docs if other_text == text],
        )
        for doc_id, text in distinct_docs
    ]
    return sorted(
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups
    )


def collect_duplicate_groups(spark, rows, **options):
    return collect_sorted_values(
        find_exact_duplicates(documents(spark, rows), **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(2, 100)]))
    expected = [
        (
            doc_id,
            sum(
                byte * pow(HASH_BASE, index, HASH_MODULUS)
                for index, byte in enumerate((text or "").encode())
            )
            % HASH_MODULUS,
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_values(
            compute_fingerprints(documents(spark, rows * 3), chunk_bytes),
            "doc_id",
            "fingerprint",
        )
        == expected
    )


def test_handles_edge_cases_long_texts_repeated_rows_and_skew(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        LONG,
        LONG,
        LONG[:-1] + "!",
        LONG + "\0",
        "X",
        "x ",
        *["a third of all"] * 300,
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "another text under that id"), (None, "x")]
    assert collect_duplicate_groups(spark, rows) == reference_duplicate_groups(rows)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # With base 1 the fingerprint is the sum of the bytes, so all anagrams collide.
    rows = list(
        enumerate(
            ["same abc", "same acb", "same abc", "same cba", "same acb", "same abc"]
        )
    )
    assert collect_duplicate_groups(
        spark, rows, chunk_bytes=4, base=1
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_values(
        deduped_df, "doc_id", "text"
    ) == [(2, "a"), (4, ""), (5, "b")]


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_report_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_folder),
        EXACT_DUPLICATE_GROUPS,
        sample_folder,
    )

"""Tests for licence expression parsing, and for scanning against a word-by-word search. All notices are synthetic."""

import re

import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tickerloom.llm.licence_expressions import evaluate_expression
from tickerloom.llm.licences import NOTICES, scan_licences
from tickerloom.llm.queries import BASE_PHRASES, licence_report


def reference_phrase_scan(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    first_words = {phrase.split()[0] for phrase in phrases}
    candidates = [
        (start, phrase)
        for start, word in enumerate(words)
        if word in first_words
        for phrase in sorted(phrases)
    ]
    return len(words), [
        (start, phrase)
        for start, phrase in candidates
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize(
    ("text", "bracketed", "restriction"),
    [
        (" mit */", "mit", 0.1),
        (
            "mit or gpl-2.0+ and cc-by-nc-4.0",
            "(mit or (gpl-2.0+ and cc-by-nc-4.0))",
            0.1,
        ),
        (
            "(mit or gpl-2.0+) and cc-by-nc-4.0",
            "((mit or gpl-2.0+) and cc-by-nc-4.0)",
            0.9,
        ),
        (
            "isc and gpl-2.0 with classpath-exception-2.0",
            "(isc and (gpl-2.0 with classpath-exception-2.0))",
            0.45,
        ),
        ("mpl-2.0 or cc0-1.0 or mit. and so on", "((mpl-2.0 or cc0-1.0) or mit)", 0.0),
        ("licenseref-own\nor mit", "licenseref-own", 0.8),
        ("mit and (gpl-3.0 or", "mit", 0.1),
        ("mit) and gpl-3.0", "mit", 0.1),
        ("(" * 5000 + "cc-by-4.0" + ")" * 5000, "cc-by-4.0", 0.2),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_and_scores_expressions(text, bracketed, restriction):
    assert evaluate_expression(text)[::2] == (bracketed, pytest.approx(restriction))


@pytest.mark.parametrize("text", ["", "and mit", "(mit", "()", ") mit", "(mit isc)"])
def test_invalid_expression_returns_none(text):
    assert evaluate_expression(text) is None


def test_exceptions_are_not_reported_as_licences():
    assert evaluate_expression(
        "(mit or isc) with (one and two) and gpl-2.0 with three"
    ).licences == {"mit", "isc", "gpl-2.0"}


def test_very_long_expression_is_fully_parsed():
    licences = [*(f"own-{i}" for i in range(100_000)), "mit"]
    assert evaluate_expression(" or ".join(licences))[1:] == (frozenset(licences), 0.1)


def test_expression_ends_at_next_spdx_tag(spark):
    rows = [
        (1, "SPDX-License-Identifier: SPDX-License-Identifier: ISC"),
        (2, "SPDX-License-Identifier:MIT or " * 9000),
    ]
    actual = collect_sorted_values(
        scan_licences(documents(spark, rows)), "doc_id", "expressions", "labels"
    )
    assert actual == [(1, ["isc"], ["isc"]), (2, ["mit"] * 9000, ["mit"])]


def test_notices_match_on_consecutive_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "UNDER the\n\nMIT-License; CC_BY_NC cc by nc cc by cc by nc",
        "thunder the mit license, under the mit licenses, under the mit licenseé, cc\u00a0by nc",
        f"é {generate_text(1, 200_000)} Apache License, Version 2.0",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "All rights reserved")]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(notice["word"], notice["phrase"]) for notice in row["notices"]],
        )
        for row in collect_rows(scan_licences(documents(spark, rows)))
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *reference_phrase_scan(text, NOTICES)) for doc_id, text in rows),
        key=str,
    )


def test_spdx_tags_add_labels_and_highest_restriction_applies(spark):
    tagged_text = "é // SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0\nSPDX-License-Identifier: ()"
    rows = [
        (1, tagged_text),
        (2, f"All rights reserved. {tagged_text}"),
        (3, "An SPDX license identifier is short."),
        (4, None),
    ]
    labels = ["gpl-2.0-only", "mit", "mpl-2.0"]
    expression = "((mit or gpl-2.0-only) and mpl-2.0)"
    assert collect_sorted_values(
        scan_licences(documents(spark, rows)),
        "doc_id",
        "labels",
        "expressions",
        "restriction",
    ) == [
        (1, labels, [expression], 0.4),
        (2, ["all-rights-reserved", *labels], [expression], 1.0),
        (3, [], [], 0.0),
        (4, [], [], 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).isEmpty()


def test_report_matches_reference_scan(spark, sample_folder):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_folder, "documents")
    }
    for row in collect_rows(licence_report(spark, sample_folder)):
        n_words, matches = reference_phrase_scan(
            texts_by_id.pop(row["doc_id"]), BASE_PHRASES
        )
        positions = [position for position, _ in matches] or [None]
        labels = sorted({NOTICES[phrase] for _, phrase in matches})
        assert list(row.values())[1:6] == [
            n_words,
            len(matches),
            positions[0],
            positions[-1],
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert not texts_by_id

"""Tests for language identification on held-out texts. Each language is synthetic and has its own alphabet."""

import zlib

import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import documents, generate_text, read_table_rows
from tickerloom.llm.language_model import featurize
from tickerloom.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tickerloom.llm.queries import document_languages

# Alphabets within a language family differ by one letter.
ALPHABETS = {
    "da": "abcdeø",
    "sv": "abcdeö",
    "nb": "abcdeå",
    "es": "lmnopñ",
    "pt": "lmnopã",
    "el": "αβγδε",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text((lang, n), 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, "no label", None)]
    return fit_language_model(
        documents(spark, rows * 2 + invalid_rows), texts_per_language=25
    )


def test_distinguishes_languages_within_a_family(model):
    families = {
        family: list(classifier.names) for family, classifier in model.languages.items()
    }
    assert families == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt"],
        "el": ["el"],
    }
    for lang, alphabet in ALPHABETS.items():
        predictions = model.predict(
            [generate_text(("unseen", n), 15, alphabet).upper() for n in range(20)]
        )
        assert {label for label, _ in predictions} == {lang} and all(
            0.5 < score <= 1 for _, score in predictions
        )


def test_features_are_independent_of_other_texts_in_batch():
    (single,), (_, batched, _) = featurize(["İn the middle"]), featurize(
        ["before", "İn the middle", "after"]
    )
    assert (
        single.slots.tolist() == batched.slots.tolist()
        and single.values.tolist() == batched.values.tolist()
    )


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    long_text = f"{generate_text(1, 2000, ALPHABETS['es'])} {generate_text(2, 100_000, ALPHABETS['sv'])}"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! 📈", "da"),
            (4, long_text, "es"),
            *[(None, "αβ γδ")] * 2,
        ],
    )
    predictions = collect_sorted_values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[:2] for row in predictions] == [
        (None, "el"),
        (None, "el"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "sv"),
    ]
    assert [row[2] for row in predictions[2:5]] == [0, 0, 0]
    filtered_df = filter_by_language_score(
        docs_df.union(documents(spark, [(5, "中文")])), model
    )
    assert filtered_df.columns == docs_df.columns and collect_sorted_values(
        filtered_df, "doc_id"
    ) == [None, None, 4]


def test_single_language_model_needs_no_classifier(spark):
    model = fit_language_model(documents(spark, [(1, "abc", "en")]))
    assert model.predict(["cab", "ax", "1"]) == [("en", 1), ("en", 0.5), ("und", 0)]


def test_model_without_labels_predicts_und_and_does_not_filter_by_language(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "abc"), (2, "123")])
    assert collect_sorted_values(
        identify_languages(docs_df, empty_model), "lang_pred"
    ) == ["und", "und"]
    assert collect_sorted_values(
        filter_by_language_score(docs_df, empty_model), "doc_id"
    ) == [1]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_report_is_accurate_on_held_out_documents(spark, sample_folder):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_folder, "documents")
    }
    report = collect_rows(document_languages(spark, sample_folder))
    assert {r["doc_id"]: r["held_out"] for r in report} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs_by_id
    }
    held_out = [
        (r["lang_pred"], docs_by_id[r["doc_id"]]) for r in report if r["held_out"]
    ]
    is_correct = [
        predicted == row["lang"]
        for predicted, row in held_out
        if row["lang"] and row["text"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

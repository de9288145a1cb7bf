"""Scans texts for licence notices and SPDX identifier tags with one Aho-Corasick automaton, without a shuffle."""

import re
import string
from collections.abc import Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import Batches, slice_batches_by_text_size
from tickerloom.llm.licence_expressions import (
    LicenceExpression,
    evaluate_expression,
    restriction_of,
)

# Maps common licence notice phrases to licence labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
IDENTIFIER_TAG = "spdx license identifier"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Lowercases ASCII letters and replaces each non-word byte with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in bytes(range(256)).lower()
)
_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<word long, phrase string, label string>>, "
    "expressions array<string>, labels array<string>, restriction double"
)


def scan_licences(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Detect licence notices and SPDX expressions in each row's ``text``.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased, and a phrase matches
    wherever its words appear consecutively. Returns ``doc_id``; ``n_words``; all ``notices``, including overlapping
    ones, with their starting ``word`` index; the ``expressions`` after identifier tags; the sorted ``labels`` of both;
    and ``restriction``, their maximum score from 0 to 1, since all of them apply.

    A text that is null, empty or has no matches gets no findings and restriction 0. Long texts are scanned in full, and
    tags without a valid expression are skipped. Each input row produces one output row, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return texts_df.mapInArrow(
        partial(
            _scan, dict(notices), to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))
        ),
        _FINDINGS_SCHEMA,
    )


def _scan(notices: dict[str, str], schema: pa.Schema, batches: Batches) -> Batches:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, IDENTIFIER_TAG: None}.items():
        normalized = _normalize_words(phrase.encode())
        automaton.add_word(normalized, (phrase, label, normalized.count(" ") - 1))
    automaton.make_automaton()
    for batch in slice_batches_by_text_size(batches):
        rows = [
            {"doc_id": row["doc_id"], **_scan_text(automaton, row["text"])}
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _normalize_words(text: bytes) -> str:
    """Return the lowercased words separated and surrounded by single spaces, decoded as one character per byte."""
    return b" ".join(
        [b"", *text.translate(_WORD_TRANSLATION_TABLE).split(), b""]
    ).decode("latin-1")


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> dict:
    normalized = _normalize_words(text)
    notices = []
    tag_spans = []
    words_seen, prev_end = 0, 0
    for end, (phrase, label, phrase_length) in automaton.iter(normalized):
        words_seen = words_seen + normalized.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_spans.append((words_seen - phrase_length, words_seen - 1))
        else:
            notices.append((words_seen - phrase_length, phrase, label))

    expressions = _parse_spdx_expressions(text, tag_spans) if tag_spans else []
    labels = {label for _, _, label in notices}
    return {
        "n_words": normalized.count(" ") - 1,
        "notices": sorted(notices),
        "expressions": [expression.text for expression in expressions],
        "labels": sorted(
            labels.union(*(expression.licences for expression in expressions))
        ),
        "restriction": max(
            [
                0.0,
                *map(restriction_of, labels),
                *(expression.restriction for expression in expressions),
            ]
        ),
    }


def _parse_spdx_expressions(
    text: bytes, tag_spans: list[tuple[int, int]]
) -> list[LicenceExpression]:
    """Parse the expression after each tag, stopping at the next tag. A span holds a tag's first and last word index."""
    lowercased = text.decode("latin-1").translate(_LOWER_CASE)
    boundary_indices = {index for span in tag_spans for index in span}
    words = {
        index: word
        for index, word in enumerate(_WORD.finditer(lowercased))
        if index in boundary_indices
    }
    end_offsets = [
        *(words[first].start() for first, _ in tag_spans[1:]),
        len(lowercased),
    ]
    segments = (
        lowercased[words[last].end() : end]
        for (_, last), end in zip(tag_spans, end_offsets)
    )
    return [
        expression
        for segment in segments
        if segment.startswith(":") and (expression := evaluate_expression(segment[1:]))
    ]

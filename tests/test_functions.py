"""Tests for the column expressions. All malformed dates, numbers and documents are synthetic."""

import json
import math
import re
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import combinations, product

from pyspark.sql import functions as F

from tests.builders import march_datetime, make_df, march_date
from tests.comparing import collect_sorted_values
from tickerloom.functions import dates, json_values, numbers, text


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string"):
    df = make_df(
        spark,
        [{"n": n, "value": value} for n, value in enumerate(expected)],
        f"n int, value {input_type}",
    )
    results = collect_sorted_values(
        df.withColumn("result", column_fn(F.col("value"))), "n", "result"
    )
    assert {value: result for value, (_, result) in zip(expected, results)} == expected


def test_leading_day_parses_date_prefix_and_ignores_suffix(spark):
    inputs = [
        "2024-03-09",
        "2024-03-09 23:00:00-05:00",
        "2024-03-09T00:00:00+09:00",
        "2024-03-091",
        "2024-03-09x",
    ]
    assert_maps(
        spark,
        dates.leading_day,
        {**dict.fromkeys(inputs, march_date(9)), "0001-01-01": date.min},
    )


def test_leading_day_rejects_unpadded_or_invalid_dates(spark):
    inputs = [
        None,
        "",
        "NaT",
        "2024",
        "2024-03",
        "2024-3-9",
        "2024-3-9 00:00",
        "2024-03-9 00:00",
        "2024-03-9T0",
    ]
    inputs += [
        " 2024-3-09",
        "+2024-3-09",
        "02024-3-09",
        "2023-02-29",
        "2024-13-01",
        "0000-00-00",
        "0000-01-01",
    ]
    inputs += [
        "-024-03-09",
        "2024-03- 9",
        "2024- 3-09",
        "2024-3 -09",
        "2024/03/09",
        "２０２４-03-09",
    ]
    assert_maps(spark, dates.leading_day, dict.fromkeys(inputs))


def test_leading_day_matches_python_on_two_character_mutations(spark):
    def reference_parse_date(date_str):
        with suppress(ValueError):
            return (
                date.fromisoformat(date_str)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", date_str)
                else None
            )

    valid, inputs = "2024-02-10", set()
    for (i, j), (first, second) in product(
        combinations(range(10), 2), product("039-+ T\t:é", repeat=2)
    ):
        inputs.add(valid[:i] + first + valid[i + 1 : j] + second + valid[j + 1 :])
    assert_maps(
        spark,
        dates.leading_day,
        {date_str: reference_parse_date(date_str) for date_str in inputs},
    )


def test_whole_day_accepts_unpadded_dates_and_rejects_malformed_input(spark):
    invalid = [
        None,
        "",
        "2024-03-09 ",
        "2024-03-09\n",
        "2024-03-09T00:00",
        "24-3-9",
        "2023-2-29",
        "14/07/2021",
    ]
    assert_maps(
        spark,
        dates.whole_day,
        {
            "2024-3-9": march_date(9),
            "2024-03-09": march_date(9),
            **dict.fromkeys(invalid),
        },
    )


def test_day_and_hour_boundaries_use_utc(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert_maps(
        spark,
        dates.utc_day,
        {
            march_datetime(9, 23, 59): march_date(9),
            march_datetime(10, 0): march_date(10),
            pre_epoch: pre_epoch.date(),
        },
        "timestamp",
    )
    assert_maps(
        spark,
        dates.utc_hour,
        {
            march_datetime(9, 23, 59): march_datetime(9, 23),
            march_datetime(10, 0): march_datetime(10, 0),
        },
        "timestamp",
    )
    assert_maps(
        spark,
        dates.utc_midnight,
        {march_date(9): march_datetime(9, 0), None: None},
        "date",
    )


def test_naive_datetimes_are_treated_as_utc():
    assert dates.as_utc(datetime(2024, 3, 9, 12)) == march_datetime(9)
    assert dates.as_utc(
        datetime(2024, 3, 10, 1, tzinfo=timezone(timedelta(hours=9)))
    ).date() == march_date(9)


def test_finite(spark):
    assert_maps(
        spark,
        numbers.finite,
        {math.inf: None, -math.inf: None, math.nan: None, -1e308: -1e308},
        "double",
    )


def test_decimal_number(spark):
    valid = {
        "1.5": 1.5,
        "-.5": -0.5,
        "+2.": 2.0,
        "7.5e-05": 7.5e-05,
        "1.0E-300": 1e-300,
    }
    invalid = ["", "nan", "NaN", "Infinity", "1e999", "1.5d", "0x1p3", "1,5", "e5", "."]
    assert_maps(spark, numbers.decimal_number, {**valid, **dict.fromkeys(invalid)})


def test_integers_are_exact_up_to_64_bits(spark):
    max_long = 2**63 - 1
    common_cases = {
        "12": 12,
        "-3": -3,
        str(max_long): max_long,
        str(max_long + 1): None,
        "1.2K": None,
        "1,234": None,
    }
    assert_maps(spark, numbers.plain_integer, {**common_cases, "12.0": None, "": None})
    assert_maps(
        spark,
        numbers.whole_number,
        {**common_cases, f"{max_long}.0": max_long, "12.5": None, "1e3": None},
    )


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    padded = (
        "\n\t\N{NO-BREAK SPACE} a  b\N{NARROW NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\r"
    )
    assert_maps(spark, text.strip, {padded: "a  b", " \n": "", "": "", None: None})


def test_ascii_words(spark):
    assert_maps(
        spark,
        text.ascii_words,
        {"$AB1, é_x-USD": ["AB1", "x", "USD"], "": [], None: []},
    )


def test_csv_cells(spark):
    long_cell = 'a""' * 20_000
    expected = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        ',"x",': ["", "x", ""],
        '5" disk,"open': ['5" disk', '"open'],
        f'"{long_cell}"': ['a"' * 20_000],
    }
    assert_maps(spark, text.csv_cells, expected)


def test_parse_json_document_rejects_malformed_json_and_schema_mismatch(spark):
    invalid = [
        None,
        "",
        "ping",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": [tru]}',
        '{"a": 1,}',
        '{"a": 1}]}',
        "null",
    ]
    invalid += [
        '{"a": 1},null]} junk',
        '{"a": 1}],"b":[]}} junk',
        '{"a": 1}],"b":[',
        '],"text":[{"a": 1}',
    ]
    expected = {' {"b": [], "a": 1}\n': 1, **dict.fromkeys(invalid)}
    assert_maps(
        spark,
        lambda col: json_values.parse_json_document(col, "struct<a: int>")["a"],
        expected,
    )


def test_parse_json_document_matches_python_on_mutated_input(spark):
    def reference_parse_field(document):
        with suppress(ValueError):
            return json.loads(document).get("a")

    valid = '{"b": [1.5, -20, true, {"c": null}], "a": "x\\n", "d": "y"}'
    edits = product(range(len(valid) + 1), (0, 1), ["", *',:"{}[]0e\\\n '])
    documents = {
        valid[:i] + inserted + valid[i + num_deleted :]
        for i, num_deleted, inserted in edits
    }
    documents |= {valid[:i] for i in range(len(valid))}
    expected = {document: reference_parse_field(document) for document in documents}
    assert_maps(
        spark,
        lambda col: json_values.parse_json_document(col, "struct<a: string>")["a"],
        expected,
    )


def test_json_accessors_do_not_coerce_types(spark):
    def make_extractor(accessor):
        return lambda col: accessor(F.parse_json(col))

    null_cases = dict.fromkeys(["null", "true", "{}", "[1]", "1.0", "1e3", str(2**63)])
    assert_maps(
        spark,
        make_extractor(json_values.integer_at),
        {**null_cases, '"5"': None, "5": 5, str(-(2**63)): -(2**63)},
    )
    assert_maps(
        spark,
        make_extractor(json_values.string_at),
        {**null_cases, "5": None, '"a\\nb"': "a\nb", '""': ""},
    )
    object_cases = {
        "{}": True,
        '{"a": [null]}': True,
        '"{}"': False,
        "[]": False,
        "null": False,
        None: False,
    }
    assert_maps(spark, make_extractor(json_values.is_object), object_cases)

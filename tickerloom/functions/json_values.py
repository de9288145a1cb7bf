"""Strict JSON parsing.

Fields with inconsistent upstream types are declared as ``variant`` and read with the accessors
here, so that one unexpected value does not invalidate sibling fields or the whole document.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Captures a JSON string (preserved as is) or the first 100 digits of a longer digit sequence outside a string.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|(\d{100})\d++'


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse JSON with ``schema``. Return null unless the entire text is a single value matching the schema."""
    # The parser rejects numbers over 1,000 digits. Truncated to 100 digits, they still overflow an integer.
    truncated = F.when(
        text.rlike(r"\d{101}"), F.regexp_replace(text, _STRING_OR_LONG_NUMBER, "$1$2")
    ).otherwise(text)
    # from_json ignores anything after the first value. To detect trailing content, wrap the text and accept it only
    # if it is the sole item before a random sentinel key that the input cannot forge.
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(
        F.lit('{"parts":{"text":['), truncated, F.lit(f'],"{sentinel}":[]}}}}')
    )
    parsed = F.from_json(
        wrapped,
        f"parts map<string, array<{schema}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(result: Column) -> Column:
        keys = F.map_keys(result["parts"])
        items = result["parts"]["text"]
        is_single_value = (
            (F.size(keys) == 2) & (F.get(keys, 1) == sentinel) & (F.size(items) == 1)
        )
        return F.when(result["broken"].isNull() & is_single_value, F.get(items, 0))

    # Transforming a single-element array parses the text once, even though the result is referenced three times.
    return F.get(F.transform(F.array(parsed), extract_document), 0)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, including an empty one. Never returns null."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def string_at(value: Column, path: str = "$") -> Column:
    """Extract the JSON string at ``path`` from a variant. Other types return null instead of being cast."""
    return _get_typed_value(value, path, "STRING")


def integer_at(value: Column, path: str = "$") -> Column:
    """Extract the 64-bit JSON integer at ``path`` from a variant. ``1.0``, ``1e3`` and ``"1"`` return null."""
    return _get_typed_value(value, path, "BIGINT")


def _get_typed_value(value: Column, path: str, sql_type: str) -> Column:
    actual_type = F.schema_of_variant(
        value if path == "$" else F.try_variant_get(value, path, "variant")
    )
    return F.when(actual_type == sql_type, F.try_variant_get(value, path, sql_type))

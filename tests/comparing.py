"""Helpers for comparing results regardless of row order, with a tolerance for floating-point values."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
# These subtract nearly equal prices, so their error is measured relative to the price.
PRICE_DIFFERENCE_COLUMNS = {
    "trend_macd",
    "trend_macd_signal",
    "momentum_awesome_oscillator",
}
# Percentages and ratios that are theoretically 0 for flat prices, so they need an absolute tolerance.
PERCENTAGE_COLUMNS = {
    "volatility_bollinger_bands_width",
    "median_return",
    "index_return",
    "beta",
}


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort first."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df, fetch_sql_rows(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    scales = _price_scales(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(actual_row[column]), (
                    column,
                    actual_row,
                    expected_row,
                )
            elif isinstance(value, float) and actual_row[column] is not None:
                metric = expected_row.get("indicator", column)
                scale = (
                    scales[expected_row.get("ticker")]
                    if metric in PRICE_DIFFERENCE_COLUMNS
                    else metric in PERCENTAGE_COLUMNS
                )
                is_close = math.isclose(
                    actual_row[column],
                    value,
                    rel_tol=RELATIVE_TOLERANCE,
                    abs_tol=RELATIVE_TOLERANCE * scale,
                )
                assert is_close, (column, actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)


def _price_scales(rows: list[Mapping]) -> dict:
    """Return each ticker's tolerance scale: 1/1000 of its largest price difference, well below its prices."""
    scales = {}
    for row in rows:
        magnitudes = [
            abs(value) / 1000
            for column, value in row.items()
            if isinstance(value, float)
            and row.get("indicator", column) in PRICE_DIFFERENCE_COLUMNS
        ]
        scales[row.get("ticker")] = max(
            [scales.get(row.get("ticker"), 0.0), *magnitudes]
        )
    return scales


def _sort_rows(rows: DataFrame | Iterable[Mapping]) -> list[Mapping]:
    """Sort by non-float columns first, so that floating-point noise cannot change which rows are paired."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    float_columns = {
        column
        for row in rows
        for column, value in row.items()
        if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: _sort_key(
            row[c] for c in sorted(row, key=float_columns.__contains__)
        ),
    )


def _sort_key(values: Iterable) -> list:
    """Build a sort key that orders nulls first and NaNs last."""
    return [
        (value is not None, value) if value == value else (2, None) for value in values
    ]

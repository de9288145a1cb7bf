"""Read and write Parquet, JSON and CSV files with a declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickerloom.functions.dates import leading_day
from tickerloom.functions.numbers import decimal_number, whole_number
from tickerloom.functions.text import csv_cells

FORMATS = ("parquet", "json", "csv")

# Spark's default timestamp format only has millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    # A multiline CSV file cannot be split across tasks, so keep the files small.
    "csv": {**_TIMESTAMP_OPTIONS, **_CSV_OPTIONS, "maxRecordsPerFile": "1000000"},
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"timeZone": "UTC"},
    # Use a null sentinel that never occurs in the data to distinguish quoted empty strings from missing values.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\0null\0",
    },
}
# By default a stream ignores files over a week older than its latest file, which could skip a backfill.
_MAX_FILE_AGE = "365000d"
MAX_COLUMNS = 1000

_CELL_PARSERS = {
    DateType(): leading_day,
    DoubleType(): decimal_number,
    LongType(): whole_number,
}
# The provider's "symbol" column is named "ticker" in the tables, and CSV files may use either name.
_COLUMN_ALIASES = {"ticker": "symbol", "symbol": "ticker"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(null_exprs).limit(0)


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read landed files or folders. Missing columns and malformed JSON or CSV values become null.

    CSV columns are matched by header name, in any order. Price files are parsed line by line, each with its own
    header, so an unbalanced quote corrupts only one line. Other tables contain multiline text; their files must
    share a header, and a mismatch fails the scan instead of loading values into the wrong columns.
    """
    if file_format != "csv":
        return read_written_files(spark, paths, schema, file_format)
    if not _is_price_schema(schema):
        return _bind_by_name(
            spark.read.options(**_READ_OPTIONS["csv"]).csv(paths), schema
        )
    lines_df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    with_header_df = lines_df.join(
        _with_column_positions(_read_headers(spark, paths), schema), "file"
    )
    return _parse_csv_lines(
        with_header_df.filter(F.col("line") != F.col("header")), schema
    )


def read_written_files(
    spark: SparkSession,
    folders: str | Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read folders written by :func:`write_files` with ``schema``."""
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
        .load(folders)
    )


def infer_extended_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> StructType:
    """Return ``schema`` extended with any extra columns found in the files. Extra CSV columns are strings."""
    if file_format == "csv":
        names = (
            _read_headers(spark, path)
            .select(F.explode(csv_cells(F.col("header"))))
            .distinct()
            .take(MAX_COLUMNS + 1)
        )
        inferred_fields = [StructField(name, StringType()) for (name,) in sorted(names)]
    else:
        inferred_fields = (
            spark.read.format(file_format)
            .option("mergeSchema", "true")
            .load(path)
            .schema.fields
        )
    if len(inferred_fields) > MAX_COLUMNS:
        raise ValueError(
            f"The files in {path} have over {MAX_COLUMNS} columns. Do some lack their header?"
        )
    excluded_names = {
        "",
        "_corrupt_record",
        *(name for field in schema for name in _get_header_names(field)),
    }
    return StructType(
        [
            *schema,
            *(
                field
                for field in inferred_fields
                if field.name.lower() not in excluded_names
            ),
        ]
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a landing folder, oldest file first and with no age limit. Files are parsed as in :func:`read_files`.

    Each price CSV file must fit in a task's memory. For other tables, a CSV folder must already contain a file.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv" and _is_price_schema(schema):
        return parse_csv_text(reader.text(folder, wholetext=True), "value", schema)
    options = _READ_OPTIONS[file_format]
    reader = reader.format(file_format).options(**options)
    if file_format == "csv":
        header_schema = spark.read.options(**options).csv(folder).schema
        return _bind_by_name(reader.schema(header_schema).load(folder), schema)
    return reader.schema(schema).load(folder)


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a folder that must not already exist. The ``_SUCCESS`` marker is written last."""
    options = {
        **_WRITE_OPTIONS[file_format],
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    if file_format == "parquet":
        # Prices and indicators have high cardinality, so Parquet would build dictionaries only to discard them.
        options |= {
            f"parquet.enable.dictionary#{name}": "false"
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        # Snappy, Spark's default codec, compresses prices poorly, whether top-level or nested in arrays.
        if "close:double" in df.schema.simpleString():
            options["compression"] = "zstd"
    writer = df.write.format(file_format).options(**options)
    writer.save(folder, mode="errorifexists", partitionBy=list(partition_by) or None)


def parse_csv_text(df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse the whole CSV files in ``text_col`` into one typed row per data line, with the other columns first."""
    extra_cols = [name for name in df.columns if name != text_col]
    lines_df = df.select(
        *extra_cols,
        F.split(F.ltrim(text_col, F.lit("\ufeff")), r"\r?\n").alias("lines"),
    )
    with_header_df = _with_column_positions(
        lines_df.withColumn("header", F.get("lines", 0)), schema
    )
    return _parse_csv_lines(
        with_header_df.withColumn(
            "line", F.explode(F.slice("lines", 2, F.size("lines")))
        ),
        schema,
        extra_cols,
    )


def _is_price_schema(schema: StructType) -> bool:
    return "close" in schema.names


def _read_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return each ``file`` with its first line as ``header``, found by position because files may be split."""
    lines_df = spark.read.text(paths).filter(F.col("value") != "")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    indexed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"), "value", position.alias("position")
    )
    return indexed_df.groupBy("file").agg(F.min_by("value", "position").alias("header"))


def _with_column_positions(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``places`` array with the zero-based index of each schema field in ``header``."""

    def get_column_index(field: StructField) -> Column:
        positions = (
            F.nullifzero(F.array_position("names", name))
            for name in _get_header_names(field)
        )
        return (F.coalesce(*positions) - 1).cast("int")

    return df.withColumn("names", csv_cells(F.col("header"))).withColumn(
        "places", F.array(*map(get_column_index, schema))
    )


def _parse_csv_lines(
    lines_df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> DataFrame:
    # Wrap the split in a generator (explode) so it is evaluated only once, regardless of downstream filters.
    cells_df = lines_df.filter(F.col("line") != "").withColumn(
        "cells", F.explode(F.array(csv_cells(F.col("line"))))
    )
    cells = (
        F.expr(f"nullif(get(cells, places[{index}]), '')")
        for index in range(len(schema))
    )
    return cells_df.select(*extra_cols, *map(_parse_cell, cells, schema))


def _parse_cell(cell: Column, field: StructField) -> Column:
    """Parse a CSV cell into a column with the type and name of ``field``. Malformed values become null."""
    parser = _CELL_PARSERS.get(field.dataType)
    return (parser(cell) if parser else cell.try_cast(field.dataType)).alias(field.name)


def _get_header_names(field: StructField) -> list[str]:
    """Return the accepted CSV header names for ``field``, in order of preference."""
    return (
        [field.name, _COLUMN_ALIASES[field.name]]
        if field.name in _COLUMN_ALIASES
        else [field.name]
    )


def _bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    def resolve_column(field: StructField) -> Column:
        matching_names = [
            name for name in _get_header_names(field) if name in df.columns
        ]
        return (
            F.col(matching_names[0]) if matching_names else F.lit(None).cast("string")
        )

    return df.select([_parse_cell(resolve_column(field), field) for field in schema])

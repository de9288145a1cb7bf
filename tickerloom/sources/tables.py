"""The table interface that jobs read from and write to, and its default file-based implementation."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickerloom.operators.rows import get_max_row_per_key
from tickerloom.sources import files, formats
from tickerloom.sources.scratch import staged


class Table(ABC):
    """Base class for a table with a declared schema, whose rows are identified by ``keys``."""

    def __init__(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""

    @abstractmethod
    def replace(self, df: DataFrame) -> DataFrame:
        """Create or overwrite the table, and return the rows as stored."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the appended rows as stored."""

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key. Keys must be unique within ``df``.

        A table without row-level updates accepts only new keys, and raises before writing if any key exists.
        """
        with staged(df.select(self.schema.names)) as updates_df:
            if self.unstored(updates_df).count() < updates_df.count():
                raise NotImplementedError(
                    "This table cannot change stored rows. Keep it in a folder to correct it."
                )
            self.append(updates_df)

    def widen(self, columns: Sequence[StructField]) -> None:
        """Evolve the schema by adding any missing ``columns``. They are null in existing rows."""
        if any(column.name not in self.schema.names for column in columns):
            raise NotImplementedError(
                "This table cannot gain columns. Keep it in a folder to widen it."
            )

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match the staged ``lookup_df`` on the key columns it contains."""
        return self.read()

    def index(self) -> "Table":
        """Return the cheapest table for key lookups: a narrow index if there is one, otherwise this table."""
        return self

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return formats.create_empty_df(self.spark, self.schema)

    def version(self) -> str | None:
        """Return a version string that changes with every write, or None if unavailable."""
        return None

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        Stage ``df`` first, as it is read more than once. Staging also gives Spark its size, so a small ``df`` is
        broadcast to filter the table's keys at the scan. Otherwise keys are deduplicated before the shuffle.
        """
        existing_keys_df = (
            self.index()
            .read_near(df)
            .select(self.keys)
            .distinct()
            .join(df, self.keys, "left_semi")
        )
        return df.join(existing_keys_df, self.keys, "left_anti").select(df.columns)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Idempotently append a batch of new keys. Repeating the call with the same ``label`` adds no rows."""
        with staged(df) as staged_df:
            self.append(self.unstored(staged_df))


class Partition(NamedTuple):
    """A low-cardinality integer partition column ``name``, derived from the key column ``source`` by ``sql``."""

    name: str
    source: str
    sql: str

    @classmethod
    def by_hash(cls, source: str, num_buckets: int) -> "Partition":
        """Define hash buckets that align with a shuffle on ``source`` into any multiple of ``num_buckets``."""
        return cls(
            f"bucket_of_{num_buckets}", source, f"pmod(hash({source}), {num_buckets})"
        )


class _TableWrite(NamedTuple):
    number: int
    mode: str
    label: str | None
    path: str

    @property
    def marker(self) -> str:
        return files.join(self.path, "_SUCCESS")


class FolderTable(Table):
    """A file-based table with atomic writes.

    Each write goes to a new numbered subfolder, such as ``00000002-append``, and is committed once Spark
    writes its ``_SUCCESS`` marker. The table consists of the latest ``replace`` plus all later writes. A job
    can therefore read a table while overwriting it, an interrupted write leaves the table unchanged, and
    nothing is ever deleted. Concurrent writers are not supported.

    ``initial`` seeds the table with external rows, without copying them, until the first ``replace``. A ``replace``
    holds most of the rows and is partitioned by ``partitions``.

    ``notes`` lists auxiliary columns outside the table schema. When present, a write stores and returns them too,
    so a job can get a side output from the same pass that produced the rows. Reads never include them.
    """

    # Upserts are merged on read. With at least this many, the table is compacted once they reach a third of its size.
    MAX_PENDING_UPSERTS = 8

    _NAME = re.compile(r"(\d{8})-(replace|append|upsert|widen)(?:-(.+))?")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        initial: DataFrame | None = None,
        partitions: Sequence[Partition] = (),
        notes: Sequence[str] = (),
    ):
        super().__init__(spark, schema, keys)
        self.path = path
        self.file_format = file_format
        self.initial = initial
        self.partitions = partitions
        self.notes = notes
        self._declared = schema.names
        if schema_paths := [
            write.path
            for write in self._writes()
            if write.mode == "widen" and self._finished(write)
        ]:
            self.schema = spark.read.parquet(schema_paths[-1]).schema

    def read(self) -> DataFrame:
        return self._read({})

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        agg_exprs = [
            f"collect_set({part.sql}) AS {part.name}"
            for part in self.partitions
            if part.source in lookup_df.columns
        ]
        can_prune_partitions = agg_exprs and any(
            write.mode == "replace" for write in self._writes()
        )
        return self._read(
            lookup_df.selectExpr(agg_exprs).first().asDict()
            if can_prune_partitions
            else {}
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(df, "replace", label)

    def append(self, df: DataFrame) -> DataFrame:
        return self._write(df, "append")

    def widen(self, columns: Sequence[StructField]) -> None:
        if new_fields := [
            column for column in columns if column.name not in self.schema.names
        ]:
            evolved_schema = StructType([*self.schema, *new_fields])
            formats.write_files(
                formats.create_empty_df(self.spark, evolved_schema),
                self._next_write("widen").path,
            )
            self.schema = evolved_schema

    def version(self) -> str | None:
        latest_write = next(self._newest_first(), None)
        return (
            latest_write
            and f"{latest_write.number}-{files.get_modification_time(self.spark, latest_write.marker)}"
        )

    def label(self) -> str | None:
        """Return the label of the latest write. Derived tables use it to record the version of their source."""
        return next((write.label for write in self._newest_first()), None)

    def append_once(self, df: DataFrame, label: str) -> None:
        if not any(
            write.label == label and self._finished(write) for write in self._writes()
        ):
            self._write(df, "append", label)

    def upsert(self, df: DataFrame) -> None:
        writes = self._current_writes()
        if sum(write.mode == "upsert" for write in writes) >= self.MAX_PENDING_UPSERTS:
            sizes = {write: files.size(self.spark, write.path) for write in writes}
            if 3 * sum(
                sizes[write] for write in writes[1:] if write.mode == "upsert"
            ) >= sum(sizes.values()):
                with staged(self._conformed(df)) as updates_df:
                    self.replace(_upsert_rows(self.read(), updates_df, self.keys))
                return
        self._write(df, "upsert")

    def superseded(self) -> list[str]:
        """Return the data subfolders that predate the latest ``replace``, which a retention policy may expire."""
        active = self._current_writes()
        if not active or active[0].mode != "replace":
            return []
        return [
            write.path
            for write in self._writes()
            if write.number < active[0].number and write.mode != "widen"
        ]

    def _read(self, partition_filters: Mapping[str, list[int]]) -> DataFrame:
        writes, df = self._current_writes(), None
        if writes and writes[0].mode == "replace":
            df = self._scan_partitions(writes.pop(0).path, partition_filters)
        elif self.initial is not None:
            df = self._conformed(self.initial)
        for is_upsert, write_group in groupby(
            writes, lambda write: write.mode == "upsert"
        ):
            paths = [write.path for write in write_group]
            changes_df = (
                self._newest_per_key(paths)
                if is_upsert and len(paths) > 1
                else self._scan(paths)
            )
            if df is None:
                df = changes_df
            else:
                df = (
                    _upsert_rows(df, changes_df, self.keys)
                    if is_upsert
                    else df.unionByName(changes_df)
                )
        return self.no_rows() if df is None else df

    def _writes(self) -> list[_TableWrite]:
        """List all writes, committed or not, oldest first."""
        matches = map(self._NAME.fullmatch, files.children(self.spark, self.path))
        return [
            _TableWrite(int(m[1]), m[2], m[3], files.join(self.path, m[0]))
            for m in matches
            if m
        ]

    def _finished(self, write: _TableWrite) -> bool:
        return files.exists(self.spark, write.marker)

    def _newest_first(self) -> Iterator[_TableWrite]:
        return (
            write
            for write in reversed(self._writes())
            if write.mode != "widen" and self._finished(write)
        )

    def _current_writes(self) -> list[_TableWrite]:
        writes = []
        for write in self._newest_first():
            writes.append(write)
            if write.mode == "replace":
                break
        return writes[::-1]

    def _scan(self, paths: str | list[str], *notes: StructField) -> DataFrame:
        return formats.read_written_files(
            self.spark, paths, StructType([*self.schema, *notes]), self.file_format
        )

    def _scan_partitions(
        self, path: str, partition_filters: Mapping[str, list[int]], *notes: StructField
    ) -> DataFrame:
        partition_fields = [
            StructField(part.name, IntegerType()) for part in self.partitions
        ]
        df = formats.read_written_files(
            self.spark,
            path,
            StructType([*self.schema, *notes, *partition_fields]),
            self.file_format,
        )
        for name, values in partition_filters.items():
            # The partition column is null for every row in a folder written with a different partitioning scheme.
            df = df.filter(F.col(name).isin(values) | F.col(name).isNull())
        return df.drop(*(field.name for field in partition_fields))

    def _newest_per_key(self, paths: list[str]) -> DataFrame:
        df = self._scan(paths).withColumn("_file", F.col("_metadata.file_path"))
        return get_max_row_per_key(df, self.keys, ["_file"]).drop("_file")

    def _conformed(self, df: DataFrame, *notes: str) -> DataFrame:
        """Align ``df`` with the table schema. Columns added by schema evolution default to null if missing."""
        if self.schema.names == self._declared:
            return df.selectExpr(*self._declared, *notes)
        added_cols = [
            (
                F.col(f"`{field.name}`") if field.name in df.columns else F.lit(None)
            ).cast(field.dataType)
            for field in self.schema[len(self._declared) :]
        ]
        return df.select(*self._declared, *added_cols, *notes).toDF(
            *self.schema.names, *notes
        )

    def _next_write(self, mode: str, label: str | None = None) -> _TableWrite:
        sequence_number = 1 + max((write.number for write in self._writes()), default=0)
        name = (
            f"{sequence_number:08d}-{mode}-{label}"
            if label
            else f"{sequence_number:08d}-{mode}"
        )
        return _TableWrite(sequence_number, mode, label, files.join(self.path, name))

    def _write(self, df: DataFrame, mode: str, label: str | None = None) -> DataFrame:
        aux_fields = [field for field in df.schema if field.name in self.notes]
        path, df = self._next_write(mode, label).path, self._conformed(
            df, *(field.name for field in aux_fields)
        )
        partition_cols = {
            part.name: F.expr(part.sql) for part in self.partitions if mode == "replace"
        }
        formats.write_files(
            df.withColumns(partition_cols) if partition_cols else df,
            path,
            self.file_format,
            list(partition_cols),
        )
        return (
            self._scan_partitions(path, {}, *aux_fields)
            if partition_cols
            else self._scan(path, *aux_fields)
        )


class IndexedTable(FolderTable):
    """A JSON table that mirrors every write to a narrow Parquet ``index``, so key lookups avoid parsing JSON.

    The index is only a cache. If a job is interrupted between the two writes, it is rebuilt on next use.
    """

    def __init__(self, path: str, schema: StructType, index: FolderTable):
        super().__init__(index.spark, path, schema, index.keys, "json", index.initial)
        self._index = index

    def index(self) -> Table:
        if self._index.label() != self.version():
            self._index.replace(self.read(), self.version())
        return self._index

    def _write(self, df: DataFrame, mode: str, label: str | None = None) -> DataFrame:
        index_was_current = self._index.label() == self.version()
        written_df = super()._write(df, mode, label)
        if mode == "replace":
            self._index.replace(written_df, self.version())
        elif index_was_current:
            self._index._write(df, mode, self.version())
        return written_df


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: list[str]
) -> DataFrame:
    return updates_df.unionByName(
        existing_df.join(updates_df.select(keys), keys, "left_anti")
    )

"""Tests for file formats, folder tables, scratch space and connectors."""

import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tests.builders import (
    make_article,
    articles,
    march_datetime,
    bars,
    make_df,
    make_landed_bar,
    march_date,
    session_settings,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickerloom.sources import formats, schemas, scratch
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.connectors import (
    DocumentCollection,
    RelationalTable,
    to_topic_messages,
)
from tickerloom.sources.tables import FolderTable, Partition

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "long")


def make_key_value_df(spark, **values):
    return make_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def content(table):
    return collect_sorted_values(table.read(), "key", "value")


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA, ["key"])


class TestFormats:
    def test_csv_round_trip_preserves_special_characters_and_numeric_precision(
        self, spark, tmp_path
    ):
        tickers = [
            " a ",
            "a,b",
            'say "hi"',
            "two\nlines",
            "cr\r\nlf",
            "",
            "#x",
            "back\\slash",
            "é📈",
            "null",
        ]
        numeric_fields = {
            "open": None,
            "high": 1e300,
            "low": 5e-324,
            "volume": 2**63 - 1,
            "adjclose": 0.1 + 0.2,
        }
        input_df = bars(
            spark,
            [
                make_landed_bar(ticker, march_date(9), **numeric_fields)
                for ticker in tickers
            ],
        )
        formats.write_files(input_df, str(tmp_path / "out"), "csv")
        result_df = formats.read_written_files(
            spark, str(tmp_path / "out"), schemas.BARS, "csv"
        )
        assert collect_sorted_values(
            result_df, *input_df.columns
        ) == collect_sorted_values(input_df, *input_df.columns)

    def test_csv_resolves_columns_by_name_and_reads_invalid_values_as_null(
        self, spark, tmp_path
    ):
        # The malformed values are synthetic.
        (tmp_path / "old.csv").write_text(
            "volume,extra,close,date,symbol\r\n12.0,x,nan,2024-03-09 00:00,A\r\n?,,2\r\n"
        )
        result_df = formats.read_files(spark, str(tmp_path), schemas.BARS, "csv")
        assert collect_sorted_values(
            result_df, "ticker", "date", "close", "volume", "open"
        ) == [
            (None, None, 2.0, None, None),
            ("A", march_date(9), None, 12, None),
        ]

    def test_csv_uses_per_file_headers_and_unclosed_quote_nulls_only_one_field(
        self, spark, tmp_path
    ):
        # The unclosed quote is synthetic.
        valid_lines = [f"A,2024-03-09,{close}" for close in range(300)]
        (tmp_path / "a.csv").write_text(
            "\n".join(["symbol,date,close", 'A,2024-03-09,"1.5', *valid_lines])
        )
        (tmp_path / "b.csv").write_text('\ufeffclose,note,ticker\n7,"x,y",B\n')
        (tmp_path / "empty.csv").touch()
        extended_schema = formats.infer_extended_schema(
            spark, str(tmp_path), schemas.LANDED_BARS, "csv"
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            actual_rows = collect_sorted_values(
                formats.read_files(spark, str(tmp_path), extended_schema, "csv"),
                "symbol",
                "close",
                "note",
            )
        assert extended_schema.names == [*schemas.LANDED_BARS.names, "note"]
        assert actual_rows == [
            *(("A", close, None) for close in [None, *range(300)]),
            ("B", 7, "x,y"),
        ]

    def test_json_preserves_microseconds_and_omits_null_fields(self, spark, tmp_path):
        collected_at = datetime(2024, 3, 3, 1, 2, 3, 456789, tzinfo=UTC)
        input_df = articles(
            spark,
            make_article(
                "1", "a", collected_at, title="", source_article_description="\n é📈 "
            ),
        )
        formats.write_files(input_df, str(tmp_path / "out"), "json")
        (document,) = [
            json.loads(text)
            for f in (tmp_path / "out").glob("*.json")
            if (text := f.read_text())
        ]
        assert "reach" not in document and document["title"] == ""
        assert_same_rows(
            formats.read_files(spark, str(tmp_path / "out"), schemas.ARTICLES, "json"),
            input_df,
        )

    def test_invalid_json_field_does_not_affect_other_fields(self, spark, tmp_path):
        (tmp_path / "bars.json").write_text(
            '{"symbol": "A", "close": "n/a", "volume": 5}\n'
        )
        result_df = formats.read_files(
            spark, str(tmp_path), schemas.LANDED_BARS, "json"
        )
        assert collect_sorted_values(result_df, "symbol", "close", "volume") == [
            ("A", None, 5)
        ]


class TestFolderTable:
    def test_starts_empty_with_declared_schema(self, table):
        assert content(table) == [] and table.read().dtypes == [
            ("key", "string"),
            ("value", "bigint"),
        ]

    def test_writes_apply_in_order(self, spark, table):
        table.append(make_key_value_df(spark, gone=0))
        table.replace(make_key_value_df(spark, a=1, b=2))
        table.upsert(make_key_value_df(spark, b=3, c=4))
        assert collect_sorted_values(
            table.append(make_key_value_df(spark, d=5)), "key"
        ) == ["d"]
        table.upsert(make_key_value_df(spark, c=6, d=7))
        assert content(table) == [("a", 1), ("b", 3), ("c", 6), ("d", 7)]

    def test_self_overwrite_does_not_affect_existing_readers(self, spark, table):
        previous_df = table.replace(make_key_value_df(spark, a=1))
        table.replace(table.read().withColumn("value", F.col("value") + 1))
        assert content(table) == [("a", 2)] and collect_sorted_values(
            previous_df, "value"
        ) == [1]
        assert [Path(path).name for path in table.superseded()] == ["00000001-replace"]

    @pytest.mark.parametrize("mode", ["replace", "append", "upsert"])
    def test_uncommitted_write_is_ignored(self, spark, table, mode):
        table.replace(make_key_value_df(spark, a=1))
        writer_without_marker = make_key_value_df(spark, a=9).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer_without_marker.parquet(f"{table.path}/00000002-{mode}")
        assert content(table) == [("a", 1)]
        table.append(make_key_value_df(spark, b=2))
        assert content(table) == [("a", 1), ("b", 2)]

    def test_append_once_is_idempotent_per_label(self, spark, table):
        table.append_once(make_key_value_df(spark, a=1), "first")
        table.append_once(make_key_value_df(spark, a=1), "first")
        table.append_once(make_key_value_df(spark, b=2), "second")
        assert content(table) == [("a", 1), ("b", 2)]

    def test_repeated_upserts_trigger_compaction(self, spark, table):
        table.MAX_PENDING_UPSERTS = 2
        for value in range(4):
            table.upsert(
                make_key_value_df(spark, shared=value, **{f"own{value}": value})
            )
        assert content(table) == [
            ("own0", 0),
            ("own1", 1),
            ("own2", 2),
            ("own3", 3),
            ("shared", 3),
        ]
        assert len(table.superseded()) == 2

    def test_small_upserts_do_not_rewrite_large_table(self, spark, table):
        table.MAX_PENDING_UPSERTS = 2
        table.upsert(
            spark.range(5000).selectExpr("sha1(string(id)) AS key", "id AS value")
        )
        for value in range(4):
            table.upsert(make_key_value_df(spark, shared=-value))
        assert (
            table.superseded() == []
            and len(content(table)) == 5001
            and content(table)[-1] == ("shared", -3)
        )

    def test_schema_evolution_preserves_rows_and_persists_new_columns(
        self, spark, table
    ):
        table.replace(make_key_value_df(spark, a=1))
        table.widen([StructField("a note", StringType()), KEY_VALUE_SCHEMA["value"]])
        table.append(make_key_value_df(spark, b=2).withColumn("a note", F.lit("new")))
        reopened_table = FolderTable(spark, table.path, KEY_VALUE_SCHEMA, ["key"])
        reopened_table.append(make_key_value_df(spark, c=3))
        assert collect_sorted_values(reopened_table.read(), "key", "`a note`") == [
            ("a", None),
            ("b", "new"),
            ("c", None),
        ]

    @pytest.mark.parametrize(
        "written", [[], [Partition.by_hash("key", 3)], [Partition.by_hash("key", 5)]]
    )
    def test_finds_existing_keys_regardless_of_partition_layout(
        self, spark, table, written
    ):
        table.partitions = written
        table.replace(make_key_value_df(spark, **dict.fromkeys("abcdefgh", 1)))
        table.partitions = [Partition.by_hash("key", 5)]
        assert collect_sorted_values(
            table.unstored(make_key_value_df(spark, a=2, h=2, z=2)), "key"
        ) == ["z"]

    def test_initial_rows_are_retained_until_first_replace(self, spark, table):
        table.initial = make_key_value_df(spark, a=1, b=1)
        table.upsert(make_key_value_df(spark, b=2))
        assert content(table) == [("a", 1), ("b", 2)]
        table.replace(make_key_value_df(spark))
        assert content(table) == []

    def test_empty_csv_table_is_readable(self, spark, catalog):
        assert collect_rows(catalog.snapshot().replace(bars(spark, []))) == []


class TestScratch:
    def test_staged_data_uses_checkpoint_dir_and_is_deleted_on_exit(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        paths_before = set(checkpoint_dir.iterdir())
        with scratch.staged(make_key_value_df(spark, a=1)) as staged_df:
            assert (
                collect_sorted_values(staged_df, "value") == [1]
                and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
            )
        assert set(checkpoint_dir.iterdir()) == paths_before

    def test_scope_cleans_up_only_data_created_within_it(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        outer_df = scratch.materialize(make_key_value_df(spark, a=1))
        paths_before = set(checkpoint_dir.iterdir())
        with scratch.scratch_scope(), scratch.staged(outer_df):
            scratch.materialize(outer_df)
        assert set(checkpoint_dir.iterdir()) == paths_before and collect_sorted_values(
            outer_df, "value"
        ) == [1]

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_root(
                SimpleNamespace(conf={}, sparkContext=spark_context)
            )


class TestConnectors:
    """Connector tests that use Spark's built-in ORC and JSON sources in place of external systems."""

    def test_relational_table_read_does_not_write_and_upsert_rejects_updates(
        self, spark, tmp_path
    ):
        table = RelationalTable(
            spark, "orc", {"path": str(tmp_path / "pairs")}, KEY_VALUE_SCHEMA, ["key"]
        )
        assert content(table) == [] and not (tmp_path / "pairs").exists()
        table.replace(make_key_value_df(spark, a=1))
        table.append_once(make_key_value_df(spark, b=2), "batch")
        table.append_once(make_key_value_df(spark, b=2), "batch")
        table.upsert(make_key_value_df(spark, c=3))
        with pytest.raises(NotImplementedError):
            table.upsert(make_key_value_df(spark, a=4, d=4))
        assert content(table) == [("a", 1), ("b", 2), ("c", 3)]

    def test_missing_table_reads_as_empty_and_other_errors_propagate(
        self, spark, monkeypatch
    ):
        def make_failing_load(sql_state):
            def load(reader):
                cause = spark._jvm.java.sql.SQLException("made up", sql_state)
                raise Py4JJavaError(
                    "made up", spark._jvm.java.lang.RuntimeException(cause)
                )

            return load

        table = RelationalTable(spark, "jdbc", {}, KEY_VALUE_SCHEMA, ["key"])
        monkeypatch.setattr(DataFrameReader, "load", make_failing_load("42P01"))
        assert content(table) == []
        monkeypatch.setattr(DataFrameReader, "load", make_failing_load("08001"))
        with pytest.raises(Py4JJavaError):
            table.read()

    def test_collection_upsert_writes_only_changed_documents(self, spark, monkeypatch):
        recorded_writes = []
        original_save = DataFrameWriter.save

        def mock_save(writer, path=None, **options):
            return (
                original_save(writer, path, **options)
                if path
                else recorded_writes.append(
                    (collect_sorted_values(writer._df, "key"), options)
                )
            )

        monkeypatch.setattr(DataFrameWriter, "save", mock_save)
        DocumentCollection(spark, "mongodb", {}, KEY_VALUE_SCHEMA, ["key"]).upsert(
            make_key_value_df(spark, a=1)
        )
        expected_options = {
            "mode": "append",
            "operationType": "replace",
            "idFieldList": "key",
            "upsertDocument": "true",
        }
        assert recorded_writes == [(["a"], expected_options)]

    def test_collection_reads_field_missing_from_all_documents_as_null(
        self, spark, tmp_path
    ):
        table = DocumentCollection(
            spark, "json", {"path": str(tmp_path / "pairs")}, KEY_VALUE_SCHEMA, ["key"]
        )
        table.append(make_key_value_df(spark, a=None))
        assert content(table) == [("a", None)]

    def test_catalog_passes_options_to_each_connector(self, spark):
        # The hostnames are placeholders.
        jdbc_options = {
            "url": "jdbc:postgresql://db.example.com/coins",
            "ticker_data": {"numPartitions": "8"},
        }
        kafka_options = {
            "kafka.bootstrap.servers": "broker.example.com:9092",
            "topic": "articles",
        }
        catalog = Catalog(
            spark,
            "tables",
            jdbc=jdbc_options,
            mongodb={"database": "coins"},
            kafka=kafka_options,
        )
        assert catalog.universe().options == {
            "dbtable": "ticker_universe",
            "url": jdbc_options["url"],
        }
        assert catalog.prices().options == {
            "dbtable": "ticker_data",
            "url": jdbc_options["url"],
            "numPartitions": "8",
        }
        assert (
            catalog.articles().source,
            catalog.articles().options["collection"],
        ) == ("mongodb", "news")
        assert (catalog.topic().source, catalog.topic().options) == (
            "kafka",
            {**kafka_options, "subscribe": "articles"},
        )

    def test_converts_kafka_records_to_topic_messages(self, spark):
        record = {
            "key": b"k",
            "value": b"v",
            "partition": 2,
            "offset": 7,
            "timestamp": march_datetime(3),
        }
        kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
        messages_df = to_topic_messages(make_df(spark, [record], kafka_schema))
        assert messages_df.schema == schemas.TOPIC_MESSAGES
        assert collect_sorted_values(messages_df, *messages_df.columns) == [
            (7, 2, march_datetime(3), b"k", b"v")
        ]

"""End-to-end corpus pipeline tests, using synthetic documents that specific stages should filter out."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import documents, reference_token_ids, generate_text
from tickerloom.llm.queries import BYTE_TOKENIZER
from tickerloom.llm.stages import run_stages

CLEAN_ROWS = [(n, generate_text(n, 60, "abcdefg"), "en", "web") for n in range(40)]
CLEAN_ROWS += [(n, generate_text(n, 60, "tuvwxyz"), "fr", None) for n in range(40, 45)]
CLEAN_ROWS += [(45, generate_text(45, 20_000, "abcdefg"), None, "web")]
NO_LETTER_ROWS = [
    (50, None, "en", "web"),
    (51, "", None, None),
    (52, "12 34", "en", "web"),
]
DUPLICATE_ROWS = [
    (-1, *CLEAN_ROWS[0][1:]),
    CLEAN_ROWS[1],
    (None, generate_text("no id", 60, "abcdefg"), "en", "web"),
]
NEAR_DUPLICATE_ROWS = [(60, CLEAN_ROWS[2][1] + " abc", "en", "web")]


def test_each_stage_removes_only_expected_rows(spark):
    corpus_df = documents(
        spark, CLEAN_ROWS + NO_LETTER_ROWS + DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS
    )
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs_df, folder):
            assert docs_df.columns == corpus_df.columns
            stage_inputs.append(
                collect_sorted_values(docs_df, "doc_id", "text", "lang", "source")
            )
            return stage(spark, docs_df, folder)

        return wrapper

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    packed_df = run_stages(
        spark,
        corpus_df,
        "",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    _, identified, exact_deduped, near_deduped, mixed = stage_inputs
    assert sorted(identified, key=str) == sorted(
        CLEAN_ROWS + DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS, key=str
    )
    assert (
        exact_deduped == CLEAN_ROWS + NEAR_DUPLICATE_ROWS and near_deduped == CLEAN_ROWS
    )
    assert (
        set(mixed) == set(CLEAN_ROWS)
        and mixed.count(CLEAN_ROWS[40]) == 2
        and len(mixed) < 2 * len(CLEAN_ROWS)
    )
    lengths_df = packed_df.groupBy("doc_id", "copy").agg(
        F.sum("length").alias("length")
    )
    expected_lengths = map(
        len, reference_token_ids(BYTE_TOKENIZER, [row[1] for row in mixed], 1)
    )
    assert collect_sorted_values(lengths_df, "doc_id", "length") == [
        (row[0], length) for row, length in zip(mixed, expected_lengths)
    ]
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path))) == []

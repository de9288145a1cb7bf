"""Turn raw documents into packed training sequences: language identification, deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones. Every stage returns an empty DataFrame for empty input, and
texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.exact_duplicates import drop_exact_duplicates
from tickerloom.llm.languages import fit_language_model, filter_by_language_score
from tickerloom.llm.minhash import SimilarityConfig
from tickerloom.llm.mixing import apply_mix
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.queries import read_table, build_training_mix, build_training_pieces
from tickerloom.llm.stages import run_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on documents with a ``lang`` label, then drop any with no letters or no recognizable language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the highest id. Rows with a null id are dropped."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and shuffle them. One sampled twice appears twice with the same id."""
    return apply_mix(docs, build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence pieces with their token ids. ``copy`` distinguishes repeats of a document."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    return run_stages(spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES)

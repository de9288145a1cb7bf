"""Runs the corpus operators with production settings on a folder of Parquet tables.

Each query takes a Spark session and that folder, and returns a row-level report that is easy to audit.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.exact_duplicates import find_exact_duplicates
from tickerloom.llm.frames import select_texts_with_id
from tickerloom.llm.languages import fit_language_model, identify_languages
from tickerloom.llm.licences import scan_licences
from tickerloom.llm.main_text import extract_main_text
from tickerloom.llm.minhash import SimilarityConfig
from tickerloom.llm.mixing import MixPlan, mix_sources
from tickerloom.llm.near_duplicates import find_near_duplicates
from tickerloom.llm.neighbours import find_nearest_neighbours
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.tokens import get_tokenizer_path
from tickerloom.sources import files
from tickerloom.sources.scratch import create_temp_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""

    def get_source_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mix_sources(documents, get_source_weights, volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words each document contributes to the training mix, with its source's size and target."""
    mix = build_training_mix(read_table(spark, folder, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens and return each piece with a checksum of its ``ids``."""
    pieces = pack_documents(
        documents, get_tokenizer_path(BYTE_TOKENIZER), end_id=1, window=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of every document piece in the packed sequences."""
    return build_training_pieces(read_table(spark, folder, "documents")).drop(
        "copy", "ids"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking texts with at least 80% four-word shingle Jaccard similarity."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence labels, ``BASE_PHRASES`` match positions, and restriction level as ``score``."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    findings = scan_licences(read_table(spark, folder, "documents")).withColumn(
        "base", base_notices
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.col("labels")).alias("labels"),
        F.col("restriction").alias("score"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's offset, length and checksum."""
    output_folder = create_temp_folder(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_folder,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact duplicate group, with a SHA-256 digest so other systems can identify the text."""
    documents = read_table(spark, folder, "documents")
    digests = (
        select_texts_with_id(documents)
        .groupBy("doc_id")
        .agg(F.max(F.sha2("text", 256)).alias("text_sha256"))
    )
    return find_exact_duplicates(documents).join(digests, "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

"""Finds exact duplicate texts using composable polynomial fingerprints, and verifies each match byte by byte.

A text's fingerprint is its UTF-8 bytes evaluated as a polynomial in ``base``, modulo a prime. The fingerprint of a
concatenation is ``f(a) + base ** len(a) * f(b)``, so the chunks of a large text can be hashed in separate tasks and
summed. Texts with the same length and fingerprint are then compared chunk by chunk, so a hash collision adds runtime
but never drops a distinct document.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import Batches
from tickerloom.llm.frames import broadcast_if_small, select_texts_with_id
from tickerloom.operators.rows import with_group_aggregates
from tickerloom.operators.workers import map_batches
from tickerloom.sources.scratch import materialize, materialize_result

HASH_MODULUS = (1 << 61) - 1
HASH_BASE = 0x1B873593CC9E2D51
_LIMB_BITS = 31
_MAX_CHUNK_BYTES = 1 << 24
_DUPLICATES_PER_TASK = 64
# The key includes a hash of the text, so that chunks of different texts sharing an id are never mixed.
_DOCUMENT_KEY = ["doc_id", "version"]


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 1 << 16, base: int = HASH_BASE
) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    ``keep_id`` is the highest id in the group. Texts are compared in full and without normalization, except that null
    equals empty. Rows with the same id and text count as one document; rows that share only the id are separate
    documents. Rows with a null id and extra columns are ignored, and empty input returns an empty DataFrame. The result
    is independent of ``chunk_bytes`` and ``base``.
    """
    groups_df = _find_verified_groups(documents, chunk_bytes, base)
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 1 << 16
) -> DataFrame:
    """Deduplicate by text, returning one full row for each document that :func:`find_exact_duplicates` keeps."""
    groups_df = _find_verified_groups(documents, chunk_bytes, HASH_BASE)
    is_canonical = F.col("doc_id") == F.col("keep_id")
    duplicate_keys_df = broadcast_if_small(
        groups_df.filter(~is_canonical | (F.col("rows") > 1)).select(_DOCUMENT_KEY)
    )
    repeated_canonical_df = broadcast_if_small(
        groups_df.filter(is_canonical & (F.col("rows") > 1)).select(_DOCUMENT_KEY)
    )
    keyed_df = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", _text_version_hash(), F.struct("*").alias("row")
    )
    deduped_df = (
        keyed_df.join(repeated_canonical_df, _DOCUMENT_KEY, "left_semi")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.max_by("row", F.to_json("row")))
    )
    return (
        keyed_df.join(duplicate_keys_df, _DOCUMENT_KEY, "left_anti")
        .union(deduped_df)
        .select("row.*")
    )


def compute_fingerprints(
    documents: DataFrame, chunk_bytes: int = 1 << 16, base: int = HASH_BASE
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_bytes``, ``fingerprint`` and the row count (``rows``) of each document."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk must have between 1 and {_MAX_CHUNK_BYTES} bytes.")
    texts = select_texts_with_id(documents).select(
        "*", _text_version_hash(), F.octet_length("text").alias("n_bytes")
    )
    is_multi_chunk = F.col("n_bytes") > chunk_bytes
    repartitioned_df = _split_into_chunks(
        texts.filter(is_multi_chunk), chunk_bytes
    ).repartition("doc_id", "place")
    chunks_df = _split_into_chunks(texts.filter(~is_multi_chunk), chunk_bytes).union(
        repartitioned_df
    )
    powers = documents.sparkSession.sparkContext.broadcast(
        _compute_power_limbs(base, chunk_bytes)
    )
    schema = "doc_id long, version long, n_bytes int, place int, term long"
    terms_df = map_batches(
        chunks_df,
        partial(_compute_shifted_hashes, powers, pow(base, chunk_bytes, HASH_MODULUS)),
        schema,
    )
    n_rows = F.count_if(F.col("place") == 0)
    term_sum = (F.sum(F.col("term").cast("decimal(20,0)")) / n_rows).cast(
        "decimal(30,0)"
    )
    fingerprint = F.pmod(term_sum, F.lit(HASH_MODULUS)).cast("long")
    return terms_df.groupBy(*_DOCUMENT_KEY, "n_bytes").agg(
        fingerprint.alias("fingerprint"), n_rows.alias("rows")
    )


def _text_version_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, indexed by ``place``. An empty text produces one empty chunk."""
    # Bind the bytes to a lambda variable so the text is cast to binary once instead of once per chunk.
    starts_sql = f"sequence(1, greatest(length(data), 1), {chunk_bytes})"
    chunks_sql = f"transform(array(binary(text)), data -> transform({starts_sql}, at -> substring(data, at, {chunk_bytes})))[0]"
    return texts.select(
        "*", F.posexplode(F.expr(chunks_sql)).alias("place", "chunk")
    ).drop("text")


def _compute_power_limbs(base: int, count: int) -> np.ndarray:
    """Return the powers of ``base`` as rows of high and low limbs, so that dot products with bytes fit in 64 bits."""
    powers, power = np.empty(count, np.int64), 1
    for exponent in range(count):
        powers[exponent], power = power, power * base % HASH_MODULUS
    return np.stack(np.divmod(powers, 1 << _LIMB_BITS))


def _compute_shifted_hashes(
    powers: Broadcast, chunk_shift: int, batches: Batches
) -> Batches:
    """Hash each chunk and multiply the hash by the base raised to the chunk's byte offset."""
    for batch in batches:
        terms = []
        for chunk_index, chunk in zip(batch["place"].to_pylist(), batch["chunk"]):
            data = np.frombuffer(chunk.as_py(), np.uint8).astype(np.int64)
            high, low = (powers.value[:, : len(data)] @ data).tolist()
            terms.append(
                ((high << _LIMB_BITS) + low)
                * pow(chunk_shift, chunk_index, HASH_MODULUS)
                % HASH_MODULUS
            )
        yield batch.drop_columns("chunk").append_column(
            "term", pa.array(terms, pa.int64())
        )


def _find_verified_groups(
    documents: DataFrame, chunk_bytes: int, base: int
) -> DataFrame:
    """Verify each text against its fingerprint's canonical document, regrouping mismatches until none remain."""

    def compute_groups() -> DataFrame:
        texts = select_texts_with_id(documents).select("*", _text_version_hash())
        pending_df = materialize(compute_fingerprints(documents, chunk_bytes, base))
        verified_dfs = []
        while True:
            candidates = materialize(_with_canonical_documents(pending_df))
            collisions_df = materialize(
                _find_hash_collisions(
                    candidates.filter(F.col("group_size") > 1), texts, chunk_bytes
                )
            )
            if collisions_df.isEmpty():
                groups_df = reduce(DataFrame.unionByName, verified_dfs, candidates)
                return groups_df.select(
                    *_DOCUMENT_KEY,
                    "rows",
                    F.col("keeper.doc_id").alias("keep_id"),
                    "group_size",
                )
            verified_dfs.append(
                _with_canonical_documents(
                    pending_df.join(collisions_df, _DOCUMENT_KEY, "left_anti")
                )
            )
            pending_df = materialize(
                pending_df.join(collisions_df, _DOCUMENT_KEY, "left_semi")
            )

    return materialize_result(documents.sparkSession, compute_groups)


def _with_canonical_documents(fingerprints: DataFrame) -> DataFrame:
    canonical_agg = (F.max, F.struct(*_DOCUMENT_KEY))
    size_agg = (F.sum, F.lit(1))
    return with_group_aggregates(
        fingerprints,
        ["n_bytes", "fingerprint"],
        "doc_id",
        keeper=canonical_agg,
        group_size=size_agg,
    )


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of documents that differ from their canonical document in any chunk.

    Large groups are salted, with the canonical chunks replicated for each salt value, and no task holds a whole text.
    """
    n_salts = F.ceil(F.col("group_size") / _DUPLICATES_PER_TASK).alias("parts")
    members_df = broadcast_if_small(
        candidates.select(*_DOCUMENT_KEY, "keeper", n_salts)
    )
    chunks_df = materialize(
        _split_into_chunks(texts.join(members_df, _DOCUMENT_KEY), chunk_bytes)
    )
    is_canonical = F.struct(*_DOCUMENT_KEY) == F.col("keeper")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    canonical_df = chunks_df.filter(is_canonical).dropDuplicates(["keeper", "place"])
    expected_df = canonical_df.select(
        "keeper", "place", all_salts, F.col("chunk").alias("expected")
    )
    salted_df = chunks_df.filter(~is_canonical).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    )
    joined_df = salted_df.join(expected_df.hint("merge"), ["keeper", "part", "place"])
    return joined_df.filter(F.col("chunk") != F.col("expected")).select(_DOCUMENT_KEY)

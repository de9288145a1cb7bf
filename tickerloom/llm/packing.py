"""Packs lexically similar documents together into training sequences.

The first scan computes BM25 statistics over the corpus. The second routes each document to an index shard by one of
its highest-weighted terms, which tends to co-locate related documents; this is the only shuffle of the text. Within a
shard, each window starts with a seed document and is filled with the unused documents that score highest against the
seed. An oversized shard is indexed in chunks, ordered by routing term.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    find_run_offsets,
    splitmix64,
    iter_group_streams,
    slice_batches_by_text_size,
)
from tickerloom.llm.bm25 import (
    InvertedIndex,
    CorpusStatistics,
    compute_corpus_statistics,
    build_postings,
)
from tickerloom.llm.frames import select_texts_with_id, broadcast_object
from tickerloom.llm.tokens import Tokens, broadcast_tokenizer, get_worker_encoder
from tickerloom.operators.workers import map_batches

_PIECES_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SHARDS_PER_TASK = 12
# Per-document overhead added to the text size, which caps the number of tiny documents in a shard.
_ROW_BYTES = 256


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
    max_shards_per_term: int = 4096,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens`` tokens;
    ``sequence_id`` and the ``offset`` in it; and the ``ids`` as little-endian unsigned 32-bit integers. Only the last
    sequence of each index can be short. An index holds about ``shard_bytes`` of text, and at most twice that plus one
    document. A term that occurs in every document is spread over at most ``max_shards_per_term`` shards. The output is
    deterministic.

    A null or empty text yields only ``end_id``, and a long text spans consecutive sequences. Score ties go to the
    smaller id. Duplicate rows are all packed, numbered by ``copy``, and share a window only if no other documents
    remain. Rows with a null id and extra columns are ignored. An empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    statistics = compute_corpus_statistics(texts)
    num_shards = max(
        math.ceil(
            (statistics.text_bytes + statistics.documents * _ROW_BYTES) / shard_bytes
        ),
        1,
    )
    num_partitions = max(
        math.ceil(num_shards / _SHARDS_PER_TASK),
        min(num_shards, spark.sparkContext.defaultParallelism),
    )
    load_statistics = broadcast_object(spark, statistics)
    keyed = map_batches(
        texts,
        partial(_with_key_terms, load_statistics),
        "doc_id long, text string, term long, frequency long",
    )
    # Salt frequent terms (e.g. from a large group of duplicates) into quarter-shard groups. Shared counters
    # overestimate rare terms as the corpus grows, so also cap the salt count by the term's share of all documents.
    salts_by_size = (
        F.col("frequency") * (F.octet_length("text") + _ROW_BYTES) / (shard_bytes / 4)
    )
    salts_by_share = (
        F.col("frequency") * max_shards_per_term / max(statistics.documents, 1)
    )
    salt = F.pmod(
        F.xxhash64("doc_id"),
        F.greatest(F.ceil(F.least(salts_by_size, salts_by_share)), F.lit(1)),
    )
    sharded = keyed.select(
        "doc_id",
        "text",
        "term",
        F.pmod(F.xxhash64("term", salt), num_shards).alias("shard"),
    )
    pack = partial(
        _pack_shards,
        load_statistics,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        window,
        2 * shard_bytes,
    )
    partitioned = sharded.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "term", "doc_id", "text"
    )
    return map_batches(partitioned, pack, _PIECES_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids`` padded to ``window`` tokens, and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _with_key_terms(load: Callable[[], CorpusStatistics], batches: Batches) -> Batches:
    statistics = load()
    for batch in slice_batches_by_text_size(batches):
        terms, frequencies = _sample_key_terms(batch["text"], statistics)
        yield batch.append_column("term", pa.array(terms)).append_column(
            "frequency", pa.array(frequencies)
        )


def _sample_key_terms(
    texts: pa.Array, statistics: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one term per text in proportion to its squared weight, and return it with its document frequency.

    The random factor is derived from the term's hash, so texts with high weighted overlap tend to sample the same term.
    Texts without words get term 0, which is treated as occurring in every document.
    """
    postings = build_postings(texts)
    frequencies = statistics.frequencies(postings.hashes)
    random_factors = -1 / np.log(((splitmix64(postings.hashes) >> 12) + 0.5) / 2**52)
    priorities = (
        statistics.weights(postings) ** 2
        * np.where(frequencies > 1, random_factors, 0)[postings.terms]
    )
    max_priorities = np.zeros(len(texts))
    np.maximum.at(max_priorities, postings.rows, priorities)
    selected = np.flatnonzero(priorities == max_priorities[postings.rows])
    keys = np.zeros(len(texts), np.uint64)
    np.maximum.at(
        keys, postings.rows[selected], postings.hashes[postings.terms[selected]]
    )
    return keys.view(np.int64), np.where(
        postings.text_lengths > 0, statistics.frequencies(keys), statistics.documents
    )


def _pack_shards(
    load: Callable[[], CorpusStatistics],
    definition: Broadcast,
    end_id: int,
    window: int,
    index_bytes: int,
    batches: Batches,
) -> Batches:
    statistics = load()
    for shard in iter_group_streams(batches, "shard"):
        encoder = get_worker_encoder(definition)
        next_sequence_id = 0
        for chunk in _split_shard(shard, index_bytes):
            first_sequence_id = max(next_sequence_id, chunk["shard"][0].as_py() << 32)
            pieces = _build_pieces(
                chunk,
                encoder.encode(chunk["text"]).ended_by(end_id),
                statistics,
                window,
                first_sequence_id,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            del pieces


def _split_shard(shard: Batches, index_bytes: int) -> Batches:
    """Split a shard into chunks of about ``index_bytes``, each sorted by id, keeping duplicate rows together."""

    def flush_buffer() -> pa.RecordBatch:
        chunk = pa.concat_batches(buffer)
        buffer.clear()
        return chunk.sort_by("doc_id")

    buffer = []
    total_bytes = 0
    last_id = None
    current_chunk_id = 0
    for batch in shard:
        doc_ids = batch["doc_id"].to_numpy()
        byte_offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        is_new_doc = np.append(doc_ids[0] != last_id, doc_ids[1:] != doc_ids[:-1])
        chunk_ids = np.maximum.accumulate(
            np.where(is_new_doc, byte_offsets[:-1] // index_bytes, current_chunk_id)
        )
        for start, end in pairwise(find_run_offsets(chunk_ids)):
            if chunk_ids[start] != current_chunk_id:
                yield flush_buffer()
            buffer.append(batch.slice(start, end - start))
            current_chunk_id = chunk_ids[start]
        total_bytes = byte_offsets[-1]
        last_id = doc_ids[-1]
    yield flush_buffer()


def _build_pieces(
    chunk: pa.RecordBatch,
    tokens: Tokens,
    statistics: CorpusStatistics,
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_ids = chunk["doc_id"].to_numpy()
    token_counts = np.diff(tokens.bounds)
    order = np.fromiter(
        _retrieval_order(
            InvertedIndex(chunk["text"], statistics), doc_ids, token_counts, window
        ),
        int,
    )
    # Treat the ordered documents as one token stream and split it at every document and window boundary.
    ends = np.cumsum(token_counts[order])
    boundaries = np.union1d(ends, np.arange(0, ends[-1], window))
    doc_positions = np.searchsorted(ends, boundaries[:-1], "right")
    rows = order[doc_positions]
    lengths = np.diff(boundaries)
    starts = boundaries[:-1] - (ends[doc_positions] - token_counts[rows])
    ids = tokens.ids.astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "copy": rows - np.searchsorted(doc_ids, doc_ids[rows]),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "sequence_id": first_sequence_id + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
            "ids": [
                ids[offset : offset + length].tobytes()
                for offset, length in zip(tokens.bounds[rows] + starts, lengths)
            ],
        }
    )


def _retrieval_order(
    index: InvertedIndex, doc_ids: np.ndarray, token_counts: np.ndarray, window: int
) -> Iterator[int]:
    """Yield the index's row numbers in packing order.

    A document that overflows a window seeds the next one. After an exact fit, the first unused document is the seed.
    """
    run_offsets = find_run_offsets(doc_ids)
    row_to_run = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    used = np.zeros(len(token_counts), bool)
    scores = np.zeros(len(token_counts))
    window_offset = 0
    for _ in range(len(token_counts)):
        row = int(scores.argmax() if window_offset else used.argmin())
        yield row
        used[row] = True
        is_seed = window_offset == 0 or window_offset + token_counts[row] > window
        window_offset = (window_offset + token_counts[row]) % window
        if is_seed:
            scores = np.where(used, -np.inf, index.scores(row))
        duplicates = slice(
            run_offsets[row_to_run[row]], run_offsets[row_to_run[row] + 1]
        )
        scores[duplicates] = np.where(used[duplicates], -np.inf, -1)

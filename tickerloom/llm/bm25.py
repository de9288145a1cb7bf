"""BM25 term weights from corpus-wide statistics, and a per-shard inverted index."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    expand_ranges,
    find_run_offsets,
    splitmix64,
    slice_batches_by_text_size,
)
from tickerloom.operators.workers import map_batches

NUM_TERM_BUCKETS = 1 << 18
# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Lowercases A-Z and maps every delimiter byte to zero.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROW_BITS = 24
# Terms in more than 1 / _DENSE_SHARE of an index's documents use a dense row of weights instead of a posting list.
_DENSE_SHARE = 24


class Postings(NamedTuple):
    """Term frequencies per document, sorted by term. Term IDs are indices into ``hashes``."""

    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    text_lengths: np.ndarray


class CorpusStatistics(NamedTuple):
    """Corpus-wide counts. Terms are hashed into ``NUM_TERM_BUCKETS`` counters, so the size is fixed at 2 MB."""

    slot_frequencies: np.ndarray
    documents: int
    words: int
    text_bytes: int

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate each term's document frequency. Hash collisions can overcount but never undercount."""
        return np.minimum(
            self.slot_frequencies[hashes % NUM_TERM_BUCKETS], self.documents
        )

    def weights(self, postings: Postings) -> np.ndarray:
        """Compute each posting's contribution to its document's BM25 score for a query containing its term."""
        doc_freqs = self.frequencies(postings.hashes)
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * postings.text_lengths * (self.documents / max(self.words, 1))
        )
        saturated_tf = postings.counts / (
            postings.counts + length_norm.astype(np.float32)[postings.rows]
        )
        return saturated_tf * ((K1 + 1) * idf).astype(np.float32)[postings.terms]


def build_postings(texts: pa.Array) -> Postings:
    """Build postings for ``texts``. Terms are runs of digits, letters and non-ASCII characters, hashed to 40 bits."""
    pairs, doc_lengths, num_docs = [], [], 0
    for batch in slice_batches_by_text_size(
        [pa.record_batch({"text": texts})], 1 << 16
    ):
        hashes, counts = _hash_terms(batch["text"].cast(pa.large_binary()).to_pylist())
        pairs.append(
            hashes << _ROW_BITS
            | np.arange(num_docs, num_docs + len(counts), dtype=np.uint64).repeat(
                counts
            )
        )
        doc_lengths.append(counts)
        num_docs += len(counts)
    pairs = np.concatenate(pairs)
    pairs.sort()
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    rows = pairs.astype(np.int32) & (1 << _ROW_BITS) - 1
    pairs >>= _ROW_BITS
    term_offsets = find_run_offsets(pairs)
    terms = np.arange(len(term_offsets) - 1, dtype=np.int32).repeat(
        np.diff(term_offsets)
    )
    return Postings(
        terms,
        rows,
        np.diff(run_offsets).astype(np.float32),
        pairs[term_offsets[:-1]],
        np.concatenate(doc_lengths),
    )


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each full term in eight-byte blocks. Return the hashes and the number of terms per text."""
    buffer = b"\0".join([b"", *texts, bytes(8)]).translate(_TERM_TRANSLATION_TABLE)
    starts, ends = (
        find_run_offsets(np.frombuffer(buffer, np.uint8) != 0)[1:-1].reshape(-1, 2).T
    )
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    hashes = blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    long_terms = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_terms] - 1) // 8
    term_indices = long_terms.repeat(tail_counts)
    offsets = 8 * expand_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[term_indices] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[term_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        term_indices,
        splitmix64(splitmix64(tail_blocks) + offsets.astype(np.uint64)),
    )
    return splitmix64(hashes), np.diff(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def _pack_and_sort_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into the high and low halves of 64-bit integers, then sort them."""
    pairs = np.stack([low, high], axis=1, dtype="<i4").ravel().view("<i8")
    pairs.sort()
    return pairs


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over the ``text`` column, which must not contain nulls. Each task pre-aggregates its counts."""

    def aggregate_partition(batches: Batches) -> Batches:
        counters = np.zeros(NUM_TERM_BUCKETS + 3, np.int64)
        for batch in slice_batches_by_text_size(batches):
            postings = build_postings(batch["text"])
            doc_freqs = np.bincount(postings.terms, minlength=len(postings.hashes))
            np.add.at(counters, postings.hashes % NUM_TERM_BUCKETS, doc_freqs)
            text_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
            counters[NUM_TERM_BUCKETS:] += (
                batch.num_rows,
                postings.text_lengths.sum(),
                text_bytes,
            )
        slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": slots, "total": counters[slots]})

    partial_counts = map_batches(
        texts.select("text"), aggregate_partition, "slot long, total long"
    )
    merged_counts = (
        partial_counts.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(NUM_TERM_BUCKETS + 3, np.int64)
    totals[merged_counts["slot"].to_numpy()] = merged_counts["total"].to_numpy()
    return CorpusStatistics(
        totals[:NUM_TERM_BUCKETS], *totals[NUM_TERM_BUCKETS:].tolist()
    )


class InvertedIndex:
    """Inverted index over one shard, using the shard's own documents as queries."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        postings = build_postings(texts)
        self._size = len(texts)
        self._rows = postings.rows
        self._weights = statistics.weights(postings)
        self._list_lengths = np.bincount(postings.terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        is_dense = self._list_lengths > max(len(texts) // _DENSE_SHARE, 1)
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), len(texts)), np.float32)
        dense_indices = expand_ranges(
            self._list_starts[:-1][is_dense], self._list_lengths[is_dense]
        )
        self._dense[
            self._dense_row[postings.terms[dense_indices]], self._rows[dense_indices]
        ] = self._weights[dense_indices]
        is_shared = (self._list_lengths > 1).repeat(self._list_lengths)
        row_term_pairs = _pack_and_sort_pairs(
            postings.rows[is_shared], postings.terms[is_shared]
        )
        self._shared_terms = row_term_pairs.astype(np.int32)
        self._term_bounds = np.searchsorted(
            row_term_pairs, np.arange(len(texts) + 1) << 32
        )

    def scores(self, row: int) -> np.ndarray:
        """Compute BM25 scores for the shard's other documents, querying with the distinct terms of document ``row``."""
        query_terms = self._shared_terms[
            self._term_bounds[row] : self._term_bounds[row + 1]
        ]
        dense_rows = self._dense_row[query_terms]
        sparse_terms = query_terms[dense_rows < 0]
        posting_indices = expand_ranges(
            self._list_starts[sparse_terms], self._list_lengths[sparse_terms]
        )
        scores = self._dense.take(dense_rows[dense_rows >= 0], axis=0).sum(axis=0)
        np.add.at(
            scores,
            self._rows.take(posting_indices),
            self._weights.take(posting_indices),
        )
        return scores

"""Shingle sets, their MinHash signatures, and the sequential Bayesian test (BayesLSH) of Satuluri and Parthasarathy."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_run_offsets,
    splitmix64,
)
from tickerloom.llm.words import TokenizedTexts, split_words, hash_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A pair exactly at that threshold shares no band with probability ``(1 - s ** band_rows) ** bands``, by
    default 3e-6. Signatures are compared ``batch_hashes`` values at a time, and a pair is pruned once its posterior
    probability of meeting the threshold falls below ``miss_probability`` divided by the number of batches.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The number of 16-bit values in a signature."""
        return self.bands * self.band_rows

    def required_matches(self) -> list[tuple[int, int]]:
        """Return, for each batch, the number of hashes compared so far and the minimum matches to avoid pruning.

        Under a uniform prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior. Its mass above
        ``threshold`` is the CDF of Binomial(n + 1, threshold) at ``m``.
        """
        threshold = self.percent / 100
        batch_ends = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]

        def compute_min_matches(n: int) -> int:
            posteriors = accumulate(
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(
                posterior < self.miss_probability / len(batch_ends)
                for posterior in posteriors
            )

        return [(n, compute_min_matches(n)) for n in batch_ends]


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes that are deterministic across tasks."""
    words = split_words(texts)
    return _build_shingle_sets(
        words,
        hash_words(words.vocabulary)[words.codes],
        width,
        lambda acc, word_hashes: splitmix64(acc * 3 + word_hashes),
    )


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as collision-free, dictionary-encoded integer ids."""

    def append_word(prefix_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        return (
            pa.array(prefix_ids << 32 | next_word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    words = split_words(texts)
    return _build_shingle_sets(
        words, words.codes.astype(np.int64) + 1, width, append_word
    )


def compute_signatures(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one MinHash signature row per set, holding the low 16 bits of its minimum under each hash function."""
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            1 << 32, size=(similarity.hashes, 1), dtype=np.uint32
        )
        | 1
    )
    signatures = np.full((len(shingle_sets), similarity.hashes), 0xFFFFFFFF, np.uint32)
    for signature, shingles in zip(signatures, shingle_sets):
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
                out=signature,
            )
    return signatures.astype("<u2")


def filter_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, required: list[tuple[int, int]]
) -> np.ndarray:
    """Return the row index ``pairs`` that pass every batch of the Bayesian test, pruning others at first failure."""
    matches, start = np.zeros(len(pairs), np.int64), 0
    for end, min_matches in required:
        batch = signatures[:, start:end]
        matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
        pairs = pairs[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
        if not len(pairs):
            break
    return pairs


def _build_shingle_sets(
    words: TokenizedTexts,
    word_values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Reduce each sliding window of ``word_values`` with ``combine``. Short texts are zero-padded to one shingle."""
    lengths = np.diff(words.bounds)
    padded_bounds = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_bounds[-1] + width - 1, word_values.dtype)
    padded[expand_ranges(padded_bounds[:-1], lengths)] = word_values
    shingles = padded[: padded_bounds[-1]]
    for offset in range(1, width):
        shingles = combine(shingles, padded[offset : offset + len(shingles)])
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sorted_shingles = (
        np.sort(shingles[start:end][:count])
        for (start, end), count in zip(pairwise(padded_bounds), shingle_counts)
    )
    return [
        text_shingles[find_run_offsets(text_shingles)[:-1]]
        for text_shingles in sorted_shingles
    ]

"""Splits a batch of texts into dictionary-encoded words, so that each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """The words of each text, stored as a ragged array of indices into ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words matching ``WORD_PATTERN``, lowercasing ASCII letters only."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
        encoded.dictionary,
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )

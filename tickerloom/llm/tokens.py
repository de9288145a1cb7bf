"""Encodes batches of texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import codecs
import os
import re
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.llm.arrays import lengths_to_offsets, expand_ranges

# Cache size limit and size after eviction. The oldest entries are retained because they include the most common words.
_MAX_KNOWN_WORDS = 500_000
_LASTING_WORDS = 250_000
_WORDS_PER_CALL = 256
# Latin and Cyrillic letters, except the dotted capital I, which lowercases to two characters.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žЁА-яё]"
_PLAIN_WORD = f"^ ?{_PLAIN_LETTER}+$"
# Normalizations that tokenizers apply to plain words before encoding: none, or lowercasing and removing spaces.
_NORMALIZATIONS = (str, lambda text: text.lower().replace(" ", ""))
# Byte-level vocabularies map printable bytes to Latin-1 characters and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# Punctuation that ends a word. Some tokenizers treat apostrophes and underscores as word characters.
_DELIMITERS = frozenset(string.punctuation) - {"'", "_"}
_PROBE_TEXT = "It's one, two.  Three...\n\n4.5 é É,é  x\t'll \n y\r\nΟΔΟΣ.\nThe end "


class Tokens(NamedTuple):
    """The token ids of a batch of texts, stored as a ragged array."""

    ids: np.ndarray
    bounds: np.ndarray

    def of(self, row_index: int) -> np.ndarray:
        """Return the token ids of the text at ``row_index``."""
        return self.ids[self.bounds[row_index] : self.bounds[row_index + 1]]

    def ended_by(self, end_id: int) -> "Tokens":
        """Return a copy with ``end_id`` appended to each text."""
        return Tokens(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so that executors do not need a local copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    BPE tokenizers never merge across word boundaries, so texts are split into words and each word's ids are
    cached. Falls back to encoding whole texts if splitting changes the ids of the probe texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = sorted(_DELIMITERS.difference(*added_tokens))
        self._is_stop = bytes(chr(byte) in delimiters for byte in range(256))
        self._normalize = _detect_normalizer(self.tokenizer, added_tokens)
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty((2, 0), np.int32)
        probes = [
            _PROBE_TEXT,
            *(f"one{char}" for char in delimiters),
            *(f"one {token} two" for token in added_tokens),
        ]
        self._cuts_are_safe = np.array_equal(
            self._encode_by_word(pa.array(probes)).ids, self._encode_each(probes).ids
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts as unsigned 32-bit token ids. Each call scans the word cache once."""
        return (
            self._encode_by_word(texts)
            if self._cuts_are_safe
            else self._encode_each(texts.to_pylist())
        )

    def _forget_after(self, size: int) -> None:
        self._words, self._starts, self._lengths = (
            self._words[:size],
            self._starts[:size],
            self._lengths[:size],
        )
        self._ids = self._ids[: (self._starts + self._lengths).max()]

    def _encode_by_word(self, texts: pa.Array) -> Tokens:
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._forget_after(_LASTING_WORDS)
        words, text_offsets = _pretokenize(texts, self._is_stop)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        starts = self._starts[cache_indices]
        lengths = self._lengths[cache_indices]
        id_lookup = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self._ids[expand_ranges(starts, lengths)]
        )
        ids_per_word = id_lookup.take(dict_encoded.indices)
        return Tokens(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[text_offsets],
        )

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any missing words. Only the smaller side of the lookup is hashed."""
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False) & (
            self._normalize is not None
        )
        texts, (starts, lengths) = words.to_numpy(False), np.empty(
            (2, len(words)), np.int32
        )
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_each),
        ):
            ids, offsets = encode(texts[mask].tolist())
            starts[mask], lengths[mask] = len(self._ids) + offsets[:-1], np.diff(
                offsets
            )
            self._ids = np.append(self._ids, ids)
        self._starts, self._lengths = np.append(self._starts, starts), np.append(
            self._lengths, lengths
        )
        self._words = pa.concat_arrays([self._words, words])

    def _encode_plain(self, words: list[str]) -> Tokens:
        """Encode words that need no pre-tokenization directly with the tokenizer's model, which is twice as fast."""
        ids, lengths = [], []
        for tokens in map(
            self.tokenizer.model.tokenize,
            _to_byte_level(words, self._normalize) if words else [],
        ):
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return Tokens(np.array(ids, np.uint32), lengths_to_offsets(lengths))

    def _encode_each(self, texts: list[str]) -> Tokens:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return Tokens(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))


def get_worker_encoder(definition: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast variable so that later tasks reuse its word cache."""
    if not hasattr(definition, "encoder"):
        definition.encoder = Encoder(definition.value)
    return definition.encoder


def _detect_normalizer(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> Callable[[str], str] | None:
    """Return the ``_NORMALIZATIONS`` entry that reproduces the model's input for unsplit plain words, or None."""
    if tokenizer.pre_tokenizer is None or any(
        re.fullmatch(f" ?{_PLAIN_LETTER}*", token) for token in added_tokens
    ):
        return None
    letters = "".join(re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x500)))))
    words = [letters, f" {letters[::-1]}"]
    normalized = (
        words
        if tokenizer.normalizer is None
        else map(tokenizer.normalizer.normalize_str, words)
    )
    pretokens = [
        pretoken
        for word in normalized
        for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)
    ]
    return next(
        (
            normalize
            for normalize in _NORMALIZATIONS
            if _to_byte_level(words, normalize) == pretokens
        ),
        None,
    )


def _to_byte_level(words: list[str], normalize: Callable[[str], str]) -> list[str]:
    byte_level_text = codecs.charmap_decode(
        normalize("\n".join(words)).encode(), "strict", _BYTE_TO_UNICODE
    )[0]
    return byte_level_text.replace(_BYTE_TO_UNICODE[ord("\n")], " ").split()


def _pretokenize(
    texts: pa.Array, delimiter_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words with their leading whitespace, and return it with per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    # A byte is known to end a visible character if it is printable ASCII or the last byte of U+00C0 to U+07FF.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - ord("a") < 26
    next_bytes = data[1:]
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & ((next_bytes | 0x20) != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & np.frombuffer(
        next_bytes.tobytes().translate(delimiter_table), bool
    )
    # Treat a single newline as its own word, so that the first word of the next line can still match _PLAIN_WORD.
    starts_visible = ((data[2:] > 0x20) & (data[2:] < 0x7F)) | (data[2:] == 0xC3)
    is_boundary[2:-1] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_visible
    is_boundary[offsets - offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets - offsets[0])

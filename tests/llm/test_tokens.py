"""Tests for per-word encoding and the seekable files that store token ids."""

import io
import string
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.builders import make_df
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)
from tickerloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_tokens
from tickerloom.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.tokens import Encoder, get_tokenizer_path

FRAGMENTS = [
    *"aZs.,!<|_' \n\t\r1é\u0301\u00a0\u0085\u2003\u3000Σİ中📈\x00\x1f",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=30
)


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokens = encoder(name).encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        encoder(name).tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [tokens.of(row).tolist() for row in range(len(texts))] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encoding_matches_tokenizer_across_code_points(name):
    text = "".join(
        f" a{char}z\n{char}a\n\n{char} {char}\nb{char}"
        for char in map(chr, range(0x500))
    )
    expected = encoder(name).tokenizer.encode(text, add_special_tokens=False)
    assert encoder(name).encode(pa.array([text])).ids.tolist() == expected.ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("token", ["zorblax", "zorb.lax", "zorb lax"])
def test_added_token_is_matched_inside_word(name, token):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    text = f"one {token}, two {token}es"
    tokenizer.add_tokens([token])
    expected = tokenizer.encode(text, add_special_tokens=False)
    assert (
        Encoder(tokenizer.to_str()).encode(pa.array([text])).ids.tolist()
        == expected.ids
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splitting_before_punctuation_preserves_token_ids(name):
    text = "".join(
        f" a{chr(code_point)}{punct}b"
        for code_point in range(0x500)
        for punct in string.punctuation
    )
    text += "".join(
        f" a{chr(code_point)}. {chr(code_point)},b" for code_point in range(0x500)
    )
    expected = encoder(name).tokenizer.encode(text, add_special_tokens=False)
    assert encoder(name).encode(pa.array([text])).ids.tolist() == expected.ids


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("tickerloom.llm.tokens._MAX_KNOWN_WORDS", 100)
    monkeypatch.setattr("tickerloom.llm.tokens._LASTING_WORDS", 50)
    texts = [f"{generate_text(seed % 3, 80)}.\n{seed}" for seed in range(7)]
    byte_encoder = encoder(BYTE_TOKENIZER)
    actual = [
        byte_encoder.encode(pa.array([text])).ended_by(1).ids.tolist() for text in texts
    ]
    assert actual == reference_token_ids(BYTE_TOKENIZER, texts, 1)


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")]))
    assert Encoder(tokenizer.to_str()).encode(pa.array(["s s"])).ids.tolist() == [2, 0]


class TestFile:
    IDS = {7: [1, 2, 3], 8: [65535], 11: list(range(5000))}

    @pytest.fixture
    def data(self):
        stream = io.BytesIO()
        writer = FrameWriter(stream, id_bytes=2)
        for doc_id, ids in self.IDS.items():
            writer.add(doc_id, np.array(ids))
        writer.finish()
        return stream.getvalue()

    def test_standard_zstd_reader_returns_raw_token_ids(self, data):
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(data), read_across_frames=True)
            .read()
        )
        assert np.frombuffer(decompressed, "<u2").tolist() == sum(self.IDS.values(), [])

    def test_corrupt_frame_fails_checksum_without_affecting_other_frames(self, data):
        # The first document is corrupted on purpose.
        reader = FrameReader(
            io.BytesIO(data.replace(b"\x02\x00\x03\x00", b"\x02\x00\x04\x00", 1))
        )
        assert (
            reader.doc_ids.tolist() == list(self.IDS)
            and reader.ids(2).tolist() == self.IDS[11]
        )
        with pytest.raises(CorruptTokenFile, match="checksum"):
            reader.ids(0)

    @pytest.mark.parametrize("length", [0, 5, -1])
    def test_rejects_truncated_file(self, data, length):
        with pytest.raises(CorruptTokenFile):
            FrameReader(io.BytesIO(data[:length]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = [
        (-5, generate_text(1, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a"),
        (9, "b"),
        (9, "b"),
        (2**62, "last"),
    ]
    store_path = str(tmp_path / "token store")
    write_token_files(
        documents(spark, [(None, "no id"), *rows[::-1]]),
        store_path,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id,
    )
    encoded_docs = reference_token_ids(
        WORD_TOKENIZER, [text for _, text in rows], end_id
    )
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids), token_ids_to_bytes(ids))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    columns = ["doc_id", "start", "n_tokens", "ids"]
    # Simulate a partial file left by a failed task.
    Path(store_path, "tokens-00000000-0000-999999.zst").write_bytes(b"cut off")
    assert (
        collect_sorted_values(read_token_files(spark, store_path), *columns) == expected
    )

    doc_ids_df = make_df(
        spark, [{"doc_id": doc_id} for doc_id in (9, 9, 3, 404, None)], "doc_id long"
    )
    assert collect_sorted_values(
        read_token_files(spark, store_path, doc_ids_df), *columns
    ) == [row for row in expected if row[0] in (3, 9)]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_stored_tokens_matches_reference_encoding(spark, sample_folder):
    rows = sorted(
        read_table_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    )
    encoded_docs = reference_token_ids(WORD_TOKENIZER, [row["text"] for row in rows], 2)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert (
        collect_sorted_values(
            stored_tokens(spark, sample_folder),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )

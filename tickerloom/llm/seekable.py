"""Token file format: one Zstandard frame per document, followed by the document ids and a seek table.

The seek table follows the Zstandard seekable format specification. It and the document ids are stored in skippable
frames, so any Zstandard tool decompresses a whole file to raw little-endian token ids.
"""

import os
import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tickerloom.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and layouts. An entry holds a frame's compressed size, decompressed size and checksum.
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY_BYTES = 12
# The directory frame precedes the seek table: one byte for the token id width, then a signed 64-bit id per document.
_DIRECTORY_FRAME_MAGIC = 0x184D2A50


class CorruptTokenFile(ValueError):
    """Raised when the file is truncated or a frame does not match its seek table entry."""


class FrameWriter:
    """Appends documents to a stream. ``finish`` must be called last."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        directory = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self._write(_build_skippable_frame(_DIRECTORY_FRAME_MAGIC, directory), b"")
        footer = struct.pack(_FOOTER, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_FRAME, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads a file's trailing metadata eagerly and its document frames on demand.

    ``doc_ids`` lists the documents, and ``token_bounds`` holds their token offsets within the file.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        frame_sizes, content_sizes, self._checksums = self._seek_table().T
        self._bounds = lengths_to_offsets(frame_sizes)
        directory = self._frame(len(frame_sizes) - 1)[struct.calcsize(_FRAME_HEADER) :]
        self._id_bytes = directory[0]
        self.doc_ids = np.frombuffer(directory[1:], "<i8")
        self.token_bounds = lengths_to_offsets(content_sizes[:-1] // self._id_bytes)

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids in one document's frame, verifying its checksum against the seek table."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} does not match its checksum.")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._stream.seek(0, os.SEEK_END) - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE):
            raise CorruptTokenFile(
                "The file does not end in a seek table with checksums."
            )
        table_size = num_frames * _ENTRY_BYTES
        return np.frombuffer(
            self._read(footer_offset - table_size, table_size), "<u4"
        ).reshape(num_frames, 3)

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._bounds[frame_index : frame_index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("The file is shorter than its seek table.")
        self._stream.seek(start)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(payload)) + payload

"""Writes a tokenized corpus to seekable Zstandard files and reads it back in full or by document id.

A store is a folder of files sorted by ``doc_id`` (see :mod:`tickerloom.llm.seekable`) plus a Parquet ``manifest``
with one row per file. Each task attempt writes uniquely named files, and readers only use those listed in the
manifest, so executor failures and speculative execution cannot corrupt a store.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import Batches, slice_batches_by_text_size
from tickerloom.llm.frames import select_texts_with_id, with_offsets
from tickerloom.llm.seekable import FrameReader, FrameWriter
from tickerloom.llm.tokens import Encoder, broadcast_tokenizer, get_worker_encoder
from tickerloom.sources import files, formats
from tickerloom.sources.scratch import materialize, scratch_scope

_WRITTEN_FILES_SCHEMA = "file string, doc_ids array<long>, n_tokens long"
_DOCUMENTS_PER_FILE = 1 << 20
_DOCUMENTS_PER_BATCH = 256


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = 48 << 20,
) -> None:
    """Encode each ``text``, append ``end_id``, and write a store to ``folder``, which must not already contain one.

    Null or empty texts encode to just ``end_id``. Each text is one frame, regardless of length. Rows with duplicate
    ``doc_id`` values are all stored, ordered by text. Rows with a null id and any extra columns are ignored.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    texts_df = select_texts_with_id(documents)
    manifest_path = files.join(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files.")
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_partitions = max(
        math.ceil(total_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_fn = partial(
        _write_partition,
        files.qualify_path(spark, folder),
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
    )
    with scratch_scope():
        written_files = materialize(
            sorted_df.mapInArrow(write_fn, _WRITTEN_FILES_SCHEMA)
        )
        formats.write_files(
            with_offsets(written_files, [], ["file"], "n_tokens"), manifest_path
        )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a store, or only the frames whose ``doc_id`` is in ``doc_ids_df``.

    Columns: ``doc_id``; ``start``, the document's token offset in the corpus; ``n_tokens``; and ``ids``, as
    little-endian unsigned 32-bit integers. Unknown document ids are ignored, and a corrupt frame fails the read.
    """
    manifest = spark.read.parquet(files.join(folder, "manifest"))
    if doc_ids_df is None:
        requests = manifest.select(
            "file", "offset", F.lit(None).cast("array<int>").alias("frames")
        )
    else:
        frame_index = manifest.select(
            "file", "offset", F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched_frames = frame_index.join(
            doc_ids_df.select("doc_id"), "doc_id", "left_semi"
        )
        requests = matched_frames.groupBy("file", "offset").agg(
            F.sort_array(F.collect_list("frame")).alias("frames")
        )
    read_fn = partial(_read_requested_documents, files.qualify_path(spark, folder))
    partitioned_requests = requests.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_requests.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_partition(
    folder: str, definition: Broadcast, end_id: int, batches: Batches
) -> Batches:
    encoder = get_worker_encoder(definition)
    context = TaskContext.get()
    bytes_per_id = (
        2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
    )
    file_system, root = files.resolve_arrow_path(folder)
    file_system.create_dir(root)
    documents = _encode_documents(encoder, end_id, batches)
    for file_index, first_document in enumerate(documents):
        file_name = f"tokens-{context.partitionId():08d}-{file_index:04d}-{context.taskAttemptId()}.zst"
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, bytes_per_id)
            for doc_id, token_ids in chain([first_document], documents):
                writer.add(doc_id, token_ids)
                if len(writer.doc_ids) == _DOCUMENTS_PER_FILE:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "doc_ids": [writer.doc_ids.tolist()],
                "n_tokens": [writer.n_tokens],
            }
        )


def _encode_documents(
    encoder: Encoder, end_id: int, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in slice_batches_by_text_size(batches, 4 << 20):
        tokens = encoder.encode(batch["text"]).ended_by(end_id)
        for row_index, doc_id in enumerate(batch["doc_id"].to_pylist()):
            yield doc_id, tokens.of(row_index)


def _read_requested_documents(folder: str, batches: Batches) -> Batches:
    file_system, root = files.resolve_arrow_path(folder)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{request['file']}") as stream:
            reader = FrameReader(stream)
            requested_frames = np.array(request["frames"] or range(len(reader.doc_ids)))
            for frames in np.array_split(
                requested_frames,
                math.ceil(len(requested_frames) / _DOCUMENTS_PER_BATCH),
            ):
                documents = [reader.ids(frame) for frame in frames]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[frames],
                        "start": request["offset"] + reader.token_bounds[frames],
                        "n_tokens": [len(token_ids) for token_ids in documents],
                        "ids": [
                            token_ids.astype("<u4").tobytes() for token_ids in documents
                        ],
                    }
                )

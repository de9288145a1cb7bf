"""Computes digests of conversations decoded from their token ids, to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import Batches
from tickerloom.llm.chat import (
    format_conversations,
    assign_turn_parts,
    read_conversations,
)
from tickerloom.llm.frames import broadcast_if_small
from tickerloom.operators.workers import map_batches
from tickerloom.sources.scratch import materialize

_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_NO_SPLIT_LIMIT = 1 << 62


def conversation_digests(
    turns: DataFrame,
    tokenizer_path: str,
    part_turns: int = 256,
    row_bytes: int = 1 << 20,
) -> DataFrame:
    """Format and decode all conversations, and return one row of digests per conversation.

    Columns: ``conv_id``; ``n_turns``; ``turns_sha256`` of the newline-terminated roles and texts; ``loss_chars`` and
    ``loss_sha256`` of the text selected by the loss mask; and ``formatted_chars``. Nulls and duplicates are handled as
    in :func:`format_conversations`.

    A single-part conversation of at most ``row_bytes`` is hashed in the task that formats it. SHA-256 is sequential,
    so the pieces of a longer one are shuffled to one partition and hashed in order. Neither limit affects the result.
    """
    parts_df = assign_turn_parts(turns, part_turns)
    is_long = (F.min("part") < F.max("part")) | (
        F.sum(F.octet_length("role") + F.octet_length("text")) > row_bytes
    )
    flagged_df = parts_df.groupBy("conv_id").agg(is_long.alias("is_long"))
    long_ids_df = broadcast_if_small(
        materialize(flagged_df.filter("is_long").select("conv_id"))
    )

    short_df = format_conversations(
        parts_df.join(long_ids_df, "conv_id", "left_anti"),
        tokenizer_path,
        part_turns,
        _NO_SPLIT_LIMIT,
    )
    short_digests_df = _decode_for_audit(short_df, tokenizer_path).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    long_df = format_conversations(
        parts_df.join(long_ids_df, "conv_id", "left_semi"), tokenizer_path, part_turns
    )
    repartitioned_df = _decode_for_audit(long_df, tokenizer_path).repartition("conv_id")
    sorted_df = repartitioned_df.sortWithinPartitions("conv_id", "part", "piece")
    return short_digests_df.unionByName(
        map_batches(sorted_df, _digest_pieces, _DIGESTS_SCHEMA)
    )


def _decode_for_audit(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return read_conversations(sequences, tokenizer_path).select(
        "conv_id",
        "part",
        "piece",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        "loss_text",
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_pieces(batches: Batches) -> Batches:
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(pieces, key=lambda piece: piece["conv_id"])
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows)


def _digest_conversation(conv_id: int, pieces: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for piece in pieces:
        turns_hash.update(piece["lines"].encode())
        loss_hash.update(piece["loss_text"].encode())
        n_turns += piece["n_turns"]
        loss_chars += len(piece["loss_text"])
        formatted_chars += piece["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

"""Formats conversations as token id sequences with a loss mask, and decodes those sequences.

The chat template is applied at the token level: each turn's content is encoded separately, and special token ids are
inserted around it. These ids follow the tokenizer's vocabulary in the order of ``MARKERS``, so content can never encode
to a marker. Marker strings in content are also escaped, which keeps the decoded text unambiguous.

    <<SYS>>rules<</SYS>>[INST]question[/INST][REPLY]answer</s>[ROLE]tool[TEXT]result[/TEXT]
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickerloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    slice_batches_by_text_size,
)
from tickerloom.llm.tokens import Encoder, Tokens, broadcast_tokenizer
from tickerloom.operators.workers import map_batches

# Opening and closing markers of the standard roles. A custom role's name goes between the first two CUSTOM_ROLE_MARKERS.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
MARKERS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

_ESCAPE_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in MARKERS)]
    )
)
_SEQUENCES_SCHEMA = (
    "conv_id long, part long, piece int, ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = (
    "conv_id long, part long, piece int, turns array<struct<role string, text string>>, loss_text string, "
    "formatted string"
)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    part_turns: int = 256,
    piece_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize conversation turns into rows of ``conv_id``, ``part``, ``piece``, ``ids`` and ``loss_mask``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. The loss mask covers each assistant text and its closing marker.
    A typical conversation produces one row. A long one is split at turn boundaries into parts of ``part_turns`` turn
    numbers, which are processed in parallel, and each part into pieces of about ``piece_tokens`` tokens. Concatenating
    the rows by part and piece gives the full sequence. The tokenizer must be lossless.

    A null text or role is treated as empty, and a long text is never split. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` and extra
    columns are ignored. Empty input returns an empty DataFrame.
    """
    parts_df = assign_turn_parts(turns, part_turns)
    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
        parts_df.columns
    )
    assemble = partial(
        _assemble_sequences,
        broadcast_tokenizer(turns.sparkSession, tokenizer_path),
        piece_tokens,
    )
    return map_batches(sorted_df, assemble, _SEQUENCES_SCHEMA)


def assign_turn_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to a ``part``, dropping null ``conv_id`` rows and treating a null role or text as empty."""
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.coalesce(
            F.expr(f"turn div {part_turns}"), F.lit(np.iinfo(np.int64).max)
        ).alias("part"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )


def read_conversations(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of :func:`format_conversations` using only its token ids and loss mask.

    Returns the key columns, ``turns``, the ``loss_text`` selected by the mask, and the ``formatted`` text with markers.
    """
    definition = broadcast_tokenizer(sequences.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    return map_batches(
        sequences, partial(_decode_batches, definition, to_arrow_schema(schema)), schema
    )


def escape(text: str) -> str:
    """Insert a backslash after the first character of every marker, and double any existing backslashes."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def _assemble_sequences(
    definition: Broadcast, piece_tokens: int, batches: Batches
) -> Batches:
    buffer, buffered_tokens = [], 0
    for (conv_id, part), turns in groupby(
        _encode_turns(definition, batches), key=lambda turn: turn[0]
    ):
        for piece, (ids, mask) in enumerate(_split_into_pieces(turns, piece_tokens)):
            buffer.append(
                {
                    "conv_id": conv_id,
                    "part": part,
                    "piece": np.int32(piece),
                    "ids": ids,
                    "loss_mask": mask,
                }
            )
            buffered_tokens += len(ids)
            if buffered_tokens >= 1 << 20:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _split_into_pieces(
    turns: Iterator[tuple], piece_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, masks, n_tokens = [], [], 0
    for _, turn_ids, mask in turns:
        if n_tokens >= piece_tokens:
            yield np.concatenate(ids), np.concatenate(masks)
            ids, masks, n_tokens = [], [], 0
        ids.append(turn_ids)
        masks.append(mask)
        n_tokens += len(turn_ids)
    yield np.concatenate(ids), np.concatenate(masks)


def _encode_turns(
    definition: Broadcast, batches: Batches
) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Yield the ``(conv_id, part)`` key, token ids and loss mask of each turn."""
    encoder = None
    for batch in slice_batches_by_text_size(batches):
        encoder = encoder or Encoder(definition.value)
        marker_ids = {
            marker: encoder.tokenizer.get_vocab_size() + index
            for index, marker in enumerate(MARKERS)
        }
        ids, bounds = _encode_with_markers(
            encoder, marker_ids, batch["role"].to_pylist(), batch["text"].to_pylist()
        )
        # A token counts toward the loss if more assistant turns have been opened than closed before it.
        open_id, close_id = (marker_ids[marker] for marker in ROLE_MARKERS["assistant"])
        mask = (
            lengths_to_offsets((ids == open_id).astype(np.int8) - (ids == close_id))[
                :-1
            ]
            > 0
        )
        keys = zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist())
        for key, (start, end) in zip(keys, pairwise(bounds)):
            yield key, ids[start:end], mask[start:end]


def _encode_with_markers(
    encoder: Encoder, marker_ids: dict[str, int], roles: list[str], texts: list[str]
) -> Tokens:
    """Encode each turn's role name (empty for standard roles) and text, and insert the marker ids around them."""
    custom_roles = ["" if role in ROLE_MARKERS else role for role in roles]
    segments = [
        escape(segment) for turn in zip(custom_roles, texts) for segment in turn
    ]
    content = encoder.encode(pa.array(segments, pa.large_string()))
    positions, markers, counts = [], [], []
    for turn, role in enumerate(roles):
        start, middle, end = content.bounds[2 * turn : 2 * turn + 3]
        turn_markers = ROLE_MARKERS.get(role, CUSTOM_ROLE_MARKERS)
        positions += (start, end) if role in ROLE_MARKERS else (start, middle, end)
        markers += [marker_ids[marker] for marker in turn_markers]
        counts.append(len(turn_markers))
    return Tokens(
        np.insert(content.ids, positions, markers).astype(np.int32),
        content.bounds[::2] + lengths_to_offsets(counts),
    )


def _decode_batches(
    definition: Broadcast, schema: pa.Schema, batches: Batches
) -> Batches:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or Tokenizer.from_str(definition.value)
        first_marker_id = tokenizer.get_vocab_size()
        rows = [
            key
            | _decode_sequence(
                tokenizer,
                first_marker_id,
                ids.values.to_numpy(),
                mask.values.to_numpy(False),
            )
            for key, ids, mask in zip(
                batch.select(schema.names[:3]).to_pylist(),
                batch["ids"],
                batch["loss_mask"],
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_sequence(
    tokenizer: Tokenizer, first_marker_id: int, ids: np.ndarray, mask: np.ndarray
) -> dict:
    role_by_marker = {
        open_marker: role for role, (open_marker, _) in ROLE_MARKERS.items()
    }
    turns, loss_texts, formatted = [], [], []
    for start, end in pairwise([*np.flatnonzero(ids >= first_marker_id), len(ids)]):
        marker = MARKERS[ids[start] - first_marker_id]
        content = ids[start + 1 : end]
        loss_mask = mask[start + 1 : end]
        text = tokenizer.decode(content.tolist(), skip_special_tokens=False)
        formatted += marker, text
        if loss_mask.any():
            loss_texts.append(
                unescape(
                    tokenizer.decode(
                        content[loss_mask].tolist(), skip_special_tokens=False
                    )
                )
            )
        if marker == CUSTOM_ROLE_MARKERS[0]:
            role_by_marker[CUSTOM_ROLE_MARKERS[1]] = unescape(text)
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape(text)))
    return {
        "turns": turns,
        "loss_text": "".join(loss_texts),
        "formatted": "".join(formatted),
    }

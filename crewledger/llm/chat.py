"""Format conversations for training: render in full, tokenize once, build loss masks from offsets.

The turn template is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are special
tokens, so no token crosses the boundary of a turn's text. Texts and roles are escaped to prevent
marker injection: a backslash is added after each ``<`` followed by optional backslashes and ``|``.
"""

import re
from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.processors import ByteLevel

from crewledger.llm.batches import (
    lengths_to_offsets,
    list_array,
    run_starts,
    slice_batches,
)
from crewledger.llm.columns import sanitize_text
from crewledger.llm.offsets import OffsetEncoder, create_offset_encoder
from crewledger.llm.tokens import load_tokenizer
from crewledger.operators.running import sum_before, with_running_aggregates

TURN_START = "<|im_start|>"
TURN_TEXT = "<|im_sep|>"
TURN_END = "<|im_end|>"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_CHUNK_CHARS = 1 << 20
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\S) (?=\S)")
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*\|)")
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, trained array<string>, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_chars: int = 1 << 19,
) -> DataFrame:
    """Render and tokenize conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Returns ``conv_id``, ``part``, ``whole``, the rendered ``text``, ``input_ids`` and a
    ``loss_mask`` that is true for the texts of ``trained_roles``, including their end markers if
    ``train_on_end`` is set.

    A conversation under ``part_chars`` characters produces one row with ``whole`` set. Longer ones
    are split at turn boundaries into rows ordered by ``part``, which are distributed across tasks
    and concatenate to the same ids and mask. Turns are never split or dropped, however long.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Empty input gives empty output, and extra columns are ignored.
    """
    broadcast_encoder = turns_df.sparkSession.sparkContext.broadcast(
        _load_chat_encoder(tokenizer_file)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use a task-local copy so its state is freed with the task, even if the worker is reused.
        encoder = copy(broadcast_encoder.value)
        for batch in slice_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            ids, masks = map(
                _to_list_array, zip(*(_encode_with_mask(encoder, *row) for row in rows))
            )
            batch = batch.drop_columns("spans").append_column("input_ids", ids)
            yield batch.append_column("loss_mask", masks)

    rendered_df = _render_conversations(
        turns_df, trained_roles, train_on_end, part_chars
    )
    passthrough_ddl = rendered_df.drop("spans").schema.toNullable().toDDL()
    return rendered_df.mapInArrow(
        encode_batches,
        f"{passthrough_ddl}, input_ids array<int>, loss_mask array<boolean>",
    )


def decode_conversations(
    formatted_df: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Decode formatted rows using only their token ids and loss masks, to inspect model input.

    Returns ``conv_id``, ``part``, ``whole``, ``turns`` (unescaped role and text), ``trained`` (text
    spans where the loss mask is true) and ``formatted_chars``. Requires a lossless tokenizer.
    """
    broadcast_encoder = formatted_df.sparkSession.sparkContext.broadcast(
        _load_chat_encoder(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = copy(broadcast_encoder.value).decode
        for batch in slice_batches(batches):
            turns, trained_texts, char_counts = [], [], []
            for ids, mask in zip(batch["input_ids"], batch["loss_mask"]):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                starts, text = run_starts(mask), decode_ids(ids)
                runs = zip(mask[starts], np.split(ids, starts[1:]))
                trained_texts.append(
                    [
                        unescape(decode_ids(run_ids))
                        for is_trained, run_ids in runs
                        if is_trained
                    ]
                )
                turns.append(parse_turns(text))
                char_counts.append(len(text))
            batch = batch.select(key_columns).append_column(
                "turns", pa.array(turns, _TURNS_TYPE)
            )
            batch = batch.append_column(
                "trained", pa.array(trained_texts, pa.list_(pa.string()))
            )
            yield batch.append_column("formatted_chars", pa.array(char_counts))

    key_columns = ["conv_id", "part", "whole"]
    return formatted_df.mapInArrow(
        decode_batches,
        f"{formatted_df.select(key_columns).schema.toDDL()}, {_DECODED_SCHEMA}",
    )


def overlap_mask(
    token_offsets: Sequence[tuple[int, int]], spans: Sequence[Sequence[int]]
) -> np.ndarray:
    """Flag tokens that overlap any of the sorted, disjoint spans, using one binary search each."""
    token_starts, token_ends = np.array(token_offsets, np.int64).reshape(-1, 2).T
    span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
    next_span = np.searchsorted(span_ends, token_starts, side="right")
    return np.append(span_starts, np.iinfo(np.int64).max)[next_span] < token_ends


def escape(text: Column) -> Column:
    """Escape special-token markers in text. Reversed by ``unescape``."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: str) -> str:
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) pairs."""
    turns = (
        turn.removeprefix(TURN_START).split(TURN_TEXT)
        for turn in text.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(content)) for role, content in turns]


def _encode_with_mask(
    encoder: OffsetEncoder, text: str, spans: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and the loss mask, chunking long text at word boundaries to bound memory."""
    ids, masks, start = [], [], 0
    while start < len(text):
        separator = _WORD_SEPARATOR_PATTERN.search(text, start + _ENCODE_CHUNK_CHARS)
        end = separator.start() if separator else len(text)
        chunk_ids, offsets = encoder.encode(text[start:end])
        ids.append(chunk_ids)
        masks.append(overlap_mask(offsets, np.array(spans, np.int64) - start))
        start = end
    return np.concatenate(ids), np.concatenate(masks)


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def _load_chat_encoder(tokenizer_file: str) -> OffsetEncoder:
    tokenizer = load_tokenizer(tokenizer_file)
    tokenizer.add_special_tokens([TURN_START, TURN_TEXT, TURN_END])
    # Trimming offsets would give whitespace tokens empty spans.
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return create_offset_encoder(tokenizer)


def _render_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str],
    train_on_end: bool,
    part_chars: int,
) -> DataFrame:
    """Concatenate each part's turns into ``text`` and collect the ``spans`` to train on."""
    role = sanitize_text("role")
    header = F.concat(F.lit(TURN_START), escape(role), F.lit(TURN_TEXT))
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.length(header).alias("header_chars"),
        F.concat(header, escape(sanitize_text("text")), F.lit(TURN_END)).alias("text"),
    )
    sort_keys = [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
    offsets_df = with_running_aggregates(
        rendered_df, ["conv_id"], sort_keys, {"before": sum_before(F.length("text"))}
    )

    span_start = F.col("before") + F.col("header_chars")
    turn_end = F.col("before") + F.length("text")
    span_end = turn_end if train_on_end else turn_end - len(TURN_END)
    span = F.when(
        F.col("role").isin(*trained_roles) & (span_end > span_start),
        F.array(span_start, span_end),
    )
    part = F.call_function("div", F.col("before"), F.lit(part_chars))
    sorted_turns = F.sort_array(F.collect_list(F.struct("before", "text")))
    parts_df = offsets_df.groupBy("conv_id", part.alias("part")).agg(
        (F.max(turn_end) < part_chars).alias("whole"),
        F.array_join(sorted_turns.text, "").alias("text"),
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.min("before").alias("origin"),
    )
    relative_spans = F.transform(
        "spans",
        lambda bounds: F.transform(bounds, lambda offset: offset - F.col("origin")),
    )
    return parts_df.withColumn("spans", relative_spans).drop("origin")

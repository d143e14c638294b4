"""Compute digests of formatted conversations to verify that they match their source."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.batches import slice_batches
from crewledger.llm.chat import DEFAULT_TOKENIZER, decode_conversations

_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_RESULT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_transcript_digests(
    formatted_df: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Decode the output of ``format_conversations`` and return digests and counts per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.
    Single-part conversations are hashed before the shuffle. Multi-part conversations are hashed
    incrementally, one part at a time and in order.
    """

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    def merge_parts(parts: Iterator[dict]) -> dict:
        result = next(parts)
        if not result["whole"]:
            hashers = {name: sha256(result[name].encode()) for name in _DIGEST_COLUMNS}
            for part in parts:
                for name, hasher in hashers.items():
                    hasher.update(part[name].encode())
                for name in ("n_turns", "loss_chars", "formatted_chars"):
                    result[name] += part[name]
            result |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
        return result

    def aggregate_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "turns_sha256")
            for row in batch.to_pylist()
        )
        results = (
            merge_parts(parts) for _, parts in groupby(rows, lambda row: row["conv_id"])
        )
        while output_rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(output_rows, _RESULT_SCHEMA)

    serialised_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join("trained", "")
    parts_df = decode_conversations(formatted_df, tokenizer_file).select(
        F.col("conv_id").cast("long"),
        "part",
        "whole",
        F.size("turns").alias("n_turns"),
        hash_if_single_part(F.array_join(serialised_turns, "")).alias("turns_sha256"),
        F.length(loss_text).alias("loss_chars"),
        hash_if_single_part(loss_text).alias("loss_sha256"),
        "formatted_chars",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        aggregate_conversations, from_arrow_schema(_RESULT_SCHEMA)
    )

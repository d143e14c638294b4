"""Encoders that convert text to token IDs with character offsets."""

import json
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from crewledger.llm.tokens import BYTE_TO_CODE_POINT

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONG_RUN_CHARS = 4000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_LONG_RUN_CHARS}}}|(?<!\s)\s{{{_LONG_RUN_CHARS}}}"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class OffsetEncoder:
    """An encoder for any ``tokenizers`` tokenizer, using its built-in offset tracking.

    Encoders are serialized to tasks as plain data and build large objects lazily on first use.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._definition = tokenizer.to_str().encode()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and (start, end) offsets, widened to cover any partial characters."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class ByteOffsetEncoder(OffsetEncoder):
    """An encoder for plain byte-level BPE that derives offsets from cumulative token lengths.

    The tokens concatenate to the original text, so no offset tracking is needed. This allows
    encoding with ``tiktoken``, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        byte_decoder = {
            code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
        }
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for text, token_id in vocabulary.items():
            tokens[token_id] = (
                text.encode()
                if token_id in added_tokens
                else text.translate(byte_decoder).encode("latin1")
            )
        lead_bytes = [token.translate(None, _CONTINUATION_BYTES) for token in tokens]
        self._tokens = tokens
        self._characters_begun = np.array(list(map(len, lead_bytes)))
        self._begins_midway = np.array(
            [token[:1] != lead[:1] for token, lead in zip(tokens, lead_bytes)]
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        added_ids = set(self._added.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self._tokens)
            if token and token_id not in added_ids
        }
        return tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._added,
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        # On long unbroken runs, tiktoken may take quadratic time or overflow its regex stack.
        if len(text) >= _LONG_RUN_CHARS and _LONG_RUN_PATTERN.search(text):
            return super().encode(text)
        ids = self._merger.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        char_counts = self._characters_begun[ids]
        ends = char_counts.cumsum()
        return ids, np.column_stack(
            [ends - char_counts - self._begins_midway[ids], ends]
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self._tokens[token_id] for token_id in ids.tolist()]).decode(
            errors="replace"
        )


def create_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder:
    """Return the fastest encoder that produces the same token IDs as ``tokenizer``."""
    is_plain_bpe = _is_plain_byte_bpe(json.loads(tokenizer.to_str()))
    return ByteOffsetEncoder(tokenizer) if is_plain_bpe else OffsetEncoder(tokenizer)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether a tokenizer only splits on the standard pattern and merges in ID order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    boundary_flags = ("lstrip", "rstrip", "single_word")
    unsupported_features = [
        spec["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer["use_regex"],
        *(model[option] for option in model_options),
        *(token[flag] for token in spec["added_tokens"] for flag in boundary_flags),
    ]
    if any(unsupported_features):
        return False
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in spec["added_tokens"]
    }
    return len(regular_tokens) == 256 + len(merge_ids) and all(
        a < b for a, b in pairwise(merge_ids)
    )

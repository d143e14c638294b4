"""Load tokenizers and encode documents into chunks of token ids."""

import os
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crewledger.llm.batches import slice_batches
from crewledger.llm.columns import sanitize_text

# NumPy dtype of stored token ids.
ID_TYPE = "<u4"

_ID_BYTES = 4
_VOCABULARY_BYTES = 1 << 25
_ENCODE_CHUNK_VALUES = 1 << 12

# Latin or Cyrillic letters that normalisation only lowercases, then ASCII punctuation except "'".
_PLAIN_WORD_PATTERN = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-įА-я]*)(?P<marks>[!-&(-/:-@]*)\z"
# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
BYTE_TO_CODE_POINT = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}
_PROBE_TEXT = " It's  a PROBE,\n\n(of 12 3) -\t- naïve Straße?! Índigo#$%& Щи; camelCase: 字 text...\r\n"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of at most ``max_tokens``.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32). No shuffle is needed.

    Every row is tokenized, including duplicates and rows with a null ``doc_id``. Null or empty text
    encodes to just ``end_id``, empty input gives empty output, and other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    encode = (
        _encode_by_words if _supports_word_encoding(tokenizer) else _encode_full_texts
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_VOCABULARY_BYTES):
            for sub_batch, encoded_texts in encode(tokenizer_bc.value, batch):
                yield _pieces(
                    sub_batch["doc_id"],
                    [ids + _pack_ids([end_id]) for ids in encoded_texts],
                    max_tokens,
                )
        # Worker processes are reused and would otherwise retain the last vocabulary's memory.
        pa.default_memory_pool().release_unused()

    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)


_EncodedBatches = Iterator[tuple[pa.RecordBatch, list[bytes]]]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_full_texts(tokenizer: Tokenizer, batch: pa.RecordBatch) -> _EncodedBatches:
    for sub_batch in slice_batches([batch]):
        yield sub_batch, [
            _encode(tokenizer, text) for text in sub_batch["text"].to_pylist()
        ]


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Use a probe text to check if the tokenizer is byte-level and ignores case and whitespace."""
    ((_, ids),) = _encode_by_words(tokenizer, pa.record_batch({"text": [_PROBE_TEXT]}))
    return ids == [_encode(tokenizer, _PROBE_TEXT)]


def _encode_by_words(tokenizer: Tokenizer, batch: pa.RecordBatch) -> _EncodedBatches:
    """Encode each distinct word in a batch once, then concatenate the token ids for each text."""
    sub_batches = list(slice_batches([batch]))
    split_texts = [
        pc.ascii_split_whitespace(sub_batch["text"]) for sub_batch in sub_batches
    ]
    word_offsets = [word_lists.offsets for word_lists in split_texts]
    dict_arrays = (
        pa.chunked_array([word_lists.values for word_lists in split_texts])
        .dictionary_encode()
        .chunks
    )
    del split_texts
    ids_by_word = _encode_words(tokenizer, dict_arrays[0].dictionary)
    for sub_batch, words, offsets in zip(
        sub_batches, dict_arrays, word_offsets, strict=True
    ):
        ids_by_text = pa.ListArray.from_arrays(offsets, ids_by_word.take(words.indices))
        yield sub_batch, pc.binary_join(ids_by_text, b"").to_pylist()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words. Plain words skip normalisation and pre-tokenization, which dominate runtime."""
    model = tokenizer.model

    def encode_segment(segment: str) -> bytes:
        if not segment.isascii():
            segment = segment.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        return _pack_ids([token.id for token in model.tokenize(segment)])

    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    encoded_segments = (
        _encode_distinct_values(encode_segment, segments)
        for segments in (pc.utf8_lower(letters), punctuation)
    )
    fallback_words = pc.if_else(letters.is_null(), words, None)
    return pc.coalesce(
        pc.binary_join_element_wise(*encoded_segments, b""),
        _encode_distinct_values(lambda word: _encode(tokenizer, word), fallback_words),
    )


def _encode_distinct_values(
    encode: Callable[[str], bytes], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    starts = range(0, len(dict_array.dictionary), _ENCODE_CHUNK_VALUES)
    distinct = (
        v
        for start in starts
        for v in dict_array.dictionary.slice(start, _ENCODE_CHUNK_VALUES).to_pylist()
    )
    return pa.array(map(encode, distinct), pa.binary()).take(dict_array.indices)


def _pieces(
    doc_ids: pa.Array, encoded_texts: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    chunk_rows = [
        (doc_idx, start, ids[_ID_BYTES * start : _ID_BYTES * (start + max_tokens)])
        for doc_idx, ids in enumerate(encoded_texts)
        for start in range(0, len(ids) // _ID_BYTES, max_tokens)
    ]
    doc_indices, starts, chunks = map(list, zip(*chunk_rows))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": pa.array([start // max_tokens for start in starts], pa.int32()),
            "start": starts,
            "length": [len(chunk) // _ID_BYTES for chunk in chunks],
            "ids": chunks,
        }
    )

"""NumPy helpers for processing Arrow batches of text in size-bounded slices."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
# Unicode name prefixes for scripts that don't separate words with spaces.
_UNSPACED_SCRIPT_PREFIXES = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "BOPOMOFO ",
        "HIRAGANA ",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "YI ",
    ),
    *("THAI ", "LAO ", "KHMER ", "MYANMAR ", "TIBETAN ", "TAI ", "NEW TAI LUE "),
    *("JAVANESE ", "BALINESE "),
)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size for jobs run in this context to limit off-heap memory use."""
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        slice_starts = run_starts((np.cumsum(row_sizes) - row_sizes) // size)
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(batch))
        ):
            yield batch.slice(start, length)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[offset : offset + num_windows]
    return hashes


class HashIndex:
    """Index of sorted, uniformly distributed hashes. A prefix bitmap filters out most misses."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 4
        self._hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[hashes >> self._shift] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``query_hashes`` and in this index."""
        candidates = np.flatnonzero(
            self._taken.take((query_hashes >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self._hashes, query_hashes[candidates]).clip(
            max=len(self._hashes) - 1
        )
        is_match = self._hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]


def fold_case(character: str) -> int:
    """Return a single case-folded code point for a character."""
    upper = character.upper()
    return ord((upper if len(upper) == 1 else character).lower()[0])


class Characters:
    """A flat array of code points for multiple texts, each terminated by a newline."""

    def __init__(self, texts: Iterable[str]):
        terminated_texts = [text + "\n" for text in texts]
        self.bounds = lengths_to_offsets([len(text) for text in terminated_texts])
        self.points = np.frombuffer(
            "".join(terminated_texts).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._present = np.flatnonzero(np.bincount(self.points))

    def table(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table by code point, calling ``func`` once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = [func(chr(code_point)) for code_point in self._present]
        return lookup


@dataclass(frozen=True)
class Words:
    """Words (runs of letters, marks and digits) in ``Characters``, with case-insensitive hashes.

    Text ``i`` starts at character offset ``origins[i]`` and contains the words from ``bounds[i]``
    up to, but excluding, ``bounds[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, characters: Characters, split_unspaced: bool = False) -> "Words":
        """Split characters into words and hash them.

        With ``split_unspaced``, each letter of an unspaced script forms a word with its marks.
        """
        folded = characters.table(_word_character, np.uint64).take(characters.points)
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        if (
            split_unspaced
            and (unspaced_lookup := characters.table(_is_unspaced, bool)).any()
        ):
            base_positions = np.flatnonzero(
                ~characters.table(_is_mark, bool).take(characters.points)
            )
            is_unspaced = unspaced_lookup.take(characters.points[base_positions])
            splits = base_positions[1:][is_unspaced[1:] | is_unspaced[:-1]]
            splits = splits[(folded[splits] != 0) & (folded[splits - 1] != 0)]
            starts = np.sort(np.append(starts, splits))
            ends = np.sort(np.append(ends, splits))
        # Polynomial hash over the whole array, rescaled so word hashes are position-independent.
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(folded)))
        folded *= powers
        hashes = mix64(
            np.add.reduceat(folded, starts)
            * powers[::-1][starts]
            * _inverse_base_power(len(folded))
        )
        text_offsets = characters.bounds
        return cls(
            starts, ends, hashes, np.searchsorted(starts, text_offsets), text_offsets
        )


def _word_character(character: str) -> int:
    return fold_case(character) if unicodedata.category(character)[0] in "LMN" else 0


def _is_unspaced(character: str) -> bool:
    is_letter = unicodedata.category(character) in ("Lo", "Lm", "Nl")
    return is_letter and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPT_PREFIXES
    )


def _is_mark(character: str) -> bool:
    return unicodedata.category(character)[0] == "M"


def _inverse_base_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_BASE, -exponent, 2**64))

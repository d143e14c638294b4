"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), trained with Spark.

Text is normalized to case-folded letters, with word separators collapsed to a single space.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    Characters,
    fold_case,
    mix64,
    slice_batches,
    window_hashes,
)
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze

_PAD, _SPACE = 0, ord(" ")
_ALPHABET = 1 << 16
_SLICE_BYTES = 1 << 19


class Ngrams:
    """Character n-grams for a batch of texts, left-padded so one n-gram ends at each symbol."""

    def __init__(self, texts: Sequence[str], order: int):
        characters = Characters(
            "\0" * (order - 1) + text.replace("\0", " ") for text in texts
        )
        is_letter = characters.table(str.isalpha, bool).take(characters.points)
        self.has_letter = np.logical_or.reduceat(is_letter, characters.bounds[:-1])

        symbols = characters.table(_encode_character, np.uint32).take(characters.points)
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] > _SPACE
        dropped_indices = np.flatnonzero(~keep_mask)
        self._bounds = characters.bounds - np.searchsorted(
            dropped_indices, characters.bounds
        )
        symbols = np.append(symbols[keep_mask], np.full(order - 1, _PAD, np.uint32))

        encoded = pc.dictionary_encode(
            pa.array(window_hashes(symbols.astype(np.uint64), order))
        )
        self._which = encoded.indices.to_numpy().astype(np.intp)
        start_offsets = np.empty(len(encoded.dictionary), np.intp)
        start_offsets[self._which] = np.arange(len(self._which))
        ngrams = symbols[start_offsets[:, None] + np.arange(order)]
        self._real = ngrams[:, -1] != _PAD
        self.distinct = np.maximum(ngrams, _SPACE)

    def counts(self) -> pa.Table:
        """Return a table of ``gram`` strings and their ``count``."""
        strings = self.distinct.view(f"U{self.distinct.shape[1]}")[:, 0]
        return pa.table({"gram": strings, "count": np.bincount(self._which)}).filter(
            self._real
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the per-symbol mean for each text, given one value per ``distinct`` n-gram."""
        sums = np.add.reduceat(
            (values * self._real).take(self._which), self._bounds[:-1]
        )
        return sums / self.lengths.clip(min=1)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self._bounds) - (self.distinct.shape[1] - 1)


@dataclass(frozen=True)
class _Level:
    """Discounted probabilities and backoff weights for one n-gram order, keyed by sorted hashes."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> "_Level":
        """Build a level, using each context's discounted and pruned mass as its backoff weight."""
        hashes = _hash_rows(ngrams)
        sort_idx = np.argsort(hashes)
        contexts, context_idx = np.unique(
            _hash_rows(ngrams[sort_idx, :-1]), return_inverse=True
        )
        return cls(
            hashes[sort_idx],
            probs[sort_idx],
            contexts,
            1 - np.bincount(context_idx, probs[sort_idx]),
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character model for one language, with levels keyed by n-gram length."""

    levels: dict[int, _Level]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last symbol given the preceding symbols."""
        probs = np.full(len(ngrams), 1 / _ALPHABET)
        for length, level in sorted(self.levels.items()):
            discounted_probs = _look_up(
                level.grams, level.shares, ngrams[:, -length:], 0
            )
            backoff = _look_up(level.contexts, level.backoffs, ngrams[:, -length:-1], 1)
            probs = discounted_probs + backoff * probs
        return probs


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams in ``text`` per ``label``, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                chunks = slice_batches(
                    [batch.filter(pc.equal(batch["label"], label))], size=_SLICE_BYTES
                )
                counts = (
                    Ngrams(chunk["text"].to_pylist(), order).counts()
                    for chunk in chunks
                )
                by_ngram = pa.concat_tables(counts).group_by("gram", use_threads=False)
                sums = by_ngram.aggregate([("count", "sum")]).rename_columns(
                    ["gram", "count"]
                )
                yield from sums.append_column(
                    "label", pa.repeat(label, len(sums))
                ).to_batches()

    labeled = texts.select("label", "text")
    partial_counts = labeled.mapInArrow(
        count_partition, "gram string, count long, label string"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Estimate a smoothed model for each ``label`` from its n-gram ``counts``.

    Lower orders use continuation counts (the number of distinct preceding symbols). ``max_ngrams``
    limits how many n-grams are collected to the driver, and pruning only applies above that limit.
    Small levels are then kept in full, while the others split the remaining budget equally and keep
    their most frequent n-grams. Totals and discounts are computed before pruning.
    """
    ngram, count = F.col("gram"), F.col("count")
    suffixes = F.array(*(F.substr(ngram, F.lit(start)) for start in range(1, order)))
    continuations = (
        counts.select("label", F.explode(suffixes).alias("gram"))
        .distinct()
        .groupBy("label", F.substr(ngram, F.lit(2)).alias("gram"))
        .count()
    )
    ngrams = freeze(
        counts.unionByName(continuations).withColumn("length", F.length(ngram))
    )

    n1 = F.count_if(count == 1) + 1
    n2 = F.count_if(count == 2) + 1
    levels = freeze(
        ngrams.groupBy("label", "length").agg(
            F.count("*").alias("size"), (n1 / (n1 + 2 * n2)).alias("discount")
        )
    )
    limit = _max_ngrams_per_level(
        [size for (size,) in levels.select("size").collect()], max_ngrams
    )
    context_window = Window.partitionBy("label", F.left(ngram, F.col("length") - 1))
    probs = join_salted(ngrams, levels, ["label", "length"], "inner").withColumn(
        "share", (count - F.col("discount")) / F.sum(count).over(context_window)
    )
    if limit is not None:
        rank_window = Window.partitionBy("label", "length").orderBy(count.desc(), ngram)
        ranked = probs.withColumn("rank", F.row_number().over(rank_window))
        probs = ranked.filter(F.col("rank") <= limit)
    ngram_table = probs.select("label", "length", "gram", "share").toArrow()

    models: dict[str, CharacterModel] = {}
    by_level = ngram_table.group_by(["label", "length"]).aggregate(
        [("gram", "list"), ("share", "list")]
    )
    for label, length, strings, probs in zip(*by_level.columns):
        symbols = np.frombuffer("".join(strings.as_py()).encode("utf-32-le"), "<u4")
        level = _Level.of(symbols.reshape(-1, length.as_py()), probs.values.to_numpy())
        models.setdefault(label.as_py(), CharacterModel({})).levels[
            length.as_py()
        ] = level
    return models


def _max_ngrams_per_level(sizes: Sequence[int], budget: int) -> int | None:
    """Return the largest per-level limit within ``budget``, or None if no pruning is needed."""
    for num_unpruned, size in enumerate(sorted(sizes)):
        if size > (limit := budget // (len(sizes) - num_unpruned)):
            return limit
        budget -= size
    return None


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return fold_case(character)
    return _PAD if character == "\0" else _SPACE


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes = mix64(hashes + symbols)
    return hashes


def _look_up(
    keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray, default: float
) -> np.ndarray:
    hashes = _hash_rows(ngrams)
    indices = np.searchsorted(keys, hashes).clip(max=len(keys) - 1)
    return np.where(keys[indices] == hashes, values[indices], default)

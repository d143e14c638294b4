"""Word shingles and their corpus-wide TF-IDF weights."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    Characters,
    HashIndex,
    Words,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    window_hashes,
)
from crewledger.llm.columns import document_key, sanitize_text
from crewledger.operators.frames import union_all
from crewledger.operators.joins import join_salted
from crewledger.runtime import (
    estimated_bytes,
    freeze,
    releasing_shuffles,
    get_shuffle_partitions,
)

_BLOCKS_PER_TABLE = 8
_TASK_BYTES_PER_ENTRY = 16
_PART_SHINGLES = 1 << 19
_PARTS_PER_TASK = 4
_COUNTING_PASSES = 2
_MAX_UNIQUE_TO_MEDIAN_RATIO = 2
_PASSAGE_WIDTHS = 2


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, stored as sorted hashes with their counts.

    Text ``i`` spans ``bounds[i]:bounds[i + 1]``. A text with fewer words than the shingle width
    has one shingle, and a text without words has none.
    """

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> "Shingles":
        return cls.from_sequences(_hash_shingles(texts, width))

    @classmethod
    def from_sequences(cls, sequences: Sequence[np.ndarray]) -> "Shingles":
        per_text = [np.sort(sequence) for sequence in sequences]
        hashes = np.concatenate(per_text)
        bounds = lengths_to_offsets([len(sequence) for sequence in per_text])
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )


@dataclass(frozen=True)
class TfidfWeighting:
    """TF-IDF weights ``(1 + ln tf) * (1 + log10(N / df))``, normalised by a unique shingle's IDF.

    Each near-duplicate of a text lowers the IDF of the shared shingles but not of the edited ones.
    Edited shingles therefore get the median IDF of their text, so an edit has the same effect among
    thousands of copies as among two. An edit is a span of fewer than ``2 * width`` words whose
    document frequency is at most half the text's median.

    Longer passages keep their IDF, which separates texts that only share a template. The IDF of
    their unique shingles is capped at twice the median. The cap only affects texts in which most
    shingles occur in more than ``sqrt(10 N)`` documents.
    """

    width: int
    documents: int
    common: HashIndex
    frequencies: np.ndarray

    def weigh(self, batch: pa.RecordBatch) -> tuple[Shingles, np.ndarray, np.ndarray]:
        """Return shingles, weights and document frequencies for rows from ``fit_weighting``."""
        sequences = _hash_shingles(batch["text"].to_pylist(), self.width)
        shingles = Shingles.from_sequences(sequences)
        hashes, counts = (
            field.to_numpy() for field in batch["repeated"].flatten().flatten()
        )
        hashes, first_idx = np.unique(hashes.view(np.uint64), return_index=True)
        doc_freqs = np.ones(len(shingles.hashes), np.int64)
        for index, lookup_freqs in (
            (self.common, self.frequencies),
            (HashIndex(hashes), counts[first_idx]),
        ):
            shingle_idx, lookup_idx = index.find(shingles.hashes)
            doc_freqs[shingle_idx] = lookup_freqs[lookup_idx]

        idf = 1 - np.log10(doc_freqs) / (1 + np.log10(self.documents))
        shared_counts = np.diff(lengths_to_offsets(doc_freqs > 1)[shingles.bounds])
        for text_idx in np.flatnonzero(
            2 * shared_counts >= np.diff(shingles.bounds).clip(min=1)
        ):
            span = slice(*shingles.bounds[text_idx : text_idx + 2])
            median_idf = np.median(idf[span])
            is_rare = 2 * doc_freqs[span] <= np.median(doc_freqs[span])
            idf[span][doc_freqs[span] == 1] = min(
                _MAX_UNIQUE_TO_MEDIAN_RATIO * median_idf, 1
            )
            if is_rare.any():
                order = np.searchsorted(shingles.hashes[span], sequences[text_idx])
                idf[span][
                    order[_find_edit_positions(is_rare[order], self.width)]
                ] = median_idf
        return (
            shingles,
            ((1 + np.log(shingles.counts)) * idf).astype(np.float32),
            doc_freqs,
        )


def _hash_shingles(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Hash the shingles of each text in order of occurrence."""
    words = Words.of(Characters(texts))
    windows = window_hashes(words.hashes, width)
    return [
        (
            windows[start : end - width + 1]
            if end - start >= width
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _find_edit_positions(is_rare: np.ndarray, width: int) -> np.ndarray:
    """Return the positions in runs of rare shingles that are short enough to count as edits."""
    edges = np.flatnonzero(np.diff(is_rare, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A mid-text edit also changes the preceding shingles that overlap it.
    word_counts = ends - starts - (width - 1) * ((starts > 0) & (ends < len(is_rare)))
    is_edit = word_counts < _PASSAGE_WIDTHS * width
    return concat_ranges(starts[is_edit], (ends - starts)[is_edit])


def fit_weighting(
    docs: DataFrame, width: int = 5, table_size: int = 1 << 18
) -> tuple[TfidfWeighting, DataFrame]:
    """Count each shingle's exact document frequency and return the weighting and its input rows.

    At most ``table_size`` frequencies are broadcast: those above a threshold, the sum of all
    frequencies divided by ``table_size``. The remaining frequencies above 1 are joined to each
    ``document`` and its ``text`` as ``repeated``. ``table_size`` therefore only determines whether
    a frequency is broadcast or joined, and does not affect the weights.
    """
    keyed_df = docs.select(
        document_key().alias("document"), sanitize_text("text").alias("text")
    )
    # Each task needs enough text to identify its rare shingles.
    n_tasks = 1 + estimated_bytes(docs) // (_TASK_BYTES_PER_ENTRY * table_size)
    texts_df = keyed_df.select("text").coalesce(min(n_tasks, 2**31 - 1))
    threshold, candidates = _find_frequent_candidates(texts_df, width, table_size)
    n_docs = max(docs.count(), 1)
    doc_freqs = _count_document_frequencies(texts_df, width, candidates)
    is_common = doc_freqs > threshold
    weighting = TfidfWeighting(
        width, n_docs, HashIndex(candidates[is_common]), doc_freqs[is_common]
    )

    # Collisions on the owner join key are harmless: documents just receive extra frequencies.
    hashed_df = keyed_df.withColumn("owner", F.hash("document"))
    min_buckets = _PARTS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(
        int(threshold * table_size) // (_PART_SHINGLES * _COUNTING_PASSES), min_buckets
    )
    # Shuffled shingles use more disk than the source text, so keep one pass's shuffle at a time.
    with releasing_shuffles(docs.sparkSession):
        pass_dfs = [
            freeze(_find_mid_frequency_shingles(hashed_df, weighting, n_buckets, n))
            for n in range(_COUNTING_PASSES)
        ]
    by_owner = union_all(pass_dfs).repartition("owner").groupBy("owner")
    repeated_df = by_owner.agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    return weighting, join_salted(hashed_df, repeated_df, ["owner"]).drop("owner")


def _find_mid_frequency_shingles(
    hashed_df: DataFrame, weighting: TfidfWeighting, n_buckets: int, pass_idx: int
) -> DataFrame:
    """Collect the shingles that are neither common nor unique, with frequencies, per ``owner``.

    Each pass handles the subset of hashes selected by ``pass_idx``. These are hash-partitioned into
    ``n_buckets``, packed many per row, and counted per bucket. Common shingles are excluded before
    the shuffle, so the buckets are not skewed.
    """
    entry_dtype = np.dtype([("hash", "<i8"), ("owner", "<i4")])

    def pack_by_bucket(block: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(block)
        bucket_ids = (entries["hash"] // _COUNTING_PASSES % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        entries, sizes = entries[np.argsort(bucket_ids, kind="stable")], np.bincount(
            bucket_ids
        )
        nonempty_ids = np.flatnonzero(sizes)
        packed = [
            entries[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(sizes[nonempty_ids]))
        ]
        return pa.record_batch(
            {"part": nonempty_ids, "entries": pa.array(packed, pa.binary())}
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in slice_batches(batches):
            shingles = Shingles.of(batch["text"].to_pylist(), weighting.width)
            selected = np.flatnonzero(shingles.hashes % _COUNTING_PASSES == pass_idx)
            selected = np.delete(
                selected, weighting.common.find(shingles.hashes[selected])[0]
            )
            entries = np.empty(len(selected), entry_dtype)
            entries["hash"] = shingles.hashes[selected].view(np.int64)
            entries["owner"] = np.repeat(
                batch["owner"].to_numpy(), np.diff(shingles.bounds)
            )[selected]
            block.append(entries)
            if (size := size + len(entries)) >= _PART_SHINGLES:
                yield pack_by_bucket(block)
                block, size = [], 0
        if block:
            yield pack_by_bucket(block)

    def count_repeated_shingles(bucket: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), entry_dtype)
        _, inverse, counts = np.unique(
            entries["hash"], return_inverse=True, return_counts=True
        )
        repeated_idx = np.flatnonzero(counts[inverse] > 1)
        columns = {name: entries[name][repeated_idx] for name in entry_dtype.names}
        return pa.table(columns | {"count": counts[inverse[repeated_idx]]})

    return (
        hashed_df.select("owner", "text")
        .mapInArrow(partition_shingles, "part long, entries binary")
        .groupBy("part")
        .applyInArrow(count_repeated_shingles, "hash long, owner int, count long")
        .repartition("owner")
        .groupBy("owner")
        .agg(F.collect_list(F.struct("hash", "count")).alias("repeated"))
    )


def _hashes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    return (
        Shingles.of(batch["text"].to_pylist(), width).hashes
        for batch in slice_batches(batches)
    )


def _find_frequent_candidates(
    texts_df: DataFrame, width: int, table_size: int
) -> tuple[float, np.ndarray]:
    """Return the threshold and up to ``4 * table_size`` candidates, including all shingles above it.

    Each block prunes its low counts and reports the maximum undercount for any one shingle. As long
    as these errors sum to less than the threshold, no shingle above it is missed. Counts of 1 are
    pruned too, unless there are so many small blocks that the total error would be too large.
    """
    for prune_threshold in (1, 0):
        partials_df = _count_shingles_per_block(
            texts_df, width, table_size, prune_threshold
        )
        totals_df = freeze(
            partials_df.groupBy("hash").sum("count", "loss").toDF(*partials_df.columns)
        )
        _, total, max_error = totals_df.filter(F.isnull("hash")).first() or (None, 0, 0)
        threshold = max(total / table_size, 1)
        if max_error <= max(0.75 * threshold, 1):
            break
    candidates_df = totals_df.filter(
        F.isnotnull("hash") & (F.col("count") + max_error > threshold)
    ).select("hash")
    return threshold, np.sort(candidates_df.toArrow()[0].to_numpy().view(np.uint64))


def _count_shingles_per_block(
    texts_df: DataFrame, width: int, table_size: int, prune_threshold: int
) -> DataFrame:
    """Emit per-block counts above both ``prune_threshold`` and ``block size / (2 * table_size)``.

    Each block also emits a row with a null hash, whose ``count`` is the block size and whose
    ``loss`` is the largest pruned count.
    """

    def summarise_block(block: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(block), return_counts=True)
        is_frequent = counts > max(counts.sum() / (2 * table_size), prune_threshold)
        is_total_row = np.arange(is_frequent.sum() + 1) == is_frequent.sum()
        return pa.record_batch(
            {
                "hash": pa.array(
                    np.append(hashes[is_frequent].view(np.int64), 0), mask=is_total_row
                ),
                "count": np.append(counts[is_frequent], counts.sum()),
                "loss": is_total_row * counts[~is_frequent].max(initial=0),
            }
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for hashes in _hashes(batches, width):
            block.append(hashes)
            if (size := size + len(hashes)) >= _BLOCKS_PER_TABLE * table_size:
                yield summarise_block(block)
                block, size = [], 0
        if block:
            yield summarise_block(block)

    return texts_df.mapInArrow(summarise_partition, "hash long, count long, loss long")


def _count_document_frequencies(
    texts_df: DataFrame, width: int, candidates: np.ndarray
) -> np.ndarray:
    candidates_bc = texts_df.sparkSession.sparkContext.broadcast(candidates)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(candidates_bc.value)
        counts = np.zeros(len(candidates_bc.value), np.int64)
        for hashes in _hashes(batches, width):
            np.add.at(counts, index.find(hashes)[1], 1)
        yield pa.record_batch(
            {"suspect": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partials_df = texts_df.mapInArrow(count_candidates, "suspect long, count long")
    totals = partials_df.groupBy("suspect").sum("count").toArrow()
    doc_freqs = np.zeros(len(candidates), np.int64)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return doc_freqs

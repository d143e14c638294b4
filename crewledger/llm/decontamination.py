"""Detect benchmark items in documents, including copies with altered numbers, names or units."""

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    Words,
    lengths_to_offsets,
    list_array,
    slice_batches,
    window_hashes,
)
from crewledger.llm.columns import (
    document_key,
    join_documents,
    sanitize_text,
    restore_input_columns,
    with_working_columns,
)
from crewledger.llm.templates import KIND_MASK, LITERAL, NAME, Canonicaliser, Tokens
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze

_WINDOW_SCHEMA = (
    "hash long, templated boolean, width int, position long, tokens long, slots array<long>, "
    "first_word long, last_word long, words long, start long, end long"
)
_JOIN_KEYS = ("hash", "templated")
_MAX_FILTER_BITS = 22
_FILTER_PROBES = 4


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    Each window has ``window`` tokens, or spans the whole item if it is shorter. Items with fewer
    than ``shortest_item`` tokens and windows with fewer than ``min_literals`` literal words are
    ignored. The matched windows must cover at least ``min_words`` words or a ``min_coverage``
    fraction of the item. In scripts without spaces, such as Chinese, Japanese and Thai, each letter
    counts as a word.

    A window that occurs more than ``stock_uses`` times in the benchmark is treated as a frequent
    phrase. This only affects the join strategy, never the result.
    """

    window: int = 8
    shortest_item: int = 5
    min_literals: int = 3
    min_words: int = 13
    min_coverage: float = 0.7
    stock_uses: int = 16

    def enough(self, matched_words: Column, words: Column) -> Column:
        """Return whether ``matched_words`` meets either threshold for an item of length ``words``."""
        return (matched_words >= self.min_words) | (
            matched_words / words >= self.min_coverage
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that appear in each document.

    Both inputs are templated, split into sliding windows and joined on the window hash. Matches
    with the same relative offset form an alignment, which is valid if its slots are consistent: a
    value repeated in the item always has the same replacement, and distinct names stay distinct.
    Verbatim windows are also joined, because case changes prevent name detection. A Bloom filter of
    at most 32 MB drops nearly all non-matching corpus windows before the shuffle, with no false
    negatives.

    Returns one row per document and item with ``document`` (``doc_id`` and a hash of its text),
    ``item_id``, ``matched_words``, ``coverage``, ``changed_slots``, and the ``start`` and ``end``
    character offsets of the match. Null and empty texts never match, texts are not truncated,
    duplicate rows count once, and null ids are treated as regular ids. Other columns are ignored.
    Warns with the number of items that were too short to search for.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    widths = range(matching.shortest_item, matching.window + 1)
    item_windows = freeze(
        _extract_windows(items, widths, lambda hashes: np.arange(len(hashes)))
        .filter(F.col("width") == F.least("tokens", F.lit(matching.window)))
        .filter(F.col("width") - F.size("slots") >= matching.min_literals)
    )
    item_keys = items.select(document_key().alias("document")).distinct()
    if (
        num_skipped := item_keys.count()
        - item_windows.select("document").distinct().count()
    ):
        warnings.warn(
            f"{num_skipped} benchmark items have fewer than {matching.shortest_item} tokens "
            "and are not searched"
        )
    counts = dict(item_windows.groupBy("width").count().collect())
    doc_windows = freeze(
        _extract_windows(
            docs, list(counts), _build_bloom_filter(item_windows, sum(counts.values()))
        )
    )

    hits = _hits(doc_windows, item_windows, matching)
    offset = F.col("position") - F.col("item.position")
    slot_pairs = F.zip_with(
        "item.slots",
        "slots",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    group_keys = ["document", "source", F.col("item.words").alias("words")]
    alignments = hits.groupBy(*group_keys, "templated", offset).agg(
        _collect_array_union(F.sequence("item.first_word", "item.last_word")).alias(
            "covered"
        ),
        _collect_array_union(slot_pairs).alias("slots"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )

    # A slot at the edge of an exact copy may merge with an adjacent token; don't count it as changed.
    word_count = F.size(F.collect_set("word"))
    is_exact = word_count == F.size(
        F.collect_set(F.when(~F.col("templated"), F.col("word")))
    )
    changed_slots = F.max(F.size(F.filter("slots", lambda slot: slot.old != slot.new)))
    matched_words = F.col("matched_words")
    coverage = F.col("matched_words") / F.col("words")
    return (
        alignments.filter(_slots_are_consistent(F.col("slots")))
        .withColumn("word", F.explode("covered"))
        .groupBy("document", "source", "words")
        .agg(
            word_count.alias("matched_words"),
            F.when(is_exact, 0).otherwise(changed_slots).alias("changed_slots"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter(matching.enough(matched_words, F.col("words")))
        .withColumns({"item_id": F.col("source.doc_id"), "coverage": coverage})
        .select(
            "document",
            "item_id",
            matched_words,
            "coverage",
            "changed_slots",
            "start",
            "end",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the ``find_contamination`` columns of the best match.

    Matches are ranked by most matched words, then highest coverage, then smallest id. The match
    columns are null for clean documents. Returns one row per input row, including duplicates. An
    empty benchmark marks every document as clean. Other columns are preserved unless an added
    column has the same name.
    """
    matches = find_contamination(docs, benchmark, matching)
    match_columns = matches.columns[1:]
    sort_key = F.struct(-F.col("matched_words"), -F.col("coverage"), *match_columns)
    best_matches = matches.groupBy("document").agg(
        F.count("*").alias("items"),
        F.min_by(F.struct(*match_columns), sort_key).alias("best"),
    )
    keyed_docs = with_working_columns(docs, document=document_key())
    flagged_docs = join_documents(keyed_docs, freeze(best_matches), "left").select(
        "*",
        F.isnotnull("items").alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        "best.*",
    )
    return restore_input_columns(
        flagged_docs, "contaminated", "n_items", *match_columns
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a benchmark item, preserving all columns."""
    contaminated_keys = freeze(
        find_contamination(docs, benchmark, matching).select("document").distinct()
    )
    keyed_docs = with_working_columns(docs, document=document_key())
    return restore_input_columns(
        join_documents(keyed_docs, contaminated_keys, "left_anti")
    )


def _hits(found: DataFrame, wanted: DataFrame, matching: MatchConfig) -> DataFrame:
    """Join document windows (``found``) to matching benchmark windows (``wanted``).

    Adds the benchmark window as ``item`` and the key of its benchmark item as ``source``.

    Joining on a frequent phrase would produce the cross product of its documents and items. If an
    item's frequent phrases cannot meet the match threshold alone, one of its other windows must
    match too, so those phrases are only looked up in documents that already have such a match.
    """
    item = F.struct("position", "slots", "first_word", "last_word", "words")
    windows = wanted.select(
        *_JOIN_KEYS, F.col("document").alias("source"), item.alias("item")
    )
    frequent_keys = (
        windows.groupBy(*_JOIN_KEYS)
        .count()
        .filter(F.col("count") > matching.stock_uses)
    )
    if frequent_keys.isEmpty():
        return join_salted(found, windows, _JOIN_KEYS, "inner")

    frequent_windows = join_salted(windows, frequent_keys, _JOIN_KEYS, "left_semi")
    covered_words = F.size(
        _collect_array_union(F.sequence("item.first_word", "item.last_word"))
    )
    items = frequent_windows.groupBy("source").agg(
        matching.enough(covered_words, F.max("item.words")).alias("told")
    )
    deferred_windows = freeze(
        frequent_windows.join(items.filter(~F.col("told")), "source", "left_semi")
    )
    seed_windows = freeze(
        windows.join(deferred_windows, ["source", *_JOIN_KEYS], "left_anti")
    )

    seed_hits = join_salted(found, seed_windows, _JOIN_KEYS, "inner")
    candidate_pairs = freeze(seed_hits.select("document", "source").distinct())
    lookups = join_salted(candidate_pairs, deferred_windows, ["source"], "inner")
    return seed_hits.unionByName(
        join_salted(found, lookups, ["document", *_JOIN_KEYS], "inner")
    )


def _collect_array_union(arrays: Column) -> Column:
    """Aggregate arrays into their union. An alignment collects at most one array per item word."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _slots_are_consistent(slots: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter(slots, lambda slot: slot.old.bitwiseAND(KIND_MASK) == NAME)
    return all_distinct(slots.old) & all_distinct(name_slots.new)


def _build_bloom_filter(
    windows: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a blocked Bloom filter of the window hashes and return its lookup function.

    The high bits of a hash select a block and the low bits select the bits within it. The lookup
    function returns the indices of the hashes that may be present.
    """
    index_bits = min(count.bit_length() + 3, _MAX_FILTER_BITS)
    probe_exprs = (
        f"shiftleft(1L, int(hash >> {6 * probe} & 63))"
        for probe in range(_FILTER_PROBES)
    )
    block_index = F.shiftrightunsigned("hash", 64 - index_bits)
    block_masks = (
        windows.groupBy(block_index)
        .agg(F.bit_or(F.expr(" | ".join(probe_exprs))))
        .toArrow()
    )
    bitset = np.zeros(1 << index_bits, np.uint64)
    bitset[block_masks[0].to_numpy()] = block_masks[1].to_numpy().view(np.uint64)
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def find_candidate_indices(hashes: np.ndarray) -> np.ndarray:
        blocks = broadcast_bitset.value.take(
            (hashes >> np.uint64(64 - index_bits)).view(np.int64)
        )
        indices = np.flatnonzero(blocks)
        for probe in range(_FILTER_PROBES):
            bit = hashes[indices] >> np.uint64(6 * probe) & np.uint64(63)
            indices = indices[blocks[indices] >> bit & np.uint64(1) == 1]
        return indices

    return find_candidate_indices


def _extract_windows(
    docs: DataFrame,
    widths: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the verbatim and templated windows of each text, filtered by ``select_indices``."""
    canonicaliser = Canonicaliser()

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, verbatim, template = canonicaliser.read(batch["text"].to_pylist())
            for tokens in (verbatim, template):
                for width in widths:
                    hashes = window_hashes(tokens.symbols, width)
                    starts = select_indices(hashes)
                    text_indices = (
                        np.searchsorted(tokens.bounds, starts, side="right") - 1
                    )
                    in_bounds = starts + width <= tokens.bounds[text_indices + 1]
                    starts = starts[in_bounds]
                    text_indices = text_indices[in_bounds]
                    key_columns = {
                        "document": batch["document"].take(text_indices),
                        "hash": hashes[starts].view(np.int64),
                        "templated": np.full(len(starts), tokens is template),
                    }
                    yield pa.record_batch(
                        key_columns
                        | _get_window_metadata(
                            words, tokens, text_indices, starts, width
                        )
                    )

    texts = docs.select(
        document_key().alias("document"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        generate_windows, f"document {texts.dtypes[0][1]}, {_WINDOW_SCHEMA}"
    )


def _get_window_metadata(
    words: Words, tokens: Tokens, text: np.ndarray, starts: np.ndarray, width: int
) -> dict:
    """Return the slot and position columns for the windows at the token offsets ``starts``."""
    values = tokens.values[starts[:, None] + np.arange(width)].view(np.int64)
    is_slot = values & KIND_MASK != LITERAL
    first_word = tokens.word_bounds[starts]
    last_word = tokens.word_bounds[starts + width] - 1
    return {
        "width": np.full(len(starts), width, np.int32),
        "position": starts - tokens.bounds[text],
        "tokens": np.diff(tokens.bounds)[text],
        "slots": list_array(values[is_slot], lengths_to_offsets(is_slot.sum(axis=1))),
        "first_word": first_word - words.bounds[text],
        "last_word": last_word - words.bounds[text],
        "words": np.diff(words.bounds)[text],
        "start": words.starts[first_word] - words.origins[text],
        "end": words.ends[last_word] - words.origins[text],
    }

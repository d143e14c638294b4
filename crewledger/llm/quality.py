"""Quality filtering: remove non-prose lines, then apply document-level thresholds.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_of
from crewledger.llm.columns import (
    bind,
    sanitize_text,
    restore_input_columns,
    with_columns_evaluated_once,
    with_working_columns,
)

# Labels that identify a navigation link when they make up the entire line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that identify a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_INLINE_WHITESPACE = "\t\x0b\x0c\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches symbols, or ! or ? followed by another. One leading class is much faster than alternation.
_NOISE_PATTERN = r"[#*$%&|<>{}~^!?](?:(?<![!?])|(?=[!?]))"
_SEPARATOR_PATTERN = r"[|>»›·•]"
_SENTENCE_END_PATTERN = r"[.!?…。！？।؟][\"'”’»)\]]*"
_TERMINAL_PUNCTUATION_PATTERN = r"[.!?…。！？।؟:;\"'”’»)\]]\s*+$"
# In scripts without spaces a line splits into one word, so estimate the count from its byte length.
_BYTES_PER_UNSPACED_WORD = 15
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_noise_per_word: float = 0.4
    max_words_per_link: int = 3
    max_notice_words: int = 30
    min_repeated_line_words: int = 4
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from each ``text`` and flag whether the document is ``kept``.

    Each line is attributed to the first rule it fails. Lines without words are always kept.

    - navigation: a menu label, or a list of short items delimited by separators such as ``|``.
    - boilerplate: a short boilerplate notice, or a duplicate of an earlier line of several words.
    - punctuation: too many symbols or ``!!``, or no sentence-ending punctuation.

    Adds the ``QUALITY_METRICS`` of the original text, ``base_failed`` (too few words, or too many
    in repeated trigrams), ``n_<rule>_lines`` for each rule, ``clean_text``, ``lost_share`` (the
    fraction of characters removed, excluding newlines) and ``kept`` (not ``base_failed``, and
    ``lost_share`` at most ``max_lost_share``).

    Returns one row per input row, including duplicates, so empty input gives empty output. Null
    text is treated as empty and rejected. Runs in O(n log n) in the text length. Other columns,
    including their nulls, are preserved unless an added column has the same name.
    """
    text, lines = F.col("text"), F.col("lines")
    df = with_columns_evaluated_once(
        with_working_columns(docs, text=sanitize_text("text")), lines=_lines(text)
    )
    df = with_columns_evaluated_once(df, words=F.flatten("lines.words"))
    df = with_columns_evaluated_once(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_where(
            lines, lambda line: line.repeated & (F.size(line.words) > 0)
        ),
        n_repeat_words=_count_words_in_repeated_windows(F.col("words")),
        judged=F.transform(lines, lambda line: _apply_line_rules(line, rules)),
    )
    checked_lines = F.col("judged")
    df = with_columns_evaluated_once(
        df,
        clean_text=F.array_join(
            F.filter(checked_lines, lambda line: line.fault.isNull()).text, "\n"
        ),
        lost_share=_count_characters(
            F.filter(checked_lines, lambda line: line.fault.isNotNull())
        )
        / F.greatest(_count_characters(checked_lines), F.lit(1)),
        **{
            f"n_{rule}_lines": _count_failing_lines(checked_lines, rule)
            for rule in LINE_RULES
        },
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return restore_input_columns(
        df.withColumns({"base_failed": base_failed, "kept": passes_filters}),
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
        "clean_text",
    )


def _split_words(line: Column) -> Column:
    """Split on whitespace, using literal replacements and a one-character split to avoid regex."""
    for space in _INLINE_WHITESPACE:
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _lines(text: Column) -> Column:
    """Return the lines in order, each with its ``words`` and a ``repeated`` flag for duplicates."""

    def annotate_lines(sorted_lines: Column) -> Column:
        return F.transform(
            sorted_lines,
            lambda line, i: F.struct(
                line.number.alias("number"),
                line.text.alias("text"),
                _split_words(line.text).alias("words"),
                line.text.eqNullSafe(F.get(sorted_lines, i - 1).text).alias("repeated"),
            ),
        )

    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(line.alias("text"), i.alias("number")),
    )
    return F.sort_array(bind(F.sort_array(lines), annotate_lines))


def _apply_line_rules(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text`` and ``fault``, the first failed rule or null."""
    text, n_words = line.text, F.size(line.words)
    is_menu = bind(
        F.regexp_count(text, F.lit(_SEPARATOR_PATTERN)),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.max_words_per_link * (n_seps + 1)),
    )
    is_nav_label = text.rlike(
        rf"(?iU)^\W*+{_build_alternation_regex(rules.navigation_labels)}\W*+$"
    )
    has_boilerplate = bind(
        F.lower(text),
        lambda lowered: any_of(map(lowered.contains, rules.boilerplate_phrases)),
    )
    is_short = n_words <= rules.max_notice_words
    is_duplicate = line.repeated & (n_words >= rules.min_repeated_line_words)
    estimated_words = F.greatest(
        n_words, F.octet_length(text) / _BYTES_PER_UNSPACED_WORD
    )
    is_noisy = (
        F.regexp_count(text, F.lit(_NOISE_PATTERN))
        > rules.max_noise_per_word * estimated_words
    )
    is_prose = text.rlike(rf"{_SENTENCE_END_PATTERN}\s") | text.rlike(
        _TERMINAL_PUNCTUATION_PATTERN
    )
    failed_rule = (
        F.when(n_words == 0, None)
        .when((is_short & is_nav_label) | is_menu, "navigation")
        .when((is_short & has_boilerplate) | is_duplicate, "boilerplate")
        .when(~is_prose | is_noisy, "punctuation")
    )
    return F.struct(text.alias("text"), failed_rule.alias("fault"))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram is packed into a long, with its hash in the high bits and its start in the low bits.
    Sorting these finds the few candidate duplicates, and only those are compared by their words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WINDOW_WORDS)),
        ]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS)
    candidates = _find_duplicates_by_key(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeat_starts = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.words
    ).start
    count = F.when(
        F.size(words) > _REPEAT_WINDOW_WORDS,
        F.size(_covered_positions(repeat_starts, _REPEAT_WINDOW_WORDS)),
    )
    return count.otherwise(0).cast("long")


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``, which must be the items' leading sort key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        pair_starts = F.filter(
            F.sequence(F.lit(0), F.size(sorted_items)),
            lambda i: key(F.get(sorted_items, i)) == key(F.get(sorted_items, i + 1)),
        )
        return F.transform(
            _covered_positions(pair_starts, 2), lambda i: sorted_items[i]
        )

    return bind(F.sort_array(items), find_adjacent_duplicates)


def _covered_positions(starts: Column, width: int) -> Column:
    """Return the distinct positions covered by spans of length ``width`` at ``starts``."""
    spans = F.transform(starts, lambda start: F.sequence(start, start + width - 1))
    return F.array_distinct(F.flatten(spans))


def _build_alternation_regex(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition)).cast("long")


def _count_failing_lines(checked_lines: Column, rule: str) -> Column:
    return _count_where(checked_lines, lambda line: line.fault == rule)


def _count_characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line.text))

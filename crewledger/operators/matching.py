"""Pattern and fuzzy matching joins that avoid a cross join.

Both derive a short blocking key that every true match must share, join on that key, and verify the
candidate pairs. No match is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.patterns import (
    is_simple_sql,
    like_pattern,
    extract_literals,
    regex_sql,
    extract_wildcards,
)
from crewledger.operators.frames import union_all
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze, materialize_for_broadcast

_ANCHOR_LENGTH = 4


def match_patterns(
    patterns_df: DataFrame, pattern_column: str, texts_df: DataFrame, text_column: str
) -> DataFrame:
    """Return all distinct matching (pattern, text) pairs, ignoring case.

    Patterns without wildcards use an equi-join. Every other pattern has one blocking key (anchor)
    that a matching text must share: a short literal substring, or its length if it consists only
    of ``_``. The remaining patterns require only a minimum length and use the empty key, which
    every text shares.
    """
    return _find_matching_pairs(
        patterns_df, pattern_column, texts_df, text_column, all_pairs=True
    )


def find_matching_patterns(
    patterns_df: DataFrame, pattern_column: str, texts_df: DataFrame, text_column: str
) -> DataFrame:
    """Return the distinct patterns that match at least one text, without generating all pairs.

    The broadest patterns, which require only their blocking key or a minimum length, are checked
    against only the longest text with that key.
    """
    return (
        _find_matching_pairs(
            patterns_df, pattern_column, texts_df, text_column, all_pairs=False
        )
        .select(pattern_column)
        .distinct()
    )


def find_closest_match(
    values_df: DataFrame,
    value_column: str,
    names_df: DataFrame,
    name_column: str,
    group_key: str,
    max_distance: int,
) -> DataFrame:
    """Match each value to the closest name in its group, if any is within ``max_distance`` edits.

    Case is ignored, and ties go to the smallest name. Returns the group key, value, name and
    ``distance`` columns. Each name is split into ``max_distance + 1`` segments. The edits can't
    affect them all, so a matching value contains one unchanged, shifted by at most ``max_distance``
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    length = F.col("_length")
    index = F.col("_index")
    lowercased = F.col("_folded")
    segment_start = F.floor(length * index / num_segments).cast("int")
    segment_length = (
        F.floor(length * (index + 1) / num_segments).cast("int") - segment_start
    )
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    join_keys = [group_key, "_length", "_index", "_segment"]

    segments_df = (
        names_df.select(
            group_key,
            name_column,
            F.lower(name_column).alias("_folded"),
            segment_indices.alias("_index"),
        )
        .withColumn("_length", F.length(lowercased))
        .withColumn("_segment", F.substr(lowercased, segment_start + 1, segment_length))
        .select(*join_keys, name_column)
    )
    position = segment_start + F.col("_shift")
    probes_df = (
        values_df.select(
            group_key,
            value_column,
            F.lower(value_column).alias("_folded"),
            offsets.alias("_longer"),
        )
        .withColumn("_length", F.length(lowercased) + F.col("_longer"))
        .withColumn("_index", segment_indices)
        .withColumn("_shift", offsets)
        .filter(
            F.abs("_shift") + F.abs(F.col("_shift") + F.col("_longer")) <= max_distance
        )
        .filter(position >= 0)
        .withColumn("_segment", F.substr(lowercased, position + 1, segment_length))
        .select(*join_keys, value_column)
    )
    return (
        probes_df.join(segments_df, join_keys)
        .withColumn(
            "distance", F.levenshtein(F.lower(value_column), F.lower(name_column))
        )
        .filter(F.col("distance") <= max_distance)
        .groupBy(group_key, value_column)
        .agg(F.min(F.struct("distance", name_column)).alias("_best"))
        .select(group_key, value_column, f"_best.{name_column}", "_best.distance")
    )


def _find_matching_pairs(
    patterns_df: DataFrame,
    pattern_column: str,
    texts_df: DataFrame,
    text_column: str,
    all_pairs: bool,
) -> DataFrame:
    pattern = F.col("_like")
    lowercased = F.col("_folded")
    longest_literal = F.array_max(
        F.transform(
            extract_literals(pattern),
            lambda part: F.struct(F.length(part), part.alias("run")),
        )
    )
    literal = F.coalesce(longest_literal["run"], F.lit(""))
    wildcards = extract_wildcards(pattern)
    blocking_key = F.when(
        (literal == "") & ~wildcards.contains("%"), _length_blocking_key(wildcards)
    ).otherwise(F.right(literal, F.lit(_ANCHOR_LENGTH)))
    patterns_df = (
        patterns_df.select(pattern_column)
        .distinct()
        .withColumn("_like", like_pattern(pattern_column))
    )
    exact_df = patterns_df.filter(wildcards == "").select(
        pattern_column, literal.alias("_folded")
    )
    match_columns = {
        "_anchor": blocking_key,
        "_run": F.when(F.expr(is_simple_sql("_like")), literal),
        "_regex": F.expr(regex_sql("_like")),
        "_any_will_do": (literal == "")
        | (pattern == F.concat(F.lit("%"), blocking_key, F.lit("%"))),
    }
    wildcard_df = materialize_for_broadcast(
        patterns_df.filter(wildcards != "").withColumns(match_columns)
    )
    texts_df = freeze(
        texts_df.select(text_column)
        .distinct()
        .withColumn("_folded", F.lower(text_column))
    )
    text_keys_df = _explode_blocking_keys(texts_df)
    if all_pairs:
        candidates_df = join_salted(text_keys_df, wildcard_df, ["_anchor"], "inner")
    else:
        broad_df = wildcard_df.filter("_any_will_do")
        selective_df = wildcard_df.filter("NOT _any_will_do")
        candidate_texts_df = join_salted(
            text_keys_df, broad_df.select("_anchor"), ["_anchor"], "left_semi"
        )
        longest_text = F.max_by(
            F.struct(*texts_df.columns), F.length(lowercased)
        ).alias("_text")
        longest_texts_df = (
            candidate_texts_df.groupBy("_anchor")
            .agg(longest_text)
            .select("_anchor", "_text.*")
        )
        candidates_df = join_salted(text_keys_df, selective_df, ["_anchor"], "inner")
        candidates_df = candidates_df.unionByName(
            broad_df.join(longest_texts_df, "_anchor")
        )
    match_dfs = [
        texts_df.join(exact_df, "_folded"),
        candidates_df.filter(_matches_like_pattern(lowercased, pattern)),
    ]
    return union_all(df.select(pattern_column, text_column) for df in match_dfs)


def _matches_like_pattern(text: Column, pattern: Column) -> Column:
    """Match a LIKE pattern, comparing simple ones as plain text to avoid compiling a regex per pair."""
    literal = F.col("_run")
    leading_wildcard = pattern.startswith("%")
    trailing_wildcard = pattern.endswith("%")
    return (
        F.when(literal.isNull(), F.rlike(text, "_regex"))
        .when(leading_wildcard & trailing_wildcard, text.contains(literal))
        .when(leading_wildcard, text.endswith(literal))
        .otherwise(text.startswith(literal))
    )


def _length_blocking_key(text: Column) -> Column:
    """Return the text length as a blocking key, padded so it can't collide with an n-gram key."""
    return F.lpad(F.length(text).cast("string"), _ANCHOR_LENGTH + 10, "0")


def _explode_blocking_keys(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per blocking key: its length and its distinct short n-grams."""
    lowercased = F.col("_folded")
    size = F.col("_size")
    start = F.col("_start")
    ngram_sizes = F.sequence(
        F.lit(0), F.least(F.length(lowercased), F.lit(_ANCHOR_LENGTH))
    )
    last_start = F.when(size == 0, 1).otherwise(F.length(lowercased) - size + 1)
    ngrams_df = (
        texts_df.withColumn("_size", F.explode(ngram_sizes))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("_anchor", F.substr(lowercased, start, size))
        .filter(F.position("_anchor", lowercased) == start)
        .drop("_size", "_start")
    )
    return ngrams_df.union(
        texts_df.withColumn("_anchor", _length_blocking_key(lowercased))
    )

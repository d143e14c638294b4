"""Deduplication to one row per key.

Rows are reduced map-side before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.functions.ordering import asc_nulls_last


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key. Deterministic if only identical rows tie in ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one complete row per key, choosing the smallest so the result is deterministic."""
    return first_per_key(df, keys, asc_nulls_last(*df.columns))


def get_mode_by_key(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``value_columns`` per key; ties go to the smallest.

    For each key, ``usual_rows`` is the row count of that combination, ``all_rows`` is the total
    row count, and ``variants`` is the number of distinct combinations.
    """
    mode = F.min(F.struct((-F.col("_rows")).alias("_rank"), *value_columns))
    return (
        df.groupBy(*keys, *value_columns)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(
            mode.alias("_usual"),
            F.max("_rows").alias("usual_rows"),
            F.sum("_rows").alias("all_rows"),
            F.count("*").alias("variants"),
        )
        .select(*keys, "_usual.*", "usual_rows", "all_rows", "variants")
        .drop("_rank")
    )

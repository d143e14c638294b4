"""Helpers for reshaping and combining DataFrames that have no built-in Spark equivalent."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.constants import typed_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame from literals without starting Python workers."""
    rows_array = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def row_counts(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return each DataFrame's name in ``label_column`` and its ``row_count``, even if zero."""
    origins_df = union_all(
        df.select(F.lit(name).alias("origin")) for name, df in dfs.items()
    )
    counts = {name: {"row_count": F.count_if(F.col("origin") == name)} for name in dfs}
    return origins_df.select(stack_labelled_rows(label_column, counts))


def stack_labelled_rows(
    label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Unpivot each input row to one row per entry: its name in ``label_column``, then its columns.

    The columns may be aggregates, so metrics computed in a single pass can be returned as rows.
    """
    structs = (
        F.struct(
            F.lit(name).alias(label_column),
            *(value.alias(key) for key, value in values.items()),
        )
        for name, values in rows.items()
    )
    return F.inline(F.array(*structs))


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``) and rejected rows, which get it as ``reasons``."""
    rejected_df = df.filter(reason.isNotNull()).withColumn("reasons", reason)
    return df.filter(reason.isNull()), rejected_df

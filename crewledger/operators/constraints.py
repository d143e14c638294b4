"""Data quality checks that report constraint violations for correction."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.frames import stack_labelled_rows
from crewledger.operators.joins import join_salted


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``null_rows`` and ``total_rows`` for each ``column_name`` in a single pass."""
    counts = {
        name: {"null_rows": F.count("*") - F.count(name), "total_rows": F.count("*")}
        for name in columns
    }
    return df.select(stack_labelled_rows("column_name", counts))


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate primary key values, each with its ``row_count``."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts_df.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def find_unique_violations(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate values with their ``row_count`` and any ``aggregates``, ignoring nulls."""
    groups = df.dropna(subset=list(columns)).groupBy(*columns)
    return groups.agg(F.count("*").alias("row_count"), *aggregates).filter(
        F.col("row_count") > 1
    )


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return rows whose foreign key has no matching parent, ignoring null keys."""
    non_null_df = child_df.filter(F.col(key).isNotNull())
    return join_salted(non_null_df, parent_df.select(key), [key], "left_anti")


def find_cell_violations(
    df: DataFrame, row_id: str, checks: Mapping[str, Column]
) -> DataFrame:
    """List invalid cells as ``column_name``, ``cell_text`` and ``violation``.

    ``checks`` maps each column to an expression that returns its violation, or null if valid.
    """
    cells = {
        name: {"cell_text": F.col(name).cast("string"), "violation": violation}
        for name, violation in checks.items()
    }
    cells_df = df.select(row_id, stack_labelled_rows("column_name", cells))
    return cells_df.filter(F.col("violation").isNotNull())

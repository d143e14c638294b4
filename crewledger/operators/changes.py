"""Inserts, updates, deletes and upserts expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_null, any_of
from crewledger.operators.dedupe import deduplicate_by_key


def filter_insertable_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row for each key that is not already in the target.

    Keys containing a null never conflict, so all such rows are kept.
    """
    deduplicated_df = deduplicate_by_key(source_df.filter(~any_null(keys)), keys)
    new_df = deduplicated_df.join(target_df.select(*keys), list(keys), "left_anti")
    return source_df.filter(any_null(keys)).unionByName(new_df)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows where ``condition`` is true. All expressions use the pre-update values."""
    unknown_columns = sorted(set(assignments) - set(df.columns))
    if unknown_columns:
        raise ValueError(f"No such columns to assign to: {', '.join(unknown_columns)}")
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    recency: str | None = None,
) -> DataFrame:
    """Insert source rows with new keys and overwrite matching target rows, including with nulls.

    Both sides must have one row per key. A source row older than its target row, according to the
    ``recency`` column, is ignored. ``outcome`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    value_columns = [name for name in target_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined_df = target_df.select(*keys, F.struct(*value_columns).alias("_old")).join(
        source_df.select(*keys, F.struct(*value_columns).alias("_new")),
        list(keys),
        "full",
    )
    should_update = new.isNotNull() & any_of(
        ~new[name].eqNullSafe(old[name]) for name in value_columns
    )
    if recency:
        should_update &= new[recency] >= old[recency]
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("unchanged")
    )
    return (
        joined_df.withColumn("outcome", outcome)
        .withColumn(
            "_kept", F.when(F.col("outcome") == "unchanged", old).otherwise(new)
        )
        .select(*keys, "_kept.*", "outcome")
        .select(*target_df.columns, "outcome")
    )

"""Skew-aware lookup joins, where one key may account for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.skew import HotKeys, find_hot_keys
from crewledger.runtime import fits_broadcast


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
    find: Callable[[DataFrame, Sequence[str]], HotKeys | None] = find_hot_keys,
) -> DataFrame:
    """Join two DataFrames without sending all rows of a hot key in ``left_df`` to one task.

    ``right_df`` is broadcast if it fits the session's threshold. Otherwise hot keys are salted on
    the left and replicated per salt on the right, giving the same result as a plain join. Adaptive
    query execution alone isn't enough: it won't split a key next to an aggregate on that key, and
    it detects skew by byte size, which misses hot keys whose similar rows compress well.

    ``how`` is inner, left, left_semi or left_anti. ``left_df`` is sampled and should be cheap to
    read, unless ``find`` already knows its hot keys. If it has a unique column, pass it as
    ``row_id`` to preserve predicate pushdown and column pruning.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated partners")
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise ValueError(
            "Hot keys are known by their hash, so both sides need the same key types"
        )
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), list(keys), how)
    hot_keys = find(left_df, keys)
    if hot_keys is None:
        return left_df.join(right_df, list(keys), how)

    # The partition id distinguishes duplicate rows and is stable across task retries.
    hash_columns = [row_id] if row_id else [F.spark_partition_id(), *left_df.columns]
    num_salts = F.when(hot_keys.condition, hot_keys.pieces).otherwise(1)
    salted_df = left_df.withColumn("_salt", F.pmod(F.hash(*hash_columns), num_salts))
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def flag_known_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a non-null flag for whether each key is in ``lookup_df``, whose keys must be unique."""
    joined_df = join_salted(
        df, lookup_df.select(key, F.lit(True).alias(flag_column)), [key]
    )
    return joined_df.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def resolve_id(
    df: DataFrame, text: Column, lookup_df: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Add the lookup id whose ``name_column`` equals ``text``, or null. Never duplicates rows."""
    ids_df = lookup_df.groupBy(F.col(name_column).alias("_name")).agg(
        F.min(id_column).alias(id_column)
    )
    return join_salted(df.withColumn("_name", text), ids_df, ["_name"]).drop("_name")

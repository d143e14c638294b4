"""Reconciliation of two tables that should contain the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.functions.cleansing import any_null
from crewledger.operators.frames import stack_labelled_rows


def reconcile(
    source_df: DataFrame, replica_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return mismatch counts as rows of ``column_name`` and ``mismatches``, including zeros.

    Rows are matched when their key occurs exactly once on each side. Each non-key column reports
    how many matched pairs differ, using null-safe equality. ``only_in_source`` and
    ``only_in_replica`` count rows whose key is missing from the other side or contains a null.
    ``ambiguous`` counts rows from both sides whose shared key is duplicated. The inputs are unioned
    and grouped, so duplicate keys cannot cause join fan-out.
    """
    value_cols = [name for name in source_df.columns if name not in keys]
    combined_df = source_df.withColumn("_is_source", F.lit(True)).unionByName(
        replica_df.withColumn("_is_source", F.lit(False))
    )
    is_source = F.col("_is_source")
    value_struct = F.struct(*value_cols)
    per_key_df = combined_df.groupBy(*keys).agg(
        F.count_if(is_source).alias("_in_source"),
        F.count_if(~is_source).alias("_in_replica"),
        F.first(F.when(is_source, value_struct), ignorenulls=True).alias("_source"),
        F.first(F.when(~is_source, value_struct), ignorenulls=True).alias("_replica"),
    )

    source_count = F.col("_in_source")
    replica_count = F.col("_in_replica")
    is_in_both = ~any_null(keys) & (source_count > 0) & (replica_count > 0)
    is_one_to_one = is_in_both & (source_count + replica_count == 2)

    def sum_if(condition: Column, row_count: Column) -> Column:
        return or_zero(F.sum(F.when(condition, row_count)))

    mismatch_counts = {
        name: F.count_if(
            is_one_to_one & ~F.col("_source")[name].eqNullSafe(F.col("_replica")[name])
        )
        for name in value_cols
    } | {
        "only_in_source": sum_if(~is_in_both, source_count),
        "only_in_replica": sum_if(~is_in_both, replica_count),
        "ambiguous": sum_if(is_in_both & ~is_one_to_one, source_count + replica_count),
    }
    metrics_by_label = {
        name: {"mismatches": count} for name, count in mismatch_counts.items()
    }
    return per_key_df.select(stack_labelled_rows("column_name", metrics_by_label))

"""Per-group ranks and medians, computed from each group's distinct values and their counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.operators.joins import join_salted
from crewledger.operators.running import sum_before, with_running_aggregates
from crewledger.runtime import freeze


def get_top_values(
    df: DataFrame, group_col: str, value_col: str, max_rank: int
) -> DataFrame:
    """Return each group's highest values, up to a ``rank`` of ``max_rank``.

    A value's rank is one plus the number of rows with a higher value. Each group yields at most
    ``max_rank`` values regardless of ties; join back on the group and value to get the rows.
    """
    desc_window = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    rank = F.sum("_rows").over(desc_window) - F.col("_rows") + 1
    return (
        df.groupBy(group_col, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_place", F.row_number().over(desc_window))
        .filter(F.col("_place") <= max_rank)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_rank)
        .select(group_col, value_col, F.col("rank").cast("int"))
    )


def compute_rank_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute rank statistics for each distinct non-null value within its group.

    ``rows_below`` counts rows with a lower value and ``group_rows`` counts all non-null rows in the
    group. ``median`` is exact: the middle value, or the mean of the two middle values. No single
    task has to hold an entire group.
    """
    value_counts_df = freeze(
        df.dropna(subset=[value_col])
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    group_sizes_df = freeze(
        value_counts_df.groupBy(group_col).agg(F.sum("_rows").alias("group_rows"))
    )
    aggregates = {"rows_below": sum_before(F.col("_rows"))}
    ranked_df = freeze(
        with_running_aggregates(
            value_counts_df, [group_col], [F.col(value_col)], aggregates
        )
    )

    midpoint = F.col("group_rows") / 2
    spans_midpoint = midpoint.between(
        F.col("rows_below"), F.col("rows_below") + F.col("_rows")
    )
    medians_df = (
        join_salted(ranked_df, group_sizes_df, [group_col], "inner")
        .filter(spans_midpoint)
        .groupBy(group_col, "group_rows")
        .agg(F.avg(value_col).cast("double").alias("median"))
    )
    return join_salted(ranked_df, freeze(medians_df), [group_col], "inner").drop(
        "_rows"
    )

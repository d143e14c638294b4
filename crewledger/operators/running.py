"""Skew-tolerant running aggregates, per key or across a whole table.

A window function sends all rows for a key to one task. To avoid that, rows with hot keys are
range-partitioned into slices and the window runs within each slice. The aggregate of the preceding
slices is joined from a table with one row per slice. All other keys use a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.skew import find_hot_keys
from crewledger.runtime import freeze


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def rows_before() -> RunningAggregate:
    """Build a running count of the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls.

    For a struct whose leading fields are the sort columns, this yields the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    Rows that tie on ``order_by`` stay in one slice, so its last column should be unique. ``df`` is
    read more than once and should be a stored table or materialized with ``freeze``.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        prepared_df, partition_cols = df, list(keys)
        prefix_aggs = dict.fromkeys(aggregates, F.lit(None))
    else:
        repartitioned_df = df.filter(hot_keys.condition).repartitionByRange(
            hot_keys.pieces, *keys, *order_by
        )
        sliced_df = freeze(
            repartitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        prepared_df = _with_slice_prefix_aggregates(
            sliced_df, keys, aggregates
        ).unionByName(df.filter(~hot_keys.condition), allowMissingColumns=True)
        partition_cols = [*keys, "_slice"]
        prefix_aggs = {name: F.col(f"_carry_{name}") for name in aggregates}

    window = _preceding_rows_window(partition_cols, order_by)
    result_cols = (
        agg.combine(prefix_aggs[name], agg.aggregate(agg.value).over(window)).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    return prepared_df.select(*df.columns, *result_cols)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_prefix_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding slices of the row's key.

    The prefix aggregates are safe to broadcast: their row count is at most the number of slices
    plus the number of hot keys, and both are capped regardless of data size.
    """
    join_key = F.struct(*keys, "_slice")
    slice_totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    window = _preceding_rows_window(keys, ["_slice"])
    prefix_aggs_df = slice_totals_df.select(
        join_key.alias("_part"),
        *(
            agg.aggregate(F.col(name)).over(window).alias(f"_carry_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return sliced_df.join(F.broadcast(prefix_aggs_df), join_key == F.col("_part")).drop(
        "_part"
    )

"""Consecutive row numbers and generated ids without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.constants import typed_literal
from crewledger.runtime import freeze

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by``, from ``after + 1``.

    Rows are sorted in parallel and checkpointed with their index within the partition, so a task
    retry can't renumber them. Only partition sizes are collected, to offset those indices. Tied
    rows get consecutive numbers; using the source partition id as a tiebreaker lets even heavily
    duplicated rows spread across several tasks.
    """
    return add_row_numbers_with_max(df, output_column, order_by, after)[0]


def add_row_numbers_with_max(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str], after: int = 0
) -> tuple[DataFrame, int]:
    """Like ``add_row_numbers``, but also return the highest row number without an extra job."""
    indexed_df = freeze(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = typed_literal(
        list(accumulate(ordered_sizes, initial=after + 1)), "array<bigint>"
    )
    row_number = F.get(offsets, partition_id) + F.col("_place") % 2**_ROW_BITS
    return indexed_df.select(row_number.alias(output_column), *df.columns), after + sum(
        partition_sizes.values()
    )

"""Column profiling with fixed-size sketches, in a single scan and without shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.frames import stack_labelled_rows

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256
# A frequent-items sketch tracking k values has a count error below this factor * total rows / k.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``non_null_rows`` and a ``distinct_estimate`` for each ``column_name``."""
    # Hash the values first: the HLL sketch doesn't support dates and ignores empty strings.
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
    }
    partial_sketches_df = df.groupBy(_merge_group()).agg(
        *(F.count(name).alias(f"{name}_rows") for name in columns),
        *(
            F.hll_sketch_agg(hashes[name], _HLL_PRECISION).alias(name)
            for name in columns
        ),
    )
    metrics_by_column = {
        name: {
            "non_null_rows": or_zero(F.sum(f"{name}_rows")),
            "distinct_estimate": F.hll_sketch_estimate(F.hll_union_agg(name)),
        }
        for name in columns
    }
    return partial_sketches_df.select(
        stack_labelled_rows("column_name", metrics_by_column)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, tolerance: float
) -> DataFrame:
    """Find non-null string values that occur in at least a ``min_support`` fraction of all rows.

    Returns ``column_name``, ``value`` and ``estimated_rows``. There are no false negatives, no value
    below ``min_support - tolerance`` is returned, and the count error is less than ``tolerance / 2``
    times the total row count. These bounds are deterministic, not probabilistic.
    """
    max_items_tracked = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    partial_sketches_df = df.groupBy(_merge_group()).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_items(name: str) -> Column:
        sketch = F.call_function("approx_top_k_combine", F.col(name), max_items_tracked)
        return F.call_function("approx_top_k_estimate", sketch, max_items_tracked)

    merged_df = partial_sketches_df.groupBy(F.lit(0).alias("_all")).agg(
        F.sum("_rows").alias("_rows"),
        *(estimate_top_items(name).alias(name) for name in columns),
    )
    is_frequent = F.col("count") >= (min_support - tolerance / 2) * F.col("_rows")
    return (
        merged_df.unpivot("_rows", list(columns), "column_name", "_items")
        .select("_rows", "column_name", F.inline("_items"))
        .filter(F.col("item").isNotNull() & is_frequent)
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("_group")

"""Skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.runtime import group_rows, get_shuffle_partitions

_SAMPLES_PER_GROUP = 32
# Any key outside the 1,000 largest accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Salt buckets are hash-partitioned, so the load only balances with several buckets per task.
_SALT_BUCKETS_PER_TASK = 4

KeySample = Sequence[Sequence[int]]


@dataclass(frozen=True)
class HotKeys:
    """A non-null predicate matching hot-key rows, and the number of buckets to split them into."""

    condition: Column
    pieces: int


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample for keys with more than roughly ``group_rows`` rows; return None if there are none.

    Operators use this only for partitioning, so sampling randomness never affects their results.
    """
    return hot_keys_from_sample(rows.sparkSession, keys, sample_hot_keys(rows, keys))


def sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> KeySample:
    """Collect each hot key's hash and sampled row count. The result can be stored for reuse."""
    return [tuple(row) for row in _sample_top_key_hashes(rows, keys).collect()]


def hot_keys_from_sample(
    spark: SparkSession, keys: Sequence[str], sample: KeySample
) -> HotKeys | None:
    """Build the ``find_hot_keys`` result from ``sample_hot_keys`` output without a Spark job."""
    if not (counts_by_hash := dict(sample)):
        return None
    num_buckets = min(
        1 + sum(counts_by_hash.values()) // _hot_key_sample_threshold(spark),
        _max_salt_buckets(spark),
    )
    return HotKeys(_key_hash(keys).isin(*counts_by_hash), num_buckets)


def find_hot_keys_lazily(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Defer sampling to a scalar subquery, for plans that must be built without a Spark job."""
    hashes = _sample_top_key_hashes(rows, keys).agg(F.collect_list("hash")).scalar()
    return HotKeys(
        F.array_contains(hashes, _key_hash(keys)), _max_salt_buckets(rows.sparkSession)
    )


def _sample_top_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    spark = rows.sparkSession
    threshold = _hot_key_sample_threshold(spark)
    sample_df = rows.select(_key_hash(keys).alias("hash")).sample(
        threshold / group_rows(spark), seed=0
    )
    key_counts_df = (
        sample_df.groupBy("hash").count().filter(F.col("count") >= threshold)
    )
    return key_counts_df.orderBy(F.desc("count"), "hash").limit(_MAX_HOT_KEYS)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _hot_key_sample_threshold(spark: SparkSession) -> int:
    return min(_SAMPLES_PER_GROUP, group_rows(spark))


def _max_salt_buckets(spark: SparkSession) -> int:
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)

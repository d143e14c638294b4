"""Test that skew-aware operators match their plain equivalents and spread hot keys across partitions."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewledger.functions.ordering import asc_nulls_last
from crewledger.operators.joins import join_salted, resolve_id
from crewledger.operators.numbering import add_row_numbers
from crewledger.operators.ranking import get_top_values, compute_rank_stats
from crewledger.operators.running import (
    max_before,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from crewledger.operators.skew import find_hot_keys
from crewledger.runtime import GROUP_ROWS
from tests.builders import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("small_groups")

_rng = random.Random(7)
ROWS = [
    (
        _rng.choice(["hot", None, f"k{_rng.randrange(99)}"]),
        position,
        _rng.choice([None, *range(9)]),
    )
    for position in _rng.sample(range(1000), 400)
]
SCHEMA = "key string, place int, value int"


def compute_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_tasks(configure):
    """Disable AQE coalescing of small partitions, which would not occur at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_brute_force(spark, keys):
    value = F.col("value")
    aggregates = {
        "rows": rows_before(),
        "total": sum_before(value),
        "highest": max_before(value),
    }
    actual = with_running_aggregates(
        create_df(spark, SCHEMA, ROWS), keys, [F.desc("place")], aggregates
    ).collect()

    assert len(actual) == len(ROWS)
    for row in actual:
        group_rows = [other for other in ROWS if not keys or other[0] == row.key]
        preceding = [v for _, position, v in group_rows if position > row.place]
        non_null = [v for v in preceding if v is not None]
        assert row[3:] == (len(preceding), sum(non_null), max(non_null, default=None))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = create_df(spark, SCHEMA, ROWS + ROWS[:30])
    right_df = create_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), (None, 3), ("k5", 4)]
    )
    assert collect_tuples(
        join_salted(left_df, right_df, ["key"], how)
    ) == collect_tuples(left_df.join(right_df, "key", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_salted(spark.range(1), spark.range(1), ["id"], "full")


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="types"):
        join_salted(spark.range(1), create_df(spark, "id int", [(0,)]), ["id"])


@pytest.mark.usefixtures("fixed_tasks")
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = create_df(spark, SCHEMA, ROWS).drop("place").repartition(partitions)
    actual = collect_tuples(
        add_row_numbers(df, "number", asc_nulls_last("key", "value"), after=2**40)
    )
    sorted_rows = sorted(
        ((key, value) for key, _, value in ROWS),
        key=lambda row: [(v is None, v) for v in row],
    )
    assert actual == [
        (2**40 + position, *row) for position, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.usefixtures("fixed_tasks")
def test_hot_key_is_spread_across_partitions(spark):
    df = (
        spark.range(0, 4000, numPartitions=16)
        .withColumn("key", F.lit("hot"))
        .checkpoint()
    )
    keys_df = df.select("key")
    lookup_df = create_df(spark, "key string", [("hot",)])
    results = [
        add_row_numbers(keys_df, "number", ["key"]),
        join_salted(keys_df, lookup_df, ["key"], "inner").checkpoint(),
        with_running_aggregates(
            df, ["key"], [F.col("id")], {"rows": rows_before()}
        ).checkpoint(),
    ]
    assert all(compute_max_partition_share(result_df) < 0.4 for result_df in results)


def test_uniform_distribution_has_no_hot_keys(spark, configure):
    configure(GROUP_ROWS, 1000)
    assert (
        find_hot_keys(spark.range(50_000).select(F.col("id") % 500).toDF("k"), ["k"])
        is None
    )


def test_get_top_values_leaves_rank_gaps_after_ties(spark):
    values = [9, 9, 8, 7, 7, 7, 6]
    df = create_df(spark, "g int, v int", [(1, value) for value in values] + [(2, 1)])
    assert collect_tuples(get_top_values(df, "g", "v", 4)) == [
        (1, 7, 4),
        (1, 8, 3),
        (1, 9, 1),
        (2, 1, 1),
    ]


def test_rank_stats_match_brute_force(spark):
    groups = {}
    for key, position, _ in ROWS:
        groups.setdefault(key or "none", []).append(position // 10)
    rows = [(key, value) for key, values in groups.items() for value in values]
    actual = compute_rank_stats(
        create_df(spark, "g string, v int", rows), "g", "v"
    ).collect()

    assert Counter((row.g, row.v) for row in actual) == Counter(set(rows))
    for row in actual:
        values = groups[row.g]
        assert row.rows_below == sum(value < row.v for value in values)
        assert (row.group_rows, row.median) == (len(values), statistics.median(values))


@pytest.mark.usefixtures("fixed_tasks")
def test_resolve_id_spreads_skewed_name_across_partitions(spark, configure):
    configure(GROUP_ROWS, 100)
    name = F.when(F.col("id") % 5 > 0, "n0").otherwise(
        F.concat(F.lit("n"), F.col("id") % 1000)
    )
    df = spark.range(10_000).select("id", name.alias("text"))
    lookup_df = (
        spark.range(1000)
        .select(F.concat(F.lit("n"), "id"), "id")
        .toDF("name", "name_id")
    )
    resolved_df = resolve_id(df, F.trim("text"), lookup_df, "name", "name_id")
    assert (
        resolved_df.filter("text = concat('n', name_id)").count()
        == resolved_df.count()
        == 10_000
    )
    assert compute_max_partition_share(resolved_df.filter("name_id >= 0")) < 0.4

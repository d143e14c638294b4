from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crewledger import runtime


def make_stub_session(master, conf):
    """Build a stub SparkSession, since a real session's checkpoint dir is fixed at startup."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {runtime.CHECKPOINT_DIR: "hdfs:///shared/"})
    first = runtime.new_scratch_folder(session)
    second = runtime.new_scratch_folder(session)
    assert first.startswith("hdfs:///shared/crewledger-")
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.get_shared_folder(make_stub_session(master, {}))


def test_warns_on_local_checkpoint_dir_on_cluster():
    with pytest.warns(UserWarning, match="mounted"):
        runtime.get_shared_folder(
            make_stub_session("yarn", {runtime.CHECKPOINT_DIR: "file:///scratch"})
        )


def test_local_session_reuses_temporary_folder():
    session = make_stub_session("local[2]", {})
    assert runtime.get_shared_folder(session) == runtime.get_shared_folder(session)


@pytest.mark.parametrize(
    ("broadcast_limit", "is_table"), [("10m", False), ("-1", True)]
)
def test_materialized_rows_are_not_recomputed(
    spark, configure, broadcast_limit, is_table
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(10).withColumn("moment", F.unix_micros(F.current_timestamp()))
    materialized_df = runtime.freeze(df)
    assert bool(materialized_df.inputFiles()) == is_table
    assert sorted(materialized_df.collect()) == sorted(materialized_df.collect())


def test_small_filtered_df_fits_broadcast_after_materialization(spark):
    filtered_df = spark.range(5_000_000).filter("id < 3")
    assert not runtime.fits_broadcast(filtered_df)
    assert runtime.fits_broadcast(runtime.materialize_for_broadcast(filtered_df))


def test_exploded_df_is_not_considered_broadcastable(spark):
    assert not runtime.fits_broadcast(
        spark.range(9).select(F.explode(F.sequence(F.lit(0), "id")))
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

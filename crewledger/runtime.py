"""Cluster runtime utilities: shared storage, reliable checkpoints and sizing settings."""

import re
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
GROUP_ROWS = "spark.crewledger.groupRows"

_DEFAULT_GROUP_ROWS = 50_000
_MAX_CONCURRENT_JOBS = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GENERATING_OPERATORS = re.compile(r"(Generate|InArrow|InPandas) ")

# The scratch folder of the innermost ``releasing_frozen`` block, if any.
_released_folder: ContextVar[Folder | None] = ContextVar(
    "released_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    on_cluster = sc.master.partition("[")[0] != "local"
    if not folder:
        if on_cluster:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="crewledger-")
    elif on_cluster and folder.startswith("file:"):
        warnings.warn(
            f"{CHECKPOINT_DIR} is a local path, which every executor must have mounted"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/crewledger-{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes; for a stored table, its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's broadcast join threshold.

    The estimate ignores rows generated by an explode or a Python operator, so plans that contain
    one always return False.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    return estimated_bytes(df) <= threshold and not _ROW_GENERATING_OPERATORS.search(
        plan.treeString()
    )


def freeze(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, so that it survives executor loss.

    Data known to be small is checkpointed. Anything else is written to Parquet and kept until the
    application exits. Downstream steps then get column pruning and accurate size statistics,
    whereas a checkpoint would inherit an estimate that every join inflates.
    """
    spark = df.sparkSession
    scope_folder = _released_folder.get()
    if not scope_folder and fits_broadcast(df):
        get_shared_folder(spark)
        return df.checkpoint()
    output_folder = Folder(
        spark,
        scope_folder / uuid.uuid4().hex if scope_folder else new_scratch_folder(spark),
    )
    df.write.parquet(output_folder.uri)
    if not scope_folder:
        output_folder.discard_at_exit()
    return spark.read.schema(df.schema).parquet(output_folder.uri)


@contextmanager
def releasing_frozen(spark: SparkSession) -> Iterator[None]:
    """Write the block's ``freeze`` output to a scratch folder that is deleted on exit."""
    scope_folder = Folder(spark, new_scratch_folder(spark))
    token = _released_folder.set(scope_folder)
    try:
        yield
    finally:
        _released_folder.reset(token)
        scope_folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they stay on disk until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless Spark knows it is small, so that a join can broadcast it.

    This avoids shuffling the other side of the join. If it is too large, the join still shuffles.
    """
    return df if fits_broadcast(df) else freeze(df)


def group_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a hot key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS, str(_DEFAULT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]

"""Stream files from a directory and apply each micro-batch to a database exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewledger.runtime import releasing_frozen, get_shuffle_partitions
from crewledger.sources.database import Database, Draft
from crewledger.spec import TableSpec

_IDS_PER_BUCKET = 2**22
_CHECKPOINT_SUBDIR = "_stream"
_LAST_BATCH_KEY = "last_batch"


def read_feed(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, with a declared schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(spec.schema).parquet(path)


def apply_batches(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes one version of the database in ``output`` per micro-batch.

    The batch id is committed with the tables, so a batch replayed after a failure either was never
    committed or is detected and skipped. The query stops after processing all available data,
    unless a ``trigger_interval`` such as ``"5 minutes"`` is given.
    """
    db = Database.open(stream_df.sparkSession, output)
    folder = db.folder
    if _LAST_BATCH_KEY in db.notes and not folder.holds(_CHECKPOINT_SUBDIR):
        raise RuntimeError(
            f"{folder / _CHECKPOINT_SUBDIR} is gone, so old and new rows look alike"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal db
        draft = db.latest(batch_df.sparkSession).draft()
        if batch_id > draft.notes.get(_LAST_BATCH_KEY, -1):
            with releasing_frozen(draft.spark):
                process_batch(draft, batch_df)
            draft.notes[_LAST_BATCH_KEY] = batch_id
            db = draft.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", folder / _CHECKPOINT_SUBDIR
    )
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def append_deduplicated(
    draft: Draft, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Append and return the distinct rows of a batch whose numeric key is not yet in ``table``.

    The table replaces streaming state, which could never evict a key. It is partitioned by key
    range, so a very late row adds only its own range to the batch's scan.
    """
    new_rows = batch_df.distinct()
    if draft.has(table):
        new_rows = new_rows.join(
            draft.read(table, batch_df.select(key)), key, "left_anti"
        )
    return draft.append(table, new_rows, bucket=f"`{key}` div {_IDS_PER_BUCKET}")


def employee_bucket_expr(spark: SparkSession) -> str:
    """Return a SQL expression that hashes ``emp_id`` into one bucket per shuffle partition."""
    return f"pmod(xxhash64(emp_id), {get_shuffle_partitions(spark)})"

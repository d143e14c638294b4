"""Build an audit trail from a change feed with late and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.calendar import utc_day
from crewledger.sources.database import Database, Draft
from crewledger.streaming.feeds import append_deduplicated, apply_batches

AUDIT_TRAIL = "change_audit"


def audit_changes(
    changes: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append every change to ``change_audit`` exactly once."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        append_deduplicated(draft, AUDIT_TRAIL, batch_df, "change_id")

    return apply_batches(changes, output, process_batch, every)


def audit_summary(db: Database) -> DataFrame:
    """Aggregate the audit trail by UTC day, user and action."""
    return (
        db.read(AUDIT_TRAIL)
        .groupBy(
            utc_day(F.col("changed_at")).alias("change_day"), "changed_by", "action"
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("emp_id").alias("employees"),
            F.max("change_id").alias("last_change_id"),
        )
    )

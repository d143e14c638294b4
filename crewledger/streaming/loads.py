"""Streaming loads: spreadsheet lines into staging, and staged rows into lookups and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.cleansing import reasons
from crewledger.operators.dedupe import first_per_key
from crewledger.operators.frames import split_by_reason
from crewledger.plans.loading.lookups import (
    NAME_KEY,
    extend_lookups,
    get_staged_names,
    get_stored_names,
)
from crewledger.plans.staging import rules
from crewledger.plans.staging.intake import REJECTED_LINES, split_lines
from crewledger.runtime import run_concurrently
from crewledger.sources.database import Database, Draft
from crewledger.streaming.feeds import apply_batches, employee_bucket_expr
from crewledger.tables import STAGING

NAME_COUNTS = "staged_name_counts"
RECORDS = "employee_record"
RECORD_QUARANTINE = "record_quarantine"

_RECORD_COLUMNS = (
    "emp_id",
    "emp_nm",
    "email",
    "hire_dt",
    "start_dt",
    "department_nm",
    "location",
)


def ingest_sheet(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append raw lines to ``hr_staging`` as typed rows, or to ``rejected_lines`` with reasons.

    Extra input columns, such as a line or batch id, are preserved in both tables.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        accepted, rejected = split_lines(batch_df)
        run_concurrently(
            draft.spark,
            [
                lambda: draft.append(STAGING.name, accepted),
                lambda: draft.append(REJECTED_LINES, rejected),
            ],
        )

    return apply_batches(lines, output, process_batch, every)


def line_destinations(db: Database) -> DataFrame:
    """Return where ``ingest_sheet`` routed each line, with the main columns of staged lines."""
    id_columns = ["line_id", "batch_id"]
    staged = db.read(STAGING.name).select(
        *id_columns,
        F.lit("staging").alias("destination"),
        "emp_id",
        "salary",
        "start_dt",
        "end_dt",
    )
    rejected = db.read(REJECTED_LINES).select(
        *id_columns, F.lit("quarantine").alias("destination")
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def keep_lookups(
    staged: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Assign a lookup id to each new staged name. Lookups are append-only, so ids are stable."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        extend_lookups(draft, draft.append(NAME_COUNTS, get_staged_names(batch_df)))

    return apply_batches(staged, output, process_batch, every)


def lookup_usage(db: Database) -> DataFrame:
    """Return the names processed by ``keep_lookups``, with their staged row counts and ids."""
    counts = (
        db.read(NAME_COUNTS)
        .groupBy(*NAME_KEY)
        .agg(F.sum("staged_rows").alias("staged_rows"))
    )
    return counts.join(get_stored_names(db), NAME_KEY)


def upsert_records(
    staged: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Cleanse and upsert each employee's latest row into ``employee_record``.

    Each record keeps its source row as ``staged_row`` to rank later arrivals against, so arrival
    order doesn't matter. Only the records of employees in the batch are rewritten.
    """
    required_columns = (name for name in _RECORD_COLUMNS if name != "start_dt")
    rejection_reasons = reasons(rules.missing(required_columns))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        candidates, rejected = split_by_reason(batch_df, rejection_reasons)
        if draft.has(RECORDS):
            existing = draft.read(RECORDS, candidates.select("emp_id")).select(
                "staged_row.*"
            )
            candidates = candidates.unionByName(existing)
        records = first_per_key(
            candidates, ["emp_id"], rules.most_recent_first()
        ).select(
            *(rules.cleanse_column(name).alias(name) for name in _RECORD_COLUMNS),
            rules.cleanse_column("manager").alias("manager_nm"),
            F.struct(*STAGING.columns).alias("staged_row"),
        )
        run_concurrently(
            draft.spark,
            [
                lambda: draft.upsert(
                    RECORDS, records, ["emp_id"], employee_bucket_expr(draft.spark)
                ),
                lambda: draft.append(RECORD_QUARANTINE, rejected),
            ],
        )

    return apply_batches(staged, output, process_batch, every)


def current_records(db: Database) -> DataFrame:
    """Return each employee's current record, as maintained by ``upsert_records``."""
    return db.read(RECORDS).drop("staged_row")

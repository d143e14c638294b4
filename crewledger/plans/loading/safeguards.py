"""Integrity checks for loads that overwrite entire tables in a live database.

A load must not drop an existing employee or history period, or orphan a period.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.constraints import find_foreign_key_violations
from crewledger.operators.frames import union_all
from crewledger.operators.joins import join_salted
from crewledger.operators.validation import ConstraintViolation
from crewledger.sources.database import Database, Draft
from crewledger.spec import TableSpec
from crewledger.tables import EMPLOYEE, HISTORY, JOB_TITLE

ORPHANED_HISTORY = "orphaned_history"

# Natural key used to match periods across loads, since surrogate keys are regenerated.
_PERIOD_KEY = ["emp_id", "start_dt", "title_nm"]

_log = logging.getLogger(__name__)


def find_lost_records(
    db: Database, employees_df: DataFrame | None, periods_df: DataFrame | None
) -> DataFrame:
    """Return existing records that have no matching ``valid`` row in the replacement data.

    ``employees_df`` needs an ``emp_id``, and ``periods_df`` also needs ``start_dt`` and
    ``title_nm``. Pass None to skip a table. The ``cause`` is ``invalid_row`` if only invalid rows
    match the record, and ``not_staged`` if no rows match.
    """
    lost_dfs = []
    if employees_df is not None:
        existing_df = db.read(EMPLOYEE).select(
            "emp_id", F.lit(None).cast("long").alias("history_id")
        )
        lost_dfs.append(
            _find_unmatched_records(EMPLOYEE, existing_df, employees_df, ["emp_id"])
        )
    if periods_df is not None:
        lost_dfs.append(
            _find_unmatched_records(
                HISTORY, _get_periods_with_titles(db), periods_df, _PERIOD_KEY
            )
        )
    return union_all(lost_dfs)


def check_no_data_loss(draft: Draft) -> None:
    """Raise ``ConstraintViolation`` if the draft is missing a record from the previous version."""
    live_db = Database.open(draft.spark, draft.folder.uri)
    existing_tables = filter(live_db.has, (EMPLOYEE, HISTORY))
    replaced_tables = [
        spec for spec in existing_tables if live_db.paths(spec) != draft.paths(spec)
    ]
    if not replaced_tables:
        return
    valid_flag = F.lit(True).alias("valid")
    employees_df = (
        draft.read(EMPLOYEE).select("emp_id", valid_flag)
        if EMPLOYEE in replaced_tables
        else None
    )
    periods_df = (
        _get_periods_with_titles(draft).select(*_PERIOD_KEY, valid_flag)
        if HISTORY in replaced_tables
        else None
    )
    if (
        lost_counts := find_lost_records(live_db, employees_df, periods_df)
        .groupBy("table_name")
        .count()
        .collect()
    ):
        raise ConstraintViolation(
            {f"{table} retention": count for table, count in lost_counts}
        )


def check_replacement(source_db: Database, draft: Draft) -> None:
    """Validate a draft in which only the employee table or only job history was reloaded.

    Periods without an employee are written to ``orphaned_history``, unless that ``emp_id`` was
    already orphaned in the source. New orphans fail an in-place load. They are allowed in a
    separate output folder, where the other table may still be loaded later.
    """
    orphan_count = _report_orphans(source_db, draft)
    if orphan_count and draft.folder.uri == source_db.folder.uri:
        raise ConstraintViolation({f"{HISTORY.name}.emp_id foreign_key": orphan_count})
    check_no_data_loss(draft)


def _report_orphans(source_db: Database, draft: Draft) -> int:
    if not (draft.has(EMPLOYEE) and draft.has(HISTORY)):
        return 0
    orphans_df = find_foreign_key_violations(
        draft.read(HISTORY), draft.read(EMPLOYEE), "emp_id"
    )
    if source_db.has(EMPLOYEE) and source_db.has(HISTORY):
        referenced_ids_df = source_db.read(HISTORY).select("emp_id").distinct()
        known_orphans_df = referenced_ids_df.join(
            source_db.read(EMPLOYEE), "emp_id", "left_anti"
        )
        orphans_df = join_salted(
            orphans_df, known_orphans_df, ["emp_id"], "left_anti", "history_id"
        )
    if count := draft.replace(ORPHANED_HISTORY, orphans_df).count():
        _log.warning("The load leaves %d more periods without an employee", count)
    return count


def _get_periods_with_titles(db: Database) -> DataFrame:
    periods_df = db.read(HISTORY).select("history_id", "emp_id", "start_dt", "title_id")
    return join_salted(
        periods_df, db.read(JOB_TITLE), ["title_id"], row_id="history_id"
    )


def _find_unmatched_records(
    spec: TableSpec,
    existing_df: DataFrame,
    incoming_df: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    key_validity_df = incoming_df.groupBy(*join_keys).agg(
        F.bool_or("valid").alias("valid")
    )
    cause = F.when(F.isnull("valid"), "not_staged").otherwise("invalid_row")
    return (
        join_salted(existing_df, key_validity_df, join_keys)
        .filter(~F.col("valid").eqNullSafe(True))
        .select(
            F.lit(spec.name).alias("table_name"),
            "emp_id",
            "history_id",
            cause.alias("cause"),
        )
    )

"""Employee table loads: one row per id, taken from the employee's latest staged row."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.changes import upsert
from crewledger.operators.dedupe import first_per_key
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.loading.safeguards import check_replacement
from crewledger.plans.staging import rules
from crewledger.runtime import run_concurrently
from crewledger.sources.database import Database, Draft, open_draft
from crewledger.tables import EMPLOYEE, STAGING

EMPLOYEE_QUARANTINE = "employee_quarantine"


def get_latest_employees(staging_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate staging to the latest row per employee, and cleanse the result."""
    latest_df = first_per_key(
        staging_df, ["emp_id"], rules.most_recent_first(*tie_breakers)
    )
    return rules.cleanse(latest_df).withColumnRenamed("manager", "manager_nm")


def upsert_employees(draft: Draft, employees_df: DataFrame) -> DataFrame:
    """Upsert ``employees_df`` into the employee table, ignoring updates with an older hire date."""
    merged_df = upsert(
        draft.read(EMPLOYEE), employees_df, ["emp_id"], recency="hire_dt"
    )
    return draft.replace(EMPLOYEE, merged_df, ["outcome"])


def load_employee(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the employee table from staging, with names resolved to the existing lookup ids.

    Periods left without an employee are written to ``orphaned_history``. On a live database, the
    load fails if it would orphan periods or drop an employee; ``merge_employees`` does neither.
    """
    draft = open_draft(spark, folder, output)
    valid_df, rejected_df = rules.split_employee_rows(draft.read(STAGING), draft)
    run_concurrently(
        spark,
        [
            lambda: draft.replace(EMPLOYEE, get_latest_employees(valid_df)),
            lambda: draft.replace(EMPLOYEE_QUARANTINE, rejected_df),
        ],
    )
    run_concurrently(
        spark,
        [
            lambda: enforce_constraints(build_table_checks([EMPLOYEE], draft.read)),
            lambda: check_replacement(Database.open(spark, folder), draft),
        ],
    )
    return draft.publish().read(EMPLOYEE)


def merge_employees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each employee's latest staged row, and return all rows with their merge outcome."""
    draft = open_draft(spark, folder, output)
    valid_df, rejected_df = rules.split_employee_rows(draft.read(STAGING), draft)
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: upsert_employees(draft, get_latest_employees(valid_df)),
            lambda: draft.replace(EMPLOYEE_QUARANTINE, rejected_df),
        ],
    )
    changed_df = merged_df.filter("outcome <> 'unchanged'")
    enforce_constraints(
        build_table_checks([EMPLOYEE], draft.read, {EMPLOYEE: changed_df})
    )
    draft.publish()
    return merged_df

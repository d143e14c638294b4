"""Prepare staged rows with the load rules: cleansing, lookup resolution, ranking and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_null, period_status, reasons
from crewledger.functions.ordering import asc_nulls_last
from crewledger.operators.dedupe import first_per_key
from crewledger.operators.frames import split_by_reason
from crewledger.operators.numbering import add_row_numbers
from crewledger.plans.staging import rules
from crewledger.runtime import run_concurrently
from crewledger.sources.database import Database, open_draft, read_table
from crewledger.tables import DEPARTMENT, JOB_TITLE, LOOKUPS, OFFICE, STAGING

VALID_ROWS = "sound_staged_rows"
INVALID_ROWS = "faulty_staged_rows"

# Columns required to load a row. City and state are excluded because the office table has them.
_REQUIRED_COLUMNS = (
    "emp_id",
    "emp_nm",
    "email",
    "hire_dt",
    "job_title",
    "salary",
    "department_nm",
    "start_dt",
    "location",
)
_UNKNOWN_LOOKUP_REASONS = {
    "unknown_department": DEPARTMENT,
    "unknown_title": JOB_TITLE,
    "unknown_location": OFFICE,
}


def cleanse_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cleansing rules to every staged row, and label its position as current or past."""
    cleansed = rules.cleanse(read_table(spark, folder, STAGING))
    return cleansed.withColumn("position_status", period_status(F.col("end_dt")))


def resolve_staged_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row's four lookup names with their resolved ids, null if unmatched."""
    db = Database.open(spark, folder)
    resolved = rules.with_lookup_ids(db.read(STAGING), db, *LOOKUPS)
    lookup_columns = (
        name
        for spec in LOOKUPS
        for name in (rules.LOOKUP_SOURCE_COLUMNS[spec], spec.key)
    )
    return resolved.select("emp_id", "start_dt", *lookup_columns)


def latest_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uncleansed staged row that ``load_employee`` selects for each employee."""
    db = Database.open(spark, folder)
    valid, _ = rules.split_employee_rows(db.read(STAGING), db)
    return first_per_key(
        valid.select(*STAGING.columns), ["emp_id"], rules.most_recent_first()
    )


def number_rows_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Number all staged rows from 1, ordered by the rank of their uncleansed education level."""
    columns = ["education_lvl", "emp_id", "start_dt"]
    rank = rules.education_rank(F.col("education_lvl")).alias("edu_rank")
    ranked = read_table(spark, folder, STAGING).select(rank, *columns)
    return add_row_numbers(ranked, "row_no", asc_nulls_last("edu_rank", *columns))


def quarantine_staged_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine staged rows that can't be loaded, recording all rejection reasons for each.

    Every input row is written to either ``faulty_staged_rows`` or ``sound_staged_rows``.
    """
    draft = open_draft(spark, folder, output)
    violations = {
        "missing_value": any_null(_REQUIRED_COLUMNS),
        "salary_overflow": rules.salary_overflows(F.col("salary")),
    } | {
        reason: F.col(rules.LOOKUP_SOURCE_COLUMNS[spec]).isNotNull()
        & F.col(spec.key).isNull()
        for reason, spec in _UNKNOWN_LOOKUP_REASONS.items()
    }
    resolved = rules.with_lookup_ids(
        draft.read(STAGING), draft, *_UNKNOWN_LOOKUP_REASONS.values()
    )
    valid, rejected = split_by_reason(resolved, reasons(violations))
    run_concurrently(
        spark,
        [
            lambda: draft.replace(VALID_ROWS, valid.select(*STAGING.columns)),
            lambda: draft.replace(
                INVALID_ROWS, rejected.select(*STAGING.columns, "reasons")
            ),
        ],
    )
    return draft.publish().read(INVALID_ROWS)

"""Integrity constraint checks for stored tables, staging rows and pending changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cells import get_cell_violation, parse_cell
from crewledger.operators import constraints
from crewledger.operators.frames import union_all
from crewledger.operators.periods import find_sequence_issues
from crewledger.operators.validation import build_table_checks, count_violations
from crewledger.plans.maintenance.change_log import (
    ADD_TITLE,
    RENAME_TITLE,
    select_changes,
)
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.plans.staging.rules import salary_overflows
from crewledger.sources.database import Database, read_table
from crewledger.tables import (
    CHANGES,
    DEPARTMENT,
    EMPLOYEE,
    HISTORY,
    JOB_TITLE,
    NORMALIZED_TABLES,
    OFFICE,
    REQUESTS,
    SHEET,
    STAGING,
)

# Staging columns that populate a NOT NULL column, keyed by target table.
_REQUIRED_SOURCE_COLUMNS = {
    EMPLOYEE: ("emp_id", "emp_nm", "email", "hire_dt"),
    HISTORY: ("salary", "start_dt"),
    DEPARTMENT: ("department_nm",),
    JOB_TITLE: ("job_title",),
    OFFICE: ("location", "city", "state"),
}


def check_stored_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of every declared constraint on the six tables, including zero counts."""
    db = Database.open(spark, folder)
    return count_violations(build_table_checks(NORMALIZED_TABLES, db.read, widths=True))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each staging column that a normalized table requires."""
    columns = [name for names in _REQUIRED_SOURCE_COLUMNS.values() for name in names]
    target_table = F.coalesce(
        *(
            F.when(F.col("column_name").isin(*names), spec.name)
            for spec, names in _REQUIRED_SOURCE_COLUMNS.items()
        )
    )
    return constraints.count_nulls(read_table(spark, folder, STAGING), columns).select(
        "column_name",
        target_table.alias("target_table"),
        "null_rows",
        "total_rows",
        (F.col("null_rows") == 0).alias("passed"),
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate values in current and intended primary key columns."""
    db = Database.open(spark, folder)
    keys = {spec: spec.key for spec in (EMPLOYEE, HISTORY, CHANGES, REQUESTS)}
    violations = union_all(
        constraints.find_primary_key_violations(db.read(spec), key).select(
            F.lit(spec.name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
        )
        for spec, key in (keys | {STAGING: EMPLOYEE.key}).items()
    )
    violation_type = F.when(F.col("key_value").isNull(), "null_key").otherwise(
        "repeated_key"
    )
    return violations.withColumn("violation", violation_type)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate title names across existing rows, pending inserts and pending renames."""
    db = Database.open(spark, folder)
    change_log = db.read(CHANGES)
    pending = select_changes(change_log, ADD_TITLE, "title_nm").union(
        select_changes(change_log, RENAME_TITLE, "new_title_nm")
    )
    return constraints.find_unique_violations(
        pending.unionByName(db.read(JOB_TITLE), allowMissingColumns=True),
        ["title_nm"],
        F.min("title_id").alias("stored_title_id"),
        F.min("change_id").alias("first_change_id"),
    ).withColumnRenamed("row_count", "claims")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find existing rows and pending changes that reference a missing employee or lookup row."""
    db = Database.open(spark, folder)
    violations = (
        constraints.find_foreign_key_violations(
            db.read(child).select(child.key, parent.key), db.read(parent), parent.key
        ).select(
            F.lit(child.name).alias("table_name"),
            F.lit(parent.key).alias("column_name"),
            F.col(child.key).cast("string").alias("row_key"),
            F.col(parent.key).cast("string").alias("missing_value"),
        )
        for child in (EMPLOYEE, HISTORY, CHANGES)
        for parent in child.parents
    )
    return union_all(violations).distinct()


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find spreadsheet cells that are too long, can't be parsed, or overflow the salary type."""
    violations = {
        field.name: get_cell_violation(F.col(field.name), field)
        for field in STAGING.fields
    }
    overflows = salary_overflows(parse_cell(F.col("salary"), STAGING.field("salary")))
    violations["salary"] = F.coalesce(
        violations["salary"], F.when(overflows, "decimal_overflow")
    )
    return constraints.find_cell_violations(
        read_table(spark, folder, SHEET), "line_id", violations
    )


def check_open_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees with multiple open periods (duplicated in current views) or no history."""
    multiple_open = F.col("open_periods") > 1
    no_history = F.col("periods") == 0
    issue = F.when(multiple_open, "several_open").otherwise("no_history")
    return (
        summarize_employee_service(Database.open(spark, folder))
        .filter(multiple_open | no_history)
        .select(
            "emp_id", issue.alias("issue"), "periods", "open_periods", "latest_open_id"
        )
    )


def check_period_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods that end before they start, overlap an earlier one or follow a gap."""
    return find_sequence_issues(
        read_table(spark, folder, HISTORY), "emp_id", "history_id"
    )

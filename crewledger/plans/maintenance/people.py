"""Apply logged transfers, terminations and new positions to employees and their job history.

Changes are applied in ``change_id`` order, so late and duplicate deliveries are safe. Rejected
changes are written with their reasons in the same database version as the applied changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.functions.cleansing import reasons
from crewledger.operators.frames import split_by_reason
from crewledger.operators.joins import join_salted, flag_known_keys
from crewledger.operators.numbering import add_row_numbers
from crewledger.operators.periods import close_periods, is_open
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.maintenance.change_log import (
    END_EMPLOYMENT,
    NEW_POSITION,
    TRANSFER,
    select_changes,
)
from crewledger.plans.staging.rules import missing
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Draft, open_draft
from crewledger.tables import CHANGES, DEPARTMENT, EMPLOYEE, HISTORY, JOB_TITLE, OFFICE

REJECTED_TRANSFERS = "refused_transfers"
NO_OP_TERMINATIONS = "idle_endings"
REJECTED_POSITIONS = "refused_positions"

_TRANSFER_COLUMNS = ("dept_id", "location_id", "manager_nm")


def transfer_employees(draft: Draft, log_df: DataFrame) -> DataFrame:
    """Apply logged transfers to the employee table, with a ``transfers`` count per employee.

    Department, office and manager each take the latest non-null value from the accepted transfers;
    null means no change. Transfers with an unknown employee, department or office are rejected. The
    primary key and any updated foreign keys are validated.
    """
    transfers_df = select_changes(log_df, TRANSFER, "emp_id", *_TRANSFER_COLUMNS)
    flagged_df = transfers_df
    for spec in (EMPLOYEE, DEPARTMENT, OFFICE):
        flagged_df = flag_known_keys(
            flagged_df, draft.read(spec), spec.key, f"known_{spec.key}"
        )
    rejection_rules = {
        "unknown_employee": ~F.col("known_emp_id"),
        "unknown_department": F.col("dept_id").isNotNull() & ~F.col("known_dept_id"),
        "unknown_location": F.col("location_id").isNotNull()
        & ~F.col("known_location_id"),
    }
    accepted_df, rejected_df = split_by_reason(
        freeze(flagged_df), reasons(rejection_rules)
    )

    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("change_id"))).alias(
            f"new_{name}"
        )
        for name in _TRANSFER_COLUMNS
    )
    updates_df = accepted_df.groupBy("emp_id").agg(
        F.count("*").alias("transfers"), *latest_values
    )
    employees_df = (
        draft.read(EMPLOYEE)
        .join(updates_df, "emp_id", "left")
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in _TRANSFER_COLUMNS}
        )
        .withColumn("transfers", or_zero("transfers"))
    )
    foreign_keys = {spec.key: f"new_{spec.key}" for spec in (DEPARTMENT, OFFICE)}
    written_df, _ = run_concurrently(
        draft.spark,
        [
            lambda: draft.replace(
                EMPLOYEE, employees_df, ["transfers", *foreign_keys.values()]
            ),
            lambda: draft.replace(
                REJECTED_TRANSFERS, rejected_df.select(*transfers_df.columns, "reasons")
            ),
        ],
    )
    updated_keys_df = written_df.select(*foreign_keys.values()).toDF(*foreign_keys)
    required_checks = {
        (EMPLOYEE.key, "primary_key"),
        *((name, "foreign_key") for name in foreign_keys),
    }
    checks = build_table_checks([EMPLOYEE], draft.read, {EMPLOYEE: updated_keys_df})
    enforce_constraints(
        [check for check in checks if (check.field.name, check.rule) in required_checks]
    )
    return written_df.drop(*foreign_keys.values())


def end_employments(draft: Draft, log_df: DataFrame) -> DataFrame:
    """Close terminated employees' open job history periods and flag them as ``closed_now``.

    This is a soft delete: the employees drop out of the current views but keep their records. Only
    an employee's first termination applies; later ones are no-ops because no period is still open.
    """
    history_df = draft.read(HISTORY)
    terminations_df = select_changes(log_df, END_EMPLOYMENT, "emp_id", "effective_dt")
    accepted_df = freeze(
        terminations_df.dropna()
        .groupBy("emp_id")
        .agg(
            F.min("change_id").alias("change_id"),
            F.min_by("effective_dt", "change_id").alias("ended_on"),
        )
        .join(history_df.filter(is_open()).select("emp_id").distinct(), "emp_id")
    )
    no_op_reasons = F.coalesce(
        reasons(missing(["emp_id", "effective_dt"])), F.lit("nothing_open")
    )
    no_op_df = terminations_df.join(accepted_df, "change_id", "left_anti").withColumn(
        "reasons", no_op_reasons
    )
    updated_df = close_periods(history_df, accepted_df, "emp_id")
    max_id = draft.highest_id(HISTORY)
    written_df, _ = run_concurrently(
        draft.spark,
        [
            lambda: draft.replace(
                HISTORY, updated_df, ["closed_now"], highest_id=max_id
            ),
            lambda: draft.replace(NO_OP_TERMINATIONS, no_op_df),
        ],
    )
    return written_df


def start_positions(draft: Draft, log_df: DataFrame) -> DataFrame:
    """Add the logged new positions to job history and record each row's ``outcome``.

    A new position closes the previous one as of its own start date. It must start later than all of
    the employee's existing positions, which also makes reapplying a log idempotent. If an employee
    has several changes for the same date, the latest is used.
    """
    accepted_df, rejected_df = split_new_positions(draft, log_df)
    # Deduplication leaves one row per employee and date, which bounds the window partition size.
    next_start = F.lead("start_dt").over(
        Window.partitionBy("emp_id").orderBy("start_dt")
    )
    periods_df = (
        accepted_df.groupBy("emp_id", F.col("effective_dt").alias("start_dt"))
        .agg(
            *(
                F.max_by(name, "change_id").alias(name)
                for name in ("title_id", "salary")
            )
        )
        .withColumns({"end_dt": next_start, "outcome": F.lit("added")})
    )
    inserts_df = add_row_numbers(
        periods_df, "history_id", ["emp_id", "start_dt"], draft.highest_id(HISTORY)
    )

    first_starts_df = accepted_df.groupBy("emp_id").agg(
        F.min("effective_dt").alias("ended_on")
    )
    existing_df = (
        close_periods(draft.read(HISTORY), first_starts_df, "emp_id")
        .withColumn(
            "outcome", F.when(F.col("closed_now"), "closed").otherwise("unchanged")
        )
        .drop("closed_now")
    )
    written_df, _ = run_concurrently(
        draft.spark,
        [
            lambda: draft.replace(
                HISTORY, existing_df.unionByName(inserts_df), ["outcome"]
            ),
            lambda: draft.replace(REJECTED_POSITIONS, rejected_df),
        ],
    )
    return written_df


def apply_transfers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply logged department, office and manager changes; return the updated employees."""
    draft = open_draft(spark, folder, output)
    employees_df = transfer_employees(draft, draft.read(CHANGES))
    draft.publish()
    return employees_df


def soft_delete_employees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply logged terminations by closing open periods; return the updated job history."""
    draft = open_draft(spark, folder, output)
    history_df = end_employments(draft, draft.read(CHANGES))
    draft.publish()
    return history_df


def apply_position_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Record logged promotions and raises as new periods; return the updated job history."""
    draft = open_draft(spark, folder, output)
    history_df = start_positions(draft, draft.read(CHANGES))
    draft.publish()
    return history_df


def split_new_positions(draft: Draft, log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate logged new positions against existing tables; return accepted and rejected rows."""
    changes_df = freeze(
        select_changes(
            log_df, NEW_POSITION, "emp_id", "effective_dt", "title_id", "salary"
        )
    )
    last_starts_df = (
        draft.read(HISTORY).groupBy("emp_id").agg(F.max("start_dt").alias("last_start"))
    )
    employees_df = (
        draft.read(EMPLOYEE)
        .select("emp_id", F.lit(True).alias("employed"))
        .join(last_starts_df, "emp_id", "left")
    )
    flagged_df = flag_known_keys(
        join_salted(changes_df, employees_df, ["emp_id"]),
        draft.read(JOB_TITLE),
        "title_id",
        "titled",
    )
    rejection_rules = {
        "unknown_employee": F.col("employed").isNull(),
        "unknown_title": ~F.col("titled"),
        **missing(["salary", "effective_dt"]),
        "backdated": F.col("effective_dt") <= F.col("last_start"),
    }
    accepted_df, rejected_df = split_by_reason(
        freeze(flagged_df), reasons(rejection_rules)
    )
    return accepted_df, rejected_df.select(*changes_df.columns, "reasons")

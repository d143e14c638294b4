"""Replay transfers, new positions and terminations from one log as if applied sequentially.

This needs no iteration. Transfers don't affect job history. A position is backdated if and only if
an earlier valid one starts on or after the same date. A period ends at the employee's next accepted
event, whether that is a new position or a termination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import reasons
from crewledger.operators.frames import split_by_reason
from crewledger.operators.joins import flag_known_keys
from crewledger.operators.numbering import add_row_numbers_with_max
from crewledger.operators.periods import close_periods
from crewledger.operators.running import max_before, with_running_aggregates
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.directory.views import (
    PUBLIC_VIEW,
    REPLICA_VIEW,
    VIEWS,
    register_view,
)
from crewledger.plans.maintenance.change_log import (
    END_EMPLOYMENT,
    NEW_POSITION,
    TRANSFER,
    select_changes,
)
from crewledger.plans.maintenance.people import (
    REJECTED_POSITIONS,
    split_new_positions,
    transfer_employees,
)
from crewledger.plans.staging.rules import missing
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Database, Draft, open_draft
from crewledger.tables import CHANGES, EMPLOYEE, HISTORY, SHEET_HEADERS

REJECTED_TERMINATIONS = "refused_endings"
REPLAYED_CHANGES = "replayed_personnel_changes"

_EVENT_COLUMNS = ["change_id", "emp_id", "effective_dt"]


def replay_personnel_changes(draft: Draft, log_df: DataFrame) -> None:
    """Apply logged changes to employees and job history without deleting rows or reassigning IDs.

    Rejected changes go to ``refused_transfers``, ``refused_positions`` and ``refused_endings``.
    Processed change IDs are stored with the version, so later runs apply only new changes.
    """
    log_df = log_df.filter(F.col("action").isin(TRANSFER, NEW_POSITION, END_EMPLOYMENT))
    if draft.has(REPLAYED_CHANGES):
        log_df = freeze(
            log_df.distinct().join(
                draft.read(REPLAYED_CHANGES), "change_id", "left_anti"
            )
        )
    run_concurrently(
        draft.spark,
        [
            lambda: transfer_employees(draft, log_df),
            lambda: _apply_history_events(draft, _validate_events(draft, log_df)),
            lambda: draft.append(
                REPLAYED_CHANGES, log_df.select("change_id").distinct()
            ),
        ],
    )


def apply_personnel_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay transfers, new positions and terminations together; return the resulting positions.

    The three views are registered first and reflect the changes once they are published.
    """
    db = Database.open(spark, folder)
    draft = open_draft(spark, folder, output)
    if draft.folder.uri != db.folder.uri:
        db = draft.publish()
    for name in VIEWS:
        register_view(db, name)
    draft = db.draft()
    replay_personnel_changes(draft, draft.read(CHANGES))
    draft.publish()

    replica_df = spark.table(REPLICA_VIEW).toDF(*SHEET_HEADERS)
    positions_df = replica_df.select(
        "emp_id",
        F.col("department_nm").alias("department"),
        "location",
        F.col("manager").alias("manager_nm"),
        *("job_title", "salary", "start_dt", "end_dt"),
    )
    directory_ids_df = freeze(spark.table(PUBLIC_VIEW).select("emp_id").distinct())
    return flag_known_keys(positions_df, directory_ids_df, "emp_id", "in_directory")


def _validate_events(draft: Draft, log_df: DataFrame) -> DataFrame:
    """Write rejected events and return accepted ones. Terminations have a null ``title_id``."""
    valid_df, invalid_df = split_new_positions(draft, log_df)
    prior_max_date_agg = {"reached": max_before(F.col("effective_dt"))}
    running_max_df = with_running_aggregates(
        valid_df, ["emp_id"], [F.col("change_id")], prior_max_date_agg
    )
    positions_df, backdated_df = split_by_reason(
        freeze(running_max_df),
        reasons({"backdated": F.col("effective_dt") <= F.col("reached")}),
    )

    terminations_df = select_changes(log_df, END_EMPLOYMENT, "emp_id", "effective_dt")
    terminations_df, rejected_terminations_df = split_by_reason(
        flag_known_keys(terminations_df, draft.read(EMPLOYEE), "emp_id", "employed"),
        reasons({"unknown_employee": ~F.col("employed"), **missing(["effective_dt"])}),
    )
    start_events_df = positions_df.select(*_EVENT_COLUMNS, "title_id", "salary")
    rejected_positions_df = invalid_df.union(backdated_df.select(invalid_df.columns))
    accepted_df, *_ = run_concurrently(
        draft.spark,
        [
            lambda: freeze(
                start_events_df.unionByName(
                    terminations_df.select(_EVENT_COLUMNS), allowMissingColumns=True
                )
            ),
            lambda: draft.replace(REJECTED_POSITIONS, rejected_positions_df),
            lambda: draft.replace(
                REJECTED_TERMINATIONS, rejected_terminations_df.drop("employed")
            ),
        ],
    )
    return accepted_df


def _apply_history_events(draft: Draft, events_df: DataFrame) -> None:
    # Emulate lead() with a running max: among later changes, the next has the highest ~change_id.
    next_event_agg = {
        "next": max_before(F.struct(F.bitwise_not("change_id"), "effective_dt"))
    }
    periods_df = (
        with_running_aggregates(
            events_df, ["emp_id"], [F.desc("change_id")], next_event_agg
        )
        .dropna(subset=["title_id"])
        .withColumns(
            {"start_dt": F.col("effective_dt"), "end_dt": F.col("next.effective_dt")}
        )
        .select("change_id", *HISTORY.columns[1:])
    )
    inserts_df, last_id = add_row_numbers_with_max(
        periods_df, HISTORY.key, ["change_id"], draft.highest_id(HISTORY)
    )
    first_events_df = events_df.groupBy("emp_id").agg(
        F.min_by("effective_dt", "change_id").alias("ended_on")
    )
    existing_df = close_periods(draft.read(HISTORY), first_events_df, "emp_id").drop(
        "closed_now"
    )
    draft.replace(
        HISTORY,
        existing_df.unionByName(inserts_df.drop("change_id")),
        highest_id=last_id,
    )
    enforce_constraints(
        build_table_checks([HISTORY], draft.read, {HISTORY: inserts_df})
    )

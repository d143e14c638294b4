"""Update department headcounts incrementally from a stream of transfers and terminations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.joins import flag_known_keys
from crewledger.plans.maintenance.change_log import END_EMPLOYMENT, TRANSFER
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Database, Draft, open_output
from crewledger.streaming.feeds import apply_batches, employee_bucket_expr
from crewledger.tables import DEPARTMENT

HEADCOUNTS = "department_headcount"
PLACEMENTS = "employee_placement"


def track_headcount(
    changes: DataFrame, output: str, db: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``department_headcount``, starting from the current employees in ``db``.

    ``employee_placement`` stores each employee's department, the transfer that set it, and whether
    they have left; out-of-order and duplicate events don't affect this state. Each batch subtracts
    its employees' previous placements and adds their updated ones, without recounting anyone else.
    """
    departments = db.read(DEPARTMENT)
    _start(db, output)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = freeze(_aggregate_employee_changes(batch_df, departments))
        before = freeze(
            draft.read(PLACEMENTS, updates.select("emp_id")).join(updates, "emp_id")
        )
        after = before.select(
            "emp_id",
            F.greatest("place", "new_place").alias("place"),
            (F.col("has_left") | F.col("leaves")).alias("has_left"),
        )
        deltas = _to_headcount_deltas(before, -1).unionByName(
            _to_headcount_deltas(after, 1)
        )
        run_concurrently(
            draft.spark,
            [
                lambda: draft.upsert(PLACEMENTS, after, ["emp_id"]),
                lambda: draft.replace(
                    HEADCOUNTS, _apply_headcount_deltas(draft.read(HEADCOUNTS), deltas)
                ),
            ],
        )

    return apply_batches(changes, output, process_batch, every)


def current_headcounts(db: Database) -> DataFrame:
    """Return each department's initial headcount, leavers since then, and current headcount."""
    return db.read(HEADCOUNTS).drop("dept_id")


def _start(db: Database, output: str) -> None:
    """Publish the initial placements and headcounts, unless an earlier run already did."""
    draft = open_output(db.spark, output)
    if draft.has(HEADCOUNTS):
        return
    active_employees = summarize_employee_service(db).filter("open_periods > 0")
    initial_placement = _place(F.lit(None).cast("long")).alias("place")
    placements = draft.replace(
        PLACEMENTS,
        active_employees.select(
            "emp_id", initial_placement, F.lit(False).alias("has_left")
        ),
        bucket=employee_bucket_expr(db.spark),
    )
    counts = db.read(DEPARTMENT).join(
        placements.groupBy("place.dept_id").count(), "dept_id", "left"
    )
    draft.replace(
        HEADCOUNTS,
        counts.select(
            "dept_id",
            F.col("dept_nm").alias("department"),
            or_zero("count").alias("headcount_before"),
            F.lit(0).cast("long").alias("leavers"),
            or_zero("count").alias("headcount"),
        ),
    )
    draft.publish()


def _place(change_id: Column) -> Column:
    """Build a placement struct ordered by change id. An initial placement's null id sorts first."""
    return F.struct(change_id.alias("change_id"), "dept_id")


def _aggregate_employee_changes(
    changes: DataFrame, departments: DataFrame
) -> DataFrame:
    is_transfer = (F.col("action") == TRANSFER) & F.col("known_department")
    is_termination = (F.col("action") == END_EMPLOYMENT) & F.col(
        "effective_dt"
    ).isNotNull()
    return (
        flag_known_keys(changes, departments, "dept_id", "known_department")
        .filter(is_transfer | is_termination)
        .groupBy("emp_id")
        .agg(
            F.max(F.when(is_transfer, _place(F.col("change_id")))).alias("new_place"),
            F.bool_or(is_termination).alias("leaves"),
        )
    )


def _to_headcount_deltas(placements: DataFrame, delta: int) -> DataFrame:
    return placements.select("place.dept_id", "has_left", F.lit(delta).alias("step"))


def _apply_headcount_deltas(headcounts: DataFrame, deltas: DataFrame) -> DataFrame:
    has_left, delta = F.col("has_left"), F.col("step")
    net_deltas = deltas.groupBy("dept_id").agg(
        F.sum(F.when(has_left, delta)).alias("more_leavers"),
        F.sum(F.when(~has_left, delta)).alias("more_headcount"),
    )
    totals = {
        name: F.col(name) + or_zero(f"more_{name}") for name in ("leavers", "headcount")
    }
    updated = headcounts.join(net_deltas, "dept_id", "left").withColumns(totals)
    return updated.select(*headcounts.columns)

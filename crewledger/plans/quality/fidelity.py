"""Reconcile the normalized tables against their denormalized source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.dedupe import first_per_key
from crewledger.operators.frames import stack_labelled_rows
from crewledger.operators.joins import join_salted
from crewledger.operators.reconcile import reconcile
from crewledger.plans.directory.views import denormalize_positions
from crewledger.plans.staging import rules
from crewledger.sources.database import Database, read_table
from crewledger.tables import STAGING

# Staging columns that are stored once per employee rather than once per position.
_EMPLOYEE_LEVEL_COLUMNS = [
    name
    for name in STAGING.columns
    if name not in ("emp_id", "job_title", "salary", "start_dt", "end_dt")
]


def replica_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing rows and mismatched values between staging and the denormalized database."""
    db = Database.open(spark, folder)
    return reconcile(
        db.read(STAGING), denormalize_positions(db), ["emp_id", "start_dt"]
    )


def normalization_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per column, the positions whose staged value would change after normalization.

    Only each employee's latest row is kept, so past positions show the current department.
    """
    staging = read_table(spark, folder, STAGING).dropna(subset=["emp_id", "hire_dt"])
    attributes = F.struct(
        *(rules.cleanse_column(name).alias(name) for name in _EMPLOYEE_LEVEL_COLUMNS)
    )
    latest = first_per_key(staging, ["emp_id"], rules.most_recent_first())
    joined = join_salted(
        staging.select("emp_id", attributes.alias("staged")),
        latest.select("emp_id", attributes.alias("kept")),
        ["emp_id"],
    )
    change_counts = joined.groupBy("emp_id").agg(
        *(
            F.count_if(~F.col("staged")[name].eqNullSafe(F.col("kept")[name])).alias(
                name
            )
            for name in _EMPLOYEE_LEVEL_COLUMNS
        )
    )
    totals = {
        name: {
            "rows_changed": or_zero(F.sum(name)),
            "employees_changed": F.count_if(F.col(name) > 0),
        }
        for name in _EMPLOYEE_LEVEL_COLUMNS
    }
    return change_counts.select(stack_labelled_rows("column_name", totals))

"""Workforce reports over time. Employees are always attributed to their current department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.functions.calendar import month_end, month_number
from crewledger.operators.frames import stack_labelled_rows
from crewledger.operators.periods import covers_date, merge_periods
from crewledger.plans.directory.positions import with_lookup_names
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.sources.database import Database
from crewledger.tables import DEPARTMENT, EMPLOYEE, HISTORY, JOB_TITLE


def workforce_as_of(
    spark: SparkSession, folder: str, day: date = date(2020, 6, 30)
) -> DataFrame:
    """Return each employee's position and salary as of ``day``, using the latest if they overlap."""
    db = Database.open(spark, folder)
    latest_period = F.max(
        F.struct("start_dt", "history_id", "title_id", "salary", "end_dt")
    )
    snapshot = (
        db.read(HISTORY)
        .filter(covers_date(F.lit(day)))
        .groupBy("emp_id")
        .agg(latest_period.alias("period"), F.count("*").alias("covering_periods"))
        .select("emp_id", "period.*", "covering_periods")
    )
    return (
        snapshot.join(db.read(EMPLOYEE), "emp_id")
        .join(db.read(JOB_TITLE), "title_id", "left")
        .select(
            "emp_id",
            "emp_nm",
            "history_id",
            F.col("title_nm").alias("job_title"),
            "salary",
            "start_dt",
            "end_dt",
            "covering_periods",
        )
    )


def monthly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-end headcount per department, from the earliest to the latest start month.

    Periods are not exploded into months. Each employment spell emits +1 at its first month end and
    -1 at the first month end after it closes, and headcount is the running sum of those deltas.
    """
    db = Database.open(spark, folder)
    history = db.read(HISTORY)
    events = {
        "joins": {"month": month_number(F.col("start_dt")), "step": F.lit(1)},
        "leaves": {"month": month_number(F.date_add("end_dt", 1)), "step": F.lit(-1)},
    }
    changes = (
        merge_periods(history, "emp_id")
        .join(db.read(EMPLOYEE), "emp_id")
        .select("dept_id", stack_labelled_rows("event", events))
        .groupBy("dept_id", "month")
        .agg(F.sum("step").alias("change"))
    )

    months = history.agg(
        F.sequence(*(month_number(agg("start_dt")) for agg in (F.min, F.max)))
    )
    month_spine = (
        db.read(DEPARTMENT)
        .withColumn("months", months.scalar())
        .select(
            "dept_id", "dept_nm", F.posexplode("months").alias("months_before", "month")
        )
    )
    change = or_zero("change")
    return month_spine.join(changes, ["dept_id", "month"], "left").select(
        F.col("dept_nm").alias("department"),
        month_end(F.col("month")).alias("month_end"),
        F.sum(change)
        .over(Window.partitionBy("dept_id").orderBy("month"))
        .alias("headcount"),
        F.when(F.col("months_before") > 0, change).alias("net_change"),
    )


def yearly_hires_and_leavers(spark: SparkSession, folder: str) -> DataFrame:
    """Count hires and leavers per department and year, with the cumulative net change."""
    db = Database.open(spark, folder)
    events = {
        "hire": {"calendar_year": F.year("hire_dt")},
        "leave": {"calendar_year": F.year("left_on")},
    }
    is_hire = F.col("event") == "hire"
    counts = (
        summarize_employee_service(db)
        .select("dept_id", stack_labelled_rows("event", events))
        .dropna(subset=["calendar_year"])
        .groupBy("dept_id", "calendar_year")
        .agg(F.count_if(is_hire).alias("hires"), F.count_if(~is_hire).alias("leavers"))
    )
    cumulative_window = Window.partitionBy("dept_id").orderBy("calendar_year")
    return with_lookup_names(counts, db, DEPARTMENT).select(
        F.col("dept_nm").alias("department"),
        "calendar_year",
        "hires",
        "leavers",
        F.sum(F.col("hires") - F.col("leavers"))
        .over(cumulative_window)
        .alias("net_to_date"),
    )

"""Employee career reports: salary changes, title transitions, employment spells and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.periods import merge_periods
from crewledger.operators.running import (
    max_before,
    rows_before,
    with_running_aggregates,
)
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.sources.database import Database, read_table
from crewledger.tables import HISTORY, JOB_TITLE, MONEY_TOTAL_TYPE


def salary_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Number each employee's positions and compute the salary change from the previous one."""
    history = _with_previous_position(read_table(spark, folder, HISTORY), "salary")
    previous_salary = F.col("previous.salary")
    change = F.col("salary") - previous_salary
    return history.select(
        "history_id",
        "emp_id",
        "start_dt",
        "salary",
        (F.col("earlier_positions") + 1).alias("position_no"),
        previous_salary.alias("previous_salary"),
        F.datediff("start_dt", "previous.start_dt").alias("days_since_previous"),
        change.alias("salary_change"),
        F.try_divide(100 * change.cast("double"), previous_salary).alias("change_pct"),
    )


def title_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transitions between each pair of job titles and sum their salary changes."""
    db = Database.open(spark, folder)
    transitions = (
        _with_previous_position(db.read(HISTORY), "title_id", "salary")
        .filter(F.col("previous.title_id") != F.col("title_id"))
        .groupBy(
            F.col("previous.title_id").alias("from_title_id"),
            F.col("title_id").alias("to_title_id"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("emp_id").alias("employees"),
            F.sum(F.col("salary") - F.col("previous.salary")).alias("change"),
        )
    )
    titles = db.read(JOB_TITLE)
    return (
        transitions.join(
            titles.toDF("from_title_id", "from_title"), "from_title_id", "left"
        )
        .join(titles.toDF("to_title_id", "to_title"), "to_title_id", "left")
        .select(
            "from_title_id",
            "to_title_id",
            "from_title",
            "to_title",
            "moves",
            "employees",
            F.col("change").cast(MONEY_TOTAL_TYPE).alias("salary_change_total"),
        )
    )


def employment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each employee's periods into continuous spells; a second spell indicates a rehire."""
    return merge_periods(read_table(spark, folder, HISTORY), "emp_id").select(
        "emp_id",
        "spell_no",
        F.col("start_dt").alias("spell_start"),
        F.col("end_dt").alias("spell_end"),
        "periods",
        (F.datediff("end_dt", "start_dt") + 1).alias("service_days"),
    )


def record_retention_status(
    spark: SparkSession, folder: str, day: date = date(2024, 12, 31), years: int = 7
) -> DataFrame:
    """Return each employee's record retention status as of ``day``. Nothing is deleted."""
    retain_until = F.add_months("left_on", 12 * years)
    status = (
        F.when(F.col("periods") == 0, "no_history")
        .when(F.col("open_periods") > 0, "active")
        .when(retain_until >= F.lit(day), "retain")
        .otherwise("minimum_met")
    )
    return summarize_employee_service(Database.open(spark, folder)).select(
        "emp_id",
        "periods",
        status.alias("status"),
        "left_on",
        retain_until.alias("retain_until"),
    )


def _with_previous_position(history: DataFrame, *columns: str) -> DataFrame:
    """Add an ``earlier_positions`` count and a ``previous`` position struct with ``columns``."""
    order_columns = ["start_dt", "history_id"]
    return with_running_aggregates(
        history.select("emp_id", *order_columns, *columns),
        ["emp_id"],
        [F.col(name) for name in order_columns],
        {
            "earlier_positions": rows_before(),
            "previous": max_before(F.struct(*order_columns, *columns)),
        },
    )

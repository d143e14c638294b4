"""Workforce size and composition. Rows are aggregated by id before lookup names are joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import divide_and_round
from crewledger.functions.cleansing import period_status
from crewledger.operators.periods import is_open
from crewledger.plans.directory.positions import positions, with_lookup_names
from crewledger.plans.directory.views import DISPLAY_NAMES
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.runtime import freeze
from crewledger.sources.database import Database, read_table
from crewledger.spec import TableSpec
from crewledger.tables import (
    DEPARTMENT,
    EDUCATION,
    EMPLOYEE,
    HISTORY,
    JOB_TITLE,
    MONEY_TOTAL_TYPE,
    OFFICE,
)


def table_scan(
    spark: SparkSession, folder: str, table: str = EMPLOYEE.name
) -> DataFrame:
    """Return all rows and columns of a table, such as a lookup or quarantine table."""
    return read_table(spark, folder, table)


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees per department, including leavers, in descending order of count."""
    db = Database.open(spark, folder)
    counts = (
        db.read(EMPLOYEE).groupBy("dept_id").agg(F.count("*").alias("employee_count"))
    )
    return (
        with_lookup_names(counts, db, DEPARTMENT)
        .select(F.col("dept_nm").alias("department"), "employee_count")
        .orderBy(F.desc("employee_count"), "department")
    )


def department_workforce(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's current position count, workforce percentage and average salary."""
    db = Database.open(spark, folder)
    totals = (
        summarize_employee_service(db)
        .groupBy("dept_id")
        .agg(
            F.sum("open_periods").alias("headcount"),
            F.sum("open_salary").alias("salaries"),
        )
    )
    headcount = F.col("headcount")
    departments = freeze(
        with_lookup_names(totals.filter(headcount > 0), db, DEPARTMENT)
    )
    total_headcount = departments.agg(F.sum(headcount)).scalar()
    per_mille = divide_and_round(1000 * headcount, F.col("workforce"))
    return departments.withColumn("workforce", total_headcount).select(
        F.col("dept_nm").alias("department"),
        headcount,
        (per_mille.cast("decimal(4,0)") / 10)
        .cast("decimal(4,1)")
        .alias("workforce_pct"),
        divide_and_round(F.col("salaries"), headcount).alias("avg_salary"),
    )


def title_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time and current positions per job title."""
    counts = _compute_distribution(Database.open(spark, folder), JOB_TITLE)
    return counts.withColumnRenamed("title_nm", "job_title")


def location_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time and current positions, grouped by the employee's office."""
    return _compute_distribution(Database.open(spark, folder), OFFICE)


def position_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current and historical records in the job history."""
    record_type = period_status(F.col("end_dt"), closed_label="Historical").alias(
        "record_type"
    )
    history = read_table(spark, folder, HISTORY)
    return history.groupBy(record_type).agg(F.count("*").alias("row_count"))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the database in one row: row counts, hire date range and current salary stats."""
    db = Database.open(spark, folder)
    lookups = {
        "departments": DEPARTMENT,
        "job_titles": JOB_TITLE,
        "locations": OFFICE,
        "education_levels": EDUCATION,
    }
    hire_stats = db.read(EMPLOYEE).agg(
        F.struct(
            F.count("*").alias("employees"),
            F.min("hire_dt").alias("first_hire_dt"),
            F.max("hire_dt").alias("last_hire_dt"),
        )
    )
    current_salary = F.when(is_open(), F.col("salary"))
    history_stats = db.read(HISTORY).agg(
        F.count("*").alias("total_rows"),
        F.count("end_dt").alias("historical_rows"),
        F.min(current_salary).alias("min_salary"),
        F.max(current_salary).alias("max_salary"),
        divide_and_round(F.sum(current_salary), F.count(current_salary)).alias(
            "avg_salary"
        ),
    )
    return history_stats.withColumn("hires", hire_stats.scalar()).select(
        "hires.employees",
        "total_rows",
        "historical_rows",
        *(
            db.read(spec).agg(F.count("*")).scalar().alias(name)
            for name, spec in lookups.items()
        ),
        "hires.first_hire_dt",
        "hires.last_hire_dt",
        "min_salary",
        "max_salary",
        "avg_salary",
    )


def workforce_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current positions in a cube over department, office and education.

    ``rolled_up`` is the grouping id bitmask: 4 if department is aggregated away, 2 for location and
    1 for education. Each employee belongs to exactly one base group, so all measures are additive,
    including the distinct employee count.
    """
    db = Database.open(spark, folder)
    base_totals = (
        summarize_employee_service(db)
        .filter("open_periods > 0")
        .groupBy("dept_id", "location_id", "edu_id")
        .agg(
            F.sum("open_periods").alias("positions"),
            F.count("*").alias("employees"),
            F.sum("open_salary").alias("salaries"),
        )
    )
    dimensions = ["department", "location", "education_level"]
    return (
        with_lookup_names(base_totals, db, DEPARTMENT, OFFICE, EDUCATION)
        .withColumnsRenamed(DISPLAY_NAMES)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("positions").alias("positions"),
            F.sum("employees").alias("employees"),
            F.sum("salaries").cast(MONEY_TOTAL_TYPE).alias("salary_total"),
        )
        .select("rolled_up", *dimensions, "positions", "employees", "salary_total")
    )


def _compute_distribution(db: Database, lookup: TableSpec) -> DataFrame:
    """Count positions per lookup value, pre-aggregating history by employee to avoid join skew."""
    history_keys = [lookup.key] if lookup in HISTORY.parents else []
    measures = {"positions": F.count("*"), "current_positions": F.count_if(is_open())}
    counts = (
        db.read(HISTORY)
        .groupBy("emp_id", *history_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(db.read(EMPLOYEE), "emp_id")
        .groupBy(lookup.key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return db.read(lookup).join(counts, lookup.key).drop(lookup.key)

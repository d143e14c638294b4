"""Job history search by exact name, by a single name pattern, or by a table of patterns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import period_status
from crewledger.functions.patterns import matches_sql
from crewledger.operators.joins import join_salted
from crewledger.operators.matching import match_patterns, find_matching_patterns
from crewledger.plans.directory.positions import positions, with_lookup_names
from crewledger.runtime import freeze, materialize_for_broadcast
from crewledger.sources.database import Database
from crewledger.tables import DEPARTMENT, EMPLOYEE, HISTORY, JOB_TITLE, REQUESTS

# The name of the SQL search function, and the message prefix for a search with no results.
HISTORY_FUNCTION = "sp_get_employee_job_history"
NOT_FOUND_NOTICE = "No employee found matching name: "

# The view that the function queries, and the source columns that its caller must be able to read.
SEARCHED_VIEW = "vw_job_history"
SEARCHED_COLUMNS = {
    DEPARTMENT.name: DEPARTMENT.columns,
    JOB_TITLE.name: JOB_TITLE.columns,
    EMPLOYEE.name: ["emp_id", "emp_nm", "manager_nm", "dept_id"],
    HISTORY.name: ["emp_id", "title_id", "start_dt", "end_dt"],
}

_log = logging.getLogger(__name__)


def get_history_with_names(
    db: Database, employees_df: DataFrame, *leading_columns: str
) -> DataFrame:
    """Return the employees' job history in the search result layout, ``leading_columns`` first."""
    return positions(
        db, DEPARTMENT, JOB_TITLE, with_salary=False, employees=employees_df
    ).select(
        *leading_columns,
        F.col("emp_nm").alias("employee_name"),
        F.col("title_nm").alias("job_title"),
        F.col("dept_nm").alias("department"),
        F.col("manager_nm").alias("manager_name"),
        F.col("start_dt").alias("start_date"),
        F.col("end_dt").alias("end_date"),
        period_status(F.col("end_dt")).alias("position_status"),
    )


def find_history_by_name(db: Database, pattern: str) -> DataFrame:
    """Return the job history of employees whose name matches a pattern, sorted by start date."""
    employees_df = db.read(EMPLOYEE).withColumn(
        "pattern", F.lit(pattern).cast("string")
    )
    return _get_sorted_history(
        db, employees_df.filter(F.expr(matches_sql("emp_nm", "pattern")))
    )


def search_history(db: Database, patterns_df: DataFrame) -> DataFrame:
    """Return the matching job history for each distinct ``pattern``."""
    employees_df = db.read(EMPLOYEE)
    matches_df = freeze(match_patterns(patterns_df, "pattern", employees_df, "emp_nm"))
    matched_employees_df = materialize_for_broadcast(
        join_salted(employees_df, matches_df, ["emp_nm"], "inner", row_id="emp_id")
    )
    return get_history_with_names(db, matched_employees_df, "pattern", "history_id")


def find_unmatched_patterns(db: Database, patterns_df: DataFrame) -> DataFrame:
    """Return each distinct ``pattern`` that matches no job history, with a not-found ``notice``."""
    patterns_df = patterns_df.select("pattern").dropna().distinct()
    history_emp_ids_df = (
        with_lookup_names(db.read(HISTORY), db, JOB_TITLE).select("emp_id").distinct()
    )
    searchable_df = with_lookup_names(db.read(EMPLOYEE), db, DEPARTMENT).join(
        history_emp_ids_df, "emp_id"
    )
    matched_df = find_matching_patterns(patterns_df, "pattern", searchable_df, "emp_nm")
    unmatched_df = patterns_df.join(matched_df, "pattern", "left_anti")
    return unmatched_df.withColumn(
        "notice", F.concat(F.lit(NOT_FOUND_NOTICE), "pattern")
    )


def register_history_function(db: Database) -> None:
    """Offer ``sp_get_employee_job_history(pattern)`` to SQL users. It follows the database."""
    db.follow(HISTORY_FUNCTION, define_history_function)


def define_history_function(db: Database) -> None:
    """Create the SQL history function for a single database version."""
    # The tie breaker salts the sort key, so rows with the same start date can span partitions.
    history_df = get_history_with_names(db, db.read(EMPLOYEE), "history_id")
    salted_df = history_df.withColumn(
        "tie_breaker", F.hash("history_id") % 2**16
    ).drop("history_id")
    salted_df.createOrReplaceTempView(SEARCHED_VIEW)
    db.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {HISTORY_FUNCTION}(name_pattern STRING)
        RETURNS TABLE
        RETURN SELECT * EXCEPT (tie_breaker) FROM {SEARCHED_VIEW}
               WHERE {matches_sql("employee_name", "name_pattern")}
               ORDER BY start_date, tie_breaker
        """)


def call_history_function(spark: SparkSession, pattern: str) -> DataFrame:
    """Call the session's history function, and log a warning if it returns no rows."""
    result_df = spark.sql(
        f"SELECT * FROM {HISTORY_FUNCTION}(:pattern)", {"pattern": pattern}
    )
    if result_df.isEmpty():
        _log.warning("%s%s", NOT_FOUND_NOTICE, pattern)
    return result_df


def job_history_by_name(
    spark: SparkSession, folder: str, name: str = "Orvella Quindemar"
) -> DataFrame:
    """Return current and past positions of employees with this exact name, sorted by start date."""
    db = Database.open(spark, folder)
    return _get_sorted_history(
        db, db.read(EMPLOYEE).filter(F.col("emp_nm") == name)
    ).withColumnsRenamed(
        {"manager_name": "manager_nm", "start_date": "start_dt", "end_date": "end_dt"}
    )


def job_history_function(
    spark: SparkSession, folder: str, pattern: str = "%quindemar%"
) -> DataFrame:
    """Register the SQL history function, and return the job history matching a name pattern."""
    db = Database.open(spark, folder)
    register_history_function(db)
    return find_history_by_name(db, pattern)


def job_history_batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run all logged name searches as a single batch."""
    db = Database.open(spark, folder)
    return search_history(db, _read_logged_patterns(db))


def job_history_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """List the logged name searches that have no results, each with a not-found notice."""
    db = Database.open(spark, folder)
    return find_unmatched_patterns(db, _read_logged_patterns(db))


def _get_sorted_history(db: Database, employees_df: DataFrame) -> DataFrame:
    """Return sorted job history. Few employees usually match, so the join avoids a shuffle."""
    history_df = get_history_with_names(
        db, materialize_for_broadcast(employees_df), "history_id"
    )
    return history_df.orderBy("start_date", "history_id").drop("history_id")


def _read_logged_patterns(db: Database) -> DataFrame:
    return db.read(REQUESTS).select(F.col("name_pattern").alias("pattern")).dropna()

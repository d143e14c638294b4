"""Salary reports: top earners, peer comparisons, annual cost, trends and pay bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.functions.calendar import year_start, years_between
from crewledger.operators.joins import join_salted
from crewledger.operators.periods import is_open
from crewledger.operators.ranking import get_top_values, compute_rank_stats
from crewledger.plans.directory.positions import positions, with_lookup_names
from crewledger.runtime import freeze
from crewledger.sources.database import Database, read_table
from crewledger.tables import DEPARTMENT, HISTORY, JOB_TITLE

_BAND_PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_BAND_ACCURACY = 1_000
_TREND_ORIGIN = date(2020, 1, 1)


def top_earners_by_department(
    spark: SparkSession, folder: str, ranks: int = 10
) -> DataFrame:
    """Return the highest-paid current positions per department, including ties at the cutoff."""
    current = positions(
        Database.open(spark, folder), DEPARTMENT, JOB_TITLE, current=True
    )
    top_salaries = freeze(get_top_values(current, "dept_id", "salary", ranks))
    # The semi-join is pushed down to the history scan, so only candidates are rejoined to employees.
    candidates = current.join(top_salaries.select("salary"), "salary", "left_semi")
    return candidates.join(top_salaries, ["dept_id", "salary"]).select(
        "history_id",
        F.col("dept_nm").alias("department"),
        F.col("rank").alias("salary_rank"),
        "emp_id",
        "emp_nm",
        F.col("title_nm").alias("job_title"),
        "salary",
    )


def salary_standing_in_title(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each current salary's percent rank and ratio to the exact median within its title."""
    current = read_table(spark, folder, HISTORY).filter(is_open())
    rank_stats = compute_rank_stats(current, "title_id", "salary")
    return join_salted(
        current, rank_stats, ["title_id", "salary"], "inner", "history_id"
    ).select(
        "history_id",
        "emp_id",
        "title_id",
        "salary",
        F.col("group_rows").alias("peers"),
        F.col("median").alias("title_median"),
        F.try_divide("salary", "median").alias("median_ratio"),
        or_zero(F.try_divide("rows_below", F.col("group_rows") - 1)).alias(
            "share_below"
        ),
    )


def salary_cost_by_year(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Sum annual salaries per department and year, prorated by days held before ``cutoff``.

    A position's end date is exclusive, because the next position often starts on the same day.
    """
    db = Database.open(spark, folder)
    start = F.col("start_dt")
    end = F.least("end_dt", F.lit(cutoff))
    year = F.col("calendar_year")
    days = F.datediff(
        F.least(end, year_start(year + 1)), F.greatest(start, year_start(year))
    )
    totals = (
        positions(db)
        .filter(start < end)
        .withColumn(
            "calendar_year", F.explode(F.sequence(F.year(start), F.year(end - 1)))
        )
        .groupBy("dept_id", year)
        .agg(
            F.count("*").alias("positions"),
            F.sum(days).alias("position_days"),
            F.sum(F.col("salary") * days).cast("double").alias("salary_days"),
        )
    )
    days_in_year = F.datediff(year_start(year + 1), year_start(year))
    return with_lookup_names(totals, db, DEPARTMENT).select(
        F.col("dept_nm").alias("department"),
        year,
        "positions",
        "position_days",
        (F.col("salary_days") / days_in_year).alias("salary_cost"),
    )


def salary_trend_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of salary on start date, in years, for each job title."""
    db = Database.open(spark, folder)
    x = years_between(F.lit(_TREND_ORIGIN), F.col("start_dt"))
    y = F.col("salary").cast("double")
    dates_vary, salaries_vary = (
        F.min(name) < F.max(name) for name in ("start_dt", "salary")
    )
    regressions = (
        db.read(HISTORY)
        .groupBy("title_id")
        .agg(
            F.count("*").alias("positions"),
            F.when(dates_vary, F.regr_slope(y, x)).alias("yearly_change"),
            F.when(dates_vary, F.regr_intercept(y, x)).alias("salary_at_2020"),
            F.when(dates_vary & salaries_vary, F.regr_r2(y, x)).alias("r_squared"),
        )
    )
    return _with_title_names(regressions, db)


def approx_salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each title's pay band, from the 10th to the 90th percentile of current salaries."""
    db = Database.open(spark, folder)
    percentiles = F.percentile_approx(
        "salary", [p / 100 for p in _BAND_PERCENTILES], _BAND_ACCURACY
    )
    bands = (
        db.read(HISTORY)
        .filter(is_open())
        .groupBy("title_id")
        .agg(
            F.count("*").alias("positions"),
            *(percentiles[i].alias(f"p{p}") for i, p in enumerate(_BAND_PERCENTILES)),
        )
    )
    return _with_title_names(bands, db)


def _with_title_names(title_stats: DataFrame, db: Database) -> DataFrame:
    joined = db.read(JOB_TITLE).join(title_stats, "title_id").drop("title_id")
    return joined.withColumnRenamed("title_nm", "job_title")

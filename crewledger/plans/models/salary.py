"""Predict a position's salary from title, start date, department, office and education level.

Pay effects are multiplicative (a base per title, an office premium and annual growth), so the
model is a linear regression on log salary. It is fitted twice: the second fit downweights outliers
from the first to near zero, so that data entry errors don't bias it. Each fit scans the positions
once.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.calendar import years_between
from crewledger.plans.directory.positions import positions
from crewledger.plans.models.learning import (
    to_category,
    fit_encoder,
    linear_score_expr,
    publish_report,
)
from crewledger.runtime import freeze
from crewledger.sources.database import Database

SALARY_REPORT = "salary_model_report"

_CATEGORICAL_FEATURES = ("title_id", "dept_id", "location_id", "edu_id")
# Just enough regularization to put the baseline in the intercept, which unseen categories get.
_RIDGE_PENALTY = 1e-4
# A salary that is off by more than a factor of e is treated as a data entry error.
_OUTLIER_LOG_ERROR = 1.0
_OUTLIER_WEIGHT = 1e-6
# Keeps predictions finite for start dates in the far future.
_LOG_SALARY_LIMIT = 50.0


def salary_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = date(2023, 1, 1),
) -> DataFrame:
    """Predict salaries for positions starting on or after ``since``, training on earlier ones.

    ``salary_model_report`` compares the model's error against a per-title median baseline.
    """
    is_train = F.col("years") < 0
    paid_positions = freeze(
        positions(Database.open(spark, folder))
        .filter("salary > 0")
        .select(
            "history_id",
            "emp_id",
            "salary",
            years_between(F.lit(since), F.col("start_dt")).alias("years"),
            *(to_category(name).alias(name) for name in _CATEGORICAL_FEATURES),
        )
    )
    train_df = paid_positions.filter(is_train)
    test_df = paid_positions.filter(~is_train)
    if train_df.isEmpty():
        scored = test_df.withColumn("expected_salary", F.lit(None).cast("double"))
    else:
        scored = test_df.withColumn("expected_salary", _fit_expected_salary(train_df))
    publish_report(SALARY_REPORT, _build_error_report(train_df, scored), output)
    return scored.select("history_id", "emp_id", "salary", "expected_salary")


def _fit_expected_salary(train_df: DataFrame) -> Column:
    is_outlier = (
        F.abs(F.log("salary") - _fit_log_salary(train_df, F.lit(1.0)))
        > _OUTLIER_LOG_ERROR
    )
    log_salary = _fit_log_salary(
        train_df, F.when(is_outlier, _OUTLIER_WEIGHT).otherwise(1.0)
    )
    limit = F.lit(_LOG_SALARY_LIMIT)
    return F.exp(F.greatest(F.least(log_salary, limit), -limit))


def _fit_log_salary(train_df: DataFrame, weight: Column) -> Column:
    """Fit on the means per category combination and year, which bounds the training set size."""
    grouped = freeze(
        train_df.withColumn("weight", weight)
        .groupBy(*_CATEGORICAL_FEATURES, F.floor("years").alias("year"), "weight")
        .agg(
            F.avg(F.log("salary")).alias("label"),
            F.avg("years").alias("years"),
            F.sum("weight").alias("total_weight"),
        )
    )
    encoder = fit_encoder(grouped, _CATEGORICAL_FEATURES, ["years"])
    regression = LinearRegression(regParam=_RIDGE_PENALTY, weightCol="total_weight")
    return linear_score_expr(encoder, regression.fit(encoder.transform(grouped)))


def _build_error_report(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute model and baseline median absolute errors, approximated to a 0.01% rank error."""
    salary = F.col("salary").cast("double")
    median = F.percentile_approx(salary, 0.5)
    title_medians = train_df.groupBy("title_id").agg(median.alias("title_median"))
    with_baseline = scored.join(title_medians, "title_id", "left").withColumn(
        "baseline", F.coalesce("title_median", train_df.agg(median).scalar())
    )
    return with_baseline.agg(
        F.count("*").alias("scored_rows"),
        F.percentile_approx(F.abs(salary - F.col("expected_salary")), 0.5).alias(
            "model_error"
        ),
        F.percentile_approx(F.abs(salary - F.col("baseline")), 0.5).alias(
            "baseline_error"
        ),
    )

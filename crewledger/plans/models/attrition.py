"""Predict employee attrition over a multi-year horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.calendar import years_between
from crewledger.operators.periods import covers_date
from crewledger.operators.running import sum_before, with_running_aggregates
from crewledger.plans.models.learning import (
    to_category,
    estimate_probability,
    publish_report,
)
from crewledger.runtime import freeze
from crewledger.sources.database import Database
from crewledger.tables import EMPLOYEE, HISTORY

ATTRITION_REPORT = "attrition_model_report"

_FEATURE_COLUMNS = (
    "dept_id",
    "location_id",
    "edu_id",
    "years_served",
    "years_in_position",
    "positions",
)
# Feature caps: larger values add no predictive signal.
_LONG_SERVICE_YEARS = 12
_LONG_POSITION_YEARS = 4
_MANY_POSITIONS = 6
_REGULARIZATION = 10.0


def attrition_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: date = date(2022, 12, 31),
    years: int = 2,
) -> DataFrame:
    """Estimate the risk that each employee active on ``day`` has left ``years`` years later.

    The model is trained on a window of the same length ending on ``day`` to avoid data leakage.
    ``has_left`` holds the actual outcome, and evaluation metrics are written to
    ``attrition_model_report``.
    """
    db = Database.open(spark, folder)
    as_of = F.lit(day)
    train_df = _build_cohort(db, F.add_months(as_of, -12 * years), as_of)
    test_df = _build_cohort(db, as_of, F.add_months(as_of, 12 * years))
    scored = estimate_probability(
        train_df, "has_left", test_df, _FEATURE_COLUMNS, _REGULARIZATION
    )
    risk_scores = freeze(
        scored.select("emp_id", "has_left", F.col("probability").alias("risk"))
    )
    publish_report(ATTRITION_REPORT, evaluate_risk_scores(risk_scores), output)
    return risk_scores


def evaluate_risk_scores(risk_scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (ties count as half), mean risk and observed attrition rate."""
    positives = F.col("leavers")
    negatives = F.col("stayers")
    counts_by_score = freeze(
        risk_scores.groupBy("risk").agg(
            F.count_if("has_left").cast("double").alias("leavers"),
            F.count_if(~F.col("has_left")).cast("double").alias("stayers"),
        )
    )
    ranked = with_running_aggregates(
        counts_by_score, [], [F.col("risk")], {"safer": sum_before(negatives)}
    )
    concordant_pairs = F.sum(positives * (F.col("safer") + negatives / 2))
    employee_count = F.sum(positives + negatives)
    return ranked.agg(
        employee_count.cast("long").alias("employees"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        F.try_divide(
            F.sum(F.col("risk") * (positives + negatives)), employee_count
        ).alias("mean_risk"),
        F.try_divide(F.sum(positives), employee_count).alias("share_left"),
    )


def _build_cohort(db: Database, as_of: Column, label_date: Column) -> DataFrame:
    """Build point-in-time features for employees active on ``as_of``, labeled at ``label_date``.

    Tenure is measured from the first period, because a rehire overwrites the stored hire date.
    """
    known_start = F.when(F.col("start_dt") <= as_of, F.col("start_dt"))

    def whole_years_since(start: Column, max_years: int) -> Column:
        return F.least(F.floor(years_between(start, as_of)), F.lit(max_years))

    history_features = (
        db.read(HISTORY)
        .groupBy("emp_id")
        .agg(
            F.bool_or(covers_date(as_of)).alias("in_post"),
            (~F.bool_or(covers_date(label_date))).alias("has_left"),
            whole_years_since(F.min(known_start), _LONG_SERVICE_YEARS).alias(
                "years_served"
            ),
            whole_years_since(F.max(known_start), _LONG_POSITION_YEARS).alias(
                "years_in_position"
            ),
            F.least(F.count(known_start), F.lit(_MANY_POSITIONS)).alias("positions"),
        )
    )
    cohort = history_features.filter("in_post").join(db.read(EMPLOYEE), "emp_id")
    return cohort.select(
        "emp_id",
        "has_left",
        *(to_category(name).alias(name) for name in _FEATURE_COLUMNS)
    )

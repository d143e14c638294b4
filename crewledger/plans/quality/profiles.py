"""Profile staging data to size a load and find values that need cleansing first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.dedupe import get_mode_by_key
from crewledger.operators.frames import stack_labelled_rows, union_all
from crewledger.operators.matching import find_closest_match
from crewledger.operators.sketches import estimate_distinct_counts, find_frequent_values
from crewledger.plans.staging.rules import LOOKUP_SOURCE_COLUMNS
from crewledger.runtime import freeze
from crewledger.sources.database import Database, read_table
from crewledger.tables import OFFICE, STAGING

# Normalization stores each dependent column once per value of its determinant.
_FUNCTIONAL_DEPENDENCIES = {
    "city": "location",
    "state": "location",
    "emp_nm": "emp_id",
    "email": "emp_id",
    "education_lvl": "emp_id",
}
_IDENTIFYING_COLUMNS = ("emp_id", "emp_nm", "email", "manager")


def check_functional_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged offices with multiple cities or states, and ids with conflicting attributes."""

    def normalize_column(name: str) -> Column:
        return F.col(name) if name in ("emp_id", "state") else F.trim(name)

    pairs = {
        dependent: {
            "determinant": F.lit(determinant),
            "determinant_value": normalize_column(determinant),
            "usual_value": normalize_column(dependent),
        }
        for dependent, determinant in _FUNCTIONAL_DEPENDENCIES.items()
    }
    keys = ["determinant", "dependent", "determinant_value"]
    unpivoted = (
        read_table(spark, folder, STAGING)
        .select(stack_labelled_rows("dependent", pairs))
        .dropna()
    )
    return (
        get_mode_by_key(unpivoted, keys, ["usual_value"])
        .filter("variants > 1")
        .select(
            *keys,
            F.col("variants").alias("distinct_values"),
            "usual_value",
            (F.col("all_rows") - F.col("usual_rows")).alias("deviating_rows"),
        )
    )


def suggest_spelling_fixes(
    spark: SparkSession, folder: str, max_distance: int = 2
) -> DataFrame:
    """List staged values missing from the lookup tables, with the closest fuzzy match, if any."""
    db = Database.open(spark, folder)
    lookups = {
        column: (spec, spec.unique[0]) for spec, column in LOOKUP_SOURCE_COLUMNS.items()
    }
    lookups["city"] = (OFFICE, "city")
    lookup_values = union_all(
        db.read(spec).select(
            F.lit(column).alias("column_name"), F.col(lookup_col).alias("suggestion")
        )
        for column, (spec, lookup_col) in lookups.items()
    )

    join_keys = ["column_name", "staged_value"]
    staged_values = {column: {"staged_value": F.trim(column)} for column in lookups}
    unmatched = freeze(
        db.read(STAGING)
        .select(stack_labelled_rows("column_name", staged_values))
        .dropna()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
        .join(lookup_values.toDF(*join_keys), join_keys, "left_anti")
    )
    closest_matches = find_closest_match(
        unmatched,
        "staged_value",
        lookup_values,
        "suggestion",
        "column_name",
        max_distance,
    )
    return unmatched.join(closest_matches, join_keys, "left")


def approx_staging_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each staging column to identify lookup table candidates."""
    return estimate_distinct_counts(read_table(spark, folder, STAGING), STAGING.columns)


def approx_frequent_values(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find likely placeholders: values that occur too frequently in identifying columns.

    Includes every value in at least ``share`` of the rows, and none below half that frequency.
    """
    staging = read_table(spark, folder, STAGING)
    frequent = find_frequent_values(
        staging, _IDENTIFYING_COLUMNS, share, tolerance=share / 2
    )
    return frequent.withColumnRenamed("value", "staged_value")

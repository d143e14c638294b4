"""Duplicate detection for staged positions and for employees recorded under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import normalize_for_matching
from crewledger.operators.frames import stack_labelled_rows
from crewledger.operators.graphs import connected_components
from crewledger.operators.joins import join_salted
from crewledger.sources.database import read_table
from crewledger.tables import EMPLOYEE, STAGING


def find_repeated_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate staged positions and classify them as exact copies or conflicting versions."""
    version_count = F.count("*")
    return (
        read_table(spark, folder, STAGING)
        .dropna(subset=["emp_id", "job_title", "start_dt"])
        .groupBy(*STAGING.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("emp_id", F.trim("job_title").alias("job_title"), "start_dt")
        .agg(
            F.sum("copies").alias("row_count"),
            version_count.alias("versions"),
            F.when(version_count == 1, "copy").otherwise("conflict").alias("kind"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
        .filter("row_count > 1")
    )


def duplicate_person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster employees transitively linked by the same email, or the same name and hire date.

    Matching ignores case and spaces. Employees who share a match key are linked to the smallest id
    in the group rather than pairwise, so a mailbox shared by n people produces only n edges.
    """
    match_rules = {
        "email": {
            "text": normalize_for_matching(F.col("email")),
            "day": F.lit(None).cast("date"),
        },
        "name_and_hire": {
            "text": normalize_for_matching(F.col("emp_nm")),
            "day": F.col("hire_dt"),
        },
    }
    key_cols = ["kind", "text", "day"]
    match_keys = (
        read_table(spark, folder, EMPLOYEE)
        .select("emp_id", stack_labelled_rows("kind", match_rules))
        .dropna(subset=["text"])
        .select("emp_id", F.struct(*key_cols).alias("trait"))
    )
    duplicate_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("emp_id").alias("first_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_salted(match_keys, duplicate_keys, ["trait"], "inner").select(
        "emp_id", "first_id"
    )

    clusters = connected_components(edges).toDF("emp_id", "cluster_id")
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    result = join_salted(clusters, cluster_sizes, ["cluster_id"], "inner")
    return result.select("emp_id", "cluster_id", "cluster_size")

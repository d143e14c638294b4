"""Audit read access to salary data, including access inherited through roles and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.graphs import find_nearest_source
from crewledger.plans.access.grants import (
    GRANT,
    MEMBER,
    REVOKE,
    SALARY_COLUMNS,
    SELECT,
    get_active_grants,
    expand_to_catalog_columns,
)
from crewledger.sources.database import Database
from crewledger.tables import CATALOG, GRANT_LOG


def get_active_memberships(grant_log_df: DataFrame) -> DataFrame:
    """Return the ``role_name`` and ``grantee`` pairs whose latest membership entry is a grant."""
    is_membership = (F.col("privilege_type") == MEMBER) & F.col("role_name").isNotNull()
    return (
        grant_log_df.filter(is_membership & F.col("action").isin(GRANT, REVOKE))
        .groupBy("role_name", "grantee")
        .agg(F.max_by(F.col("action") == GRANT, "seq").alias("belongs"))
        .filter("belongs")
        .drop("belongs")
    )


def salary_exposure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find all grantees who can read salary, directly or through roles nested to any depth.

    ``granted_to`` is the nearest direct grantee and ``hops`` is its distance in the membership
    graph. Revoking a privilege from a member doesn't block access inherited from a role.
    """
    db = Database.open(spark, folder)
    grant_log_df = db.read(GRANT_LOG)
    salary_columns_df = db.read(CATALOG).filter(
        F.col("column_name").isin(*SALARY_COLUMNS)
    )
    select_grants_df = get_active_grants(
        grant_log_df.filter(F.col("privilege_type") == SELECT)
    )
    salary_grants_df = expand_to_catalog_columns(
        select_grants_df, salary_columns_df
    ).withColumnRenamed("grantee", "node")
    exposure_df = find_nearest_source(
        salary_grants_df,
        get_active_memberships(grant_log_df).toDF("tail", "head"),
        "table_name",
    )
    return exposure_df.toDF("grantee", "table_name", "hops", "granted_to")

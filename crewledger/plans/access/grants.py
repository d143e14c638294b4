"""Resolve the ordered log of grants and revokes into the currently active privileges.

A null column name means the whole table. A revoke cancels earlier grants but never blocks later ones.
A table revoke also cancels column grants, but a column revoke doesn't narrow a table grant.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.joins import join_salted
from crewledger.sources.database import Database, read_table
from crewledger.tables import CATALOG, GRANT_LOG

GRANT, REVOKE = "GRANT", "REVOKE"
SELECT, MEMBER = "SELECT", "MEMBER"
SCOPE_KEY = ["grantee", "table_name", "privilege_type"]

# Column names used for salary across tables and views.
SALARY_COLUMNS = ("salary", "SALARY")

TABLE_OPERATIONS = [SELECT, "INSERT", "UPDATE", "DELETE"]
_COLUMN_OPERATIONS = [SELECT, "INSERT", "UPDATE", "REFERENCES"]


def get_active_grants(grant_log_df: DataFrame) -> DataFrame:
    """Return each scope and ``column_name`` that has an active grant.

    If ``revoked_seq`` is not null, grants up to that sequence number were revoked. The log is
    pre-aggregated to one row per scope and column, so a table's column count bounds the window size.
    """
    action, seq = F.col("action"), F.col("seq")
    table_revoke_seq = F.max(
        F.when(F.col("column_name").isNull(), F.col("last_revoke"))
    )
    return (
        grant_log_df.filter(F.col("table_name").isNotNull())
        .groupBy(*SCOPE_KEY, "column_name")
        .agg(
            F.max(F.when(action == GRANT, seq)).alias("last_grant"),
            F.max(F.when(action == REVOKE, seq)).alias("last_revoke"),
        )
        .withColumn(
            "revoked_seq",
            F.greatest(
                "last_revoke", table_revoke_seq.over(Window.partitionBy(*SCOPE_KEY))
            ),
        )
        .filter(is_grant_active(F.col("last_grant"), F.col("revoked_seq")))
        .select(*SCOPE_KEY, "column_name", "revoked_seq")
    )


def is_grant_active(grant_seq: Column, revoke_seq: Column) -> Column:
    """Return whether a grant exists with no later revoke. The result is never null."""
    return grant_seq.isNotNull() & (revoke_seq.isNull() | (grant_seq > revoke_seq))


def expand_to_catalog_columns(
    entries_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Expand each entry into one row per ``catalog_column`` that it applies to."""
    columns_df = catalog_df.select(
        "table_name", F.col("column_name").alias("catalog_column")
    )
    entry_column = F.col("column_name")
    return entries_df.join(columns_df, "table_name").filter(
        entry_column.isNull() | (entry_column == F.col("catalog_column"))
    )


def count_table_columns(catalog_df: DataFrame) -> DataFrame:
    """Return each catalog table's column count as ``total_columns``."""
    return catalog_df.groupBy("table_name").agg(F.count("*").alias("total_columns"))


def coverage(db: Database) -> DataFrame:
    """Return each scope's accessible catalog columns and its table's ``total_columns``.

    The size of the ``open_columns`` array is bounded by the table's column count.
    """
    catalog_df = db.read(CATALOG)
    return (
        expand_to_catalog_columns(get_active_grants(db.read(GRANT_LOG)), catalog_df)
        .groupBy(*SCOPE_KEY)
        .agg(F.collect_set("catalog_column").alias("open_columns"))
        .join(count_table_columns(catalog_df), "table_name")
    )


def effective_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return active table and column grants, each with its earliest unrevoked sequence number."""
    grant_log_df = read_table(spark, folder, GRANT_LOG)
    # A struct join key compares its fields null-safely, so table grants (null column_name) match too.
    join_key = F.struct("grantee", "table_name", "column_name", "privilege_type").alias(
        "target"
    )
    grants_df = grant_log_df.filter(
        (F.col("action") == GRANT) & F.col("table_name").isNotNull()
    )
    active_grants_df = get_active_grants(grant_log_df).select(join_key, "revoked_seq")
    return (
        join_salted(
            grants_df.select(join_key, "seq"), active_grants_df, ["target"], "inner"
        )
        .filter(is_grant_active(F.col("seq"), F.col("revoked_seq")))
        .groupBy("target")
        .agg(F.min("seq").alias("granted_seq"))
        .select("target.*", "granted_seq")
    )


def column_privileges(
    spark: SparkSession, folder: str, grantee: str | None = None
) -> DataFrame:
    """List column privileges for one or all grantees, expanding table grants to every column."""
    privileges_df = (
        coverage(Database.open(spark, folder))
        .filter(
            F.col("privilege_type").isin(_COLUMN_OPERATIONS) & _matches_grantee(grantee)
        )
        .withColumn("column_name", F.explode("open_columns"))
        .select("grantee", "table_name", "column_name", "privilege_type")
    )
    return privileges_df.orderBy(*privileges_df.columns)


def table_privileges(
    spark: SparkSession, folder: str, grantee: str | None = None
) -> DataFrame:
    """List table-level privileges for one or all grantees, excluding column grants."""
    db = Database.open(spark, folder)
    table_log_df = db.read(GRANT_LOG).filter(
        F.col("column_name").isNull() & _matches_grantee(grantee)
    )
    in_catalog_df = table_log_df.join(db.read(CATALOG), "table_name", "left_semi")
    return get_active_grants(in_catalog_df).select(*SCOPE_KEY).orderBy(*SCOPE_KEY)


def access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all, some or no columns are accessible per grantee, table and operation."""
    db = Database.open(spark, folder)
    # The collected list has one element per table in the schema, regardless of data volume.
    tables_df = count_table_columns(db.read(CATALOG)).agg(F.collect_list(F.struct("*")))
    all_scopes_df = (
        db.read(GRANT_LOG)
        .select("grantee")
        .distinct()
        .withColumn("tables", tables_df.scalar())
        .select("grantee", F.inline("tables"))
        .withColumn("privilege_type", F.explode(F.lit(TABLE_OPERATIONS)))
    )
    counts_df = coverage(db).select(
        *SCOPE_KEY, F.size("open_columns").cast("long").alias("granted")
    )
    granted_count = or_zero("granted")
    access_level = F.when(granted_count == 0, "none").when(
        granted_count == F.col("total_columns"), "all"
    )
    return all_scopes_df.join(counts_df, SCOPE_KEY, "left").select(
        *SCOPE_KEY,
        granted_count.alias("granted_columns"),
        "total_columns",
        access_level.otherwise("some").alias("access_level"),
    )


def _matches_grantee(grantee: str | None) -> Column:
    return F.lit(True) if grantee is None else F.col("grantee") == grantee

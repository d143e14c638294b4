"""Reporting hierarchy. Managers are stored by name, so links may be unmatched, ambiguous or cyclic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.graphs import find_roots, roll_up
from crewledger.operators.joins import join_salted
from crewledger.plans.reports.service import summarize_employee_service
from crewledger.runtime import freeze
from crewledger.sources.database import Database, read_table
from crewledger.tables import EMPLOYEE, MONEY_TOTAL_TYPE


def resolve_manager_ids(employees: DataFrame) -> DataFrame:
    """Map each ``emp_id`` to a ``manager_id`` if exactly one employee matches the manager name.

    ``link`` is ``resolved`` or the failure reason: ``missing``, ``unknown`` or ``ambiguous``.
    """
    match_count = F.col("namesakes")
    link_status = (
        F.when(F.col("manager_nm").isNull(), "missing")
        .when(match_count.isNull(), "unknown")
        .when(match_count > 1, "ambiguous")
        .otherwise("resolved")
    )
    joined = join_salted(
        employees.select("emp_id", "manager_nm"),
        _aggregate_by_name(employees),
        ["manager_nm"],
    )
    manager_id = F.when(match_count == 1, F.col("named_id"))
    return joined.select(
        "emp_id", manager_id.alias("manager_id"), link_status.alias("link")
    )


def manager_span(spark: SparkSession, folder: str) -> DataFrame:
    """For each manager name, count the direct reports and the employees with that name."""
    db = Database.open(spark, folder)
    spans = (
        summarize_employee_service(db)
        .filter(F.col("manager_nm").isNotNull())
        .groupBy("manager_nm")
        .agg(
            F.count("*").alias("direct_reports"),
            F.count_if(F.col("open_periods") > 0).alias("current_reports"),
            F.count_distinct("dept_id").alias("departments"),
        )
    )
    return spans.join(
        _aggregate_by_name(db.read(EMPLOYEE)), "manager_nm", "left"
    ).select(*spans.columns, or_zero("namesakes").alias("matching_employees"))


def reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root and depth of each employee's reporting chain, and flag cycles."""
    links = freeze(resolve_manager_ids(read_table(spark, folder, EMPLOYEE)))
    chains = find_roots(links.toDF("node", "parent", "link")).toDF(
        *links.columns, "top_id", "depth"
    )
    return chains.withColumn("loops", F.col("top_id").isNull())


def organization_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount and current salaries over each manager's direct and indirect reports.

    Employees whose reporting chain has a cycle are excluded; leavers remain in the hierarchy.
    """
    db = Database.open(spark, folder)
    nodes = freeze(
        resolve_manager_ids(db.read(EMPLOYEE))
        .join(summarize_employee_service(db), "emp_id")
        .select(
            F.col("emp_id").alias("node"),
            F.col("manager_id").alias("parent"),
            "open_periods",
            "open_salary",
        )
    )
    # Seed each manager with the totals of their direct reports, so the roll-up only processes
    # managers and each result already excludes the manager's own values.
    team_totals = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("open_periods") > 0).alias("current_reports"),
        F.sum("open_salary").alias("salaries"),
    )
    managers = freeze(team_totals.join(nodes.select("node", "parent"), "node"))
    direct_counts = managers.select("node", F.col("reports").alias("direct_reports"))
    org_totals = roll_up(managers, ["reports", "current_reports", "salaries"])
    return org_totals.join(direct_counts, "node").select(
        F.col("node").alias("emp_id"),
        "direct_reports",
        F.col("reports").alias("all_reports"),
        (F.col("height") + 1).alias("levels_below"),
        "current_reports",
        F.col("salaries").cast(MONEY_TOTAL_TYPE).alias("current_salary_total"),
    )


def _aggregate_by_name(employees: DataFrame) -> DataFrame:
    """Aggregate employees to one row per name, so duplicate names can't cause join fan-out."""
    return employees.groupBy(F.col("emp_nm").alias("manager_nm")).agg(
        F.count("*").alias("namesakes"), F.min("emp_id").alias("named_id")
    )

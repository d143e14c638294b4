"""Point-in-time audit of logged changes against their authors' privileges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.constants import typed_literal
from crewledger.operators.graphs import propagate_periods
from crewledger.operators.running import max_before, with_running_aggregates
from crewledger.plans.access.grants import GRANT, MEMBER, REVOKE
from crewledger.plans.maintenance import change_log
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Database
from crewledger.tables import CHANGES, EMPLOYEE, GRANT_LOG, HISTORY, JOB_TITLE

# Table-level privileges required by each change type.
REQUIRED_PRIVILEGES = {
    change_log.TRANSFER: [f"UPDATE on {EMPLOYEE.name}"],
    change_log.END_EMPLOYMENT: [f"UPDATE on {HISTORY.name}"],
    change_log.NEW_POSITION: [f"INSERT on {HISTORY.name}", f"UPDATE on {HISTORY.name}"],
    change_log.ADD_TITLE: [f"INSERT on {JOB_TITLE.name}"],
    change_log.RENAME_TITLE: [f"UPDATE on {JOB_TITLE.name}"],
    change_log.DROP_TITLE: [f"DELETE on {JOB_TITLE.name}"],
}

_NEVER = 2**63 - 1


def audit_change_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each change's author held the required privileges at the time of the change.

    The ``verdict`` is ``own``, ``inherited`` (through roles nested to any depth), ``unauthorized``
    or ``unknown_action``. Grants are converted to effective periods and sorted into one timeline
    with the changes, which avoids joining each change to all of its author's grants.
    """
    db = Database.open(spark, folder)
    grant_log_df = db.read(GRANT_LOG).filter(F.col("action").isin(GRANT, REVOKE))
    audited_privileges = sorted(
        {name for names in REQUIRED_PRIVILEGES.values() for name in names}
    )
    table_log_df = (
        grant_log_df.filter(F.isnull("column_name"))
        .withColumn(
            "privilege", F.concat("privilege_type", F.lit(" on "), "table_name")
        )
        .filter(F.col("privilege").isin(audited_privileges))
    )
    membership_log_df = grant_log_df.filter(
        (F.col("privilege_type") == MEMBER) & F.isnotnull("role_name")
    )
    raw_changes_df = db.read(CHANGES).select(
        "change_id", "changed_by", "action", "changed_at"
    )
    direct_df, memberships_df, changes_df = run_concurrently(
        spark,
        [
            lambda: _get_effective_periods(table_log_df, ["grantee", "privilege"]),
            lambda: _get_effective_periods(membership_log_df, ["role_name", "grantee"]),
            lambda: freeze(raw_changes_df.distinct()),
        ],
    )
    direct_df = direct_df.withColumnRenamed("grantee", "node")
    inherited_df = propagate_periods(
        direct_df, memberships_df.toDF("tail", "head", "since", "until"), "privilege"
    )

    action_privileges = typed_literal(
        REQUIRED_PRIVILEGES, "map<string, array<string>>"
    )[F.col("action")]
    required_df = changes_df.select(
        F.col("changed_by").alias("node"),
        F.explode_outer(action_privileges).alias("privilege"),
        F.unix_micros("changed_at").alias("since"),
        "change_id",
        "action",
    )
    timeline_df = direct_df.withColumn("own_until", F.col("until"))
    for events_df in (freeze(inherited_df), required_df):
        timeline_df = timeline_df.unionByName(events_df, allowMissingColumns=True)
    # Grant periods have a null change_id, so they sort before changes with the same timestamp.
    order_by = [F.col("since"), F.asc_nulls_first("change_id")]
    expiry_aggs = {
        "own": max_before(F.col("own_until")),
        "any": max_before(F.col("until")),
    }
    with_expiry_df = with_running_aggregates(
        timeline_df, ["node", "privilege"], order_by, expiry_aggs
    )

    is_authorized = {
        name: F.bool_and((F.col(name) > F.col("since")).eqNullSafe(True))
        for name in expiry_aggs
    }
    verdict = (
        F.when(F.count("privilege") == 0, "unknown_action")
        .when(is_authorized["own"], "own")
        .when(is_authorized["any"], "inherited")
        .otherwise("unauthorized")
    )
    return (
        with_expiry_df.dropna(subset=["change_id"])
        .groupBy("change_id", F.col("node").alias("changed_by"), "action")
        .agg(verdict.alias("verdict"))
    )


def _get_effective_periods(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each grant's period, from its log time until any higher-``seq`` entry is logged."""
    events_df = entries_df.select(
        *keys, "seq", "action", F.unix_micros("logged_at").alias("since")
    )
    with_expiry_df = with_running_aggregates(
        events_df, keys, [F.desc("seq")], {"negated": max_before(-F.col("since"))}
    )
    periods_df = with_expiry_df.withColumn(
        "until", F.coalesce(-F.col("negated"), F.lit(_NEVER))
    )
    grants_df = periods_df.filter(
        (F.col("action") == GRANT) & (F.col("since") < F.col("until"))
    )
    return freeze(grants_df.select(*keys, "since", "until"))

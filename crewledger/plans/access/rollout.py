"""Bulk grant and revoke operations for any number of grantees."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.constants import typed_literal
from crewledger.operators.frames import create_literal_df
from crewledger.operators.numbering import add_row_numbers
from crewledger.plans.access.exposure import get_active_memberships
from crewledger.plans.access.grants import (
    GRANT,
    REVOKE,
    SALARY_COLUMNS,
    SELECT,
    get_active_grants,
    expand_to_catalog_columns,
)
from crewledger.plans.access.policy import STANDARD_ROLES, Privilege, read_privileges
from crewledger.plans.directory.views import FULL_VIEW
from crewledger.runtime import freeze
from crewledger.sources.database import Database, Draft, open_draft
from crewledger.tables import CATALOG, GRANT_LOG, HISTORY

STILL_READING_SALARY = "still_reading_salary"

_SALARY_REVOKES = [
    *read_privileges(FULL_VIEW),
    *read_privileges(HISTORY.name, ["salary"]),
]
_ENTRY_KEY = ["grantee", "table_name", "column_name"]
_STATEMENTS_SCHEMA = (
    "array<struct<action: string, privilege_type: string, table_name: string, "
    "column_name: string, role_name: string>>"
)

_log = logging.getLogger(__name__)


def change_access(
    draft: Draft,
    targets_df: DataFrame,
    grants: Sequence[Privilege],
    revokes: Sequence[Privilege],
) -> None:
    """Append the grants, then the revokes, to the grant log for each target ``grantee``."""
    statements = [
        {"action": action, **asdict(privilege)}
        for action, privileges in ((GRANT, grants), (REVOKE, revokes))
        for privilege in privileges
    ]
    grantees_df = targets_df.select("grantee").dropna().distinct()
    entries_df = add_row_numbers(grantees_df, "earlier", ["grantee"], after=-1).select(
        "*", F.posexplode(typed_literal(statements, _STATEMENTS_SCHEMA))
    )
    seq = (
        F.col("earlier") * len(statements)
        + F.col("pos")
        + draft.highest_id(GRANT_LOG)
        + 1
    )
    logged_at = F.current_timestamp().alias("logged_at")
    draft.append(
        GRANT_LOG, entries_df.select(seq.alias("seq"), logged_at, "grantee", "col.*")
    )


def apply_access_policy(
    spark: SparkSession, folder: str, output: str | None = None, role: str = "NoMgr"
) -> DataFrame:
    """Apply the salary policy to a role and its direct members, and return the privilege diff.

    Grants the non-manager read privileges and revokes the full view and the salary column. Each
    table and column privilege is marked ``added``, ``removed`` or ``kept``. A column-level revoke
    can't narrow a table-level grant, so ``still_reading_salary`` lists who needs further revokes.
    """
    draft = open_draft(spark, folder, output)
    members_df = get_active_memberships(
        draft.read(GRANT_LOG).filter(F.col("role_name") == role)
    ).select("grantee")
    targets_df = freeze(
        members_df.union(
            create_literal_df(spark, [{"grantee": role}], "grantee string")
        )
    )
    before_df = _list_target_access(draft, targets_df)
    change_access(draft, targets_df, STANDARD_ROLES["NoMgr"], _SALARY_REVOKES)
    after_df = freeze(_list_target_access(draft, targets_df))
    salary_access_df = after_df.filter(F.col("column_name").isin(*SALARY_COLUMNS))
    if count := draft.replace(STILL_READING_SALARY, salary_access_df).count():
        _log.warning(
            "%d grants still cover salary; see %s", count, STILL_READING_SALARY
        )
    draft.publish()

    combined_df = before_df.withColumn("outcome", F.lit("removed")).union(
        after_df.select("*", F.lit("added"))
    )
    outcome = F.when(F.count("*") == 2, "kept").otherwise(F.max("outcome"))
    return combined_df.groupBy(_ENTRY_KEY).agg(outcome.alias("outcome"))


def _list_target_access(db: Database, targets_df: DataFrame) -> DataFrame:
    """List each target's readable catalog columns, plus a null column per table-level grant."""
    read_grants_df = get_active_grants(
        db.read(GRANT_LOG).filter(F.col("privilege_type") == SELECT)
    )
    expanded_df = expand_to_catalog_columns(
        read_grants_df.join(targets_df, "grantee", "left_semi"), db.read(CATALOG)
    )
    column_name = F.explode(F.array("catalog_column", "column_name"))
    return (
        expanded_df.withColumn("column_name", column_name).select(_ENTRY_KEY).distinct()
    )

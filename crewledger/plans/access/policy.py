"""Grant and revoke operations, and the default catalog and roles for a new database."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from crewledger.operators.frames import create_literal_df
from crewledger.plans.access.grants import (
    GRANT,
    MEMBER,
    REVOKE,
    SELECT,
    TABLE_OPERATIONS,
)
from crewledger.plans.directory.views import PUBLIC_VIEW, VIEW_COLUMNS
from crewledger.sources.database import Draft
from crewledger.tables import (
    CATALOG,
    EMPLOYEE,
    GRANT_LOG,
    HISTORY,
    LOOKUPS,
    NORMALIZED_TABLES,
)

HISTORY_WITHOUT_SALARY = tuple(name for name in HISTORY.columns if name != "salary")

# The columns of every table and view on which privileges can be granted.
OBJECT_COLUMNS = {spec.name: spec.columns for spec in NORMALIZED_TABLES} | VIEW_COLUMNS


@dataclass(frozen=True)
class Privilege:
    """A table-level privilege, column-level privilege or role membership."""

    privilege_type: str
    table_name: str | None = None
    column_name: str | None = None
    role_name: str | None = None


def read_privileges(
    table: str, columns: Sequence[str] | None = None
) -> list[Privilege]:
    """Return SELECT privileges for a whole table or view, or only for the given columns."""
    return [
        Privilege(SELECT, table, name)
        for name in ([None] if columns is None else columns)
    ]


def membership_privileges(role: str) -> list[Privilege]:
    """Return the membership privilege for a role or team."""
    return [Privilege(MEMBER, role_name=role)]


_BASE_PRIVILEGES = [
    *read_privileges(PUBLIC_VIEW),
    *read_privileges(HISTORY.name, HISTORY_WITHOUT_SALARY),
]
_NON_SALARY_PRIVILEGES = [
    *_BASE_PRIVILEGES,
    *(Privilege(SELECT, spec.name) for spec in (*LOOKUPS, EMPLOYEE)),
]
_ALL_PRIVILEGES = [
    *(
        Privilege(operation, spec.name)
        for spec in NORMALIZED_TABLES
        for operation in TABLE_OPERATIONS
    ),
    *(Privilege(SELECT, view) for view in VIEW_COLUMNS),
]

# The standard roles and their privileges: non-managers, all employees, HR and management.
STANDARD_ROLES = {
    "NoMgr": _NON_SALARY_PRIVILEGES,
    "general_emp": _BASE_PRIVILEGES,
    "hr_staff": _ALL_PRIVILEGES,
    "mgmt_staff": _ALL_PRIVILEGES,
}


def grant(draft: Draft, grantee: str, privileges: Iterable[Privilege]) -> None:
    """Append GRANT entries to the grant log."""
    _append_grant_log(draft, GRANT, [(grantee, privilege) for privilege in privileges])


def revoke(draft: Draft, grantee: str, privileges: Iterable[Privilege]) -> None:
    """Append REVOKE entries to the grant log."""
    _append_grant_log(draft, REVOKE, [(grantee, privilege) for privilege in privileges])


def set_up_access(draft: Draft) -> None:
    """Create the column catalog and a grant log with the standard roles, if they don't exist."""
    if not draft.has(CATALOG):
        catalog_rows = [
            {"table_name": table, "column_name": name, "ordinal_position": position}
            for table, columns in OBJECT_COLUMNS.items()
            for position, name in enumerate(columns, 1)
        ]
        draft.replace(
            CATALOG, create_literal_df(draft.spark, catalog_rows, CATALOG.schema)
        )
    if not draft.has(GRANT_LOG):
        _append_grant_log(
            draft,
            GRANT,
            [(role, priv) for role, privs in STANDARD_ROLES.items() for priv in privs],
        )


def _append_grant_log(
    draft: Draft, action: str, entries: Sequence[tuple[str, Privilege]]
) -> None:
    rows = [
        {"seq": seq, "action": action, "grantee": grantee, **asdict(privilege)}
        for seq, (grantee, privilege) in enumerate(
            entries, draft.highest_id(GRANT_LOG) + 1
        )
    ]
    entries_df = create_literal_df(draft.spark, rows, GRANT_LOG.schema)
    draft.append(GRANT_LOG, entries_df.withColumn("logged_at", F.current_timestamp()))

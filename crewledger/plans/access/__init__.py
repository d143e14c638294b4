"""Access control jobs: grant reporting, request authorization and column-restricted extracts.

These jobs only report and publish; they are not a security boundary. Anyone who can read a table's
files can read all its columns, so give each role access to its own extract folder only.
"""

from crewledger.plans.access.authority import audit_change_authority
from crewledger.plans.access.decisions import (
    access_decisions,
    access_decisions_at_request_time,
)
from crewledger.plans.access.exposure import salary_exposure_audit
from crewledger.plans.access.extracts import (
    history_extract_without_salary,
    publish_role_extracts,
)
from crewledger.plans.access.grants import (
    access_matrix,
    column_privileges,
    effective_grants,
    table_privileges,
)
from crewledger.plans.access.roles import role_sql_session
from crewledger.plans.access.rollout import apply_access_policy

__all__ = [
    "access_decisions",
    "access_decisions_at_request_time",
    "access_matrix",
    "apply_access_policy",
    "audit_change_authority",
    "column_privileges",
    "effective_grants",
    "history_extract_without_salary",
    "publish_role_extracts",
    "role_sql_session",
    "salary_exposure_audit",
    "table_privileges",
]

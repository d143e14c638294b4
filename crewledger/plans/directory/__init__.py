"""Employee directory: the three views, the roster, and job history search by name."""

from crewledger.plans.directory.search import (
    job_history_batch_search,
    job_history_by_name,
    job_history_function,
    job_history_not_found,
)
from crewledger.plans.directory.views import (
    employee_roster,
    export_spreadsheet,
    view_employee_full,
    view_employee_public,
    view_flat_replica,
)

__all__ = [
    "employee_roster",
    "export_spreadsheet",
    "job_history_batch_search",
    "job_history_by_name",
    "job_history_function",
    "job_history_not_found",
    "view_employee_full",
    "view_employee_public",
    "view_flat_replica",
]

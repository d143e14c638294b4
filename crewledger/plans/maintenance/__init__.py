"""Constraint-checked inserts, updates and deletes, run as single statements or from a change log."""

from crewledger.plans.maintenance.people import (
    apply_position_changes,
    apply_transfers,
    soft_delete_employees,
)
from crewledger.plans.maintenance.personnel import apply_personnel_changes
from crewledger.plans.maintenance.replay import replay_title_changes
from crewledger.plans.maintenance.titles import (
    delete_titles_restricted,
    insert_titles_skipping_conflicts,
    insert_titles_strict,
    job_title_lifecycle,
    rename_titles,
)

__all__ = [
    "apply_personnel_changes",
    "apply_position_changes",
    "apply_transfers",
    "delete_titles_restricted",
    "insert_titles_skipping_conflicts",
    "insert_titles_strict",
    "job_title_lifecycle",
    "rename_titles",
    "replay_title_changes",
    "soft_delete_employees",
]

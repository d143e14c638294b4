"""Full and incremental loads from staging into the six normalized tables."""

from crewledger.plans.loading.database import (
    enforce_record_retention,
    normalize_staging,
    refresh_hr_database,
    resume_interrupted_load,
    verify_installation,
)
from crewledger.plans.loading.employees import load_employee, merge_employees
from crewledger.plans.loading.history import load_job_history, merge_job_history
from crewledger.plans.loading.lookups import (
    load_department,
    load_education_level,
    load_job_title,
    load_location,
    merge_lookups,
)
from crewledger.plans.loading.restoring import restore_from_export

__all__ = [
    "enforce_record_retention",
    "load_department",
    "load_education_level",
    "load_employee",
    "load_job_history",
    "load_job_title",
    "load_location",
    "merge_employees",
    "merge_job_history",
    "merge_lookups",
    "normalize_staging",
    "refresh_hr_database",
    "restore_from_export",
    "resume_interrupted_load",
    "verify_installation",
]

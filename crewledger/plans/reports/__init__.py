"""Reports on the stored tables: current and historical workforce, careers, pay and managers."""

from crewledger.plans.reports.careers import (
    employment_spells,
    record_retention_status,
    salary_progression,
    title_transitions,
)
from crewledger.plans.reports.organization import (
    manager_span,
    organization_rollup,
    reporting_chain,
)
from crewledger.plans.reports.pay import (
    approx_salary_bands,
    salary_cost_by_year,
    salary_standing_in_title,
    salary_trend_by_title,
    top_earners_by_department,
)
from crewledger.plans.reports.timeline import (
    monthly_headcount,
    workforce_as_of,
    yearly_hires_and_leavers,
)
from crewledger.plans.reports.workforce import (
    dataset_profile,
    department_headcount,
    department_workforce,
    location_distribution,
    position_status_counts,
    table_scan,
    title_distribution,
    workforce_subtotals,
)

__all__ = [
    "approx_salary_bands",
    "dataset_profile",
    "department_headcount",
    "department_workforce",
    "employment_spells",
    "location_distribution",
    "manager_span",
    "monthly_headcount",
    "organization_rollup",
    "position_status_counts",
    "record_retention_status",
    "reporting_chain",
    "salary_cost_by_year",
    "salary_progression",
    "salary_standing_in_title",
    "salary_trend_by_title",
    "table_scan",
    "title_distribution",
    "title_transitions",
    "top_earners_by_department",
    "workforce_as_of",
    "workforce_subtotals",
    "yearly_hires_and_leavers",
]

"""Machine learning models for salary prediction, attrition risk and record linkage."""

from crewledger.plans.models.attrition import attrition_model
from crewledger.plans.models.linking import link_rows_without_id
from crewledger.plans.models.salary import salary_model

__all__ = ["attrition_model", "link_rows_without_id", "salary_model"]

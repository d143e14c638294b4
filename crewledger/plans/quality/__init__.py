"""Data quality: constraint checks, staging data profiling and source reconciliation."""

from crewledger.plans.quality.fidelity import normalization_loss, replica_reconcile
from crewledger.plans.quality.integrity import (
    check_foreign_key,
    check_not_null,
    check_open_periods,
    check_period_sequence,
    check_primary_key,
    check_stored_constraints,
    check_type_bounds,
    check_unique,
)
from crewledger.plans.quality.profiles import (
    approx_frequent_values,
    approx_staging_cardinality,
    check_functional_dependencies,
    suggest_spelling_fixes,
)
from crewledger.plans.quality.repeats import (
    duplicate_person_clusters,
    find_repeated_staged_rows,
)

__all__ = [
    "approx_frequent_values",
    "approx_staging_cardinality",
    "check_foreign_key",
    "check_functional_dependencies",
    "check_not_null",
    "check_open_periods",
    "check_period_sequence",
    "check_primary_key",
    "check_stored_constraints",
    "check_type_bounds",
    "check_unique",
    "duplicate_person_clusters",
    "find_repeated_staged_rows",
    "normalization_loss",
    "replica_reconcile",
    "suggest_spelling_fixes",
]

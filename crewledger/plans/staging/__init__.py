"""Ingest spreadsheet lines into the typed staging table and prepare staged rows for loading."""

from crewledger.plans.staging.intake import stage_append_batches, stage_sheet_lines
from crewledger.plans.staging.preparation import (
    cleanse_staging,
    latest_staged_rows,
    number_rows_by_education,
    quarantine_staged_rows,
    resolve_staged_names,
)

__all__ = [
    "cleanse_staging",
    "latest_staged_rows",
    "number_rows_by_education",
    "quarantine_staged_rows",
    "resolve_staged_names",
    "stage_append_batches",
    "stage_sheet_lines",
]

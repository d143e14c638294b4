"""Cleansing and validation rules for staged rows, shared by all loads."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.cleansing import (
    correct_spellings,
    nullify_missing_values,
    nullify_sentinel_date,
    ordinal_encode,
    reasons,
)
from crewledger.functions.ordering import desc_nulls_last, asc_nulls_last
from crewledger.operators.frames import split_by_reason
from crewledger.operators.joins import resolve_id
from crewledger.sources.database import Database
from crewledger.spec import TableSpec
from crewledger.tables import (
    DEPARTMENT,
    EDUCATION,
    EMPLOYEE,
    JOB_TITLE,
    MONEY_TYPE,
    OFFICE,
    STAGING,
)

# Spreadsheet placeholders for an employee with no manager.
MISSING_MANAGER_TOKENS = ("#N/A",)

# Known misspellings of cities, with their corrections.
CITY_SPELLINGS = {"Minnapolis": "Minneapolis"}

# Spreadsheet sentinel: an end date on or after this one marks a current position.
OPEN_END_DATE = date(2100, 1, 1)

# Education levels, ordered from lowest to highest attainment.
EDUCATION_LEVELS = (
    "No College",
    "Some College",
    "Associates Degree",
    "Bachelors Degree",
    "Masters Degree",
    "Masters of Business Administration",
    "Doctorate",
)

# The staging column that holds each lookup table's names.
LOOKUP_SOURCE_COLUMNS = {
    DEPARTMENT: "department_nm",
    JOB_TITLE: "job_title",
    OFFICE: "location",
    EDUCATION: "education_lvl",
}

_OPTIONAL_COLUMNS = ("manager", "end_dt", "address", "education_lvl")
_UNCLEANSED_COLUMNS = ("emp_id", "hire_dt", "start_dt", "state")


def cleanse_column(name: str) -> Column:
    """Cleanse a staging column for storage. Text is trimmed; case and inner spaces are kept."""
    value = F.col(name)
    if name in _UNCLEANSED_COLUMNS:
        return value
    if name == "salary":
        return value.try_cast(MONEY_TYPE)
    if name == "end_dt":
        return nullify_sentinel_date(value, OPEN_END_DATE)
    if name == "manager":
        return nullify_missing_values(F.trim(value), MISSING_MANAGER_TOKENS)
    if name == "city":
        return correct_spellings(F.trim(value), CITY_SPELLINGS)
    return F.trim(value)


def cleanse(staging: DataFrame) -> DataFrame:
    """Cleanse the staging columns present in the input. This is idempotent."""
    columns = set(staging.columns) & set(STAGING.columns)
    return staging.withColumns({name: cleanse_column(name) for name in columns})


def education_rank(level: Column) -> Column:
    """Return the 1-based rank of an education level; unknown levels rank last."""
    return ordinal_encode(level, EDUCATION_LEVELS)


def most_recent_first(*tie_breakers: str) -> list[Column]:
    """Return the sort order that puts an employee's most recent row first.

    All positions in one employment share a hire date, so they are ordered by start date. The
    ``tie_breakers``, followed by the remaining columns, make the order deterministic.
    """
    excluded = ("emp_id", "hire_dt", "start_dt", *tie_breakers)
    remaining = (name for name in STAGING.columns if name not in excluded)
    return [
        *desc_nulls_last("hire_dt", "start_dt"),
        *asc_nulls_last(*tie_breakers, *remaining),
    ]


def salary_overflows(salary: Column) -> Column:
    """Check whether a staged salary overflows the target decimal type."""
    return salary.isNotNull() & salary.try_cast(MONEY_TYPE).isNull()


def missing(columns: Iterable[str]) -> dict[str, Column]:
    """Build a null check for each column, keyed by rejection reason."""
    return {f"missing_{name}": F.col(name).isNull() for name in columns}


def rejection_reasons() -> Column:
    """Return the reasons a staged row can't be loaded into all six tables, or null if valid."""
    violations = missing(
        name for name in STAGING.columns if name not in _OPTIONAL_COLUMNS
    )
    violations["salary_overflow"] = salary_overflows(F.col("salary"))
    return reasons(violations)


def split_valid(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into those valid for all six tables and rejected rows with ``reasons``."""
    return split_by_reason(staging, rejection_reasons())


def with_lookup_ids(staging: DataFrame, db: Database, *lookups: TableSpec) -> DataFrame:
    """Add each lookup's id by joining on the trimmed name; unmatched names get a null id."""
    for spec in lookups:
        name = cleanse_column(LOOKUP_SOURCE_COLUMNS[spec])
        staging = resolve_id(staging, name, db.read(spec), spec.unique[0], spec.key)
    return staging


def split_employee_rows(
    staging: DataFrame, db: Database
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into valid employee rows, with lookup ids, and rejected rows.

    This runs before deduplication, so an employee whose latest row can't be resolved falls back
    to an older row instead of being dropped.
    """
    violations = missing(["emp_id", "emp_nm", "email", "hire_dt"]) | {
        "unknown_department": F.col("dept_id").isNull(),
        "unknown_location": F.col("location_id").isNull(),
    }
    resolved = with_lookup_ids(staging, db, *EMPLOYEE.parents)
    valid, rejected = split_by_reason(resolved, reasons(violations))
    return valid, rejected.select(*STAGING.columns, "reasons")

"""Joins of job history to the employee and lookup tables, shared by views and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crewledger.operators.joins import join_salted
from crewledger.operators.periods import is_open
from crewledger.operators.skew import (
    HotKeys,
    hot_keys_from_sample,
    find_hot_keys_lazily,
)
from crewledger.sources.database import Database
from crewledger.spec import TableSpec
from crewledger.tables import EDUCATION, EMPLOYEE, HISTORY

_OFFICE_COLUMNS = {"city": "office_city", "state": "office_state"}


def with_lookup_names(df: DataFrame, db: Database, *lookups: TableSpec) -> DataFrame:
    """Join lookup tables by id. Unmatched rows are dropped, except that education is left-joined.

    Office city and state are renamed to ``office_city`` and ``office_state``. The join strategy is
    left to Spark, which broadcasts lookups based on file size; salting these joins would recompute
    ``df`` for every sample.
    """
    for spec in lookups:
        lookup_df = db.read(spec).withColumnsRenamed(_OFFICE_COLUMNS)
        df = df.join(lookup_df, spec.key, "left" if spec is EDUCATION else "inner")
    return df


def positions(
    db: Database,
    *lookups: TableSpec,
    current: bool = False,
    with_salary: bool = True,
    employees: DataFrame | None = None,
) -> DataFrame:
    """Join each period (only open periods if ``current``) to its employee and the given lookups.

    Department, office and manager are the employee's current values, even for past periods.
    ``employees`` limits the join to a subset of that table. ``with_salary=False`` drops salary
    before the join, so downstream filters can't resolve it. Building the join triggers no job: hot
    keys are stored with the table version, or else sampled at execution time.
    """
    periods_df = db.read(HISTORY)
    if current:
        periods_df = periods_df.filter(is_open())
    if not with_salary:
        periods_df = periods_df.drop("salary")
    if employees is None:
        employees = db.read(EMPLOYEE)

    def get_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> HotKeys | None:
        if (sample := db.hot_keys(HISTORY)) is None:
            return find_hot_keys_lazily(df, join_keys)
        return hot_keys_from_sample(db.spark, join_keys, sample)

    positions_df = join_salted(
        periods_df, employees, ["emp_id"], "inner", "history_id", get_hot_keys
    )
    return with_lookup_names(positions_df, db, *lookups)

"""Load the four lookup tables: one row per distinct staged name, with a surrogate key.

Ids are assigned in name order (attainment order for education), so they never depend on input row
order. Staging is scanned once regardless of how many lookups are requested.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_null
from crewledger.operators.dedupe import get_mode_by_key
from crewledger.operators.frames import stack_labelled_rows, union_all
from crewledger.operators.numbering import add_row_numbers
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.staging.rules import (
    LOOKUP_SOURCE_COLUMNS,
    cleanse_column,
    education_rank,
)
from crewledger.runtime import run_concurrently
from crewledger.sources.database import (
    Database,
    Draft,
    open_draft,
    open_output,
    read_table,
)
from crewledger.spec import TableSpec
from crewledger.tables import (
    DEPARTMENT,
    EDUCATION,
    JOB_TITLE,
    LOOKUPS,
    OFFICE,
    STAGING,
    get_child_tables,
)

NAME_KEY = ["table_name", "lookup_name"]

_OFFICE_DETAILS = ["city", "state"]


def get_staged_names(
    staging: DataFrame, lookups: Sequence[TableSpec] = LOOKUPS
) -> DataFrame:
    """Return each ``table_name`` and trimmed ``lookup_name`` with its ``staged_rows`` count.

    Offices come only from rows with both a city and a state. Each gets its most frequent pair.
    """
    unpivot_expr = stack_labelled_rows(
        "table_name", {spec.name: _lookup_source_columns(spec) for spec in lookups}
    )
    candidates_df = staging.select(unpivot_expr).dropna(subset=["lookup_name"])
    return get_mode_by_key(candidates_df, NAME_KEY, _OFFICE_DETAILS).select(
        *NAME_KEY, *_OFFICE_DETAILS, F.col("all_rows").alias("staged_rows")
    )


def get_stored_names(db: Database) -> DataFrame:
    """Return the rows of all four lookups as ``table_name``, ``lookup_name`` and ``lookup_id``."""
    return union_all(
        db.read(spec)
        .select(F.lit(spec.name), *spec.unique, spec.key)
        .toDF(*NAME_KEY, "lookup_id")
        for spec in LOOKUPS
    )


def build_lookups(
    draft: Draft, staging: DataFrame, lookups: Sequence[TableSpec] = LOOKUPS
) -> None:
    """Rebuild lookup tables from staging, with ids starting at 1."""
    write_lookups(draft, get_staged_names(staging, lookups), lookups)


def write_lookups(
    draft: Draft, names_df: DataFrame, lookups: Sequence[TableSpec] = LOOKUPS
) -> None:
    """Overwrite lookups from rows in the ``get_staged_names`` schema, with ids starting at 1."""
    _write_with_surrogate_keys(names_df, lookups, draft.replace, lambda spec: 0)


def extend_lookups(draft: Draft, names_df: DataFrame) -> None:
    """Append the ``get_staged_names`` rows that aren't stored yet. Existing rows keep their ids."""
    if any(draft.has(spec) for spec in LOOKUPS):
        names_df = names_df.join(get_stored_names(draft), NAME_KEY, "left_anti")
    _write_with_surrogate_keys(names_df, LOOKUPS, draft.append, draft.highest_id)


def load_department(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a new database's department lookup from staging."""
    return _load_lookup(spark, folder, output, DEPARTMENT)


def load_job_title(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a new database's job title lookup from staging."""
    return _load_lookup(spark, folder, output, JOB_TITLE)


def load_location(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a new database's office lookup, using each office's most frequent city and state."""
    return _load_lookup(spark, folder, output, OFFICE)


def load_education_level(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a new database's education lookup, with ids in ascending order of attainment."""
    return _load_lookup(spark, folder, output, EDUCATION)


def merge_lookups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new staged names into the four stored lookups and return all their names and ids."""
    draft = open_draft(spark, folder, output)
    previous_max_ids = run_concurrently(
        spark, [partial(draft.highest_id, spec) for spec in LOOKUPS]
    )
    extend_lookups(draft, get_staged_names(draft.read(STAGING)))
    enforce_constraints(build_table_checks(LOOKUPS, draft.read))
    is_new = F.coalesce(
        *(
            F.when(
                F.col("table_name") == spec.name, F.col("lookup_id") > previous_max_id
            )
            for spec, previous_max_id in zip(LOOKUPS, previous_max_ids, strict=True)
        )
    )
    return get_stored_names(draft.publish()).select(
        *NAME_KEY, is_new.alias("is_new"), "lookup_id"
    )


def _lookup_source_columns(spec: TableSpec) -> dict[str, Column]:
    name_col = cleanse_column(LOOKUP_SOURCE_COLUMNS[spec])
    if spec is OFFICE:
        detail_cols = {column: cleanse_column(column) for column in _OFFICE_DETAILS}
        return {
            "lookup_name": F.when(~any_null(_OFFICE_DETAILS), name_col),
            **detail_cols,
        }
    return {
        "lookup_name": name_col,
        **dict.fromkeys(_OFFICE_DETAILS, F.lit(None).cast("string")),
    }


def _write_with_surrogate_keys(
    names_df: DataFrame,
    lookups: Sequence[TableSpec],
    write: Callable[..., DataFrame],
    get_max_id: Callable[[TableSpec], int],
) -> None:
    """Write lookups with surrogate keys from one global sort, with a contiguous range per table."""
    table_col = F.col("table_name")
    name_col = F.col("lookup_name")
    sort_keys = [
        table_col,
        F.when(table_col == EDUCATION.name, education_rank(name_col)),
        name_col,
    ]
    numbered_df = add_row_numbers(names_df, "place", sort_keys)
    row_ranges = (
        numbered_df.groupBy(table_col).agg(F.min("place") - 1, F.max("place")).collect()
    )
    bounds = {
        table_name: (row_offset, last_row)
        for table_name, row_offset, last_row in row_ranges
    }

    def write_lookup(spec: TableSpec) -> None:
        row_offset, last_row = bounds.get(spec.name, (0, 0))
        id_offset = get_max_id(spec) - row_offset
        columns = {spec.key: F.col("place") + id_offset, spec.unique[0]: name_col}
        lookup_df = numbered_df.filter(table_col == spec.name).withColumns(columns)
        write(spec, lookup_df, highest_id=last_row + id_offset)

    run_concurrently(
        names_df.sparkSession, [partial(write_lookup, spec) for spec in lookups]
    )


def _load_lookup(
    spark: SparkSession, folder: str, output: str | None, spec: TableSpec
) -> DataFrame:
    draft = open_output(spark, output)
    if any(draft.has(child) for child in get_child_tables(spec)):
        raise ValueError(
            f"Stored rows use the ids of {spec.name}; merge_lookups keeps them"
        )
    build_lookups(draft, read_table(spark, folder, STAGING), [spec])
    enforce_constraints(build_table_checks([spec], draft.read))
    return draft.publish().read(spec)

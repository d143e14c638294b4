"""Restore a database from its export. Unlike a load, a restore does not cleanse or reject rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_null, any_of
from crewledger.functions.ordering import asc_nulls_last
from crewledger.operators.dedupe import get_mode_by_key
from crewledger.operators.frames import stack_labelled_rows, row_counts
from crewledger.operators.joins import resolve_id
from crewledger.operators.numbering import add_row_numbers_with_max
from crewledger.operators.validation import (
    ConstraintViolation,
    enforce_constraints,
    build_table_checks,
)
from crewledger.plans.access.policy import set_up_access
from crewledger.plans.directory.views import denormalize_positions, write_export
from crewledger.plans.loading.lookups import NAME_KEY, write_lookups
from crewledger.plans.loading.safeguards import check_no_data_loss
from crewledger.plans.staging.rules import LOOKUP_SOURCE_COLUMNS
from crewledger.runtime import (
    run_concurrently,
    freeze,
    releasing_frozen,
    new_scratch_folder,
)
from crewledger.sources.database import Database, Draft, open_output
from crewledger.sources.delimited import MALFORMED_LINE, read_delimited
from crewledger.spec import TableSpec
from crewledger.tables import (
    EMPLOYEE,
    HISTORY,
    JOB_TITLE,
    MONEY_TYPE,
    NORMALIZED_TABLES,
    OFFICE,
    SHEET_HEADERS,
    STAGING,
)

OMITTED_FROM_EXPORT = "left_out_of_export"

_LOCATION_COLUMNS = ["city", "state"]


def restore(spark: SparkSession, exports: str, output: str, **dialect) -> Database:
    """Rebuild the six tables in ``output`` using only the files from ``export_spreadsheet``.

    Values are preserved, including cents, missing cities and empty strings. Surrogate keys are
    regenerated, and each office gets the most frequent city and state among its positions. Any
    malformed line or constraint violation fails the entire restore. ``dialect`` is passed to
    ``read_delimited``.
    """
    draft = open_output(spark, output)
    with releasing_frozen(spark):
        export_df = _read_typed_exports(spark, exports, dialect)
        names_df = _extract_lookup_names(export_df)
        run_concurrently(
            spark,
            [lambda: write_lookups(draft, names_df), lambda: set_up_access(draft)],
        )
        run_concurrently(
            spark,
            [
                lambda: _restore_employees(draft, export_df),
                lambda: _restore_history(draft, export_df),
            ],
        )
    enforce_constraints(build_table_checks(NORMALIZED_TABLES, draft.read))
    check_no_data_loss(draft)
    return draft.publish()


def restore_from_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Verify a backup with an export and restore round trip, and return the restored positions.

    Exports omit periods with a dangling foreign key and employees without a position. Their counts
    are written to ``left_out_of_export`` in the restored database.
    """
    source_db = Database.open(spark, folder)
    exports = new_scratch_folder(spark)
    write_export(source_db, exports)
    draft = restore(spark, exports, output or new_scratch_folder(spark)).draft()
    source_counts_df, restored_counts_df = (
        row_counts(
            {spec.name: db.read(spec) for spec in (EMPLOYEE, HISTORY)}, "table_name"
        )
        for db in (source_db, draft)
    )
    counts_df = source_counts_df.join(
        restored_counts_df.toDF("table_name", "restored"), "table_name"
    )
    draft.replace(
        OMITTED_FROM_EXPORT,
        counts_df.selectExpr("table_name", "row_count - restored AS row_count"),
    )
    return denormalize_positions(draft.publish())


def _read_typed_exports(spark: SparkSession, exports: str, dialect: dict) -> DataFrame:
    raw_df = read_delimited(
        spark.read, exports, SHEET_HEADERS, keep_empty_text=True, **dialect
    )
    column_types = {field.name: field.type for field in STAGING.fields} | {
        "salary": MONEY_TYPE
    }
    typed_columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in column_types.items()
    }
    cast_failures = (
        F.isnotnull(name) & value.isNull() for name, value in typed_columns.items()
    )
    is_malformed = any_of([F.isnotnull(MALFORMED_LINE), *cast_failures])
    typed_df = freeze(
        raw_df.withColumns(typed_columns | {MALFORMED_LINE: is_malformed})
    )
    if malformed_count := typed_df.filter(MALFORMED_LINE).count():
        raise ConstraintViolation({MALFORMED_LINE: malformed_count})
    return typed_df.drop(MALFORMED_LINE)


def _extract_lookup_names(export_df: DataFrame) -> DataFrame:
    columns_by_table = {
        spec.name: {"lookup_name": F.col(name)}
        for spec, name in LOOKUP_SOURCE_COLUMNS.items()
    }
    names_df = (
        export_df.select(stack_labelled_rows("table_name", columns_by_table))
        .dropna()
        .distinct()
    )
    locations_df = export_df.filter(~any_null(_LOCATION_COLUMNS)).select(
        F.lit(OFFICE.name), "location", *_LOCATION_COLUMNS
    )
    offices_df = get_mode_by_key(
        locations_df.toDF(*NAME_KEY, *_LOCATION_COLUMNS), NAME_KEY, _LOCATION_COLUMNS
    )
    return names_df.join(
        offices_df.select(*NAME_KEY, *_LOCATION_COLUMNS), NAME_KEY, "left"
    ).fillna("", _LOCATION_COLUMNS)


def _resolve_lookup_ids(df: DataFrame, db: Database, *lookups: TableSpec) -> DataFrame:
    for spec in lookups:
        df = resolve_id(
            df,
            F.col(LOOKUP_SOURCE_COLUMNS[spec]),
            db.read(spec),
            spec.unique[0],
            spec.key,
        )
    return df


def _restore_employees(draft: Draft, export_df: DataFrame) -> None:
    employees_df = export_df.drop(
        "job_title", "salary", "start_dt", "end_dt"
    ).distinct()
    resolved_df = _resolve_lookup_ids(employees_df, draft, *EMPLOYEE.parents)
    draft.replace(EMPLOYEE, resolved_df.withColumnRenamed("manager", "manager_nm"))


def _restore_history(draft: Draft, export_df: DataFrame) -> None:
    sort_columns = ["emp_id", "start_dt", "title_id", "salary", "end_dt"]
    periods_df = _resolve_lookup_ids(export_df, draft, JOB_TITLE).select(sort_columns)
    numbered_df, last_id = add_row_numbers_with_max(
        periods_df, "history_id", asc_nulls_last(*sort_columns)
    )
    draft.replace(HISTORY, numbered_df, highest_id=last_id)

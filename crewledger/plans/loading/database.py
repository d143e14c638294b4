"""Database-wide loads. Each validates its tables and then publishes all six atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.frames import stack_labelled_rows, row_counts, union_all
from crewledger.operators.periods import is_open
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.access.policy import set_up_access
from crewledger.plans.directory.sql_objects import register_database
from crewledger.plans.directory.views import VIEWS, register_view
from crewledger.plans.loading.employees import get_latest_employees, upsert_employees
from crewledger.plans.loading.history import upsert_history, write_history
from crewledger.plans.loading.lookups import (
    build_lookups,
    extend_lookups,
    get_staged_names,
)
from crewledger.plans.loading.safeguards import find_lost_records, check_no_data_loss
from crewledger.plans.staging import rules
from crewledger.plans.staging.intake import stage_files
from crewledger.runtime import run_concurrently, new_scratch_folder
from crewledger.sources.database import (
    Database,
    Draft,
    open_draft,
    open_output,
    read_table,
)
from crewledger.spec import TableSpec
from crewledger.tables import (
    EMPLOYEE,
    HISTORY,
    JOB_TITLE,
    LOOKUPS,
    MONEY_TOTAL_TYPE,
    NORMALIZED_TABLES,
    STAGING,
    get_child_tables,
)

QUARANTINE = "quarantine"
RELOAD_BLOCKERS = "reload_blockers"

_COMPLETE_TABLES = "complete_tables"
_PUBLISHED_LOADS = "published_loads"


def install(spark: SparkSession, exports: str, output: str, **dialect) -> Database:
    """Build a database from a folder of delimited spreadsheet exports, and register it for SQL.

    Lines that don't match the staging schema go to ``rejected_lines``, and staged rows missing a
    required value go to ``quarantine``. A new database gets the standard roles. Reinstalling
    publishes the same tables as a new version, and fails if that would lose an existing record.
    """
    draft = open_output(spark, output)
    staging_df, _ = run_concurrently(
        spark,
        [lambda: stage_files(draft, exports, **dialect), lambda: set_up_access(draft)],
    )
    normalize(draft, staging_df)
    db = draft.publish()
    register_database(db)
    return db


def normalize(draft: Draft, staging_df: DataFrame) -> None:
    """Rebuild the six tables from staging, then enforce constraints and the retention rule."""
    valid_df, rejected_df = rules.split_valid(staging_df)
    run_concurrently(
        draft.spark,
        [
            lambda: build_lookups(draft, valid_df),
            lambda: draft.replace(QUARANTINE, rejected_df),
        ],
    )
    run_concurrently(
        draft.spark,
        [
            lambda: _build_employee(draft, valid_df),
            lambda: _build_history(draft, valid_df),
        ],
    )
    enforce_constraints(build_table_checks(NORMALIZED_TABLES, draft.read))
    check_no_data_loss(draft)


def normalize_with_checkpoints(
    staging_df: DataFrame, output: str, load_name: str, stop_after: str | None = None
) -> list[str]:
    """Run the ``normalize`` steps with durable checkpoints; return the completed table names.

    Completed tables are checkpointed under ``load_name``. Calling again with the same name and
    input resumes from the last checkpoint. Nothing is visible to readers of ``output`` until all
    tables are complete, and each load is published at most once.
    ``stop_after`` names a lookup or the employee table, after which to pause.
    """
    spark = staging_df.sparkSession
    valid_df, rejected_df = rules.split_valid(staging_df)
    checkpoint_db = Database.open(spark, f"{output}/_loads/{load_name}")
    steps = (
        (LOOKUPS, build_lookups),
        ((EMPLOYEE,), _build_employee),
        ((HISTORY,), _build_history),
    )

    for tables, build in steps:
        completed_tables = checkpoint_db.notes.get(_COMPLETE_TABLES, [])
        if stop_after in completed_tables:
            return completed_tables
        if tables[0].name not in completed_tables:
            draft = checkpoint_db.draft()
            build(draft, valid_df)
            enforce_constraints(build_table_checks(tables, draft.read))
            draft.notes[_COMPLETE_TABLES] = [
                *completed_tables,
                *(spec.name for spec in tables),
            ]
            checkpoint_db = draft.publish()

    draft = open_output(spark, output)
    published_loads = draft.notes.get(_PUBLISHED_LOADS, [])
    if load_name not in published_loads:
        draft.adopt(checkpoint_db)
        check_no_data_loss(draft)
        draft.replace(QUARANTINE, rejected_df)
        draft.notes[_PUBLISHED_LOADS] = [*published_loads, load_name]
        draft.publish()
    return checkpoint_db.notes[_COMPLETE_TABLES]


def refresh(draft: Draft, staging_df: DataFrame) -> None:
    """Merge staging into the six existing tables without deleting rows or changing ids."""
    valid_df, rejected_df = rules.split_valid(staging_df)
    run_concurrently(
        draft.spark, [partial(_reserve_dangling_ids, draft, spec) for spec in LOOKUPS]
    )
    run_concurrently(
        draft.spark,
        [
            lambda: extend_lookups(draft, get_staged_names(valid_df)),
            lambda: draft.replace(QUARANTINE, rejected_df),
        ],
    )
    employees_df, history_df = run_concurrently(
        draft.spark,
        [
            lambda: upsert_employees(draft, _build_employees(draft, valid_df)),
            lambda: upsert_history(
                draft, rules.with_lookup_ids(valid_df, draft, JOB_TITLE)
            ),
        ],
    )
    is_changed = F.col("outcome") != "unchanged"
    changed_dfs = {
        EMPLOYEE: employees_df.filter(is_changed),
        HISTORY: history_df.filter(is_changed),
    }
    enforce_constraints(build_table_checks(NORMALIZED_TABLES, draft.read, changed_dfs))


def normalize_staging(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    load_name: str | None = None,
) -> DataFrame:
    """Normalize staging into a new database, and return the row count of each written table.

    Pass ``load_name`` to checkpoint a long-running load, so that a rerun resumes after a failure.
    """
    staging_df = read_table(spark, folder, STAGING)
    output = output or new_scratch_folder(spark)
    if load_name:
        normalize_with_checkpoints(staging_df, output, load_name)
    else:
        draft = open_output(spark, output)
        normalize(draft, staging_df)
        draft.publish()
    db = Database.open(spark, output)
    return row_counts(
        _read_normalized_tables(db) | {QUARANTINE: db.read(QUARANTINE)}, "table_name"
    )


def enforce_record_retention(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reload a live database from staging unless records would be lost; return those records.

    They are written to ``reload_blockers``. If there are any, the six tables are left unchanged.
    """
    draft = open_draft(spark, folder, output)
    staging_df = draft.read(STAGING)
    incoming_df = staging_df.select(
        "emp_id",
        "start_dt",
        rules.cleanse_column("job_title").alias("title_nm"),
        rules.rejection_reasons().isNull().alias("valid"),
    )
    blockers_df = draft.replace(
        RELOAD_BLOCKERS, find_lost_records(draft, incoming_df, incoming_df)
    )
    if blockers_df.isEmpty():
        normalize(draft, staging_df)
    draft.publish()
    return blockers_df


def resume_interrupted_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    stop_after: str = EMPLOYEE.name,
) -> DataFrame:
    """Simulate recovery by pausing and resuming a load; return position totals per employee."""
    staging_df = read_table(spark, folder, STAGING)
    output = output or new_scratch_folder(spark)
    load_name = f"rehearsal-{Database.open(spark, output).version + 1}"
    normalize_with_checkpoints(staging_df, output, load_name, stop_after)
    normalize_with_checkpoints(staging_df, output, load_name)

    db = Database.open(spark, output)
    totals_df = (
        db.read(HISTORY)
        .groupBy("emp_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(is_open()).alias("current_positions"),
            F.count_distinct("title_id").alias("titles"),
            F.sum("salary").cast(MONEY_TOTAL_TYPE).alias("salary_total"),
        )
    )
    return db.read(EMPLOYEE).select("emp_id", "hire_dt").join(totals_df, "emp_id")


def refresh_hr_database(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge staging into all six existing tables, and report the number of rows added to each."""
    draft = open_draft(spark, folder, output)
    before_df = row_counts(_read_normalized_tables(draft), "table_name").toDF(
        "table_name", "rows_before"
    )
    refresh(draft, draft.read(STAGING))
    after_df = row_counts(_read_normalized_tables(draft.publish()), "table_name").toDF(
        "table_name", "rows_after"
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", rows_added, "rows_after"
    )


def verify_installation(spark: SparkSession, folder: str) -> DataFrame:
    """Return post-load row counts for every table and view, and for current and past positions.

    The views are queried by name, as a SQL user would.
    """
    db = Database.open(spark, folder)
    tables = {STAGING.name: db.read(STAGING), **_read_normalized_tables(db)}
    count_exprs = {
        HISTORY.name: {"row_count": F.count("*")},
        "current_positions": {"row_count": F.count_if(is_open())},
        "past_positions": {"row_count": F.count_if(~is_open())},
    }
    history_counts_df = tables.pop(HISTORY.name).select(
        stack_labelled_rows("check_name", count_exprs)
    )
    views = {name: register_view(db, name) for name in VIEWS}
    return union_all(
        [
            row_counts(tables, "check_name"),
            history_counts_df,
            row_counts(views, "check_name"),
        ]
    )


def _read_normalized_tables(db: Database) -> dict[str, DataFrame]:
    return {spec.name: db.read(spec) for spec in NORMALIZED_TABLES}


def _reserve_dangling_ids(draft: Draft, lookup: TableSpec) -> None:
    """Reserve ids used by child tables, so dangling foreign keys can't match new lookup rows."""
    for child in get_child_tables(lookup):
        draft.reserve_ids(
            lookup, draft.read(child).agg(F.max(lookup.key)).first()[0] or 0
        )


def _build_employees(draft: Draft, valid: DataFrame) -> DataFrame:
    """Deduplicate employees, then resolve ids. This order is safe: lookups cover all valid rows."""
    latest_df = get_latest_employees(rules.cleanse(valid), "emp_nm", "department_nm")
    return rules.with_lookup_ids(latest_df, draft, *EMPLOYEE.parents)


def _build_employee(draft: Draft, valid: DataFrame) -> None:
    draft.replace(EMPLOYEE, _build_employees(draft, valid))


def _build_history(draft: Draft, valid: DataFrame) -> None:
    write_history(draft, rules.with_lookup_ids(valid, draft, JOB_TITLE))

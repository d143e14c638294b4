"""Job history: one effective-dated row per position held."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import reasons
from crewledger.functions.ordering import asc_nulls_last
from crewledger.operators.dedupe import first_per_key
from crewledger.operators.frames import split_by_reason
from crewledger.operators.joins import join_salted, flag_known_keys
from crewledger.operators.numbering import add_row_numbers_with_max
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.loading.safeguards import check_replacement
from crewledger.plans.staging import rules
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Database, Draft, open_draft
from crewledger.tables import EMPLOYEE, HISTORY, JOB_TITLE, STAGING

HISTORY_QUARANTINE = "history_quarantine"

# Natural key of a position, in the sort order used to assign surrogate keys.
_POSITION_KEY = ["emp_id", "start_dt", "title_id"]
_UPDATABLE_COLUMNS = ["salary", "end_dt"]


def write_history(draft: Draft, resolved_df: DataFrame) -> DataFrame:
    """Write one history row per staged row, with IDs from 1. The input must have a ``title_id``."""
    positions_df = rules.cleanse(
        resolved_df.select(*_POSITION_KEY, *_UPDATABLE_COLUMNS)
    )
    sort_order = asc_nulls_last(*_POSITION_KEY, *_UPDATABLE_COLUMNS)
    numbered_df, last_id = add_row_numbers_with_max(
        positions_df, "history_id", sort_order
    )
    return draft.replace(HISTORY, numbered_df, highest_id=last_id)


def upsert_history(draft: Draft, resolved_df: DataFrame) -> DataFrame:
    """Upsert staged positions into job history and record each row's ``outcome``.

    Staged rows are deduplicated by position key, preferring the highest salary and then the
    earliest end date. All matching existing rows get those values; new positions are inserted.
    """
    dedupe_order = [F.desc("salary"), F.asc_nulls_last("end_dt")]
    positions_df = rules.cleanse(
        resolved_df.select(*_POSITION_KEY, *_UPDATABLE_COLUMNS)
    )
    staged_df = freeze(first_per_key(positions_df, _POSITION_KEY, dedupe_order))
    existing_df = draft.read(HISTORY)

    new_values = F.col("terms")
    row_values = F.struct(*_UPDATABLE_COLUMNS)
    updated_df = join_salted(
        existing_df,
        staged_df.select(*_POSITION_KEY, row_values.alias("terms")),
        _POSITION_KEY,
    ).withColumns(
        {name: F.coalesce(new_values, row_values)[name] for name in _UPDATABLE_COLUMNS}
        | {
            "outcome": F.when(new_values != row_values, "updated").otherwise(
                "unchanged"
            )
        }
    )
    new_df = staged_df.join(
        existing_df.select(*_POSITION_KEY).distinct(), _POSITION_KEY, "left_anti"
    )
    max_id = draft.highest_id(HISTORY)
    numbered_df, last_id = add_row_numbers_with_max(
        new_df, "history_id", _POSITION_KEY, after=max_id
    )
    merged_df = updated_df.drop("terms").unionByName(
        numbered_df.withColumn("outcome", F.lit("inserted"))
    )
    return draft.replace(HISTORY, merged_df, ["outcome"], highest_id=last_id)


def load_job_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build job history from staging: one row per staged position, including duplicates.

    This can run before employees are loaded. If they are already loaded, periods with an unknown
    employee are written to ``orphaned_history``. On a live database, the load fails if it would
    orphan a period or drop an existing one; ``merge_job_history`` avoids both.
    """
    draft = open_draft(spark, folder, output)
    valid_df, rejected_df = _split_positions(draft, draft.read(STAGING), {})
    run_concurrently(
        spark,
        [
            lambda: write_history(draft, valid_df),
            lambda: draft.replace(HISTORY_QUARANTINE, rejected_df),
        ],
    )
    check_replacement(Database.open(spark, folder), draft)
    return draft.publish().read(HISTORY)


def merge_job_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert staged positions for existing employees. Rerunning the load adds no duplicates."""
    draft = open_draft(spark, folder, output)
    staging_df = flag_known_keys(
        draft.read(STAGING), draft.read(EMPLOYEE), "emp_id", "employed"
    )
    valid_df, rejected_df = _split_positions(
        draft, staging_df, {"unknown_employee": ~F.col("employed")}
    )
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: upsert_history(draft, valid_df),
            lambda: draft.replace(HISTORY_QUARANTINE, rejected_df),
        ],
    )
    changed_df = merged_df.filter("outcome <> 'unchanged'")
    enforce_constraints(
        build_table_checks([HISTORY], draft.read, {HISTORY: changed_df})
    )
    draft.publish()
    return merged_df


def _split_positions(
    draft: Draft, staging_df: DataFrame, extra_rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    rejection_rules = rules.missing(["emp_id", "salary", "start_dt"]) | {
        "salary_overflow": rules.salary_overflows(F.col("salary")),
        "unknown_title": F.col("title_id").isNull(),
    }
    resolved_df = rules.with_lookup_ids(staging_df, draft, JOB_TITLE)
    valid_df, rejected_df = split_by_reason(
        resolved_df, reasons(rejection_rules | extra_rules)
    )
    return valid_df, rejected_df.select(*STAGING.columns, "reasons")

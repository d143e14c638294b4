"""Insert, rename and delete job titles. Each job validates its changes as a single batch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.frames import union_all
from crewledger.operators.joins import join_salted, flag_known_keys
from crewledger.operators.numbering import add_row_numbers
from crewledger.operators.validation import (
    ConstraintViolation,
    enforce_constraints,
    build_table_checks,
)
from crewledger.plans.maintenance import statements
from crewledger.plans.maintenance.change_log import (
    ADD_TITLE,
    DROP_TITLE,
    RENAME_TITLE,
    select_changes,
    is_valid_title,
)
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import open_draft
from crewledger.tables import CHANGES, HISTORY, JOB_TITLE

BLOCKED_DELETES = "blocked_title_deletes"

_log = logging.getLogger(__name__)


def job_title_lifecycle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    title: str = "Web Programmer",
    corrected_title: str = "Web Developer",
) -> DataFrame:
    """Insert, update, delete and reinsert a title, returning a table snapshot after each step.

    Each successful statement publishes a new version. The second insert gets a new id.
    """
    title_col = F.col("title_nm")
    new_title = {"title_nm": F.lit(title)}
    steps = (
        (statements.insert_one, [new_title]),
        (statements.update, [title_col == title, {"title_nm": F.lit(corrected_title)}]),
        (statements.delete, [title_col == corrected_title]),
        (statements.insert_one, [new_title]),
    )
    draft = open_draft(spark, folder, output)
    snapshots = []
    for step, (statement, args) in enumerate(steps, 1):
        try:
            statement(draft, JOB_TITLE, *args)
        except ConstraintViolation as violation:
            _log.warning("Step %d was refused: %s", step, violation)
        else:
            draft = draft.publish().draft()
        snapshots.append(draft.read(JOB_TITLE).select(F.lit(step).alias("step"), "*"))
    return union_all(snapshots)


def insert_titles_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert change log titles, rolling back any statement with an invalid or duplicate name.

    A name is a duplicate if it already exists or appears in an earlier change. Ids are assigned
    only to inserted rows, in ``change_id`` order.
    """
    draft = open_draft(spark, folder, output)
    requests = select_changes(
        draft.read(CHANGES), ADD_TITLE, "statement_id", "title_nm"
    )
    first_requests = (
        requests.groupBy("title_nm")
        .agg(F.min("change_id").alias("change_id"))
        .join(draft.read(JOB_TITLE), "title_nm", "left_anti")
    )
    violation = F.when(~is_valid_title(F.col("title_nm")), "invalid").when(
        ~F.col("fresh"), "duplicate"
    )
    validated = freeze(
        flag_known_keys(requests, first_requests, "change_id", "fresh").withColumn(
            "fault", violation
        )
    )

    rejected_statements = (
        validated.dropna(subset=["fault"]).select("statement_id").distinct()
    )
    outcomes = join_salted(
        validated,
        rejected_statements.withColumn("fate", F.lit("rolled_back")),
        ["statement_id"],
    ).select(
        *requests.columns,
        F.coalesce("fault", "fate", F.lit("inserted")).alias("outcome")
    )
    is_inserted = F.col("outcome") == "inserted"
    inserted = add_row_numbers(
        outcomes.filter(is_inserted),
        "title_id",
        ["change_id"],
        draft.highest_id(JOB_TITLE),
    )

    draft.append(JOB_TITLE, inserted)
    enforce_constraints(build_table_checks([JOB_TITLE], draft.read))
    draft.publish()
    return outcomes.filter(~is_inserted).unionByName(inserted, allowMissingColumns=True)


def insert_titles_skipping_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert the distinct, valid new titles from the change log and return the updated table."""
    draft = open_draft(spark, folder, output)
    requests = draft.read(CHANGES).filter(F.col("action") == ADD_TITLE)
    valid_titles = requests.select("title_nm").filter(is_valid_title(F.col("title_nm")))
    statements.insert(draft, JOB_TITLE, valid_titles, skip_conflicts=True)
    return draft.publish().read(JOB_TITLE)


def rename_titles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the latest rename per title in a single update and return each title's outcome.

    All renames are evaluated against the same snapshot, so they don't chain. A rename is rejected
    if its new name is invalid, or is the current or requested name of another title.
    """
    draft = open_draft(spark, folder, output)
    requests = (
        draft.read(CHANGES)
        .filter(F.col("action") == RENAME_TITLE)
        .groupBy("title_nm")
        .agg(
            F.max_by("new_title_nm", "change_id").alias("wanted"),
            F.lit(True).alias("requested"),
        )
    )
    titles = freeze(draft.read(JOB_TITLE).join(requests, "title_nm", "left"))
    old_and_new_names = F.array_distinct(F.array("title_nm", "wanted"))
    all_names = titles.select(F.explode(old_and_new_names).alias("wanted"))
    conflicts = all_names.groupBy("wanted").count().filter("count > 1")

    can_rename = is_valid_title(F.col("wanted")) & ~F.col("contested")
    outcome = (
        F.when(can_rename, "renamed")
        .when(F.col("requested"), "refused")
        .otherwise("unchanged")
    )
    renamed = flag_known_keys(titles, conflicts, "wanted", "contested").select(
        "title_id",
        F.col("title_nm").alias("old_title_nm"),
        F.when(can_rename, F.col("wanted"))
        .otherwise(F.col("title_nm"))
        .alias("title_nm"),
        outcome.alias("outcome"),
    )

    written = draft.replace(JOB_TITLE, renamed, ["old_title_nm", "outcome"])
    enforce_constraints(build_table_checks([JOB_TITLE], draft.read))
    draft.publish()
    return written.select(*renamed.columns)


def delete_titles_restricted(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply change log deletes, rejecting any statement with a title that job history references.

    Returns the outcome for each existing title. The ``blocked_title_deletes`` table lists the
    referenced titles that blocked each rejected statement.
    """
    draft = open_draft(spark, folder, output)
    reference_counts = draft.read(HISTORY).groupBy("title_id").count()
    titles = freeze(
        draft.read(JOB_TITLE)
        .join(reference_counts, "title_id", "left")
        .select("title_id", "title_nm", or_zero("count").alias("referencing_rows"))
    )
    requests = draft.read(CHANGES).filter(F.col("action") == DROP_TITLE)
    targets = freeze(
        requests.select("statement_id", "title_nm").join(titles, "title_nm").distinct()
    )
    blocked_deletes = targets.filter("referencing_rows > 0")

    rejected_statements = blocked_deletes.select("statement_id").distinct()
    outcome = F.when(F.bool_and("refused"), "refused").otherwise("deleted")
    flagged = flag_known_keys(targets, rejected_statements, "statement_id", "refused")
    outcomes = flagged.groupBy("title_id").agg(outcome.alias("outcome"))
    result = freeze(
        titles.join(outcomes, "title_id", "left").fillna({"outcome": "kept"})
    )

    run_concurrently(
        spark,
        [
            lambda: draft.replace(JOB_TITLE, result.filter("outcome <> 'deleted'")),
            lambda: draft.replace(BLOCKED_DELETES, blocked_deletes),
        ],
    )
    draft.publish()
    return result

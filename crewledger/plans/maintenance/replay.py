"""Replay job title inserts, renames and deletes as if applied sequentially.

Each change depends only on which titles own the one or two names it references. The log is
therefore split into bounded-size blocks that are replayed in parallel, each from an estimated start
state. The first estimate is the stored table; later ones use the output of the preceding blocks.
Only blocks whose start state changed are replayed again. At the fixed point, the result is
identical to a sequential replay.

The first block is correct after one iteration, and each further iteration finalizes at least one
more. In practice, the iteration count is about the length of the longest cross-block dependency
chain.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.operators.joins import join_salted, flag_known_keys
from crewledger.operators.numbering import add_row_numbers
from crewledger.operators.validation import enforce_constraints, build_table_checks
from crewledger.plans.maintenance.change_log import (
    ADD_TITLE,
    DROP_TITLE,
    RENAME_TITLE,
    is_valid_title,
)
from crewledger.runtime import freeze, group_rows
from crewledger.sources.database import Database, Draft, open_draft
from crewledger.tables import CHANGES, HISTORY, JOB_TITLE

# A title is identified by its stored ID or, until IDs are assigned, by the change that inserted it.
_TITLE_SCHEMA = "struct<stored_id: bigint, added_by: bigint, in_use: boolean>"
_RESULT_SCHEMA = (
    "block bigint, change_id bigint, action string, title_nm string, new_title_nm string, "
    f"outcome string, title {_TITLE_SCHEMA}"
)


def replay_titles(draft: Draft, log_df: DataFrame) -> DataFrame:
    """Apply logged title changes to the job title table and return each change's outcome."""
    initial_state_df = freeze(_read_title_state(draft))
    results_df = _replay_until_converged(log_df, initial_state_df)

    inserts_df = results_df.filter(
        (F.col("action") == ADD_TITLE) & (F.col("outcome") == "applied")
    )
    max_id = draft.highest_id(JOB_TITLE)
    new_ids_df = add_row_numbers(
        inserts_df.select("title.added_by"), "new_id", ["added_by"], max_id
    )
    draft.reserve_ids(JOB_TITLE, max_id + new_ids_df.count())
    title_id = F.coalesce("stored_id", "new_id").alias("title_id")

    latest_writes_df = _get_latest_writes(results_df, "name")
    final_state_df = (
        initial_state_df.join(latest_writes_df, "name", "left_anti")
        .unionByName(latest_writes_df.select("name", "write.holder").dropna())
        .select(F.col("name").alias("title_nm"), "holder.*")
    )
    draft.replace(
        JOB_TITLE,
        final_state_df.join(new_ids_df, "added_by", "left").select(
            title_id, "title_nm"
        ),
    )
    enforce_constraints(build_table_checks([JOB_TITLE], draft.read))

    outcomes_df = results_df.select("change_id", "action", "outcome", "title.*")
    return join_salted(outcomes_df, new_ids_df, ["added_by"]).select(
        "change_id", "action", "outcome", title_id
    )


def replay_title_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay title changes in order, marking each as ``applied``, ``refused`` or ``no_match``."""
    draft = open_draft(spark, folder, output)
    outcomes_df = replay_titles(draft, draft.read(CHANGES))
    draft.publish()
    return outcomes_df


def _read_title_state(db: Database) -> DataFrame:
    referenced_ids_df = db.read(HISTORY).select("title_id").distinct()
    title_struct = F.struct("title_id", F.lit(None), "in_use").cast(_TITLE_SCHEMA)
    titles_df = flag_known_keys(
        db.read(JOB_TITLE), referenced_ids_df, "title_id", "in_use"
    )
    return titles_df.select(
        F.col("title_nm").alias("name"), title_struct.alias("holder")
    )


def _replay_until_converged(
    log_df: DataFrame, initial_state_df: DataFrame
) -> DataFrame:
    changes_df = _assign_change_blocks(log_df)
    name = F.explode(F.array_compact(F.array("title_nm", "new_title_nm"))).alias("name")
    block_names_df = (
        changes_df.select("block", name)
        .distinct()
        .join(initial_state_df, "name", "left")
    )
    if changes_df.filter("block > 0").isEmpty():
        return freeze(_replay_blocks(changes_df, block_names_df))

    state_df = block_names_df = freeze(block_names_df)
    results_df = freeze(_replay_blocks(changes_df, state_df))
    while True:
        next_state_df = freeze(_get_block_start_state(block_names_df, results_df))
        stale_blocks_df = freeze(
            next_state_df.subtract(state_df).select("block").distinct()
        )
        if stale_blocks_df.isEmpty():
            return results_df
        recomputed_df = _replay_blocks(
            *(
                df.join(stale_blocks_df, "block", "semi")
                for df in (changes_df, next_state_df)
            )
        )
        results_df = freeze(
            results_df.join(stale_blocks_df, "block", "anti").unionByName(recomputed_df)
        )
        state_df = next_state_df


def _get_block_start_state(
    block_names_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Resolve each block's names to the latest write from earlier blocks, or the stored title."""
    # Each window partition has at most one row per block, however many changes reference the name.
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_write = F.coalesce(
        F.last("write", ignorenulls=True).over(preceding_window), F.struct("holder")
    )
    return (
        block_names_df.join(
            _get_latest_writes(results_df, "name", "block"), ["name", "block"], "left"
        )
        .withColumn("holder", latest_write["holder"])
        .select(*block_names_df.columns)
    )


def _assign_change_blocks(log_df: DataFrame) -> DataFrame:
    action = F.col("action")
    new_name = F.when(action == RENAME_TITLE, F.col("new_title_nm"))
    target_name = F.when(action == ADD_TITLE, F.col("title_nm")).otherwise(new_name)
    changes_df = log_df.filter(action.isin(ADD_TITLE, RENAME_TITLE, DROP_TITLE)).select(
        "change_id",
        "action",
        "title_nm",
        new_name.alias("new_title_nm"),
        is_valid_title(target_name).alias("valid"),
    )
    numbered_df = add_row_numbers(
        changes_df.distinct(), "place", ["change_id"], after=-1
    )
    block_id = F.floor(F.col("place") / group_rows(log_df.sparkSession))
    return numbered_df.select(block_id.alias("block"), *changes_df.columns)


def _replay_blocks(changes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Replay each block in ``change_id`` order, starting from its own name-to-title mapping."""

    # Nested so it is pickled by value and the executors only need PyArrow.
    def replay_block(block: pa.Table, start_state: pa.Table) -> pa.Table:
        block = block.sort_by("change_id")
        titles_by_name = {
            row["name"]: row["holder"]
            for row in start_state.to_pylist()
            if row["holder"]
        }
        outcomes, titles = [], []
        for change in block.to_pylist():
            name = change["title_nm"]
            new_name = change["new_title_nm"]
            title = titles_by_name.get(name)
            outcome = "refused"
            if change["action"] == ADD_TITLE:
                title = None
                if change["valid"] and name not in titles_by_name:
                    title = {
                        "stored_id": None,
                        "added_by": change["change_id"],
                        "in_use": False,
                    }
                    titles_by_name[name], outcome = title, "applied"
            elif title is None:
                outcome = "no_match"
            elif change["action"] == RENAME_TITLE:
                if change["valid"] and (
                    new_name == name or new_name not in titles_by_name
                ):
                    titles_by_name[new_name], outcome = (
                        titles_by_name.pop(name),
                        "applied",
                    )
            elif not title["in_use"]:
                del titles_by_name[name]
                outcome = "applied"
            outcomes.append(outcome)
            titles.append(title)
        return (
            block.drop_columns("valid")
            .append_column("outcome", pa.array(outcomes, pa.string()))
            .append_column(
                "title", pa.array(titles, start_state.schema.field("holder").type)
            )
        )

    # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
    grouped_state = state_df.toDF(*state_df.columns).groupBy("block")
    return (
        changes_df.groupBy("block")
        .cogroup(grouped_state)
        .applyInArrow(replay_block, _RESULT_SCHEMA)
    )


def _get_latest_writes(results_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest ``write`` struct per key. Its ``holder`` is null if the name was freed."""
    action, old_name, new_name, title = map(
        F.col, ("action", "title_nm", "new_title_nm", "title")
    )
    keeps_old_name = (action == ADD_TITLE) | (old_name == new_name)
    writes = F.array(
        F.struct(old_name.alias("name"), F.when(keeps_old_name, title).alias("holder")),
        F.struct(new_name.alias("name"), title.alias("holder")),
    )
    return (
        results_df.filter(F.col("outcome") == "applied")
        .select("block", "change_id", F.inline(writes))
        .dropna(subset=["name"])
        .groupBy(*keys)
        .agg(F.max_by(F.struct("holder"), "change_id").alias("write"))
    )

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewledger import Database
from crewledger.operators.validation import ConstraintViolation
from crewledger.plans import directory, maintenance
from crewledger.plans.maintenance import statements
from crewledger.runtime import GROUP_ROWS
from crewledger.sources.database import open_draft, read_table
from crewledger.tables import CHANGES, EMPLOYEE, HISTORY, JOB_TITLE
from tests import brute_force
from tests.builders import (
    change,
    employee,
    create_df,
    period,
    read_rows,
    collect_tuples,
)

STORED_TITLES = [(2, "Clerk"), (7, "Courier")]


@pytest.fixture
def staffed(tiny_firm):
    """Return a factory for a ``tiny_firm`` database with one clerk and the given pending changes."""
    return lambda *changes: tiny_firm(
        employee=[employee()], employee_job_history=[period(1)], hr_change=changes
    )


@pytest.fixture
def draft(spark, staffed, output):
    return open_draft(spark, staffed(), output)


def test_deleted_id_is_not_reused(spark, staffed, output):
    snapshots_df = maintenance.job_title_lifecycle(spark, staffed(), output)
    assert collect_tuples(snapshots_df.filter("title_id > 7")) == [
        (1, 8, "Web Programmer"),
        (2, 8, "Web Developer"),
        (4, 9, "Web Programmer"),
    ]
    assert collect_tuples(snapshots_df.filter("title_id <= 7")) == [
        (step, *title) for step in (1, 2, 3, 4) for title in STORED_TITLES
    ]
    assert Database.open(spark, output).highest_id(JOB_TITLE) == 9


def test_rejected_statements_do_not_modify_rows_or_consume_ids(spark, staffed, output):
    snapshots_df = maintenance.job_title_lifecycle(
        spark, staffed(), output, "Pilot", "Clerk"
    )
    titles = [*STORED_TITLES, (8, "Pilot")]
    assert collect_tuples(snapshots_df) == [
        (step, *title) for step in (1, 2, 3, 4) for title in titles
    ]
    db = Database.open(spark, output)
    assert (db.version, db.highest_id(JOB_TITLE)) == (1, 8)


@pytest.mark.parametrize(
    ("name", "rule"), [("Clerk", "unique"), (None, "not_null"), ("x" * 101, "width")]
)
def test_insert_is_rejected_if_any_row_is_invalid(spark, draft, name, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        statements.insert(
            draft, JOB_TITLE, create_df(spark, "title_nm string", [("Pilot",), (name,)])
        )
    assert collect_tuples(draft.read(JOB_TITLE)) == STORED_TITLES


def test_statements_see_earlier_writes_in_same_draft(spark, draft):
    employee_df = (
        draft.read(EMPLOYEE)
        .select(*EMPLOYEE.required)
        .withColumn("emp_id", F.lit("E2"))
    )
    position_df = (
        draft.read(HISTORY).drop("history_id").withColumn("emp_id", F.lit("E2"))
    )
    with pytest.raises(ConstraintViolation, match="emp_id foreign_key"):
        statements.insert(draft, HISTORY, position_df)

    statements.insert(
        draft, EMPLOYEE, employee_df.union(employee_df), skip_conflicts=True
    )
    statements.insert(draft, HISTORY, position_df)
    statements.update(
        draft, HISTORY, F.col("emp_id") == "E2", {"salary": F.col("salary") * 1.1}
    )
    assert collect_tuples(draft.publish().read(HISTORY), "history_id", "salary") == [
        (1, Decimal(50_000)),
        (2, Decimal(55_000)),
    ]


def test_update_rejects_foreign_key_violation_and_primary_key_change(draft):
    with pytest.raises(ConstraintViolation, match="dept_id foreign_key"):
        statements.update(draft, EMPLOYEE, F.lit(True), {"dept_id": F.lit(99)})
    with pytest.raises(ValueError, match="title_id"):
        statements.update(draft, JOB_TITLE, F.lit(True), {"title_id": F.lit(1)})


def test_insert_rejects_explicit_value_for_generated_id(draft):
    with pytest.raises(ValueError, match="title_id"):
        statements.insert(draft, JOB_TITLE, draft.read(JOB_TITLE))


def test_delete_is_rejected_if_any_title_is_referenced(draft):
    with pytest.raises(ConstraintViolation, match="restrict"):
        statements.delete(draft, JOB_TITLE, F.col("title_nm").startswith("C"))
    assert collect_tuples(draft.read(JOB_TITLE)) == STORED_TITLES


def test_blocking_titles_are_reported(spark, staffed, output):
    changes = [
        change(1, "DROP_TITLE", title_nm="Clerk"),
        change(2, "DROP_TITLE", title_nm="Courier", statement_id=1),
        change(3, "DROP_TITLE", title_nm="Courier"),
    ]
    maintenance.delete_titles_restricted(spark, staffed(*changes), output)
    db = Database.open(spark, output)
    assert collect_tuples(db.read(JOB_TITLE)) == [(2, "Clerk")]
    assert collect_tuples(
        db.read("blocked_title_deletes"), "statement_id", "title_nm"
    ) == [(1, "Clerk")]


def test_only_inserted_titles_are_written(spark, odd_firm, output):
    inserted_df = maintenance.insert_titles_strict(spark, odd_firm, output).dropna()
    existing_df = read_table(spark, odd_firm, JOB_TITLE)
    assert collect_tuples(read_table(spark, output, JOB_TITLE)) == collect_tuples(
        existing_df.union(inserted_df.select(*existing_df.columns))
    )


def test_soft_delete_hides_employee_from_view_and_retains_history(
    spark, staffed, output
):
    changes = [
        change(1, "END_EMPLOYMENT", emp_id="E1"),
        change(2, "END_EMPLOYMENT", emp_id="E1", effective_dt=date(2025, 2, 1)),
        change(3, "END_EMPLOYMENT", emp_id="E1", effective_dt=date(2025, 1, 1)),
    ]
    maintenance.soft_delete_employees(spark, staffed(*changes), output)
    assert directory.view_employee_public(spark, output).isEmpty()
    assert collect_tuples(read_table(spark, output, HISTORY), "end_dt") == [
        (date(2025, 2, 1),)
    ]
    assert collect_tuples(
        read_table(spark, output, "idle_endings"), "change_id", "reasons"
    ) == [
        (1, "missing_effective_dt"),
        (3, "nothing_open"),
    ]


def test_transfer_is_rejected_if_any_id_is_unknown(spark, staffed, output):
    changes = [
        change(1, "TRANSFER", emp_id="E1", dept_id=5, location_id=99),
        change(2, "TRANSFER"),
    ]
    result_df = maintenance.apply_transfers(spark, staffed(*changes), output)
    assert collect_tuples(result_df, "dept_id", "transfers") == [(1, 0)]
    assert collect_tuples(
        read_table(spark, output, "refused_transfers"), "change_id", "reasons"
    ) == [
        (1, "unknown_location"),
        (2, "unknown_employee"),
    ]


def test_position_change_is_idempotent(spark, staffed, output):
    fields = {
        "emp_id": "E1",
        "title_id": 7,
        "salary": Decimal(1),
        "effective_dt": date(2025, 1, 1),
    }
    maintenance.apply_position_changes(
        spark, staffed(change(1, "NEW_POSITION", **fields)), output
    )
    rerun_df = maintenance.apply_position_changes(spark, output, output)
    assert collect_tuples(rerun_df, "history_id", "end_dt", "outcome") == [
        (1, date(2025, 1, 1), "unchanged"),
        (2, None, "unchanged"),
    ]
    assert collect_tuples(
        read_table(spark, output, "refused_positions"), "reasons"
    ) == [("backdated",)]


def assert_matches_sequential_replay(spark, db_path, output):
    titles = {row["title_id"]: row["title_nm"] for row in read_rows(db_path, JOB_TITLE)}
    max_existing_id = max(titles, default=0)
    referenced_ids = {row["title_id"] for row in read_rows(db_path, HISTORY)}
    expected = brute_force.replay_titles(
        titles, referenced_ids, read_rows(db_path, CHANGES)
    )

    assert (
        collect_tuples(maintenance.replay_title_changes(spark, db_path, output))
        == expected
    )
    db = Database.open(spark, output)
    assert collect_tuples(db.read(JOB_TITLE)) == sorted(titles.items())
    assert db.highest_id(JOB_TITLE) == max(
        [max_existing_id, *(row[3] or 0 for row in expected)]
    )


@pytest.mark.parametrize("block_rows", [12, 10_000])
def test_replay_matches_sequential_for_any_block_size(
    spark, odd_firm, output, configure, block_rows
):
    configure(GROUP_ROWS, block_rows)
    assert_matches_sequential_replay(spark, odd_firm, output)


@pytest.mark.parametrize("firm", ["larger_firm", "empty_firm"])
def test_replay_matches_sequential_on_large_and_empty_inputs(
    spark, request, output, firm
):
    assert_matches_sequential_replay(spark, request.getfixturevalue(firm), output)


def test_replay_resolves_rename_chain_across_blocks(spark, staffed, output, configure):
    configure(GROUP_ROWS, 2)
    renames = [
        change(step, "RENAME_TITLE", title_nm=f"T{step - 1}", new_title_nm=f"T{step}")
        for step in range(1, 8)
    ]
    changes = [
        change(0, "ADD_TITLE", title_nm="T0"),
        *renames,
        change(8, "DROP_TITLE", title_nm="T7"),
    ]
    assert_matches_sequential_replay(spark, staffed(*changes), output)

"""Test record retention, referential integrity, and lossless backup and restore on a live database."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crewledger import Database
from crewledger.operators.validation import ConstraintViolation
from crewledger.plans import directory, loading
from crewledger.plans.directory.views import denormalize_positions
from crewledger.plans.loading.restoring import restore
from crewledger.plans.maintenance import statements
from crewledger.sources.database import read_table
from crewledger.tables import EMPLOYEE, HISTORY, NORMALIZED_TABLES
from tests.builders import employee, period, staged, collect_tuples


@pytest.fixture
def live_firm(tiny_firm):
    """Return a factory for a database with two employees, one job period each, and the given staging rows."""
    employees = [employee(), employee("E2")]
    periods = [period(1), period(2, "E2")]
    return lambda *rows: tiny_firm(
        employee=employees, employee_job_history=periods, hr_staging=rows
    )


@pytest.mark.parametrize(
    ("load", "orphan"),
    [(loading.load_employee, "E2"), (loading.load_job_history, "E3")],
)
def test_single_table_load_reports_orphans_and_fails_if_run_in_place(
    spark, live_firm, output, load, orphan
):
    db_path = live_firm(staged(), staged("E3"))
    load(spark, db_path, output)
    assert collect_tuples(read_table(spark, output, "orphaned_history"), "emp_id") == [
        (orphan,)
    ]
    with pytest.raises(ConstraintViolation, match="emp_id foreign_key: 1"):
        load(spark, db_path, db_path)
    assert Database.open(spark, db_path).version == 0


@pytest.mark.parametrize("load", [loading.normalize_staging, loading.load_job_history])
def test_load_violating_retention_is_rejected(spark, live_firm, load):
    db_path = live_firm(staged())
    with pytest.raises(ConstraintViolation, match="employee_job_history retention: 1"):
        load(spark, db_path, db_path)
    assert Database.open(spark, db_path).version == 0


def test_blocked_reload_reports_reasons_and_leaves_tables_unchanged(spark, live_firm):
    db_path = live_firm(staged(job_title="Courier"), staged("E2", email=None))
    assert collect_tuples(
        loading.enforce_record_retention(spark, db_path, db_path)
    ) == [
        ("employee", "E2", None, "invalid_row"),
        ("employee_job_history", "E1", 1, "not_staged"),
        ("employee_job_history", "E2", 2, "invalid_row"),
    ]
    before = Database.open(spark, db_path, 0)
    after = Database.open(spark, db_path)
    assert all(after.paths(spec) == before.paths(spec) for spec in NORMALIZED_TABLES)


def test_reload_retaining_all_records_is_published(spark, live_firm):
    db_path = live_firm(staged(job_title=" Clerk "), staged("E2"), staged("E3"))
    assert loading.enforce_record_retention(spark, db_path, db_path).isEmpty()
    assert read_table(spark, db_path, EMPLOYEE).count() == 3


@pytest.mark.parametrize("spec", [EMPLOYEE, HISTORY], ids=lambda spec: spec.name)
def test_delete_requires_retention_override(spark, tiny_firm, spec):
    db_path = tiny_firm(employee=[employee()], employee_job_history=[period(1, "E2")])
    draft = Database.open(spark, db_path).draft()
    with pytest.raises(ConstraintViolation, match="retention"):
        statements.delete(draft, spec, F.lit(True))
    assert draft.read(spec).count() == 1
    statements.delete(draft, spec, F.lit(True), despite_retention=True)
    assert draft.read(spec).isEmpty()


def test_restore_preserves_all_positions_and_salary_precision(
    spark, larger_firm, tmp_path
):
    export_path = str(tmp_path / "exports")
    restore_path = str(tmp_path / "restored")
    directory.export_spreadsheet(spark, larger_firm, export_path)
    original_df = denormalize_positions(Database.open(spark, larger_firm))
    assert not original_df.filter("salary % 1 > 0").isEmpty()
    assert not original_df.filter("city IS NULL").isEmpty()
    assert collect_tuples(
        denormalize_positions(restore(spark, export_path, restore_path))
    ) == collect_tuples(original_df)


def test_restore_preserves_edge_case_values_and_is_idempotent(spark, tiny_firm, output):
    # Synthetic values chosen to expose CSV quoting bugs or unintended cleansing.
    texts = [
        "",
        None,
        " a ",
        "\t",
        '"',
        '""',
        "a,b",
        "a\\",
        "x\r\ny",
        "\r",
        "\n",
        "#N/A",
    ]
    employees = [
        employee(f"#{n}", emp_nm=text or "", manager_nm=text, city=text, state=None)
        for n, text in enumerate(texts)
    ]
    overrides = {"salary": Decimal("-0.05"), "end_dt": date(2100, 1, 1)}
    periods = [
        period(n, f"#{n % len(texts)}", **overrides) for n in range(2 * len(texts))
    ]
    db_path = tiny_firm(
        employee=[*employees, employee("idle")],
        employee_job_history=[
            *periods,
            period(98, "unknown"),
            period(99, "#0", title_id=0),
        ],
    )
    expected = collect_tuples(denormalize_positions(Database.open(spark, db_path)))
    assert (
        collect_tuples(loading.restore_from_export(spark, db_path, output)) == expected
    )
    first_db = Database.open(spark, output)
    assert collect_tuples(first_db.read("left_out_of_export")) == [
        ("employee", 1),
        (HISTORY.name, 2),
    ]

    loading.restore_from_export(spark, db_path, output)
    assert all(
        collect_tuples(first_db.latest().read(spec))
        == collect_tuples(first_db.read(spec))
        for spec in NORMALIZED_TABLES
    )


def test_restore_rejects_malformed_export_without_publishing(
    spark, live_firm, tmp_path, output
):
    export_path = tmp_path / "exports"
    directory.export_spreadsheet(spark, live_firm(), str(export_path))
    valid_csv = next(export_path.glob("*.csv")).read_text()
    Path(export_path, "damaged.csv").write_text(valid_csv.replace("50000", "much"))
    with pytest.raises(ConstraintViolation, match="malformed_line"):
        restore(spark, str(export_path), output)
    assert Database.open(spark, output).version == 0

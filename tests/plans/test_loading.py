from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crewledger import Database
from crewledger.operators.validation import ConstraintViolation
from crewledger.plans import directory, loading, quality, staging
from crewledger.plans.loading import database
from crewledger.plans.staging import rules
from crewledger.sources.database import open_output, read_table
from crewledger.sources.delimited import write_delimited
from crewledger.tables import (
    EDUCATION,
    EMPLOYEE,
    HISTORY,
    NORMALIZED_TABLES,
    OFFICE,
    SHEET,
    SHEET_HEADERS,
    STAGING,
)
from tests.builders import (
    employee,
    period,
    sheet_line,
    staged,
    collect_tuples,
    write_table,
)


def read_normalized_tables(spark, db_path):
    db = Database.open(spark, db_path)
    return {spec.name: collect_tuples(db.read(spec)) for spec in NORMALIZED_TABLES}


@pytest.fixture(scope="module")
def normalized(spark, odd_firm, tmp_path_factory):
    db_path = str(tmp_path_factory.mktemp("normalized"))
    loading.normalize_staging(spark, odd_firm, db_path)
    return db_path


def test_install_normalizes_spreadsheet_into_six_tables(
    spark, tiny_firm, tmp_path, output
):
    past_position = {
        "start_dt": "2015-03-01",
        "end_dt": "\t2020-01-01\t",
        "job_title": "Courier",
    }
    lines = [
        sheet_line(1, department_nm="Fleet", **past_position),
        sheet_line(2, emp_nm="Ada Venn ", manager=" #N/A", city="Minnapolis"),
        sheet_line(
            3,
            emp_id="E2",
            manager="None",
            city="Minneapolis",
            education_lvl="No College",
        ),
        sheet_line(4, emp_id="E3", hire_dt="2020-02-30", state="XYZ"),
        sheet_line(5, emp_id="E4", email="", salary="100000000"),
    ]
    export_dir = str(tmp_path / "exports")
    write_delimited(
        read_table(spark, tiny_firm(hr_sheet=lines), SHEET), export_dir, SHEET_HEADERS
    )
    db = database.install(spark, export_dir, output)

    assert collect_tuples(db.read(OFFICE)) == [(1, "Quay", "Minneapolis", "XB")]
    assert collect_tuples(db.read(EDUCATION)) == [(1, "No College"), (2, "Doctorate")]
    assert collect_tuples(db.read(EMPLOYEE), "emp_id", "emp_nm", "manager_nm") == [
        ("E1", "Ada Venn", None),
        ("E2", "Ada Venn", "None"),
    ]
    assert collect_tuples(db.read(HISTORY), "history_id", "emp_id", "end_dt") == [
        (1, "E1", date(2020, 1, 1)),
        (2, "E1", None),
        (3, "E2", None),
    ]
    assert collect_tuples(db.read("rejected_lines"), "hire_dt", "reasons") == [
        ("2020-02-30", "hire_dt:bad_date,state:too_long")
    ]
    assert collect_tuples(db.read("quarantine"), "reasons") == [
        ("missing_email,salary_overflow",)
    ]
    # The past position shows the current department, taken from the row with the later start date.
    assert collect_tuples(
        spark.sql("SELECT DISTINCT DEPARTMENT FROM vw_excel_replica")
    ) == [("Sales",)]


def test_export_install_round_trip_preserves_positions(spark, sample_firm, tmp_path):
    source, export_dir, target = (
        str(tmp_path / name) for name in ("first", "exports", "second")
    )
    loading.normalize_staging(spark, sample_firm, source)
    directory.export_spreadsheet(spark, source, export_dir)
    db = database.install(spark, export_dir, target)

    # Exports conflate empty strings with nulls, so rows with an empty required field are quarantined.
    optional_cols = ("MANAGER", "END_DT", "ADDRESS", "EDUCATION LEVEL")
    source_df = directory.view_flat_replica(spark, source).replace("", None)
    valid_df = source_df.dropna(
        subset=[name for name in source_df.columns if name not in optional_cols]
    )
    assert collect_tuples(directory.view_flat_replica(spark, target)) == collect_tuples(
        valid_df
    )
    assert db.read("quarantine").count() == source_df.count() - valid_df.count()


def test_normalize_is_idempotent_regardless_of_row_order(spark, odd_firm, normalized):
    expected = read_normalized_tables(spark, normalized)
    draft = open_output(spark, normalized)
    database.normalize(
        draft, read_table(spark, odd_firm, STAGING).repartition(5, F.rand(1))
    )
    draft.publish()
    assert read_normalized_tables(spark, normalized) == expected


def test_normalized_tables_satisfy_all_constraints(spark, normalized):
    report_df = quality.check_stored_constraints(spark, normalized)
    assert collect_tuples(
        report_df.groupBy("rule").agg(F.count("*"), F.sum("violating_rows"))
    ) == [
        ("foreign_key", 5, 0),
        ("not_null", 21, 0),
        ("primary_key", 6, 0),
        ("unique", 4, 0),
        ("width", 14, 0),
    ]


@pytest.mark.parametrize("failing_step", ["_build_employee", "_build_history"])
def test_failed_load_resumes_from_checkpoint(
    spark, odd_firm, normalized, output, monkeypatch, failing_step
):
    staging_df = read_table(spark, odd_firm, STAGING)
    original_step = getattr(database, failing_step)

    def fail_after_partial_write(draft, valid_df):
        original_step(draft, valid_df.limit(20))
        raise ConnectionError("the application was lost")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(database, failing_step, fail_after_partial_write)
        database.normalize_with_checkpoints(staging_df, output, "june")
    checkpoint_db = Database.open(spark, f"{output}/_loads/june")
    checkpoint_paths = {
        name: checkpoint_db.paths(name) for name in checkpoint_db.table_names()
    }
    assert OFFICE.name in checkpoint_paths and HISTORY.name not in checkpoint_paths
    assert Database.open(spark, output).table_names() == []

    database.normalize_with_checkpoints(staging_df, output, "june")
    assert read_normalized_tables(spark, output) == read_normalized_tables(
        spark, normalized
    )
    assert {
        name: Database.open(spark, output).paths(name) for name in checkpoint_paths
    } == checkpoint_paths


def test_constraint_violation_prevents_publish(spark, tiny_firm, output, monkeypatch):
    monkeypatch.setattr(
        "crewledger.plans.loading.employees.first_per_key", lambda df, *_: df
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        loading.normalize_staging(
            spark, tiny_firm(hr_staging=[staged(), staged()]), output
        )
    assert exc_info.value.violations == {"employee.emp_id primary_key": 2}
    assert Database.open(spark, output).version == 0


def test_refresh_preserves_ids_and_is_idempotent(spark, odd_firm, output):
    original_tables = read_normalized_tables(spark, odd_firm)
    loading.refresh_hr_database(spark, odd_firm, output)
    refreshed_tables = read_normalized_tables(spark, output)
    for name, rows in original_tables.items():
        key_len = 1 if name == EMPLOYEE.name else 3
        assert {row[:key_len] for row in rows} <= {
            row[:key_len] for row in refreshed_tables[name]
        }

    loading.refresh_hr_database(spark, output, output)
    assert read_normalized_tables(spark, output) == refreshed_tables
    assert read_normalized_tables(spark, odd_firm) == original_tables


def test_new_title_id_skips_orphaned_foreign_key(spark, tiny_firm, output):
    db_path = tiny_firm(
        hr_staging=[staged(job_title="Pilot")],
        employee=[employee()],
        employee_job_history=[period(1, title_id=8)],
    )
    loading.refresh_hr_database(spark, db_path, output)
    assert collect_tuples(
        read_table(spark, output, HISTORY), "history_id", "title_id"
    ) == [(1, 8), (2, 9)]


@pytest.mark.parametrize("merge", [loading.merge_employees, loading.merge_job_history])
def test_merge_is_idempotent(spark, odd_firm, output, merge):
    assert merge(spark, odd_firm, output).select("outcome").distinct().count() == 3
    assert collect_tuples(
        merge(spark, output, output).select("outcome").distinct()
    ) == [("unchanged",)]


def test_new_office_gets_corrected_city_and_next_id(spark, tiny_firm, output):
    db_path = tiny_firm(
        hr_staging=[staged(location=" Mill", city="Minnapolis ", state="MN")]
    )
    loading.merge_lookups(spark, db_path, output)
    assert collect_tuples(read_table(spark, output, OFFICE))[-1] == (
        4,
        "Mill",
        "Minneapolis",
        "MN",
    )


def test_load_falls_back_to_older_row_when_latest_is_invalid(spark, tiny_firm, output):
    invalid_row = staged(hire_dt=date(2024, 1, 1), department_nm="Nowhere", email=None)
    db_path = tiny_firm(hr_staging=[staged(education_lvl="Trade"), invalid_row])
    loaded_df = loading.load_employee(spark, db_path, output)
    assert collect_tuples(loaded_df, "hire_dt", "dept_id", "edu_id") == [
        (date(2020, 1, 1), 1, None)
    ]
    assert collect_tuples(
        read_table(spark, output, "employee_quarantine"), "reasons"
    ) == [("missing_email,unknown_department",)]


def test_merge_quarantines_invalid_positions(spark, tiny_firm, output):
    rows = [
        staged(salary=60_000),
        staged("E9"),
        staged(job_title="Pilot", start_dt=None),
    ]
    db_path = tiny_firm(
        hr_staging=rows, employee=[employee()], employee_job_history=[period(4)]
    )
    merged_df = loading.merge_job_history(spark, db_path, output)
    assert collect_tuples(merged_df, "history_id", "salary", "outcome") == [
        (4, Decimal(60_000), "updated")
    ]
    assert collect_tuples(
        read_table(spark, output, "history_quarantine"), "reasons"
    ) == [
        ("missing_start_dt,unknown_title",),
        ("unknown_employee",),
    ]


def test_load_rejects_renumbering_referenced_lookup(spark, tiny_firm):
    db_path = tiny_firm(employee=[employee()])
    with pytest.raises(ValueError, match="merge_lookups"):
        loading.load_department(spark, db_path, db_path)


def test_batch_is_appended_exactly_once(spark, tiny_firm):
    lines = [sheet_line(1, 10), sheet_line(2, 10, salary="lots")]
    db_path = tiny_firm(hr_staging=[staged()], hr_sheet=lines)
    staging.stage_append_batches(spark, db_path, db_path)
    write_table(Path(db_path, "hr_sheet.parquet"), SHEET, [*lines, sheet_line(3, 11)])

    ledger_df = staging.stage_append_batches(spark, db_path, db_path)
    assert collect_tuples(ledger_df) == [(10, 2, 1, 1, 2), (11, 1, 1, 0, 3)]
    assert (
        collect_tuples(read_table(spark, db_path, STAGING))
        == [tuple(staged().values())] * 3
    )
    assert collect_tuples(
        read_table(spark, db_path, "rejected_batch_lines"), "line_id"
    ) == [(2,)]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_firm, output):
    quarantined_df = staging.quarantine_staged_rows(spark, odd_firm, output).drop(
        "reasons"
    )
    valid_df = read_table(spark, output, "sound_staged_rows")
    assert collect_tuples(valid_df.union(quarantined_df)) == collect_tuples(
        read_table(spark, odd_firm, STAGING)
    )


def test_latest_staged_rows_match_loaded_employees(spark, sample_firm):
    latest_df = rules.cleanse(staging.latest_staged_rows(spark, sample_firm))
    columns = ("emp_id", "emp_nm", "email", "hire_dt", "address", "city", "state")
    loaded_df = loading.load_employee(spark, sample_firm)
    assert collect_tuples(latest_df, *columns) == collect_tuples(loaded_df, *columns)

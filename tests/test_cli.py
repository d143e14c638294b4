from datetime import date

import pytest
from pyspark.errors import AnalysisException

from crewledger import Database, plans
from crewledger.cli import main
from crewledger.tables import JOB_TITLE, SHEET_HEADERS, STAGING
from tests.builders import catalog, employee, period, staged, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def write_export(export_dir, *rows):
    export_dir.mkdir()
    lines = [SHEET_HEADERS.values(), *(map(str, row.values()) for row in rows)]
    (export_dir / "export.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    return str(export_dir)


def test_every_job_is_listed(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}" in stdout for name in plans.get_all_jobs())


def test_install_refresh_and_query(tmp_path, output, capsys):
    main(["install", write_export(tmp_path / "exports", staged()), output])
    promotion_row = staged(job_title="Archivist", start_dt=date(2024, 1, 1))
    main(["refresh", write_export(tmp_path / "newer", promotion_row), output])
    main(["sql", output, "SELECT job_title FROM sp_get_employee_job_history('ada%')"])
    assert "|Clerk    |\n|Archivist|" in capsys.readouterr().out

    main(["sql", output, "SELECT * FROM employee_job_history", "--role", "NoMgr"])
    assert "|title_id|start_dt" in capsys.readouterr().out


def test_dml_commands_enforce_constraints(spark, tiny_firm):
    db_path = tiny_firm(employee=[employee()], employee_job_history=[period(1)])
    main(["insert", db_path, "job_title", "title_nm=Archivst"])
    main(
        [
            "update",
            db_path,
            "job_title",
            "title_nm=Archivist",
            "--where",
            "title_id = 8",
        ]
    )
    main(["delete", db_path, "job_title", "--where", "title_nm = 'Courier'"])
    with pytest.raises(SystemExit, match="restrict"):
        main(["delete", db_path, "job_title", "--where", "true"])
    assert collect_tuples(Database.open(spark, db_path).read(JOB_TITLE)) == [
        (2, "Clerk"),
        (8, "Archivist"),
    ]


def test_sql_accepts_double_quoted_identifiers(tiny_firm, capsys):
    db_path = tiny_firm(employee=[employee(edu_id=4)], employee_job_history=[period(1)])
    main(["sql", db_path, 'SELECT "EDUCATION LEVEL" FROM vw_excel_replica'])
    assert "|Doctorate" in capsys.readouterr().out


def test_named_load_is_published_once(spark, tiny_firm, output):
    command = ["run", "normalize_staging", tiny_firm(hr_staging=[staged()])]
    for _ in range(2):
        main([*command, f"output={output}", "load_name=june"])
    assert Database.open(spark, output).version == 1


def test_parameter_types_are_inferred_from_defaults(spark, tiny_firm, output):
    history = [period(1, end_dt=date(2021, 1, 1)), period(2, start_dt=date(2021, 1, 1))]
    db_path = tiny_firm(employee=[employee()], employee_job_history=history)
    main(["run", "workforce_as_of", db_path, "day=2022-01-01", "--save", output])
    assert collect_tuples(spark.read.parquet(output), "history_id") == [(2,)]


def test_unknown_parameter_is_rejected(tiny_firm):
    with pytest.raises(SystemExit, match="day"):
        main(["run", "workforce_as_of", tiny_firm(), "date=2022-01-01"])


def test_stream_ingests_delimited_exports(spark, tmp_path, output):
    input_dir = write_export(
        tmp_path / "inbox", staged("E1"), staged("E2", salary="many")
    )
    main(["stream", "ingest_exports", input_dir, output])
    db = Database.open(spark, output)
    assert collect_tuples(db.read(STAGING), "emp_id", "salary") == [("E1", 50_000)]
    assert collect_tuples(db.read("rejected_lines"), "reasons") == [
        ("salary:bad_integer",)
    ]


def test_history_logs_notice_when_no_employee_matches(tiny_firm, caplog):
    main(["history", tiny_firm(), "nobody%"])
    assert "No employee found matching name: nobody%" in caplog.text


def test_granted_column_is_readable_until_revoked(tiny_firm, capsys):
    db_path = tiny_firm(catalog_column=catalog(JOB_TITLE))
    query = ["sql", db_path, "SELECT * FROM job_title", "--role", "auditor"]
    main(["grant", db_path, "auditor", "job_title", "title_nm"])
    main(query)
    assert "\n|title_nm|\n" in capsys.readouterr().out
    main(["revoke", db_path, "auditor", "job_title"])
    with pytest.raises(AnalysisException):
        main(query)


def test_job_history_is_not_deleted_by_default(tiny_firm):
    db_path = tiny_firm(employee_job_history=[period(1)])
    with pytest.raises(SystemExit, match="retention"):
        main(["delete", db_path, "employee_job_history", "--where", "true"])

import time
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from crewledger import Database
from crewledger.plans import access, directory, maintenance, reports
from crewledger.plans.directory import search
from crewledger.plans.directory.sql_objects import register_database
from crewledger.tables import EMPLOYEE, HISTORY
from tests.brute_force import matches_pattern
from tests.builders import NOON, change, employee, period, collect_tuples


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (directory.employee_roster, lambda row: (row.department, row.employee_name)),
        (directory.view_flat_replica, lambda row: (row.EMP_ID, row.START_DT)),
        (directory.job_history_by_name, lambda row: row.start_dt),
        (directory.job_history_function, lambda row: row.start_date),
        (reports.department_headcount, lambda row: -row.employee_count),
        (access.column_privileges, tuple),
        (access.table_privileges, tuple),
    ],
)
def test_listings_are_sorted(spark, larger_firm, job, key):
    keys = [key(row) for row in job(spark, larger_firm).collect()]
    assert len(keys) > 5
    assert keys == sorted(keys)


def test_employee_appears_once_per_open_period(spark, tiny_firm):
    history = [period(1), period(2), period(3, "E2", end_dt=date(2099, 1, 1))]
    db_path = tiny_firm(
        employee=[employee(), employee("E2")], employee_job_history=history
    )
    public_df = directory.view_employee_public(spark, db_path)
    assert collect_tuples(public_df, "emp_id", "education_level") == [("E1", None)] * 2
    assert collect_tuples(reports.department_headcount(spark, db_path)) == [
        ("Sales", 2)
    ]


def test_public_view_does_not_expose_salary(spark, sample_firm):
    public_df = directory.view_employee_public(spark, sample_firm)
    queries = [
        lambda: public_df.filter("salary > 0"),
        lambda: public_df.orderBy("salary"),
        lambda: spark.sql("SELECT salary FROM vw_employee_public"),
        lambda: spark.sql("SELECT emp_id FROM vw_employee_public WHERE salary > 0"),
    ]
    for query in queries:
        with pytest.raises(AnalysisException):
            query()


@pytest.mark.parametrize(
    "pattern",
    ["PERSON 1_", "%o'vr%", r"\Orvella%", r"%\%)", "a\\", "' OR ''='", "{x}", "nobody"],
)
def test_history_function_handles_special_characters_without_sql_injection(
    spark, odd_firm, pattern
):
    db = Database.open(spark, odd_firm)
    history_df = search.get_history_with_names(db, db.read(EMPLOYEE))
    expected = [
        row for row in collect_tuples(history_df) if matches_pattern(pattern, row[0])
    ]

    assert (
        collect_tuples(directory.job_history_function(spark, odd_firm, pattern))
        == expected
    )
    result_df = spark.sql(
        "SELECT * FROM sp_get_employee_job_history(:p)", {"p": pattern}
    )
    assert collect_tuples(result_df) == expected
    start_dates = [row.start_date for row in result_df.collect()]
    assert start_dates == sorted(start_dates)


def test_registered_tables_can_be_joined_in_sql(spark, sample_firm):
    register_database(Database.open(spark, sample_firm))
    offices_df = spark.sql("""
        SELECT location_nm, count(*), count(*) FILTER (WHERE end_dt IS NULL)
        FROM location JOIN employee USING (location_id) JOIN employee_job_history USING (emp_id)
        WHERE emp_nm ILIKE '%' AND extract(year FROM start_dt) < 2100
        GROUP BY location_nm
        """)
    report_df = reports.location_distribution(spark, sample_firm).drop("city", "state")
    assert collect_tuples(offices_df) == collect_tuples(report_df)


def test_wildcard_heavy_patterns_avoid_catastrophic_backtracking(spark, tiny_firm):
    unmatched_patterns = ["%" * 30 + "z_", "%a" * 15 + "%z"]
    matching_pattern = "%a" * 15 + "%_"
    db_path = tiny_firm(
        employee=[employee(emp_nm="a" * 100), employee("E2", emp_nm="z" + "a" * 99)],
        employee_job_history=[period(1), period(2, "E2")],
        access_request=[
            {"request_id": request_id, "requested_at": NOON, "name_pattern": pattern}
            for request_id, pattern in enumerate(
                [*unmatched_patterns, matching_pattern]
            )
        ],
    )
    start_time = time.monotonic()
    assert collect_tuples(
        directory.job_history_not_found(spark, db_path), "pattern"
    ) == list(zip(unmatched_patterns))
    assert (
        collect_tuples(directory.job_history_batch_search(spark, db_path), "pattern")
        == [(matching_pattern,)] * 2
    )
    for pattern in unmatched_patterns:
        assert directory.job_history_function(spark, db_path, pattern).isEmpty()
        assert search.call_history_function(spark, pattern).isEmpty()
    # A backtracking matcher would take years on these patterns.
    assert time.monotonic() - start_time < 120


def test_soft_deleted_employee_is_removed_from_already_registered_views(
    spark, tiny_firm
):
    termination = change(
        1, "END_EMPLOYMENT", emp_id="E1", effective_dt=date(2025, 1, 1)
    )
    db_path = tiny_firm(
        employee=[employee()], employee_job_history=[period(1)], hr_change=[termination]
    )
    register_database(Database.open(spark, db_path))
    assert spark.table("vw_employee_public").count() == 1

    maintenance.soft_delete_employees(spark, db_path, db_path)
    assert spark.table("vw_employee_public").isEmpty()
    assert collect_tuples(
        search.call_history_function(spark, "%"), "position_status"
    ) == [("Past",)]

    register_database(Database.open(spark, db_path, version=0))
    Database.open(spark, db_path).draft().publish()
    assert spark.table("vw_employee_public").count() == 1


@pytest.mark.usefixtures("small_groups")
def test_register_database_runs_no_jobs_even_if_history_needs_salting(
    spark, odd_firm, output, count_jobs
):
    source_db = Database.open(spark, odd_firm)
    draft = source_db.draft(output)
    draft.replace(HISTORY, source_db.read(HISTORY))
    draft.publish()
    published_db = Database.open(spark, output)
    assert published_db.hot_keys(HISTORY)

    results = []
    for db in (source_db, published_db):
        assert count_jobs(lambda: register_database(db)) == 0
        results.append(collect_tuples(spark.table("vw_excel_replica")))
    assert results[0] == results[1]

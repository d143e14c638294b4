"""Test job edge cases against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from crewledger.plans import access, maintenance, quality, reports
from crewledger.tables import DEPARTMENT
from tests.builders import (
    NOON,
    catalog,
    change,
    employee,
    grant_log,
    period,
    staged,
    collect_tuples,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def make_history_row(history_id, start, end, emp_id="E1", **overrides):
    dates = {
        "start_dt": date.fromisoformat(start),
        "end_dt": end and date.fromisoformat(end),
    }
    return period(history_id, emp_id, **dates, **overrides)


def test_renames_use_original_snapshot_and_do_not_chain(spark, tiny_firm):
    renames = [
        ("A", "X"),
        ("A", "Y"),
        ("B", "A"),
        ("C", "Z"),
        ("D", "Z"),
        ("E", "E"),
        ("F", None),
    ]
    db_path = tiny_firm(
        job_title=[
            {"title_id": key, "title_nm": name} for key, name in enumerate("ABCDEFG", 1)
        ],
        hr_change=[
            change(change_id, "RENAME_TITLE", title_nm=old, new_title_nm=new)
            for change_id, (old, new) in enumerate(renames)
        ]
        * 2,
    )
    assert collect_tuples(maintenance.rename_titles(spark, db_path)) == [
        (1, "A", "Y", "renamed"),
        (2, "B", "B", "refused"),
        (3, "C", "C", "refused"),
        (4, "D", "D", "refused"),
        (5, "E", "E", "renamed"),
        (6, "F", "F", "refused"),
        (7, "G", "G", "unchanged"),
    ]


@pytest.fixture
def leap_year_career(tiny_firm):
    return tiny_firm(
        employee_job_history=[
            make_history_row(1, "2020-02-01", "2020-02-10"),
            make_history_row(2, "2020-02-10", "2020-02-20"),
            make_history_row(3, "2020-02-21", "2020-02-28"),
            make_history_row(4, "2020-03-01", "2020-03-31"),
            make_history_row(5, "2020-03-21", None),
            make_history_row(6, "2021-01-01", "2021-01-02"),
            make_history_row(7, "2020-02-29", "2020-02-26"),
        ]
    )


def test_spells_merge_adjacent_periods_and_split_on_leap_day_gap(
    spark, leap_year_career
):
    assert collect_tuples(reports.employment_spells(spark, leap_year_career)) == [
        ("E1", 1, date(2020, 2, 1), date(2020, 2, 28), 3, 28),
        ("E1", 2, date(2020, 3, 1), None, 3, None),
    ]


def test_detects_gaps_overlaps_and_reversed_periods(spark, leap_year_career):
    assert collect_tuples(quality.check_period_sequence(spark, leap_year_career)) == [
        (4, "E1", "gap", 2),
        (5, "E1", "overlap", 10),
        (6, "E1", "overlap", None),
        (7, "E1", "ends_before_start", 3),
    ]


def test_headcount_counts_employees_active_at_month_end(spark, tiny_firm):
    history = [
        make_history_row(1, "2020-01-31", "2020-02-28"),
        make_history_row(2, "2020-01-05", "2020-02-29", "E2"),
        make_history_row(3, "2020-02-29", "2020-03-30", "E2"),
        make_history_row(4, "2020-03-01", None, "unknown"),
    ]
    db_path = tiny_firm(
        employee=[employee(), employee("E2")], employee_job_history=history
    )
    assert collect_tuples(reports.monthly_headcount(spark, db_path)) == [
        ("Fleet", date(2020, 1, 31), 0, None),
        ("Fleet", date(2020, 2, 29), 0, 0),
        ("Fleet", date(2020, 3, 31), 0, 0),
        ("Sales", date(2020, 1, 31), 2, None),
        ("Sales", date(2020, 2, 29), 1, -1),
        ("Sales", date(2020, 3, 31), 0, -1),
    ]


def test_salary_cost_is_prorated_by_days_in_each_year(spark, tiny_firm):
    history = [
        make_history_row(1, "2023-12-22", None, salary=Decimal(36_500)),
        make_history_row(2, "2024-02-28", "2024-03-01", salary=Decimal(36_600)),
        make_history_row(3, "2024-05-05", "2024-05-05"),
    ]
    db_path = tiny_firm(employee=[employee()], employee_job_history=history)
    assert collect_tuples(reports.salary_cost_by_year(spark, db_path)) == [
        ("Sales", 2023, 1, 10, pytest.approx(1_000)),
        ("Sales", 2024, 2, 368, pytest.approx(36_700)),
    ]


def test_retention_period_is_exactly_seven_years(spark, tiny_firm):
    end_dates = {"E1": "2016-02-29", "E2": "2017-12-31", "E3": "2017-12-30", "E4": None}
    db_path = tiny_firm(
        employee=[employee(key) for key in (*end_dates, "E5")],
        employee_job_history=[
            make_history_row(n, "2010-01-01", end_dates[key], key)
            for n, key in enumerate(end_dates)
        ],
    )
    assert collect_tuples(reports.record_retention_status(spark, db_path)) == [
        ("E1", 1, "minimum_met", date(2016, 2, 29), date(2023, 2, 28)),
        ("E2", 1, "retain", date(2017, 12, 31), date(2024, 12, 31)),
        ("E3", 1, "minimum_met", date(2017, 12, 30), date(2024, 12, 30)),
        ("E4", 1, "active", None, None),
        ("E5", 0, "no_history", None, None),
    ]


def test_subtotals_distinguish_null_education_from_rollup(spark, tiny_firm):
    db_path = tiny_firm(
        employee=[
            employee(edu_id=4),
            employee("E2", edu_id=99),
            employee("E3", dept_id=99),
        ],
        employee_job_history=[period(1), period(2), period(3, "E2"), period(4, "E3")],
    )
    subtotals_df = reports.workforce_subtotals(spark, db_path)
    assert subtotals_df.count() == 12
    assert collect_tuples(subtotals_df.filter("rolled_up IN (0, 1, 6, 7)")) == [
        (0, "Sales", "Quay", None, 1, 1, 50_000),
        (0, "Sales", "Quay", "Doctorate", 2, 1, 100_000),
        (1, "Sales", "Quay", None, 3, 2, 150_000),
        (6, None, None, None, 1, 1, 50_000),
        (6, None, None, "Doctorate", 2, 1, 100_000),
        (7, None, None, None, 3, 2, 150_000),
    ]


def test_normalization_loss_counts_only_differences_after_cleansing(spark, tiny_firm):
    older_row = staged(
        start_dt=None,
        emp_nm=" Ada Venn",
        manager="#N/A",
        city="Minnapolis",
        location="quay",
    )
    latest_row = staged(manager=None, city="Minneapolis", address=None)
    invalid_row = staged(hire_dt=None, email="")
    db_path = tiny_firm(
        hr_staging=[older_row, older_row, latest_row, staged("E2"), invalid_row]
    )
    loss_df = quality.normalization_loss(spark, db_path)
    assert loss_df.count() == 10
    assert collect_tuples(loss_df.filter("rows_changed > 0")) == [
        ("address", 2, 1),
        ("location", 2, 1),
    ]


def test_earliest_unrevoked_grant_is_effective(spark, tiny_firm):
    log = grant_log(
        ("GRANT", "u", "t", "a"),
        ("REVOKE", "u", "t", None),
        ("GRANT", "u", "t", None),
        ("GRANT", "u", "t", "b"),
        ("GRANT", "u", "t", None),
        ("REVOKE", "u", "t", "a"),
        ("REVOKE", "U", "t", None),
        ("revoke", "u", "t", "b"),
    )
    assert collect_tuples(access.effective_grants(spark, tiny_firm(grant_log=log))) == [
        ("u", "t", None, "SELECT", 3),
        ("u", "t", "b", "SELECT", 4),
    ]


def test_grants_and_revokes_take_effect_at_exact_timestamp(spark, tiny_firm):
    grant, revoke = grant_log(
        *((action, "u", "department", None) for action in ("GRANT", "REVOKE"))
    )
    base_request = {"grantee": "u", "table_name": "department", "column_name": "*"}
    db_path = tiny_firm(
        catalog_column=catalog(DEPARTMENT),
        grant_log=[grant, revoke | {"logged_at": NOON + 2 * ONE_MICROSECOND}],
        access_request=[
            base_request
            | {
                "request_id": n,
                "requested_at": NOON + n * ONE_MICROSECOND,
                "privilege_type": "SELECT",
            }
            for n in (-1, 0, 0, 1, 2)
        ],
    )
    assert collect_tuples(access.access_decisions_at_request_time(spark, db_path)) == [
        (-1, "u", False, False),
        (0, "u", True, False),
        (1, "u", True, False),
        (2, "u", False, False),
    ]


def test_authorization_is_evaluated_as_of_change_time(spark, tiny_firm):
    def make_entry(seq, offset_us, action, grantee, privilege, **target):
        metadata = {"seq": seq, "logged_at": NOON + offset_us * ONE_MICROSECOND}
        return (
            metadata
            | {"action": action, "grantee": grantee, "privilege_type": privilege}
            | target
        )

    table = {"table_name": "employee_job_history"}
    log = [
        make_entry(1, 0, "GRANT", "u", "UPDATE", **table),
        make_entry(2, 0, "GRANT", "u", "INSERT", column_name="salary", **table),
        make_entry(3, 0, "GRANT", "top", "INSERT", **table),
        make_entry(4, 0, "GRANT", "u", "MEMBER", role_name="team"),
        make_entry(5, 0, "GRANT", "top", "MEMBER", role_name="team"),
        make_entry(6, 9, "GRANT", "team", "MEMBER", role_name="top"),
        make_entry(7, 2, "GRANT", "team", "MEMBER", role_name="top"),
        make_entry(8, 4, "REVOKE", "team", "MEMBER", role_name="top"),
    ]
    cases = [
        (-1, "u", "END_EMPLOYMENT", "unauthorized"),
        (0, "u", "END_EMPLOYMENT", "own"),
        (1, "u", "NEW_POSITION", "unauthorized"),
        (2, "u", "NEW_POSITION", "inherited"),
        (4, "u", "NEW_POSITION", "unauthorized"),
        (9, "u", "NEW_POSITION", "unauthorized"),
        (10, None, "END_EMPLOYMENT", "unauthorized"),
        (11, None, "NOTE", "unknown_action"),
    ]
    changes = [
        change(n, action, changed_by=user, changed_at=NOON + n * ONE_MICROSECOND)
        for n, user, action, _ in cases
    ]
    db_path = tiny_firm(grant_log=log, hr_change=changes * 2)
    assert collect_tuples(access.audit_change_authority(spark, db_path)) == cases


def test_personnel_changes_apply_in_order_and_are_idempotent(spark, tiny_firm):
    def make_change(change_id, action, year, emp_id="E1"):
        fields = {"title_id": 7, "salary": Decimal(change_id)}
        return change(
            change_id, action, emp_id=emp_id, effective_dt=date(year, 1, 1), **fields
        )

    changes = [
        make_change(1, "NEW_POSITION", 2022),
        make_change(2, "NEW_POSITION", 2022),
        make_change(3, "END_EMPLOYMENT", 2021),
        make_change(4, "END_EMPLOYMENT", 2023),
        make_change(5, "NEW_POSITION", 2024),
        make_change(6, "END_EMPLOYMENT", 2025, "E2"),
        make_change(7, "END_EMPLOYMENT", 2025, "E9"),
        change(8, "TRANSFER", emp_id="E1", dept_id=5),
        change(9, "TRANSFER", emp_id="E1", dept_id=1, location_id=99),
    ]
    db_path = tiny_firm(
        employee=[employee(), employee("E2")],
        employee_job_history=[period(1), period(2, "E2")],
        hr_change=changes[::-1] * 2,
    )
    columns = ("emp_id", "salary", "department", "end_dt", "in_directory")
    expected = [
        ("E1", 1, "Fleet", date(2021, 1, 1), True),
        ("E1", 5, "Fleet", None, True),
        ("E1", 50_000, "Fleet", date(2022, 1, 1), True),
        ("E2", 50_000, "Sales", date(2025, 1, 1), False),
    ]
    assert (
        collect_tuples(
            maintenance.apply_personnel_changes(spark, db_path, db_path), *columns
        )
        == expected
    )
    rejected = [
        collect_tuples(
            reports.table_scan(spark, db_path, f"refused_{kind}"),
            "change_id",
            "reasons",
        )
        for kind in ("positions", "endings", "transfers")
    ]
    assert rejected == [
        [(2, "backdated")],
        [(7, "unknown_employee")],
        [(9, "unknown_location")],
    ]
    assert (
        collect_tuples(
            maintenance.apply_personnel_changes(spark, db_path, db_path), *columns
        )
        == expected
    )

"""Test approximate aggregation and suggestion jobs against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crewledger.operators.sketches import find_frequent_values
from crewledger.plans import quality, reports
from crewledger.tables import DEPARTMENT, EDUCATION, HISTORY, JOB_TITLE, OFFICE, STAGING
from tests.brute_force import nearest_name
from tests.builders import employee, period, read_rows, collect_tuples


@pytest.fixture(params=["larger_firm", "odd_firm", "empty_firm"])
def firm(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_approx_cardinality_is_within_five_percent(spark, firm):
    rows = read_rows(firm, STAGING)
    actual = quality.approx_staging_cardinality(spark, firm).collect()
    assert [row.column_name for row in actual] == STAGING.columns
    for column, non_null_rows, estimate in actual:
        values = get_non_null_values(rows, column)
        assert non_null_rows == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_frequent_values_are_within_error_bounds(spark, firm):
    rows = read_rows(firm, STAGING)
    columns = ("emp_id", "emp_nm", "email", "manager")
    counts = Counter(
        (column, value)
        for column in columns
        for value in get_non_null_values(rows, column)
    )
    estimates = {
        row[:2]: row[2] for row in quality.approx_frequent_values(spark, firm).collect()
    }

    assert {key for key, count in counts.items() if count >= 0.002 * len(rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.001 * len(rows)
        assert abs(estimate - counts[key]) <= 0.001 * len(rows)


def test_frequent_values_are_detected_when_every_sketch_overflows(spark):
    row_id = F.col("id")
    value = F.when(row_id % 500 == 0, "just enough").when(
        row_id % 1002 == 1, "too rare"
    )
    df = spark.range(0, 400_000, numPartitions=8).select(
        F.coalesce(value, row_id.cast("string")).alias("text")
    )
    ((_, frequent_value, estimate),) = find_frequent_values(
        df, ["text"], 0.002, 0.001
    ).collect()
    assert frequent_value == "just enough"
    assert abs(estimate - 800) <= 200


def test_approx_salary_bands_are_within_rank_error_bounds(spark, firm):
    title_names = {
        row["title_id"]: row["title_nm"] for row in read_rows(firm, JOB_TITLE)
    }
    salaries = defaultdict(list)
    for row in read_rows(firm, HISTORY):
        if row["end_dt"] is None and row["title_id"] in title_names:
            salaries[title_names[row["title_id"]]].append(row["salary"])

    bands = reports.approx_salary_bands(spark, firm).collect()
    assert sorted(band.job_title for band in bands) == sorted(salaries)
    for title, count, *estimates in bands:
        assert count == len(salaries[title])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), estimates, strict=True
        ):
            ranks = [
                rank
                for rank, salary in enumerate(sorted(salaries[title]), 1)
                if salary == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_spelling_suggestions_are_closest_lookup_names(spark, firm):
    lookup_by_column = {
        "department_nm": (DEPARTMENT, "dept_nm"),
        "job_title": (JOB_TITLE, "title_nm"),
        "location": (OFFICE, "location_nm"),
        "city": (OFFICE, "city"),
        "education_lvl": (EDUCATION, "edu_level"),
    }
    rows, expected = read_rows(firm, STAGING), []
    for column, (spec, lookup_column) in lookup_by_column.items():
        lookup_names = set(get_non_null_values(read_rows(firm, spec), lookup_column))
        counts = Counter(
            value.strip(" ") for value in get_non_null_values(rows, column)
        )
        for value in counts.keys() - lookup_names:
            expected.append(
                (column, value, counts[value], *nearest_name(value, lookup_names, 2))
            )
    assert collect_tuples(quality.suggest_spelling_fixes(spark, firm)) == sorted(
        expected
    )


def test_constraint_check_counts_every_violation_type(spark, tiny_firm):
    db_path = tiny_firm(
        department=[
            {"dept_id": 1, "dept_nm": "x" * 51},
            {"dept_id": 2, "dept_nm": "x" * 51},
        ],
        employee=[employee(emp_nm=None), employee("E2", edu_id=99)],
        employee_job_history=[period(1), period(1), period(1, "E9")],
    )
    assert collect_tuples(
        quality.check_stored_constraints(spark, db_path).filter("violating_rows > 0")
    ) == [
        ("department", "dept_nm", "unique", 2),
        ("department", "dept_nm", "width", 2),
        ("employee", "edu_id", "foreign_key", 1),
        ("employee", "emp_nm", "not_null", 1),
        ("employee_job_history", "emp_id", "foreign_key", 1),
        ("employee_job_history", "history_id", "primary_key", 3),
    ]

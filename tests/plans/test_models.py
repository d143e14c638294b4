"""Evaluate the models on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from crewledger.plans import models
from crewledger.sources.database import read_table
from crewledger.tables import EMPLOYEE, HISTORY, OFFICE, STAGING
from tests.builders import (
    employee,
    period,
    read_rows,
    staged,
    collect_tuples,
    write_database,
)

CUTOFF = date(2023, 1, 1)


def write_database_with_history(tmp_path, source, history):
    employees = read_rows(source, EMPLOYEE)
    return write_database(
        tmp_path / "altered", employee=employees, employee_job_history=history
    )


def in_post(history, as_of):
    return {
        row["emp_id"]
        for row in history
        if row["start_dt"] <= as_of <= (row["end_dt"] or as_of)
    }


def test_salary_model_beats_median_baseline_without_leakage(
    spark, larger_firm, tmp_path, output
):
    employee_ids = {row["emp_id"] for row in read_rows(larger_firm, EMPLOYEE)}
    paid_rows = (row for row in read_rows(larger_firm, HISTORY) if row["salary"] > 0)
    history = [row for row in paid_rows if row["emp_id"] in employee_ids]
    test_rows = [row for row in history if row["start_dt"] >= CUTOFF]
    train_salaries = defaultdict(list)
    for row in history:
        if row["start_dt"] < CUTOFF:
            train_salaries[row["title_id"]].append(float(row["salary"]))
            train_salaries["all"].append(float(row["salary"]))

    scored_df = models.salary_model(spark, larger_firm, output)
    predictions = dict(collect_tuples(scored_df, "history_id", "expected_salary"))
    assert predictions.keys() == {row["history_id"] for row in test_rows}
    model_error = median(
        abs(float(row["salary"]) - predictions[row["history_id"]]) for row in test_rows
    )
    baseline_error = median(
        abs(
            float(row["salary"])
            - median(train_salaries[row["title_id"]] or train_salaries["all"])
        )
        for row in test_rows
    )
    assert model_error <= 0.75 * baseline_error
    report = read_table(spark, output, "salary_model_report").first()
    assert tuple(report) == pytest.approx(
        (len(test_rows), model_error, baseline_error), rel=0.02
    )

    for row in test_rows:
        row["salary"] = Decimal(1)
    rescored_df = models.salary_model(
        spark, write_database_with_history(tmp_path, larger_firm, history)
    )
    assert dict(
        collect_tuples(rescored_df, "history_id", "expected_salary")
    ) == pytest.approx(predictions)


@pytest.mark.parametrize(
    ("past", "expected"), [([], None), ([period(1)], pytest.approx(50_000))]
)
def test_salary_model_scores_unseen_ids_if_training_data_exists(
    spark, tiny_firm, past, expected
):
    db_path = tiny_firm(
        employee=[employee(), employee("E2", dept_id=99, edu_id=4)],
        employee_job_history=[
            *past,
            period(2, "E2", title_id=99, start_dt=date(9999, 1, 1)),
        ],
    )
    assert collect_tuples(models.salary_model(spark, db_path), "expected_salary") == [
        (expected,)
    ]


def test_salary_predictions_are_finite_for_edge_cases(spark, odd_firm):
    salaries = [
        row.expected_salary for row in models.salary_model(spark, odd_firm).collect()
    ]
    assert salaries and all(0 < salary < math.inf for salary in salaries)


def test_risk_scores_predict_attrition_without_leakage(
    spark, larger_firm, tmp_path, output
):
    history = read_rows(larger_firm, HISTORY)
    employee_ids = {row["emp_id"] for row in read_rows(larger_firm, EMPLOYEE)}
    cohort_ids = in_post(history, date(2022, 12, 31)) & employee_ids
    active_ids = in_post(history, date(2024, 12, 31))

    rows = models.attrition_model(spark, larger_firm, output).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, key not in active_ids) for key in cohort_ids
    )
    risk_diffs = np.subtract.outer(
        [row.risk for row in rows if row.has_left],
        [row.risk for row in rows if not row.has_left],
    )
    auc = np.mean(np.sign(risk_diffs) + 1) / 2
    assert auc >= 0.62
    assert abs(mean(row.risk - row.has_left for row in rows)) <= 0.05
    report = read_table(spark, output, "attrition_model_report").first()
    assert report.area_under_roc == pytest.approx(auc)

    history_at_cutoff = [
        row | {"end_dt": None} if (row["end_dt"] or CUTOFF) >= CUTOFF else row
        for row in history
        if row["start_dt"] < CUTOFF
    ]
    rescored_df = models.attrition_model(
        spark, write_database_with_history(tmp_path, larger_firm, history_at_cutoff)
    )
    risks = {row.emp_id: row.risk for row in rows}
    assert dict(collect_tuples(rescored_df, "emp_id", "risk")) == pytest.approx(
        risks, abs=2e-6
    )


@pytest.mark.parametrize("start", [date(2020, 1, 1), date(2022, 1, 1)])
def test_attrition_model_scores_without_positive_training_labels(
    spark, tiny_firm, start
):
    db_path = tiny_firm(
        employee=[employee()], employee_job_history=[period(1, start_dt=start)]
    )
    ((risk,),) = collect_tuples(models.attrition_model(spark, db_path), "risk")
    assert 0 < risk <= 0.5


def test_record_linkage_recovers_masked_ids(spark, larger_firm, tmp_path):
    rows = read_rows(larger_firm, STAGING)
    employees = read_rows(larger_firm, EMPLOYEE)
    employee_ids = {row["emp_id"] for row in employees}
    candidate_ids = sorted({row["emp_id"] for row in rows} - {None, "E0000000"})
    masked_ids = set(
        random.Random(0).sample([key for key in candidate_ids if key.isupper()], 600)
    )
    # The address is not a model feature, so use it to carry the ground-truth ID.
    masked_rows = [
        (
            row | {"emp_id": None, "address": row["emp_id"]}
            if row["emp_id"] in masked_ids
            else row
        )
        for row in rows
    ]
    offices = read_rows(larger_firm, OFFICE)
    db_path = write_database(
        tmp_path, hr_staging=masked_rows, employee=employees, office_location=offices
    )

    results = [
        r
        for r in models.link_rows_without_id(spark, db_path).collect()
        if r.address in masked_ids
    ]
    assert len(results) == sum(row["emp_id"] in masked_ids for row in rows)
    true_positives = sum(row.matched_emp_id == row.address for row in results)
    assert true_positives / sum(row.decision == "linked" for row in results) >= 0.98
    assert true_positives / sum(row.address in employee_ids for row in results) >= 0.95


def test_record_linkage_flags_ambiguous_and_unmatched_rows(spark, tiny_firm):
    def make_person(number):
        hire_date = date(2020, 1, number + 1)
        return {
            "emp_nm": str(number) * 9,
            "email": f"{str(number) * 5}@x",
            "hire_dt": hire_date,
        }

    employees = [
        employee(f"E000000{number}", **make_person(number)) for number in range(9)
    ]
    employees.append(employee("E0000009", **make_person(8) | {"email": "twin@x"}))
    rows = [
        staged(f"E000000{number}", **make_person(number)) for number in range(8)
    ] + [
        staged("e0000001", **make_person(1) | {"emp_nm": None}),
        staged("?", **make_person(8) | {"email": None}),
        staged("", **make_person(9)),
        staged(None, **dict.fromkeys(["emp_nm", "email", "hire_dt", "location"])),
    ]
    linked_df = models.link_rows_without_id(
        spark, tiny_firm(employee=employees, hr_staging=rows)
    )
    assert collect_tuples(linked_df, "emp_id", "matched_emp_id", "decision") == [
        (None, None, "no_match"),
        ("", None, "no_match"),
        ("?", None, "ambiguous"),
        ("e0000001", "E0000001", "linked"),
    ]

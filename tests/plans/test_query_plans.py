"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from crewledger import plans
from crewledger.plans import directory


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("small_groups")
@pytest.mark.parametrize(
    "name",
    [
        "access_matrix",
        "dataset_profile",
        "department_workforce",
        "job_history_not_found",
        "monthly_headcount",
        "salary_cost_by_year",
        "suggest_spelling_fixes",
    ],
)
def test_plan_avoids_cross_joins_nested_loops_and_python_udfs(
    spark, odd_firm, plan_of, name
):
    plan = plan_of(plans.get_all_jobs()[name](spark, odd_firm))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name", ["number_rows_by_education", "salary_progression", "latest_staged_rows"]
)
def test_plan_avoids_single_partition_exchange(spark, sample_firm, plan_of, name):
    assert "SinglePartition" not in plan_of(
        plans.get_all_jobs()[name](spark, sample_firm)
    )


def test_latest_staged_rows_applies_window_group_limit_before_shuffle(
    spark, sample_firm, plan_of
):
    plan = plan_of(plans.get_all_jobs()["latest_staged_rows"](spark, sample_firm))
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("salted", [False, True])
def test_public_view_prunes_columns_and_pushes_down_filters(
    spark, odd_firm, plan_of, request, salted
):
    if salted:
        request.getfixturevalue("small_groups")
    directory.view_employee_public(spark, odd_firm)
    plan = plan_of(
        spark.sql("SELECT * FROM vw_employee_public WHERE emp_id = 'E0000001'")
    )

    assert ("_salt" in plan) == salted
    assert "salary" not in plan and "address" not in plan
    assert re.search(r"PushedFilters: .*IsNull\(end_dt\)", plan)
    assert len(re.findall(r"PushedFilters: .*EqualTo\(emp_id,E0000001\)", plan)) == 2


def test_history_function_is_optimized_to_employee_filter(spark, sample_firm, plan_of):
    directory.job_history_function(spark, sample_firm)
    plan = plan_of(spark.sql("SELECT * FROM sp_get_employee_job_history('%Venn%')"))
    assert re.search(r"Contains\(lower\(emp_nm#\d+\), venn\)", plan)
    assert "NestedLoop" not in plan

"""Compare each job's output with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger import plans
from tests.builders import LARGE_DATA_CONF
from tests.comparison import assert_same_table, run_duckdb

JOBS = plans.get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if plans.get_duckdb_sql(job)]
# Jobs that produce output even for empty tables, or that branch on row counts.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "access_matrix",
    "apply_access_policy",
    "apply_personnel_changes",
    "audit_change_authority",
    "check_not_null",
    "dataset_profile",
    "duplicate_person_clusters",
    "enforce_record_retention",
    "monthly_headcount",
    "normalization_loss",
    "normalize_staging",
    "organization_rollup",
    "publish_role_extracts",
    "refresh_hr_database",
    "replica_reconcile",
    "restore_from_export",
    "role_sql_session",
    "salary_exposure_audit",
    "verify_installation",
    "workforce_subtotals",
]

CASES = [
    *((name, firm) for firm in ("sample_firm", "odd_firm") for name in JOBS_WITH_SQL),
    *((name, "empty_firm") for name in EMPTY_INPUT_SENSITIVE_JOBS),
]


def compare(spark, job, folder, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_same_table(
        job(session, folder), run_duckdb(plans.get_duckdb_sql(job), folder)
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""
    items = (item for item in request.session.items if item.module is request.module)
    pool, futures = ThreadPoolExecutor(4), {}
    for item in items:
        name = item.callspec.params["name"]
        firm = item.callspec.params["firm"]
        folder = request.getfixturevalue(firm)
        settings = LARGE_DATA_CONF if firm == "odd_firm" else {}
        futures[name, firm] = pool.submit(compare, spark, JOBS[name], folder, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "firm"), CASES)
def test_job_matches_reference_sql(comparisons, name, firm):
    comparisons[name, firm].result()

import stat
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from crewledger import Database
from crewledger.plans import access
from crewledger.plans.access import policy
from crewledger.plans.access.roles import AccessDenied, read_as, register_for_role
from crewledger.sources.database import Draft, VersionWithdrawn, open_draft, read_table
from crewledger.sources.files import Folder
from crewledger.tables import CATALOG, DEPARTMENT, GRANT_LOG, HISTORY
from tests.builders import (
    NOON,
    catalog,
    employee,
    grant_log,
    period,
    collect_tuples,
    write_table,
)

TABLE = DEPARTMENT.name


@pytest.mark.parametrize(
    ("entries", "allowed"),
    [
        ([], []),
        ([("GRANT", None), ("REVOKE", "dept_nm")], ["*", "dept_id", "dept_nm"]),
        ([("GRANT", "dept_nm"), ("REVOKE", None)], []),
        ([("REVOKE", None), ("GRANT", "dept_nm")], ["dept_nm"]),
        ([("GRANT", "dept_id"), ("GRANT", "dept_nm")], ["*", "dept_id", "dept_nm"]),
    ],
)
def test_grant_and_revoke_precedence(spark, tiny_firm, entries, allowed):
    base_request = {
        "requested_at": NOON,
        "grantee": "u",
        "table_name": TABLE,
        "privilege_type": "SELECT",
    }
    db_path = tiny_firm(
        catalog_column=catalog(DEPARTMENT),
        grant_log=grant_log(
            *((action, "u", TABLE, column) for action, column in entries)
        ),
        access_request=[
            base_request | {"request_id": request_id, "column_name": column}
            for request_id, column in enumerate(
                ["*", "dept_id", "dept_nm", "budget", None]
            )
        ],
    )
    decisions_df = access.access_decisions(spark, db_path)
    assert collect_tuples(decisions_df.filter("allowed"), "column_name") == list(
        zip(allowed)
    )


def test_history_extract_files_exclude_salary(spark, sample_firm, output):
    extract_df = access.history_extract_without_salary(spark, sample_firm, output)
    files = list(Path(output, "NoMgr").rglob("*.parquet"))
    assert files and all(
        pq.read_schema(file).names == extract_df.columns for file in files
    )
    with pytest.raises(AnalysisException):
        extract_df.filter("salary > 0")


@pytest.mark.parametrize("requested", [["salary"], ["emp_id", "SALARY"], ["*"]])
def test_request_including_salary_is_denied(spark, sample_firm, output, requested):
    with pytest.raises(AccessDenied, match="(?i)salary"):
        access.history_extract_without_salary(
            spark, sample_firm, output, requested=requested
        )
    assert not Path(output).exists()


def test_rerun_withdraws_extracts_for_revoked_privileges(spark, tiny_firm, output):
    entries = [("GRANT", "NoMgr", TABLE, None), ("GRANT", "NoMgr", HISTORY.name, None)]
    db_path = tiny_firm(
        catalog_column=catalog(DEPARTMENT, HISTORY),
        grant_log=grant_log(*entries),
        employee_job_history=[period(1)],
    )
    access.publish_role_extracts(spark, db_path, output)
    (salary_extract_path,) = Database.open(spark, f"{output}/NoMgr").paths(HISTORY)

    entries += [("REVOKE", *entry[1:]) for entry in entries]
    entries += [("GRANT", "NoMgr", HISTORY.name, "emp_id")]
    write_table(Path(db_path, "grant_log.parquet"), GRANT_LOG, grant_log(*entries))
    access.publish_role_extracts(spark, db_path, output)

    extract_db = Database.open(spark, f"{output}/NoMgr")
    assert extract_db.table_names() == [HISTORY.name]
    assert spark.read.parquet(*extract_db.paths(HISTORY)).columns == ["emp_id"]
    assert (
        stat.S_IMODE(Path(salary_extract_path.removeprefix("file:")).stat().st_mode)
        == 0o700
    )
    assert not list(Path(output, "hr_staff").rglob("*.parquet"))
    with pytest.raises(VersionWithdrawn):
        Database.open(spark, f"{output}/NoMgr", 1)


def list_accessible_extract_columns(output):
    """List the columns of each NoMgr history extract whose directory has group or other permissions."""
    extract_dirs = (
        path for path in Path(output, "NoMgr", HISTORY.name).iterdir() if path.is_dir()
    )
    return [
        pq.read_table(path).column_names
        for path in extract_dirs
        if path.stat().st_mode & 0o077
    ]


@pytest.mark.parametrize("published", [False, True])
def test_rerun_restricts_extracts_left_accessible_by_crashed_run(
    spark, sample_firm, output, monkeypatch, published
):
    run_extract = partial(
        access.history_extract_without_salary, spark, sample_firm, output
    )

    def simulate_crash(*_):
        raise ConnectionError("the application was lost")

    run_extract(readable=["salary"])
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "restrict_to_owner", simulate_crash)
        if not published:
            patched.setattr(Draft, "publish", simulate_crash)
        run_extract(readable=["emp_id", "salary"])
    assert len(list_accessible_extract_columns(output)) == 2
    run_extract(readable=["emp_id"])
    assert list_accessible_extract_columns(output) == [["emp_id"]]


def test_failed_run_restricts_unpublished_extract(
    spark, sample_firm, output, monkeypatch
):
    monkeypatch.setattr(Draft, "publish", lambda draft: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        access.history_extract_without_salary(spark, sample_firm, output)
    assert list_accessible_extract_columns(output) == []


def test_restrict_to_owner_raises_if_file_system_ignores_permissions(spark, tmp_path):
    (tmp_path / "extract").mkdir(0o755)
    folder = Folder(spark, str(tmp_path))
    folder._file_system = SimpleNamespace(
        setPermission=lambda *_: None, getFileStatus=folder._file_system.getFileStatus
    )
    with pytest.raises(PermissionError, match="still open"):
        folder.restrict_to_owner("extract")


def test_path_traversal_in_role_name_is_rejected(spark, sample_firm, output):
    with pytest.raises(ValueError, match="folder"):
        access.history_extract_without_salary(
            spark, sample_firm, output, role="../elsewhere"
        )


@pytest.fixture
def with_standard_roles(spark, tiny_firm, output):
    db_path = tiny_firm(employee=[employee()], employee_job_history=[period(1)])
    draft = Database.open(spark, db_path).draft(output)
    draft.withdraw(GRANT_LOG)
    draft.withdraw(CATALOG)
    policy.set_up_access(draft)
    return draft.publish()


@pytest.mark.usefixtures("with_standard_roles")
def test_standard_roles_restrict_salary_to_hr_and_management(spark, output):
    assert access.table_privileges(spark, output, "NoMgr").count() == 6
    assert access.column_privileges(spark, output, "NoMgr").count() == 37
    readers_df = access.salary_exposure_audit(spark, output).groupBy("grantee").count()
    assert collect_tuples(readers_df) == [("hr_staff", 3), ("mgmt_staff", 3)]
    write_access_df = access.access_matrix(spark, output).filter(
        "privilege_type <> 'SELECT'"
    )
    writers_df = (
        write_access_df.filter("access_level <> 'none'").groupBy("grantee").count()
    )
    assert collect_tuples(writers_df) == [("hr_staff", 18), ("mgmt_staff", 18)]


def test_non_manager_can_read_everything_except_salary(with_standard_roles):
    db = with_standard_roles
    assert read_as(db, "NoMgr", "vw_employee_public", ["*"]).count() == 1
    with pytest.raises(AnalysisException):
        read_as(db, "NoMgr", HISTORY.name).filter("salary > 0")
    for request in [
        (HISTORY.name, ["salary"]),
        (HISTORY.name, ["*"]),
        ("vw_employee_full", None),
    ]:
        with pytest.raises(AccessDenied):
            read_as(db, "NoMgr", *request)


@pytest.mark.usefixtures("with_standard_roles")
def test_register_for_role_omits_unauthorized_columns_and_views(spark, output):
    session = spark.newSession()
    register_for_role(Database.open(session, output), "general_emp")
    assert "salary" not in session.table(HISTORY.name).columns
    with pytest.raises(AnalysisException):
        session.table("vw_employee_full")


@pytest.mark.usefixtures("with_standard_roles")
def test_grants_and_revokes_take_effect_in_order(spark, output):
    draft = open_draft(spark, output, output)
    policy.grant(draft, "auditor", policy.read_privileges(HISTORY.name))
    policy.revoke(draft, "auditor", policy.read_privileges(HISTORY.name))
    policy.grant(draft, "auditor", policy.read_privileges(HISTORY.name, ["emp_id"]))
    policy.grant(draft, "intern", policy.membership_privileges("hr_staff"))
    db = draft.publish()

    assert read_as(db, "auditor", HISTORY.name).columns == ["emp_id"]
    inherited_df = access.salary_exposure_audit(spark, output).filter("hops > 0")
    assert set(collect_tuples(inherited_df, "grantee", "granted_to")) == {
        ("intern", "hr_staff")
    }


@pytest.mark.usefixtures("with_standard_roles")
def test_role_switch_clears_previous_access_and_revokes_propagate_to_session(
    spark, output
):
    session = spark.newSession()
    db = Database.open(session, output)
    search_sql = "SELECT * FROM sp_get_employee_job_history('ada%')"
    register_for_role(db, "hr_staff")
    register_for_role(db, "NoMgr")
    assert session.sql(search_sql).count() == session.table("location").count() == 1

    draft = open_draft(spark, output, output)
    policy.revoke(draft, "NoMgr", policy.read_privileges("employee"))
    draft.publish()
    assert session.table("vw_employee_public").count() == 1
    denied_sources = (
        "employee",
        "vw_employee_full",
        "vw_job_history",
        f"{HISTORY.name} WHERE salary > 0",
    )
    for statement in (
        search_sql,
        *(f"SELECT 1 FROM {source}" for source in denied_sources),
    ):
        with pytest.raises(AnalysisException):
            session.sql(statement)


def test_policy_grants_six_tables_and_37_columns_and_reports_remaining_salary_access(
    spark, tiny_firm
):
    (history_grant,) = grant_log(("GRANT", "ann", HISTORY.name, None))
    membership = {
        "seq": 2,
        "table_name": None,
        "privilege_type": "MEMBER",
        "role_name": "NoMgr",
    }
    columns = [
        {"table_name": table, "column_name": name, "ordinal_position": position}
        for table, names in policy.OBJECT_COLUMNS.items()
        for position, name in enumerate(names, 1)
    ]
    db_path = tiny_firm(
        grant_log=[history_grant, history_grant | membership], catalog_column=columns
    )

    privileges_df = access.apply_access_policy(spark, db_path, db_path)
    counts_df = privileges_df.groupBy(
        "grantee", "outcome", privileges_df.column_name.isNull()
    ).count()
    assert collect_tuples(counts_df) == [
        ("NoMgr", "added", False, 37),
        ("NoMgr", "added", True, 6),
        ("ann", "added", False, 32),
        ("ann", "added", True, 6),
        ("ann", "kept", False, 6),
        ("ann", "kept", True, 1),
    ]
    exposure_df = read_table(spark, db_path, "still_reading_salary")
    assert collect_tuples(exposure_df) == [("ann", HISTORY.name, "salary")]

    rerun_df = access.apply_access_policy(spark, db_path, db_path)
    assert collect_tuples(rerun_df.groupBy("outcome").count()) == [("kept", 88)]
    assert collect_tuples(read_table(spark, db_path, GRANT_LOG), "seq") == list(
        zip(range(1, 55))
    )

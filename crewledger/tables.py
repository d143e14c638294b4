"""HR data model: flat input tables, six normalized tables, and the change and access logs."""

from crewledger.spec import Field, TableSpec

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

STAGING = TableSpec(
    "hr_staging",
    (
        Field("emp_id", "string", width=8),
        Field("emp_nm", "string", width=50),
        Field("email", "string", width=100),
        Field("hire_dt", "date"),
        Field("job_title", "string", width=100),
        Field("salary", "int"),
        Field("department_nm", "string", width=50),
        Field("manager", "string", width=50),
        Field("start_dt", "date"),
        Field("end_dt", "date"),
        Field("location", "string", width=50),
        Field("address", "string", width=100),
        Field("city", "string", width=50),
        Field("state", "string", width=2),
        Field("education_lvl", "string", width=50),
    ),
)

# Maps each staging column to its spreadsheet header.
SHEET_HEADERS = {name: name.upper() for name in STAGING.columns} | {
    "department_nm": "DEPARTMENT",
    "education_lvl": "EDUCATION LEVEL",
}

SHEET = TableSpec(
    "hr_sheet",
    (
        Field("line_id", "bigint", required=True),
        Field("batch_id", "bigint", required=True),
        Field("received_at", "timestamp", required=True),
        *(Field(name, "string") for name in STAGING.columns),
    ),
    key="line_id",
)

DEPARTMENT = TableSpec(
    "department",
    (
        Field("dept_id", "bigint", required=True),
        Field("dept_nm", "string", required=True, width=50),
    ),
    key="dept_id",
    generated=True,
    unique=("dept_nm",),
)

JOB_TITLE = TableSpec(
    "job_title",
    (
        Field("title_id", "bigint", required=True),
        Field("title_nm", "string", required=True, width=100),
    ),
    key="title_id",
    generated=True,
    unique=("title_nm",),
)

OFFICE = TableSpec(
    "office_location",
    (
        Field("location_id", "bigint", required=True),
        Field("location_nm", "string", required=True, width=50),
        Field("city", "string", required=True, width=50),
        Field("state", "string", required=True, width=2),
    ),
    key="location_id",
    generated=True,
    unique=("location_nm",),
)

EDUCATION = TableSpec(
    "education_level",
    (
        Field("edu_id", "bigint", required=True),
        Field("edu_level", "string", required=True, width=50),
    ),
    key="edu_id",
    generated=True,
    unique=("edu_level",),
)

EMPLOYEE = TableSpec(
    "employee",
    (
        Field("emp_id", "string", required=True, width=10),
        Field("emp_nm", "string", required=True, width=100),
        Field("email", "string", required=True, width=150),
        Field("hire_dt", "date", required=True),
        Field("dept_id", "bigint", required=True),
        Field("manager_nm", "string", width=100),
        Field("location_id", "bigint", required=True),
        Field("address", "string", width=150),
        Field("city", "string", width=50),
        Field("state", "string", width=2),
        Field("edu_id", "bigint"),
    ),
    key="emp_id",
    parents=(DEPARTMENT, OFFICE, EDUCATION),
    retained=True,
)

# Salary is stored only here, so restricting access to a single column protects it.
HISTORY = TableSpec(
    "employee_job_history",
    (
        Field("history_id", "bigint", required=True),
        Field("emp_id", "string", required=True, width=10),
        Field("title_id", "bigint", required=True),
        Field("salary", MONEY_TYPE, required=True),
        Field("start_dt", "date", required=True),
        Field("end_dt", "date"),
    ),
    key="history_id",
    generated=True,
    parents=(EMPLOYEE, JOB_TITLE),
    retained=True,
    skewed_key="emp_id",
)

LOOKUPS = (DEPARTMENT, JOB_TITLE, OFFICE, EDUCATION)

# In dependency order: every table comes after its parents.
NORMALIZED_TABLES = (*LOOKUPS, EMPLOYEE, HISTORY)

CHANGES = TableSpec(
    "hr_change",
    (
        Field("change_id", "bigint", required=True),
        Field("statement_id", "bigint", required=True),
        Field("changed_at", "timestamp", required=True),
        Field("changed_by", "string"),
        Field("action", "string", required=True),
        Field("emp_id", "string"),
        Field("effective_dt", "date"),
        Field("title_id", "bigint"),
        Field("salary", MONEY_TYPE),
        Field("dept_id", "bigint"),
        Field("location_id", "bigint"),
        Field("manager_nm", "string"),
        Field("title_nm", "string"),
        Field("new_title_nm", "string"),
    ),
    key="change_id",
    parents=(EMPLOYEE, JOB_TITLE, DEPARTMENT, OFFICE),
)

CATALOG = TableSpec(
    "catalog_column",
    (
        Field("table_name", "string", required=True),
        Field("column_name", "string", required=True),
        Field("ordinal_position", "int", required=True),
    ),
)

GRANT_LOG = TableSpec(
    "grant_log",
    (
        Field("seq", "bigint", required=True),
        Field("logged_at", "timestamp", required=True),
        Field("action", "string", required=True),
        Field("grantee", "string", required=True),
        Field("table_name", "string"),
        Field("column_name", "string"),
        Field("privilege_type", "string", required=True),
        Field("role_name", "string"),
    ),
    key="seq",
)

REQUESTS = TableSpec(
    "access_request",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_at", "timestamp", required=True),
        Field("grantee", "string"),
        Field("table_name", "string"),
        Field("column_name", "string"),
        Field("privilege_type", "string"),
        Field("name_pattern", "string"),
    ),
    key="request_id",
)


def get_child_tables(spec: TableSpec) -> list[TableSpec]:
    """Return the normalized tables that have a foreign key to ``spec``."""
    return [child for child in NORMALIZED_TABLES if spec in child.parents]

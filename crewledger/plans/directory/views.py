"""Views over the normalized tables, and the employee roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.plans.directory.positions import positions
from crewledger.runtime import new_scratch_folder
from crewledger.sources.database import Database
from crewledger.sources.delimited import MALFORMED_LINE, read_delimited, write_delimited
from crewledger.tables import DEPARTMENT, JOB_TITLE, LOOKUPS, SHEET_HEADERS

PUBLIC_VIEW = "vw_employee_public"
FULL_VIEW = "vw_employee_full"
REPLICA_VIEW = "vw_excel_replica"

# Aliases used in views and reports for the name columns of the four lookup tables.
DISPLAY_NAMES = {
    "title_nm": "job_title",
    "dept_nm": "department",
    "location_nm": "location",
    "edu_level": "education_level",
}

_DIRECTORY_COLUMNS = (
    "emp_id",
    "emp_nm",
    "email",
    "hire_dt",
    "job_title",
    "department",
    "manager_nm",
    "location",
)
VIEW_COLUMNS = {
    PUBLIC_VIEW: [
        *_DIRECTORY_COLUMNS,
        "office_city",
        "office_state",
        "education_level",
    ],
    FULL_VIEW: [*_DIRECTORY_COLUMNS, "salary", "start_dt", "end_dt", "education_level"],
    REPLICA_VIEW: list(SHEET_HEADERS.values()),
}

_STAGING_NAMES = {
    "title_nm": "job_title",
    "dept_nm": "department_nm",
    "manager_nm": "manager",
    "location_nm": "location",
    "edu_level": "education_lvl",
}


def public_view(db: Database) -> DataFrame:
    """Return current positions with office details and no access to salary."""
    current_df = positions(db, *LOOKUPS, current=True, with_salary=False)
    return current_df.withColumnsRenamed(DISPLAY_NAMES).select(
        VIEW_COLUMNS[PUBLIC_VIEW]
    )


def full_view(db: Database) -> DataFrame:
    """Return current positions with salary and dates."""
    current_df = positions(db, *LOOKUPS, current=True)
    return current_df.withColumnsRenamed(DISPLAY_NAMES).select(VIEW_COLUMNS[FULL_VIEW])


def denormalize_positions(db: Database) -> DataFrame:
    """Return all positions in the 15-column staging schema, with lookup ids resolved to names."""
    return _to_staging_layout(positions(db, *LOOKUPS))


def replica_view(db: Database) -> DataFrame:
    """Return all positions with the spreadsheet's headers, sorted by employee and start date."""
    sorted_df = positions(db, *LOOKUPS).orderBy("emp_id", "start_dt", "history_id")
    return _to_staging_layout(sorted_df).toDF(*VIEW_COLUMNS[REPLICA_VIEW])


VIEWS = {PUBLIC_VIEW: public_view, FULL_VIEW: full_view, REPLICA_VIEW: replica_view}


def register_view(db: Database, name: str) -> DataFrame:
    """Register one of the ``VIEWS`` as a temp view, and return it from the session catalog.

    The view is refreshed when this application publishes a new version.
    """
    db.follow(
        name, lambda snapshot: VIEWS[name](snapshot).createOrReplaceTempView(name)
    )
    return db.spark.table(name)


def get_roster(db: Database) -> DataFrame:
    """Return current positions with title and department, sorted by department and name."""
    return (
        positions(db, DEPARTMENT, JOB_TITLE, current=True, with_salary=False)
        # The unique last sort key lets rows with the same name span partitions, avoiding skew.
        .orderBy("dept_nm", "emp_nm", "history_id")
        .select("emp_id", "emp_nm", "title_nm", "dept_nm")
        .toDF("emp_id", "employee_name", "job_title", "department")
    )


def view_employee_public(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the directory that everyone may read, ``vw_employee_public``."""
    return register_view(Database.open(spark, folder), PUBLIC_VIEW)


def view_employee_full(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view with salaries for HR and management, ``vw_employee_full``."""
    return register_view(Database.open(spark, folder), FULL_VIEW)


def view_flat_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the denormalized view in the spreadsheet layout, ``vw_excel_replica``."""
    return register_view(Database.open(spark, folder), REPLICA_VIEW)


def employee_roster(spark: SparkSession, folder: str) -> DataFrame:
    """List current employees with job title and department, sorted by department and name."""
    return get_roster(Database.open(spark, folder))


def write_export(db: Database, output: str) -> None:
    """Write all positions to a new folder, as delimited files in the spreadsheet layout.

    Whole-number salaries are written without decimals to match the spreadsheet.
    """
    salary = F.regexp_replace(F.col("salary").cast("string"), r"\.00$", "")
    write_delimited(
        denormalize_positions(db).withColumn("salary", salary), output, SHEET_HEADERS
    )


def export_spreadsheet(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all positions as delimited files in the spreadsheet layout, and read them back.

    ``restore`` rebuilds the database exactly from the export. ``install`` is for manually entered
    spreadsheets, and would reject rows with cents or no city. ``output`` must be a new folder.
    """
    output = output or new_scratch_folder(spark)
    write_export(Database.open(spark, folder), output)
    return read_delimited(spark.read, output, SHEET_HEADERS).drop(MALFORMED_LINE)


def _to_staging_layout(positions_df: DataFrame) -> DataFrame:
    return positions_df.withColumnsRenamed(_STAGING_NAMES).select(*SHEET_HEADERS)

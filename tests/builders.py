"""Builders for small test databases and DataFrames. All people and values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger import tables
from crewledger.runtime import GROUP_ROWS
from crewledger.spec import TableSpec

SPECS = (
    tables.STAGING,
    tables.SHEET,
    *tables.NORMALIZED_TABLES,
    tables.CHANGES,
    tables.CATALOG,
    tables.GRANT_LOG,
    tables.REQUESTS,
)

# Force large-data code paths on small tables: no auto-broadcast, and a hot-key threshold of 8 rows.
LARGE_DATA_CONF = {GROUP_ROWS: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}

NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.MONEY_TYPE: pa.decimal128(10, 2),
}


def write_table(path: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_database(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all tables as plain Parquet from rows keyed by table name. Omitted tables are empty."""
    assert set(rows) <= {spec.name for spec in SPECS}
    for spec in SPECS:
        write_table(data_dir / f"{spec.name}.parquet", spec, rows.get(spec.name, []))
    return str(data_dir)


def read_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    """Read a plain Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def sample_lookups() -> dict[str, list[dict]]:
    """Return sample rows for the four lookup tables."""
    return {
        "department": [
            {"dept_id": 1, "dept_nm": "Sales"},
            {"dept_id": 5, "dept_nm": "Fleet"},
        ],
        "job_title": [
            {"title_id": 2, "title_nm": "Clerk"},
            {"title_id": 7, "title_nm": "Courier"},
        ],
        "office_location": [
            {"location_id": 3, "location_nm": "Quay", "city": "Eshusk", "state": "XB"}
        ],
        "education_level": [{"edu_id": 4, "edu_level": "Doctorate"}],
    }


def staged(emp_id: str | None = "E1", **changes) -> dict:
    """Build a valid staging row that matches the sample lookups."""
    return {
        "emp_id": emp_id,
        "emp_nm": "Ada Venn",
        "email": "ada@corp.example",
        "hire_dt": date(2020, 1, 1),
        "job_title": "Clerk",
        "salary": 50_000,
        "department_nm": "Sales",
        "manager": "Bo Marsh",
        "start_dt": date(2020, 1, 1),
        "end_dt": date(2100, 1, 1),
        "location": "Quay",
        "address": "1 Quay Road",
        "city": "Eshusk",
        "state": "XB",
        "education_lvl": "Doctorate",
    } | changes


def sheet_line(line_id: int, batch_id: int = 1, **cells: str | None) -> dict:
    """Build a raw spreadsheet row whose cells default to a valid staging row's values."""
    defaults = {name: str(value) for name, value in staged().items()}
    return (
        {"line_id": line_id, "batch_id": batch_id, "received_at": NOON}
        | defaults
        | cells
    )


def employee(emp_id: str = "E1", **changes) -> dict:
    """Build an employee row that references the sample lookups."""
    return {
        "emp_id": emp_id,
        "emp_nm": "Ada Venn",
        "email": f"{emp_id}@corp.example",
        "hire_dt": date(2020, 1, 1),
        "dept_id": 1,
        "location_id": 3,
    } | changes


def period(history_id: int, emp_id: str = "E1", **changes) -> dict:
    """Build an open-ended job history row that references the sample lookups."""
    return {
        "history_id": history_id,
        "emp_id": emp_id,
        "title_id": 2,
        "salary": Decimal(50_000),
        "start_dt": date(2020, 1, 1),
    } | changes


def change(change_id: int, action: str, **fields) -> dict:
    """Build a change log entry with its own statement ID."""
    entry = {"change_id": change_id, "statement_id": change_id, "changed_at": NOON}
    return entry | {"action": action} | fields


def grant_log(*entries: tuple) -> list[dict]:
    """Build SELECT grant log rows from (action, grantee, table, column) tuples."""
    columns = ("action", "grantee", "table_name", "column_name")
    return [
        {"seq": seq, "logged_at": NOON, "privilege_type": "SELECT"}
        | dict(zip(columns, entry))
        for seq, entry in enumerate(entries, 1)
    ]


def catalog(*specs: TableSpec) -> list[dict]:
    """Build one catalog row per column of the given tables."""
    return [
        {"table_name": spec.name, "column_name": name, "ordinal_position": position}
        for spec in specs
        for position, name in enumerate(spec.columns, 1)
    ]

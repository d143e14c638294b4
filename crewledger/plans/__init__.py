"""HR jobs, organized into one package per functional area.

Each package exports its jobs. A job is a function that takes a SparkSession and a database folder
and returns a DataFrame. Jobs that write also take an ``output`` folder; omitting it gives a dry run.
If a job can be expressed in SQL, a DuckDB query with the same name is stored next to its code.
"""

import sys
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "staging",
    "loading",
    "maintenance",
    "directory",
    "reports",
    "quality",
    "access",
    "models",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs, keyed by name."""
    package = import_module(f"{__name__}.{area}")
    return {name: getattr(package, name) for name in package.__all__}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_duckdb_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job run with its default parameters, if any."""
    if not (package := sys.modules[job.__module__].__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

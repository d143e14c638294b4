"""Role-based access to a database, using each role's direct grants."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.frames import create_literal_df
from crewledger.plans.access.decisions import ALL_COLUMNS
from crewledger.plans.access.grants import SELECT, coverage
from crewledger.plans.access.policy import (
    HISTORY_WITHOUT_SALARY,
    OBJECT_COLUMNS,
    STANDARD_ROLES,
)
from crewledger.plans.directory.search import (
    SEARCHED_COLUMNS,
    call_history_function,
    define_history_function,
)
from crewledger.plans.directory.sql_objects import (
    TABLE_ALIASES,
    register_table,
    unregister_objects,
)
from crewledger.plans.directory.views import VIEWS
from crewledger.runtime import create_isolated_session
from crewledger.sources.database import Database
from crewledger.sources.following import unsubscribe
from crewledger.tables import CATALOG, HISTORY, NORMALIZED_TABLES

_TABLES = {spec.name: spec for spec in NORMALIZED_TABLES}
_OUTCOME_SCHEMA = "grantee string, probe string, allowed boolean, row_count bigint"
# Spark error conditions for a table, function or column that the session can't resolve.
_ACCESS_DENIED_ERRORS = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNRESOLVABLE_TABLE_VALUED",
    "UNRESOLVED_COLUMN",
)


class AccessDenied(PermissionError):
    """Raised when a request or extract includes a column that the role may not read."""


def restrict(
    df: DataFrame,
    readable_columns: Sequence[str],
    requested_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Select the requested columns (default: all readable columns); ``*`` requests every column.

    Raises ``AccessDenied`` if any requested column is unreadable, rather than masking it.
    """
    selected_columns = list(
        readable_columns if requested_columns is None else requested_columns
    )
    if ALL_COLUMNS in selected_columns or not selected_columns:
        selected_columns = df.columns
    denied_columns = [name for name in selected_columns if name not in readable_columns]
    if denied_columns:
        raise AccessDenied(f"Permission denied for {', '.join(denied_columns)}")
    # Without the alias, a downstream filter could still resolve a column that wasn't selected.
    return df.select(*selected_columns).alias("permitted")


def get_readable_columns(
    db: Database, roles: Sequence[str]
) -> dict[str, dict[str, list[str]]]:
    """Return each role's readable columns per table and view, in catalog order.

    Collects at most one row per given role and catalog column to the driver.
    """
    granted_df = (
        coverage(db)
        .filter(F.col("grantee").isin(*roles) & (F.col("privilege_type") == SELECT))
        .filter(F.col("table_name").isin(*OBJECT_COLUMNS))
        .select("grantee", "table_name", F.explode("open_columns").alias("column_name"))
        .join(db.read(CATALOG), ["table_name", "column_name"])
        .select("grantee", "table_name", "ordinal_position", "column_name")
    )
    columns_by_role = {role: {} for role in roles}
    for role, table, _, column in sorted(granted_df.collect()):
        if column in OBJECT_COLUMNS[table]:
            columns_by_role[role].setdefault(table, []).append(column)
    return columns_by_role


def read_object(db: Database, name: str) -> DataFrame:
    """Read one of the six tables or three views without access checks."""
    return VIEWS[name](db) if name in VIEWS else db.read(_TABLES[name])


def read_as(
    db: Database, role: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table or view as the given role, or raise ``AccessDenied``; see ``restrict``."""
    readable_columns = get_readable_columns(db, [role])[role].get(name, [])
    return restrict(read_object(db, name), readable_columns, columns)


def register_for_role(db: Database, role: str) -> None:
    """Replace the session's registered database objects with those that the role may read.

    The history function is registered only if the role can read every column it uses. A view needs
    no grant on its base tables. Objects and grants are refreshed as new versions are published.
    """

    def register_objects(snapshot: Database) -> None:
        unregister_objects(snapshot.spark)
        readable = get_readable_columns(snapshot, [role])[role]
        for name, columns in readable.items():
            register_table(name, restrict(read_object(snapshot, name), columns))
        if all(
            {*required} <= {*readable.get(name, ())}
            for name, required in SEARCHED_COLUMNS.items()
        ):
            define_history_function(snapshot)

    unsubscribe(db.spark)
    db.follow("role", register_objects)


def role_sql_session(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = tuple(STANDARD_ROLES),
    pattern: str = "%quindemar%",
) -> DataFrame:
    """Check each role's SQL access to every table and view, salary and the history function.

    A ``probe`` is ``allowed`` if its statement resolves for the role, and then has a ``row_count``.
    All probes run in an isolated session.
    """
    session = create_isolated_session(spark)
    db = Database.open(session, folder)
    probes = {
        name: partial(session.sql, sql)
        for name, sql in _build_probe_statements(db).items()
    }
    probes["history_function"] = partial(call_history_function, session, pattern)

    allowed_dfs, denied_rows = [], []
    for role in roles:
        register_for_role(db, role)
        for name, run_probe in probes.items():
            if (result_df := _run_unless_denied(run_probe)) is None:
                denied_rows.append({"grantee": role, "probe": name, "allowed": False})
            else:
                allowed_dfs.append(
                    result_df.agg(F.lit(role), F.lit(name), F.lit(True), F.count("*"))
                )
    unsubscribe(session)
    return reduce(
        DataFrame.union,
        allowed_dfs,
        create_literal_df(session, denied_rows, _OUTCOME_SCHEMA),
    )


def _run_unless_denied(run_query: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a query, or return None if denied. Denials are expected, so mute Spark's error log."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        return run_query()
    except AnalysisException as exc:
        if not exc.getCondition().startswith(_ACCESS_DENIED_ERRORS):
            raise
        return None
    finally:
        logger.disabled = was_disabled


def _build_probe_statements(db: Database) -> dict[str, str]:
    """Build a SELECT per probe. An object with no catalog columns fails for every role."""
    catalog_df = db.read(CATALOG).filter(F.col("table_name").isin(*OBJECT_COLUMNS))
    catalog_columns = {
        (row.table_name, row.column_name) for row in catalog_df.collect()
    }
    projections = {
        TABLE_ALIASES.get(table, table): (
            table,
            [name for name in columns if (table, name) in catalog_columns],
        )
        for table, columns in OBJECT_COLUMNS.items()
    }
    projections["salary"] = (HISTORY.name, ["salary"])
    projections["no_salary"] = (HISTORY.name, HISTORY_WITHOUT_SALARY)
    return {
        probe: f"SELECT `{'`, `'.join(columns)}` FROM {TABLE_ALIASES.get(table, table)}"
        for probe, (table, columns) in projections.items()
    }

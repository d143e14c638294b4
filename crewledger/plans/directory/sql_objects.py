"""Registration of database objects for use in ``spark.sql``."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.directory.search import (
    HISTORY_FUNCTION,
    SEARCHED_VIEW,
    register_history_function,
)
from crewledger.plans.directory.views import VIEWS, register_view
from crewledger.sources.database import Database
from crewledger.sources.following import unsubscribe
from crewledger.tables import NORMALIZED_TABLES, OFFICE, STAGING

# Shorter table aliases that are also available in SQL.
TABLE_ALIASES = {OFFICE.name: "location"}

_TABLES = (STAGING, *NORMALIZED_TABLES)


def register_database(db: Database) -> None:
    """Register the tables, three views and history function in the Spark session.

    This triggers no job. The objects are refreshed when this application publishes a new version;
    to pick up versions published by another application, register ``db.latest()``.
    """
    unsubscribe(db.spark)
    db.follow("tables", _register_tables)
    for name in VIEWS:
        register_view(db, name)
    register_history_function(db)


def register_table(name: str, df: DataFrame) -> None:
    """Register a DataFrame as a temp view under the table name and its alias, if any."""
    for view_name in {name, TABLE_ALIASES.get(name, name)}:
        df.createOrReplaceTempView(view_name)


def unregister_objects(spark: SparkSession) -> None:
    """Drop every temp view and function that a database may have registered in the session."""
    for name in (
        *(spec.name for spec in _TABLES),
        *TABLE_ALIASES.values(),
        *VIEWS,
        SEARCHED_VIEW,
    ):
        spark.catalog.dropTempView(name)
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {HISTORY_FUNCTION}")


def _register_tables(db: Database) -> None:
    for spec in filter(db.has, _TABLES):
        register_table(spec.name, db.read(spec))

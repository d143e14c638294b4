"""Per-role extracts: copies of tables and views that exclude columns the role may not read.

A filter can still reference a column that was projected out of a DataFrame, so the column is only
truly removed once the data is written out. Each role has its own database folder, so that file
permissions can restrict the role to that folder.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.frames import create_literal_df, union_all
from crewledger.plans.access.decisions import ALL_COLUMNS
from crewledger.plans.access.policy import HISTORY_WITHOUT_SALARY, STANDARD_ROLES
from crewledger.plans.access.roles import read_object, get_readable_columns, restrict
from crewledger.plans.directory.views import (
    REPLICA_VIEW,
    VIEW_COLUMNS,
    denormalize_positions,
)
from crewledger.runtime import run_concurrently, freeze, new_scratch_folder
from crewledger.sources.database import LATEST_ONLY, Database, Draft, read_table
from crewledger.tables import HISTORY

_SUMMARY_SCHEMA = (
    "grantee string, table_name string, column_list string, row_count bigint"
)


def publish_extracts(
    spark: SparkSession, output: str, extracts: Mapping[str, Mapping[str, DataFrame]]
) -> dict[str, Database]:
    """Publish each role's extracts, keyed by table name, as a full refresh of its database.

    Earlier versions can no longer be opened. No files are deleted, but any extract not listed in
    the latest version is restricted to its owner, whether this run succeeds or fails. This includes
    orphaned files from killed runs. Raises an error if the storage can't restrict access.
    """
    folders = {role: f"{output}/{_folder_name(role)}" for role in extracts}
    drafts = {
        role: Database.open(spark, folder).draft() for role, folder in folders.items()
    }
    for draft in drafts.values():
        draft.notes[LATEST_ONLY] = True
        for name in draft.table_names():
            draft.withdraw(name)
    write_tasks = [
        partial(_write_extract, drafts[role], name, df)
        for role, tables in extracts.items()
        for name, df in tables.items()
    ]
    try:
        run_concurrently(spark, write_tasks)
        return {role: draft.publish() for role, draft in drafts.items()}
    finally:
        for folder in folders.values():
            latest_db = Database.open(spark, folder)
            for path in latest_db.unlisted_paths():
                latest_db.folder.restrict_to_owner(path)


def publish_role_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    roles: Sequence[str] = tuple(STANDARD_ROLES),
) -> DataFrame:
    """Publish each role's tables and views, limited to the columns that the role may read."""
    db = Database.open(spark, folder)
    readable = get_readable_columns(db, roles)
    reader_counts = Counter(name for tables in readable.values() for name in tables)
    sources = run_concurrently(
        spark, [partial(_source, db, *entry) for entry in reader_counts.items()]
    )
    sources_by_name = dict(zip(reader_counts, sources, strict=True))
    extracts = {
        role: {
            name: restrict(sources_by_name[name], columns)
            for name, columns in tables.items()
        }
        for role, tables in readable.items()
    }
    published = publish_extracts(spark, output or new_scratch_folder(spark), extracts)

    summaries = [
        published[role]
        .read(name)
        .agg(
            F.lit(role).alias("grantee"),
            F.lit(name).alias("table_name"),
            F.lit(",".join(columns)).alias("column_list"),
            F.count("*").alias("row_count"),
        )
        for role, tables in readable.items()
        for name, columns in tables.items()
    ]
    return (
        union_all(summaries)
        if summaries
        else create_literal_df(spark, [], _SUMMARY_SCHEMA)
    )


def history_extract_without_salary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    role: str = "NoMgr",
    readable: Sequence[str] = HISTORY_WITHOUT_SALARY,
    requested: Sequence[str] = (),
) -> DataFrame:
    """Publish all job history rows, without salary, as a non-management role's only extract.

    ``requested`` selects a subset of columns; requesting salary or ``*`` raises ``AccessDenied``.
    """
    extract_df = restrict(
        read_table(spark, folder, HISTORY), readable, requested or None
    )
    extracts = {role: {HISTORY.name: extract_df}}
    published = publish_extracts(spark, output or new_scratch_folder(spark), extracts)
    return published[role].read(HISTORY.name)


def _source(db: Database, name: str, readers: int) -> DataFrame:
    """Read a source table or view unsorted, materializing shared views so their joins run once."""
    if name == REPLICA_VIEW:
        df = denormalize_positions(db).toDF(*VIEW_COLUMNS[name])
    else:
        df = read_object(db, name)
    return freeze(df) if name in VIEW_COLUMNS and readers > 1 else df


def _write_extract(draft: Draft, name: str, rows: DataFrame) -> None:
    draft.replace(name, rows)
    written_df = draft.spark.read.parquet(*draft.paths(name))
    restrict(written_df, rows.columns, [ALL_COLUMNS])


def _folder_name(role: str) -> str:
    if not role.isidentifier():
        raise ValueError(f"The role {role!r} can't name a folder")
    return role

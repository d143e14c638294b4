"""The command line: load a database, query or change it, run its jobs, or follow a feed."""

import argparse
import inspect
import sys
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import plans, streaming
from crewledger.operators.validation import ConstraintViolation
from crewledger.plans.access import policy
from crewledger.plans.access.grants import SELECT, TABLE_OPERATIONS
from crewledger.plans.access.roles import register_for_role
from crewledger.plans.directory.search import call_history_function
from crewledger.plans.directory.sql_objects import register_database
from crewledger.plans.loading.database import install, refresh, verify_installation
from crewledger.plans.loading.restoring import restore
from crewledger.plans.maintenance import statements
from crewledger.plans.staging.intake import stage_files
from crewledger.runtime import create_isolated_session
from crewledger.session import build_session
from crewledger.sources.database import Database, Draft
from crewledger.sources.delimited import read_delimited
from crewledger.tables import (
    CHANGES,
    NORMALIZED_TABLES,
    REQUESTS,
    SHEET,
    SHEET_HEADERS,
    STAGING,
)

_TABLES = {spec.name: spec for spec in NORMALIZED_TABLES}

# Job name -> (streaming job, table spec of its Parquet source). None means delimited exports.
_STREAMS = {
    "ingest_exports": (streaming.ingest_sheet, None),
    "ingest_sheet": (streaming.ingest_sheet, SHEET),
    "keep_lookups": (streaming.keep_lookups, STAGING),
    "upsert_records": (streaming.upsert_records, STAGING),
    "audit_changes": (streaming.audit_changes, CHANGES),
    "track_headcount": (streaming.track_headcount, CHANGES),
    "count_denials": (streaming.count_denials, REQUESTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ConstraintViolation as violation:
        raise SystemExit(f"Refused, and nothing was changed: {violation}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    for name, handler in (
        ("install", _install),
        ("refresh", _refresh),
        ("restore", _restore),
    ):
        load_parser = add_command(name, handler)
        load_parser.add_argument(
            "exports", help="folder of delimited files with the 15 headers"
        )
        load_parser.add_argument("database")
        load_parser.add_argument("--separator", default=",")
        load_parser.add_argument(
            "--split-files",
            action="store_true",
            help="read each file with many tasks; only if no cell holds a line break",
        )
        load_parser.add_argument(
            "--crlf",
            action="store_true",
            help="all lines end with CR LF; keep it inside cells",
        )

    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument("job", choices=plans.get_all_jobs(), metavar="job")
    run_parser.add_argument("database")
    run_parser.add_argument("parameters", nargs="*", metavar="NAME=VALUE")

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument("database")
    query_parser.add_argument(
        "--version", type=int, help="an earlier version of the database"
    )
    query_parser.add_argument(
        "--role", help="see only the tables and columns that this role may read"
    )
    add_command("sql", _sql, query_parser, output_parser).add_argument("query")
    add_command("history", _history, query_parser, output_parser).add_argument(
        "pattern"
    )

    for name, handler in (("grant", _grant), ("revoke", _revoke)):
        privilege_parser = add_command(name, handler)
        privilege_parser.add_argument("database")
        privilege_parser.add_argument("grantee")
        privilege_parser.add_argument("table", choices=policy.OBJECT_COLUMNS)
        privilege_parser.add_argument(
            "columns", nargs="*", help="only these, and not the whole table"
        )
        privilege_parser.add_argument(
            "--privilege", choices=TABLE_OPERATIONS, default=SELECT
        )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("database")
    table_parser.add_argument("table", choices=_TABLES)
    add_command("insert", _insert, table_parser).add_argument(
        "values", nargs="+", metavar="COLUMN=VALUE"
    )
    delete_parser = add_command("delete", _delete, table_parser)
    delete_parser.add_argument("--where", required=True, help="a SQL condition")
    delete_parser.add_argument(
        "--despite-retention",
        action="store_true",
        help="delete employees or job history",
    )
    update_parser = add_command("update", _update, table_parser)
    update_parser.add_argument("values", nargs="+", metavar="COLUMN=VALUE")
    update_parser.add_argument("--where", required=True, help="a SQL condition")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("inbox", help="folder in which files arrive")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--database", help="the stored tables, for the jobs that need them"
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, as in '5 minutes'"
    )
    return parser


def _list(_options: argparse.Namespace) -> None:
    """list the jobs and their parameters"""
    lines = []
    for area in plans.AREAS:
        lines.append(area)
        for name, job in plans.get_area_jobs(area).items():
            parameters = "".join(
                f" [{parameter}=]" for parameter in _get_job_defaults(job)
            )
            lines += [
                f"  {name}{parameters}",
                f"      {inspect.getdoc(job).splitlines()[0]}",
            ]
    sys.stdout.write("\n".join(lines) + "\n")


def _install(options: argparse.Namespace) -> None:
    """build a database from spreadsheet exports"""
    spark = _get_session()
    install(spark, options.exports, options.database, **_get_dialect_options(options))
    verify_installation(spark, options.database).show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """merge newer spreadsheet exports into a database, keeping its ids"""
    with _publish_next_version(options) as draft:
        refresh(
            draft, stage_files(draft, options.exports, **_get_dialect_options(options))
        )
    verify_installation(draft.spark, options.database).show(truncate=False)


def _restore(options: argparse.Namespace) -> None:
    """rebuild a database, value for value, from the files of export_spreadsheet"""
    db = restore(
        _get_session(),
        options.exports,
        options.database,
        **_get_dialect_options(options),
    )
    print(f"Published version {db.version}")


def _run(options: argparse.Namespace) -> None:
    """run a job; one that writes changes nothing unless it is given output=FOLDER"""
    job = plans.get_all_jobs()[options.job]
    defaults = _get_job_defaults(job)
    raw_parameters = _parse_assignments(options.parameters, defaults)
    parameters = {
        name: _parse_job_parameter(defaults[name], text)
        for name, text in raw_parameters.items()
    }
    _write_or_show(job(_get_session(), options.database, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    """run Spark SQL on the tables, the views and the history function"""
    _write_or_show(_get_sql_session(options).sql(options.query), options)


def _history(options: argparse.Namespace) -> None:
    """show the positions of everyone whose name matches a pattern"""
    _write_or_show(
        call_history_function(_get_sql_session(options), options.pattern), options
    )


def _grant(options: argparse.Namespace) -> None:
    """grant a privilege on a table, a view or some of its columns"""
    with _publish_next_version(options) as draft:
        policy.grant(draft, options.grantee, _parse_privileges(options))


def _revoke(options: argparse.Namespace) -> None:
    """cancel earlier grants; revoking columns doesn't narrow a grant on their whole table"""
    with _publish_next_version(options) as draft:
        policy.revoke(draft, options.grantee, _parse_privileges(options))


def _insert(options: argparse.Namespace) -> None:
    """insert one row"""
    with _publish_next_version(options) as draft:
        statements.insert_one(
            draft, _TABLES[options.table], _parse_column_values(options)
        )


def _update(options: argparse.Namespace) -> None:
    """set columns on the rows that satisfy a condition; an empty value is null"""
    with _publish_next_version(options) as draft:
        statements.update(
            draft,
            _TABLES[options.table],
            F.expr(options.where),
            _parse_column_values(options),
        )


def _delete(options: argparse.Namespace) -> None:
    """delete the rows that satisfy a condition, unless they are retained or referred to"""
    with _publish_next_version(options) as draft:
        condition = F.expr(options.where)
        statements.delete(
            draft, _TABLES[options.table], condition, options.despite_retention
        )


def _stream(options: argparse.Namespace) -> None:
    """keep tables up to date from the files that arrive in a folder"""
    start_query, spec = _STREAMS[options.job]
    needs_database = "db" in inspect.signature(start_query).parameters
    if needs_database and not options.database:
        raise SystemExit(f"{options.job} needs --database")
    spark = _get_session()
    if spec:
        stream_df = streaming.read_feed(spark, options.inbox, spec)
    else:
        stream_df = read_delimited(spark.readStream, options.inbox, SHEET_HEADERS)
    db_kwargs = {"db": Database.open(spark, options.database)} if needs_database else {}
    start_query(
        stream_df, options.output, every=options.every, **db_kwargs
    ).awaitTermination()


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_sql_session(options: argparse.Namespace) -> SparkSession:
    spark = create_isolated_session(_get_session())
    spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    db = Database.open(spark, options.database, options.version)
    if options.role:
        register_for_role(db, options.role)
    else:
        register_database(db)
    return spark


def _parse_privileges(options: argparse.Namespace) -> list[policy.Privilege]:
    if unknown_columns := set(options.columns) - set(
        policy.OBJECT_COLUMNS[options.table]
    ):
        raise SystemExit(
            f"{options.table} has no column {', '.join(sorted(unknown_columns))}"
        )
    columns = options.columns or [None]
    return [
        policy.Privilege(options.privilege, options.table, name) for name in columns
    ]


@contextmanager
def _publish_next_version(options: argparse.Namespace) -> Iterator[Draft]:
    draft = Database.open(_get_session(), options.database).draft()
    yield draft
    print(f"Published version {draft.publish().version}")


def _parse_assignments(
    assignments: Sequence[str], allowed_names: Collection[str]
) -> dict[str, str]:
    pairs = [assignment.partition("=") for assignment in assignments]
    if any(not separator or name not in allowed_names for name, separator, _ in pairs):
        raise SystemExit(
            f"Expected NAME=VALUE, with a name among: {', '.join(allowed_names) or 'none'}"
        )
    return {name: text for name, _, text in pairs}


def _parse_column_values(options: argparse.Namespace) -> dict[str, Column]:
    spec = _TABLES[options.table]
    raw_values = _parse_assignments(options.values, spec.columns)
    return {
        name: F.lit(text or None).cast(spec.field(name).type)
        for name, text in raw_values.items()
    }


def _get_dialect_options(options: argparse.Namespace) -> dict[str, Any]:
    return {
        "separator": options.separator,
        "line_breaks_in_cells": not options.split_files,
        "crlf": options.crlf,
    }


def _get_job_defaults(job: plans.Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_job_parameter(default: Any, text: str) -> Any:
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return text if default is None else type(default)(text)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)

"""Insert, update and delete statements for the six normalized tables.

Each statement is validated before it writes. A constraint violation raises
``ConstraintViolation`` and leaves the draft unchanged. Statements on the same draft see each
other's changes, which become visible atomically when the draft is published.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.ordering import asc_nulls_last
from crewledger.operators.changes import (
    delete_where,
    update_where,
    filter_insertable_rows,
)
from crewledger.operators.joins import join_salted
from crewledger.operators.numbering import add_row_numbers_with_max
from crewledger.operators.validation import (
    ConstraintViolation,
    enforce_constraints,
    build_table_checks,
)
from crewledger.runtime import freeze
from crewledger.sources.database import Draft
from crewledger.spec import TableSpec
from crewledger.tables import get_child_tables


def insert(
    draft: Draft, spec: TableSpec, df: DataFrame, skip_conflicts: bool = False
) -> None:
    """Insert rows. Nullable columns may be omitted, and a generated key must be omitted.

    With ``skip_conflicts``, rows whose unique name or natural key already exists, or is duplicated
    in the input, are skipped instead of failing the statement.
    """
    df = _align_to_schema(spec, df)
    conflict_keys = spec.unique if spec.generated else (spec.key,)
    if skip_conflicts and conflict_keys:
        df = filter_insertable_rows(df, draft.read(spec), conflict_keys)
    last_id = None
    if spec.generated:
        order = asc_nulls_last(*df.columns)
        df, last_id = add_row_numbers_with_max(
            df, spec.key, order, draft.highest_id(spec)
        )
    _append_rows(draft, spec, df if spec.generated else freeze(df), last_id)


def insert_one(draft: Draft, spec: TableSpec, values: Mapping[str, Column]) -> None:
    """Insert a single row of literals, generating its id without a sort or count."""
    row = _align_to_schema(
        spec, draft.spark.range(1, numPartitions=1).select().withColumns(dict(values))
    )
    new_id = draft.highest_id(spec) + 1 if spec.generated else None
    _append_rows(
        draft,
        spec,
        row.withColumn(spec.key, F.lit(new_id)) if spec.generated else row,
        new_id,
    )


def update(
    draft: Draft, spec: TableSpec, where: Column, assignments: Mapping[str, Column]
) -> None:
    """Update the rows that match the condition. Primary keys are immutable."""
    if spec.key in assignments:
        raise ValueError(
            f"{spec.key} identifies the rows of {spec.name} and can't be updated"
        )
    existing = draft.read(spec)
    updated = update_where(existing, where, assignments)
    _check_constraints(
        draft, spec, updated, existing.filter(where).withColumns(dict(assignments))
    )
    _overwrite_table(draft, spec, updated)


def delete(
    draft: Draft, spec: TableSpec, where: Column, despite_retention: bool = False
) -> None:
    """Delete the matching rows, failing if another table references any (ON DELETE RESTRICT).

    Employees and job history are subject to a retention policy. Deleting them, e.g. under a court
    order, requires ``despite_retention``.
    """
    existing = draft.read(spec)
    target_keys = existing.filter(where).select(spec.key)
    if (
        spec.retained
        and not despite_retention
        and (retained_count := target_keys.count())
    ):
        raise ConstraintViolation({f"{spec.name} retention": retained_count})
    for child in filter(draft.has, get_child_tables(spec)):
        child_keys = draft.read(child).select(spec.key)
        if reference_count := join_salted(
            child_keys, target_keys, [spec.key], "left_semi"
        ).count():
            raise ConstraintViolation(
                {f"{child.name}.{spec.key} restrict": reference_count}
            )
    _overwrite_table(draft, spec, delete_where(existing, where))


def _align_to_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Select the table's columns in order, except a generated key; missing ones become null."""
    insert_columns = [
        name for name in spec.columns if not (spec.generated and name == spec.key)
    ]
    unexpected = sorted(set(df.columns) - set(insert_columns))
    if unexpected:
        raise ValueError(
            f"Can't insert into these columns of {spec.name}: {unexpected}"
        )
    missing_fields = (
        spec.field(name) for name in insert_columns if name not in df.columns
    )
    df = df.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in missing_fields}
    )
    return df.select(*insert_columns)


def _append_rows(
    draft: Draft, spec: TableSpec, df: DataFrame, highest_id: int | None
) -> None:
    df = df.select(*spec.typed_columns())
    _check_constraints(draft, spec, draft.read(spec).unionByName(df), df)
    draft.append(spec, df, highest_id=highest_id)


def _overwrite_table(draft: Draft, spec: TableSpec, df: DataFrame) -> None:
    """Overwrite a table with rows that contain no new ids."""
    draft.replace(
        spec, df, highest_id=draft.highest_id(spec) if spec.generated else None
    )


def _check_constraints(
    draft: Draft, spec: TableSpec, table: DataFrame, changed: DataFrame
) -> None:
    def read(table_spec: TableSpec) -> DataFrame:
        return table if table_spec is spec else draft.read(table_spec)

    enforce_constraints(build_table_checks([spec], read, {spec: changed}, widths=True))

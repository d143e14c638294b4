"""Validate the declared constraints of any number of tables in a single shuffle.

Each constraint is a limit on the row count per value: one for a key, zero for a null in a required
column, and zero for a foreign key unless it exists in the parent table. Every check therefore
reduces to counting rows by constraint and value. Map-side aggregation prevents skew on hot values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.cells import too_long
from crewledger.functions.constants import typed_literal
from crewledger.operators.frames import union_all
from crewledger.spec import Field, TableSpec

_NO_LIMIT = 2**63 - 1
_ENTRY_SCHEMA = (
    "struct<check: int, number: bigint, text: string, weight: int, limit: bigint>"
)
_LABELS_SCHEMA = "array<struct<table_name: string, column_name: string, rule: string>>"


class ConstraintViolation(ValueError):
    """Raised when constraints are violated. ``violations`` maps each to its violating row count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            "; ".join(f"{name}: {n} rows" for name, n in self.violations.items())
        )


@dataclass(frozen=True)
class _CountRule:
    """Each row matching ``where`` adds ``weight`` to its value's count and supplies a ``limit``."""

    rows: DataFrame
    where: Column
    weight: int = 1
    limit: int = 0


@dataclass(frozen=True)
class Check:
    """A single-column constraint. A value violates it if its count exceeds its highest limit."""

    table: str
    field: Field
    rule: str
    tallies: Sequence[_CountRule]


def build_table_checks(
    specs: Sequence[TableSpec],
    read_table: Callable[[TableSpec], DataFrame],
    changed_rows: Mapping[TableSpec, DataFrame] | None = None,
    widths: bool = False,
) -> list[Check]:
    """Build not-null, primary key, unique and foreign key checks, plus width checks if ``widths``.

    Tables are loaded with ``read_table``. For tables in ``changed_rows``, only primary key and unique
    checks run on the full table, so an existing orphaned foreign key doesn't block later loads.
    """
    required_specs = {table for spec in specs for table in (spec, *spec.parents)}
    tables = {spec: read_table(spec) for spec in required_specs}
    checks = []
    for spec in specs:
        table_df = tables[spec]
        changed_df = (changed_rows or {}).get(spec, table_df)
        parents_by_key = {parent.key: tables[parent] for parent in spec.parents}
        for field in spec.fields:
            value, rules = F.col(field.name), {}
            is_not_null = value.isNotNull()
            if field.required:
                rules["not_null"] = [_CountRule(changed_df, ~is_not_null)]
            if field.name == spec.key:
                rules["primary_key"] = [_CountRule(table_df, is_not_null, limit=1)]
            if field.name in spec.unique:
                rules["unique"] = [_CountRule(table_df, is_not_null, limit=1)]
            if field.name in parents_by_key:
                parent_rule = _CountRule(
                    parents_by_key[field.name], is_not_null, weight=0, limit=_NO_LIMIT
                )
                rules["foreign_key"] = [
                    _CountRule(changed_df, is_not_null),
                    parent_rule,
                ]
            if widths and field.width:
                rules["width"] = [_CountRule(changed_df, too_long(value, field.width))]
            checks += (
                Check(spec.name, field, rule, count_rules)
                for rule, count_rules in rules.items()
            )
    return checks


def count_violations(checks: Sequence[Check]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``rule`` and ``violating_rows`` for every check."""
    entries_df = _entries(checks)
    violations_df = (
        entries_df.groupBy("check", "number", "text")
        .agg(F.sum("weight").alias("rows"), F.max("limit").alias("limit"))
        .filter(F.col("rows") > F.col("limit"))
        .select("check", "rows")
    )
    zero_counts_df = entries_df.sparkSession.range(
        0, len(checks), numPartitions=1
    ).select("id", F.lit(0))
    labels = [
        {"table_name": c.table, "column_name": c.field.name, "rule": c.rule}
        for c in checks
    ]
    return (
        violations_df.union(zero_counts_df)
        .groupBy("check")
        .agg(F.sum("rows").alias("violating_rows"))
        .withColumn(
            "label",
            F.get(typed_literal(labels, _LABELS_SCHEMA), F.col("check").cast("int")),
        )
        .select("label.*", "violating_rows")
    )


def enforce_constraints(checks: Sequence[Check]) -> None:
    """Raise ``ConstraintViolation`` if any check finds a violation."""
    if _has_violations(checks):
        violations = count_violations(checks).filter("violating_rows > 0").collect()
        raise ConstraintViolation(
            {f"{table}.{column} {rule}": n for table, column, rule, n in violations}
        )


def _has_violations(checks: Sequence[Check]) -> bool:
    """Return whether any check fails.

    Numeric keys are shuffled as 64-bit bitmaps and are unique if there is one set bit per row.
    """
    number, limit = F.col("number"), F.col("limit")
    use_bitmap = (limit == 1) & number.isNotNull()
    bit_mask = F.when(use_bitmap, F.expr("shiftleft(1L, int(number & 63))"))
    group_key = F.when(use_bitmap, F.shiftright(number, 6)).otherwise(number)
    allowed_count = F.coalesce(F.bit_count(F.bit_or(bit_mask)), F.max(limit))
    flagged_df = (
        _entries(checks)
        .groupBy("check", group_key, "text")
        .agg(F.sum("weight") > allowed_count)
    )
    return not flagged_df.filter(flagged_df[-1]).isEmpty()


def _entries(checks: Sequence[Check]) -> DataFrame:
    """Scan each table once and explode each row into one entry per matching count rule."""
    entries_by_source: dict[DataFrame, list[Column]] = {}
    for check_index, check in enumerate(checks):
        quoted_name = f"`{check.field.name}`"
        value_sql = (
            f"{quoted_name}, NULL"
            if check.field.type == "bigint"
            else f"NULL, {quoted_name}"
        )
        for rule in check.tallies:
            entry = F.expr(
                f"struct({check_index}, {value_sql}, {rule.weight}, {rule.limit})::{_ENTRY_SCHEMA}"
            )
            entries_by_source.setdefault(rule.rows, []).append(
                F.when(rule.where, entry)
            )
    entry_dfs = (
        df.select(F.inline(F.array(*entries)))
        for df, entries in entries_by_source.items()
    )
    return union_all(entry_dfs).dropna(subset=["check"])

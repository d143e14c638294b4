"""Table specifications: columns, maximum lengths and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type. ``width`` is the maximum string length in characters."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table schema and the constraints Parquet can't enforce, which jobs check before publishing.

    ``generated`` marks an auto-generated primary key. Each table in ``parents`` is referenced by a
    foreign key column with the same name as the parent's key. Rows of a ``retained`` table are
    never deleted. ``skewed_key`` names a column in which one value may account for most rows.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    generated: bool = False
    unique: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    retained: bool = False
    skewed_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def typed_columns(self) -> list[Column]:
        """Return the columns in schema order, cast to their declared types."""
        return [
            F.col(field.name).cast(field.type).alias(field.name)
            for field in self.fields
        ]

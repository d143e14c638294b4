"""Strict conversion of spreadsheet cells to their declared types.

Spark's casts are too permissive for ingestion: they parse ``2019-05`` and ``44990`` as dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewledger.spec import Field

# Accepted formats, matched after trimming leading and trailing spaces and tabs.
_PATTERNS_BY_KIND = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "integer": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
}
_KINDS_BY_SPARK_TYPE = {
    "date": "date",
    "int": "integer",
    "bigint": "integer",
    "decimal": "decimal",
}
_PADDING = " \t"


def too_long(text: Column, max_length: int) -> Column:
    """Check whether text exceeds ``max_length`` characters, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def parse_cell(cell: Column, field: Field) -> Column:
    """Cast a cell to the field's type, or to null if empty or invalid. Strings are not trimmed."""
    if field.type == "string":
        return F.nullif(cell, F.lit(""))
    trimmed = F.btrim(cell, F.lit(_PADDING))
    return F.when(
        trimmed.rlike(rf"\A{_PATTERNS_BY_KIND[_get_field_kind(field)]}\z"),
        trimmed.try_cast(field.type),
    )


def get_cell_violation(cell: Column, field: Field) -> Column:
    """Return a cell's violation code, or null if it is valid. Null and empty cells are valid.

    The codes are ``too_long``, ``bad_date``, ``bad_integer`` and ``bad_decimal``.
    """
    if field.type != "string":
        return F.when(
            (cell != "") & parse_cell(cell, field).isNull(),
            f"bad_{_get_field_kind(field)}",
        )
    if field.width is None:
        return F.lit(None).cast("string")
    return F.when(too_long(cell, field.width), "too_long")


def _get_field_kind(field: Field) -> str:
    return _KINDS_BY_SPARK_TYPE[field.type.partition("(")[0]]

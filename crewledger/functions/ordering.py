"""Sort keys with explicit null ordering, since defaults differ between Spark and SQL databases."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys for the columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def desc_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort keys for the columns, with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]

"""Column expressions for cleansing, encoding and labelling values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def nullify_missing_values(text: Column, null_tokens: Iterable[str]) -> Column:
    """Replace exact matches of ``null_tokens`` with null."""
    return F.when(~text.isin(*null_tokens), text)


def correct_spellings(text: Column, corrections: Mapping[str, str]) -> Column:
    """Replace exact misspellings. Corrections don't chain, and other values are unchanged."""
    replacements = (
        F.when(text == misspelling, correction)
        for misspelling, correction in corrections.items()
    )
    return F.coalesce(*replacements, text)


def ordinal_encode(text: Column, levels: Sequence[str]) -> Column:
    """Encode text as its 1-based position in ``levels``. Unknown values and nulls rank last."""
    ranks = (F.when(text == level, rank) for rank, level in enumerate(levels, 1))
    return F.coalesce(*ranks, F.lit(len(levels) + 1))


def nullify_sentinel_date(end_date: Column, sentinel: date) -> Column:
    """Replace end dates on or after ``sentinel``, which mark open-ended periods, with null."""
    return F.when(end_date < F.lit(sentinel), end_date)


def period_status(
    end_date: Column, open_label: str = "Current", closed_label: str = "Past"
) -> Column:
    """Label a period as open if its end date is null, else closed, regardless of today's date."""
    return F.when(end_date.isNull(), open_label).otherwise(closed_label)


def normalize_for_matching(text: Column) -> Column:
    """Lowercase text and remove spaces for loose matching. Returns null if the result is empty."""
    return F.nullif(F.replace(F.lower(text), F.lit(" ")), F.lit(""))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def reasons(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching violations in order, or null if none."""
    matched_names = (F.when(condition, name) for name, condition in violations.items())
    return F.when(any_of(violations.values()), F.concat_ws(",", *matched_names))

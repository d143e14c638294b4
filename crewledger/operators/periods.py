"""Operators for effective-dated rows. A period has a start and end date; a null end means open."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.operators.joins import join_salted
from crewledger.operators.running import max_before, with_running_aggregates

START, END = "start_dt", "end_dt"

# Sentinel epoch day, later than any date, that represents a null end date in comparisons.
_OPEN_END_DAY = 2**40


def is_open() -> Column:
    """Return whether the end date is null. A period that ends in the future is not open."""
    return F.col(END).isNull()


def covers_date(as_of_date: Column) -> Column:
    """Return whether a period contains the given date. Both bounds are inclusive."""
    return (F.col(START) <= as_of_date) & (is_open() | (F.col(END) >= as_of_date))


def close_periods(
    periods_df: DataFrame, end_dates_df: DataFrame, key: str
) -> DataFrame:
    """Close each key's open periods on its ``ended_on`` date and flag them with ``closed_now``.

    ``end_dates_df`` must have at most one row per key. No periods are added or removed.
    """
    should_close = is_open() & F.col("ended_on").isNotNull()
    return (
        join_salted(periods_df, end_dates_df.select(key, "ended_on"), [key])
        .withColumns({"closed_now": should_close, END: F.coalesce(END, "ended_on")})
        .select(*periods_df.columns, "closed_now")
    )


def merge_periods(periods_df: DataFrame, key: str) -> DataFrame:
    """Merge each key's duplicate, overlapping and adjacent (same-day or next-day) periods.

    Returns ``spell_no`` (1-based), the start and end dates, and a ``periods`` count. Periods that
    end before they start are ignored. The input is pre-aggregated to one row per key and start
    date, so the window size is bounded by the number of dates, even for skewed keys.
    """
    window = Window.partitionBy(key).orderBy(START)
    max_prior_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_spell_flag = F.when(F.unix_date(START) <= max_prior_end + 1, 0).otherwise(1)
    last_day = F.max("_end")
    return (
        periods_df.filter(~_is_reversed())
        .groupBy(key, START)
        .agg(F.max(_end_day()).alias("_end"), F.count("*").alias("periods"))
        .withColumn("_begins", new_spell_flag)
        .withColumn("spell_no", F.sum("_begins").over(window).cast("int"))
        .groupBy(key, "spell_no")
        .agg(
            F.min(START).alias(START),
            F.when(
                last_day < _OPEN_END_DAY, F.date_from_unix_date(last_day.cast("int"))
            ).alias(END),
            F.sum("periods").alias("periods"),
        )
    )


def find_sequence_issues(periods_df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Find periods that end before they start, overlap an earlier period or follow a gap.

    Returns the ``issue`` and its length in ``days``, which is null for an overlap with an open
    period. Starting on the latest prior end date, or on the day after, is valid.
    """
    start_day = F.unix_date(START)
    max_prior_end = F.col("_reach")
    with_prior_end_df = with_running_aggregates(
        periods_df.select(id_col, key, START, END),
        [key],
        [F.col(START), F.col(id_col)],
        {"_reach": max_before(F.when(~_is_reversed(), _end_day()))},
    )
    issue = (
        F.when(_is_reversed(), "ends_before_start")
        .when(start_day < max_prior_end, "overlap")
        .when(start_day > max_prior_end + 1, "gap")
    )
    days = F.when(_is_reversed(), F.datediff(START, END)).when(
        max_prior_end < _OPEN_END_DAY, F.abs(start_day - max_prior_end)
    )
    classified_df = with_prior_end_df.select(
        id_col, key, issue.alias("issue"), days.cast("int").alias("days")
    )
    return classified_df.filter(F.col("issue").isNotNull())


def _end_day() -> Column:
    return F.coalesce(F.unix_date(END), F.lit(_OPEN_END_DAY))


def _is_reversed() -> Column:
    return _end_day() < F.unix_date(START)

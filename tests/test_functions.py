from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewledger.functions import arithmetic, calendar, cells, cleansing, patterns
from crewledger.spec import Field
from tests.builders import create_df


@pytest.fixture
def expect(spark):
    """Assert that an expression over column ``x`` maps each input to its expected output."""

    def assert_results(expression, data_type, cases):
        df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
        actual = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_results


def test_only_exact_tokens_become_null(expect):
    cases = {"#N/A": None, "#n/a": "#n/a", "None": "None", "": "", None: None}
    expect(cleansing.nullify_missing_values(F.col("x"), ["#N/A"]), "string", cases)


def test_corrections_do_not_chain(expect):
    cases = {"a": "b", "b": "c", "A": "A", None: None}
    expect(
        cleansing.correct_spellings(F.col("x"), {"a": "b", "b": "c"}), "string", cases
    )


def test_unknown_levels_rank_last(expect):
    cases = {"low": 1, "high": 2, "high ": 3, None: 3}
    expect(cleansing.ordinal_encode(F.col("x"), ["low", "high"]), "string", cases)


def test_dates_on_or_after_sentinel_become_null(expect):
    last_valid = date(2099, 12, 31)
    cases = {
        last_valid: last_valid,
        date(2100, 1, 1): None,
        date(2100, 7, 18): None,
        None: None,
    }
    expect(cleansing.nullify_sentinel_date(F.col("x"), date(2100, 1, 1)), "date", cases)


def test_reasons_list_all_violations_and_ignore_null_conditions(expect):
    violations = {"negative": F.col("x") < 0, "odd": F.col("x") % 2 != 0}
    expect(
        cleansing.reasons(violations),
        "int",
        {-1: "negative,odd", 1: "odd", 2: None, None: None},
    )


def test_dates_are_parsed_strictly(expect):
    invalid = [
        "2019-02-29",
        "0000-01-01",
        "2020-1-01",
        "2019-05",
        "44990",
        "2020-01-01\n",
        " ",
    ]
    cases = {
        "\t2020-02-29 ": date(2020, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid)
    expect(cells.parse_cell(F.col("x"), Field("x", "date")), "string", cases)


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            Field("x", "int"),
            dict.fromkeys(["+007", "\t-2147483648 ", "", None])
            | dict.fromkeys(["2147483648", "1.0", "1e3", "５", "\t"], "bad_integer"),
        ),
        (
            Field("x", "decimal(10,2)"),
            dict.fromkeys(["99999999.99", " -1 "])
            | dict.fromkeys(["100000000"], "bad_decimal"),
        ),
        (
            Field("x", "string", width=2),
            dict.fromkeys(["😀😀", "ab   "])
            | dict.fromkeys([" ab", "ab\t"], "too_long"),
        ),
        (Field("x", "string"), {"x" * 500: None}),
    ],
)
def test_detects_cell_violations(expect, field, cases):
    expect(cells.get_cell_violation(F.col("x"), field), "string", cases)


def test_like_patterns_are_sanitized(expect):
    cases = {
        "A%b_": "a%b_",
        r"\A\%\_": r"a\%\_",
        "a\\\\": "a\\\\",
        r"\\\A": r"\\a",
        "a\\": None,
        "a\\\\\\": None,
    }
    expect(patterns.like_pattern("x"), "string", cases)


def test_division_rounds_half_away_from_zero_without_double_rounding(expect):
    cases = {
        Decimal("15000000"): 2,
        Decimal("-15000000"): -2,
        Decimal("14999999.99"): 1,
    }
    expect(
        arithmetic.divide_and_round(F.col("x"), F.lit(10**7)), "decimal(20,2)", cases
    )
    expect(arithmetic.divide_and_round(F.lit(5), F.col("x")), "bigint", {0: None, 2: 3})


def test_utc_day_and_hour_ignore_session_time_zone(expect, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    end_of_day = datetime(2025, 3, 1, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    hour_start = int(end_of_day.replace(minute=0, second=0, microsecond=0).timestamp())
    expect(calendar.utc_day(F.col("x")), "timestamp", {end_of_day: date(2025, 3, 1)})
    expect(
        F.unix_seconds(calendar.utc_hour(F.col("x"))),
        "timestamp",
        {end_of_day: hour_start},
    )

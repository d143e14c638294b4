import random

import pytest

from crewledger.operators.matching import (
    match_patterns,
    find_closest_match,
    find_matching_patterns,
)
from tests.brute_force import matches_pattern, nearest_name
from tests.builders import create_df, collect_tuples
from tests.odd_firm import NAMES, PATTERNS


def words(alphabet, count, max_length, seed):
    rng = random.Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def test_pattern_matching_agrees_with_brute_force(spark):
    patterns = {
        *PATTERNS,
        *words("aaBb😀%%_\\", 600, 7, seed=1),
        *words("%%_.*[(?$\n", 200, 4, 3),
    }
    texts = {
        *NAMES,
        *words("aaAbb😀%_\\", 400, 8, seed=2),
        *words("a.*[(?$\n", 100, 4, seed=4),
    }
    args = (
        create_df(spark, "p string", zip([*patterns, "%", None])),
        "p",
        create_df(spark, "t string", zip([*texts, "", None])),
        "t",
    )
    expected = sorted((p, t) for p in patterns for t in texts if matches_pattern(p, t))
    assert collect_tuples(match_patterns(*args)) == expected
    assert collect_tuples(find_matching_patterns(*args)) == sorted(
        {(p,) for p, _ in expected}
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_find_closest_match_agrees_with_brute_force(spark, limit):
    names = {scope: words("abCd😀", 12, 9, seed=scope) for scope in range(8)}
    values = [
        (scope, value)
        for scope in names
        for value in words("aBcd😀", 250, 10, seed=-scope)
    ]
    result_df = find_closest_match(
        create_df(spark, "scope int, value string", values),
        "value",
        create_df(
            spark, "scope int, name string", [(s, n) for s in names for n in names[s]]
        ),
        "name",
        "scope",
        limit,
    )
    expected = [
        (scope, value, *nearest_name(value, names[scope], limit))
        for scope, value in values
    ]
    assert collect_tuples(result_df) == sorted(
        row for row in expected if row[3] is not None
    )

import pytest
from pyspark.sql import functions as F

from crewledger.operators import changes, constraints
from crewledger.operators.dedupe import get_mode_by_key, deduplicate_by_key
from crewledger.operators.joins import resolve_id
from crewledger.operators.reconcile import reconcile
from tests.builders import create_df, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "a int, b int", rows)


def test_update_where_uses_original_values_and_skips_null_conditions(pairs):
    swap = {"a": F.col("b"), "b": F.col("a")}
    updated_df = changes.update_where(
        pairs((1, 2), (None, 3), (5, 6)), F.col("a") < 5, swap
    )
    assert collect_tuples(updated_df) == [(None, 3), (2, 1), (5, 6)]


def test_update_where_rejects_unknown_columns(pairs):
    with pytest.raises(ValueError, match="c"):
        changes.update_where(pairs(), F.lit(True), {"c": F.lit(1)})


def test_delete_where_keeps_rows_with_null_condition(pairs):
    remaining_df = changes.delete_where(
        pairs((1, 2), (None, 3), (5, 6)), F.col("a") < 5
    )
    assert collect_tuples(remaining_df) == [(None, 3), (5, 6)]


def test_filter_insertable_rows_drops_key_conflicts_but_keeps_null_keys(pairs):
    batch_df = pairs((1, 0), (2, 9), (2, 8), (None, 1), (None, 1))
    insertable_df = changes.filter_insertable_rows(
        batch_df, pairs((1, 1), (None, 1)), ["a"]
    )
    assert collect_tuples(insertable_df) == [(None, 1), (None, 1), (2, 8)]


def test_upsert_overwrites_with_nulls_and_ignores_stale_rows(spark):
    schema = "k int, version int, v string"
    target_df = create_df(
        spark, schema, [(1, 5, "x"), (2, 5, "x"), (3, 5, None), (4, 5, "x")]
    )
    source_df = create_df(
        spark, schema, [(1, 5, None), (2, 4, "y"), (3, 5, None), (9, 1, "z")]
    )
    assert collect_tuples(
        changes.upsert(target_df, source_df, ["k"], recency="version")
    ) == [
        (1, 5, None, "updated"),
        (2, 5, "x", "unchanged"),
        (3, 5, None, "unchanged"),
        (4, 5, "x", "unchanged"),
        (9, 1, "z", "inserted"),
    ]


def test_deduplicate_by_key_is_independent_of_input_order(pairs):
    rows = [(1, None), (1, 4), (1, 3), (None, 2)]
    results = [
        collect_tuples(deduplicate_by_key(pairs(*data), ["a"]))
        for data in (rows, rows[::-1])
    ]
    assert results == [[(None, 2), (1, 3)]] * 2


def test_get_mode_by_key_breaks_ties_by_smallest_value(pairs):
    df = pairs((1, 9), (1, 9), (1, 7), (1, 7), (1, 2))
    assert collect_tuples(get_mode_by_key(df, ["a"], ["b"])) == [(1, 7, 2, 5, 3)]


def test_resolve_id_does_not_fan_out_on_duplicate_lookup_names(spark):
    lookup_df = create_df(spark, "id int, name string", [(8, "x"), (3, "x")])
    df = create_df(spark, "text string", [(" x",), ("y",), (None,)])
    resolved_df = resolve_id(df, F.trim("text"), lookup_df, "name", "id")
    assert collect_tuples(resolved_df) == [(None, None), (" x", 3), ("y", None)]


def test_nulls_violate_primary_keys_but_not_unique_or_foreign_keys(pairs):
    df = pairs((None, 1), (1, 1), (1, 2), (2, 2))
    assert collect_tuples(constraints.find_primary_key_violations(df, "a")) == [
        (None, 1),
        (1, 2),
    ]
    assert collect_tuples(constraints.find_unique_violations(df.union(df), ["a"])) == [
        (1, 4),
        (2, 2),
    ]
    assert collect_tuples(
        constraints.find_foreign_key_violations(df, pairs((1, 0), (None, 0)), "a")
    ) == [(2, 2)]


def test_reconcile_accounts_for_every_row(pairs):
    source_df = pairs(
        (1, 1), (2, None), (3, None), (4, 0), (4, 0), (5, 0), (5, 0), (None, 0)
    )
    replica_df = pairs((1, 1), (2, None), (3, 3), (4, 0), (6, 0), (None, 0))
    assert dict(collect_tuples(reconcile(source_df, replica_df, ["a"]))) == {
        "b": 1,
        "ambiguous": 3,
        "only_in_source": 3,
        "only_in_replica": 2,
    }

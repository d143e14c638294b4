"""Column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import join_salted
from crewledger.operators.skew import HotKeys, find_hot_keys

_INPUT_COLUMN_PREFIX = "_given_"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or not unique."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(sanitize_text("text")).alias("text_hash")
    )


def join_documents(rows: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join on ``document`` with salting. Hot keys are detected by id to avoid scanning the text."""

    def find_hot_doc_ids(df: DataFrame, _keys: Sequence[str]) -> HotKeys | None:
        return find_hot_keys(df, ["document.doc_id"])

    return join_salted(rows, right_df, ["document"], how, find=find_hot_doc_ids)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so later filters and lambdas don't re-evaluate them."""
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def with_working_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns and give the input columns safe internal names to avoid collisions."""
    return rows.select("*", *columns.values()).toDF(
        *map(hidden_name, rows.columns), *columns
    )


def hidden_name(name: str) -> str:
    """Return the internal name that ``with_working_columns`` assigns to an input column."""
    return _INPUT_COLUMN_PREFIX + name.encode().hex()


def restore_input_columns(
    rows: DataFrame, *result_columns: str, **updates: Column
) -> DataFrame:
    """Restore input columns, apply ``updates`` to those that exist, and append ``result_columns``.

    A result column replaces any input column with the same name.
    """
    restored_columns = []
    for internal_name in (
        name for name in rows.columns if name.startswith(_INPUT_COLUMN_PREFIX)
    ):
        name = bytes.fromhex(internal_name.removeprefix(_INPUT_COLUMN_PREFIX)).decode()
        if name.lower() not in result_columns:
            restored_columns.append(updates.get(name, F.col(internal_name)).alias(name))
    return rows.select(*restored_columns, *result_columns)

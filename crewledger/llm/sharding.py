"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.columns import (
    hidden_name,
    restore_input_columns,
    with_working_columns,
)
from crewledger.operators.numbering import add_row_numbers

_FEISTEL_STEPS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of ``0 .. size - 1``, computed independently for each index.

    A Feistel network permutes the smallest square-sized domain that contains the range.
    Out-of-range results are re-encrypted until they fall within the range (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Return the shuffled position of ``index``."""
        return self._walk(index, backward=False)

    def backward(self, position: Column) -> Column:
        """Return the original index for a shuffled ``position``."""
        return self._walk(position, backward=True)

    @property
    def _side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, start: Column, backward: bool) -> Column:
        # No out-of-range value is visited twice, so two nested loops of this length always suffice.
        iterations = F.sequence(F.lit(0), F.lit(isqrt(self._side**2 - self.size)))

        def apply_until_in_range(value: Column, step_fn) -> Column:
            return F.aggregate(
                iterations,
                value,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(step_fn(acc)),
            )

        def encrypt(value: Column) -> Column:
            return self._network(value, backward)

        initial = encrypt(start.cast("long"))
        cycle_walked = apply_until_in_range(
            initial, lambda acc: apply_until_in_range(acc, encrypt)
        )
        return F.when(initial < self.size, initial).otherwise(cycle_walked)

    def _network(self, value: Column, backward: bool) -> Column:
        radix = F.lit(self._side).cast("long")

        def apply_round(state: Column, round_key: Column) -> Column:
            def hash_half(half: Column) -> Column:
                return F.pmod(
                    F.xxhash64(F.lit(self.seed).cast("long"), round_key, half), radix
                )

            left = F.call_function("div", state, radix)
            right = state % radix
            if backward:
                return F.pmod(right - hash_half(left), radix) * radix + left
            return right * radix + (left + hash_half(right)) % radix

        round_keys = sorted(range(_FEISTEL_STEPS), reverse=backward)
        return F.aggregate(F.lit(round_keys), value, apply_round)


def assign_shards(
    df: DataFrame, order_by: Sequence[str], shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle all rows into shards, adding ``row_number``, ``shard`` and ``slot``.

    Rows are numbered from 0 by a distributed sort on ``order_by``, and the permuted row number is
    ``slot * shards + shard``. Shard sizes therefore differ by at most one row, slots are
    contiguous, and the result is independent of input partitioning and row order.

    Nulls sort first. Tied rows, including duplicates, get distinct positions in an unspecified
    order. Empty input gives empty output. Other columns are preserved unless an added column has
    the same name.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df = add_row_numbers(
        with_working_columns(df),
        "row_number",
        list(map(hidden_name, order_by)),
        after=-1,
    )
    position = Permutation(numbered_df.count(), seed).forward(F.col("row_number"))
    sharded_df = numbered_df.withColumn("position", position).withColumns(
        {
            "shard": (F.col("position") % shards).cast("int"),
            "slot": F.call_function("div", F.col("position"), F.lit(shards)),
        }
    )
    return restore_input_columns(sharded_df, "row_number", "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

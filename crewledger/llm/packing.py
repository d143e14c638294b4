"""Bin packing of document pieces, using a genetic search to minimize training sequence count."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.batches import lengths_to_offsets
from crewledger.llm.columns import (
    hidden_name,
    restore_input_columns,
    with_working_columns,
)
from crewledger.llm.genetic import Island, Packing
from crewledger.operators.numbering import add_row_numbers
from crewledger.runtime import freeze

_GENES_TYPE = pa.list_(
    pa.struct({"lengths": pa.list_(pa.int32()), "count": pa.int64()})
)
_INDIVIDUAL_SCHEMA = (
    "island int, rank long, bins long, unevenness double, "
    "genes array<struct<lengths: array<int>, count: long>>"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. Each island runs ``generations`` generations per epoch."""

    islands: int = 6
    epochs: int = 3
    generations: int = 25
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack pieces contiguously by ``length``, assigning each a ``sequence_id`` and ``offset``.

    The search packs the whole corpus at once from a histogram of piece lengths, and never uses
    more sequences than best-fit decreasing. A distributed sort by length then numbers the pieces
    and each row number maps to a slot, so even the most common length is spread across tasks.

    Ties in length are broken by row hash, and duplicate rows each get their own slot. Empty input
    returns no rows. Pieces whose length is null, below 1 or above ``capacity`` get nulls. Input
    columns are preserved unless an output column has the same name.
    """
    length = F.col("length").cast("long")
    df = freeze(
        with_working_columns(pieces, length=F.when(length.between(1, capacity), length))
    )
    length_counts = dict(
        df.dropna(subset=["length"]).groupBy("length").count().collect()
    )
    run_starts, sequence_ids, offsets = _slot_runs(
        evolve(df.sparkSession, length_counts, capacity, config)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for row_numbers in batches:
            row_numbers = row_numbers.to_numpy()
            run_idx = np.searchsorted(run_starts, row_numbers, side="right") - 1
            slot_fields = [
                sequence_ids[run_idx] + row_numbers - run_starts[run_idx],
                offsets[run_idx],
            ]
            null_mask = pa.array(row_numbers >= run_starts[-1])
            yield pa.StructArray.from_arrays(
                slot_fields, ["sequence_id", "offset"], mask=null_mask
            )

    row = F.struct(*map(hidden_name, pieces.columns))
    sort_keys = [F.asc_nulls_last("length"), F.xxhash64(row.cast("string"))]
    packed = add_row_numbers(df, "number", sort_keys, after=-1).withColumn(
        "slot", assign_slots("number")
    )
    return restore_input_columns(packed.select("*", "slot.*"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id`` and collect their ``doc_ids`` and lengths."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.dropna(subset=["sequence_id"]).groupBy("sequence_id")
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def evolve(
    spark: SparkSession,
    length_counts: dict[int, int],
    capacity: int,
    config: GeneticSearchConfig,
) -> Packing:
    """Evolve each island in a task, migrating its best packing to the next island between epochs.

    Each epoch is materialized and each task is seeded, so executor loss does not affect the result.
    """

    def evolve_island(group: pa.Table, epoch: int) -> pa.Table:
        island_id = group["island"][0].as_py()
        island = Island(length_counts, capacity, [config.seed, island_id, epoch])
        previous_genes = group.sort_by("rank")["genes"].to_pylist() if epoch else []
        ranked = island.evolve(
            list(map(_genes_to_packing, previous_genes)) or island.founders(),
            config.generations,
        )
        bins, unevenness = zip(*map(island.cost, ranked))
        return pa.table(
            {
                "island": pa.array([island_id] * len(ranked), pa.int32()),
                "rank": list(range(len(ranked))),
                "bins": bins,
                "unevenness": unevenness,
                "genes": pa.array(
                    [sorted(packing.items()) for packing in ranked], _GENES_TYPE
                ),
            }
        )

    def run_epoch(population: DataFrame, epoch: int) -> DataFrame:
        islands = population.repartitionById(config.islands, "island").groupBy("island")
        return freeze(
            islands.applyInArrow(
                lambda group: evolve_island(group, epoch), _INDIVIDUAL_SCHEMA
            )
        )

    lower_bound = Island(length_counts, capacity, [config.seed]).fewest_bins
    population = spark.range(0, config.islands, 1, 1).selectExpr("int(id) AS island")
    for epoch in range(config.epochs):
        population = run_epoch(population, epoch)
        elite = population.filter(F.col("rank") == 0)
        best = elite.orderBy("bins", "unevenness", "island").first()
        if best.bins == lower_bound:
            break
        migration_columns = {
            "island": (F.col("island") + 1) % config.islands,
            "rank": F.lit(-1),
        }
        population = population.union(elite.withColumns(migration_columns))
    return _genes_to_packing(best.genes)


def _genes_to_packing(genes: list) -> Packing:
    return Counter({tuple(gene["lengths"]): gene["count"] for gene in genes})


def _slot_runs(packing: Packing) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode the slots of a packing, ordered by piece length.

    A run covers the same offset in consecutive sequences with the same layout. Returns each run's
    first slot index, first sequence ID and offset, ending with an empty sentinel run.
    """
    runs, sequence_id = [], 0
    for lengths, count in packing.items():
        slots = zip(lengths, accumulate(lengths, initial=0))
        runs += [(length, sequence_id, offset, count) for length, offset in slots]
        sequence_id += count
    _, sequence_ids, offsets, counts = np.array(
        [*sorted(runs), (0, 0, 0, 0)], np.int64
    ).T
    return lengths_to_offsets(counts)[:-1], sequence_ids, offsets

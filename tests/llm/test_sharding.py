import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewledger.llm.jobs import shard_documents
from crewledger.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    table,
    add_conflicting_columns,
    write_table,
)


def assert_contiguous_and_balanced(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted = spark.range(size).select(
        "id", permutation.forward(F.col("id")).alias("to")
    )
    rows = permuted.withColumn("back", permutation.backward(F.col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutes_large_indices_without_materializing_full_range(spark):
    size = 10**13 + 7
    permutation = Permutation(size)
    permuted = spark.range(size - 50, size).select(
        "id", permutation.forward(F.col("id")).alias("to")
    )
    for row in permuted.withColumn("back", permutation.backward(F.col("to"))).collect():
        assert 0 <= row.to < size and row.back == row.id


def test_shard_assignment_is_randomized_and_depends_only_on_rows_and_seed(spark):
    df = spark.range(2000)
    baseline = collect_by_id(assign_shards(df, ["id"]), "id")
    assert baseline == collect_by_id(
        assign_shards(df.orderBy(F.desc("id")).repartition(5), ["id"]), "id"
    )
    assert_contiguous_and_balanced(baseline.values(), 16)

    reseeded = collect_by_id(assign_shards(df, ["id"], seed=1), "id")
    assert (
        sum(baseline[row_id].shard == reseeded[row_id].shard for row_id in baseline)
        < 200
    )
    low_id_slots = [baseline[row_id].slot for row_id in range(200)]
    assert 50 < sum(low_id_slots) / len(low_id_slots) < 75


def test_assigns_unique_slots_with_null_keys_ties_and_duplicates(spark):
    docs = table(spark, [(None, None), (None, "a"), *[(1, "same")] * 40, (2, "")])
    sharded = assign_shards(
        add_conflicting_columns(docs, "SHARD", "position"), ["doc_id"], shards=4
    ).collect()
    assert len(sharded) == 43
    assert_contiguous_and_balanced(sharded, 4)
    assert {(row.position, row["a.b"], row.row) for row in sharded} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), ["doc_id"]).collect() == []


def test_written_shards_are_in_slot_order(spark, output):
    write_shards(assign_shards(spark.range(100), ["id"], shards=2), output)
    files = sorted(Path(output, "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(50))


def test_job_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    texts = [None, "", "né", "long " * 200_000]
    result = shard_documents(
        spark, write_table(tmp_path, "documents", enumerate(texts), DOCUMENT_SCHEMA)
    )
    for doc_id, row in collect_by_id(result).items():
        content = (texts[doc_id] or "").encode()
        assert row[1:4] == (len(content) + 1, zlib.crc32(content), "rows")
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()

import math
import re
from collections import Counter
from contextlib import suppress
from itertools import combinations, groupby
from pathlib import Path
from statistics import median

import numpy as np
import pytest

from crewledger.llm import dedup
from crewledger.llm.batches import mix64
from crewledger.llm.dedup import (
    SimilarityConfig,
    near_duplicate_classes,
    remove_near_duplicates,
    weighted_jaccard,
)
from crewledger.llm.shingles import Shingles, fit_weighting
from crewledger.llm.weighted_minhash import draw_samples
from crewledger.runtime import freeze
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def compute_tf_idf(texts: list[str]) -> list[dict]:
    doc_shingles = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        doc_shingles.append(
            list(zip(*(words[offset:] for offset in range(min(5, len(words))))))
        )
    doc_freqs = Counter(
        shingle for shingles in doc_shingles for shingle in set(shingles)
    )

    def find_edited_shingles(shingles):
        median_freq = median(doc_freqs[shingle] for shingle in set(shingles))
        runs = groupby(
            enumerate(shingles), lambda entry: 2 * doc_freqs[entry[1]] <= median_freq
        )
        for run in (dict(entries) for is_rare, entries in runs if is_rare):
            at_boundary = 0 in run or len(shingles) - 1 in run
            if len(run) < (10 if at_boundary else 14):
                yield from run.values()

    def compute_weights(shingles):
        term_freqs = Counter(shingles)
        idf = {
            shingle: 1 + math.log10(len(texts) / doc_freqs[shingle])
            for shingle in term_freqs
        }
        median_idf = median(idf.values())
        idf |= {
            shingle: min(idf[shingle], 2 * median_idf)
            for shingle in term_freqs
            if doc_freqs[shingle] == 1
        }
        idf |= dict.fromkeys(find_edited_shingles(shingles), median_idf)
        max_idf = 1 + math.log10(len(texts))
        return {
            shingle: (1 + math.log(tf)) * idf[shingle] / max_idf
            for shingle, tf in term_freqs.items()
        }

    return [compute_weights(shingles) for shingles in doc_shingles]


def cluster_by_brute_force(texts: list[str]) -> dict[int, int]:
    vectors, labels = compute_tf_idf(texts), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        if overlap >= 0.8 * (sum(a.values()) + sum(b.values()) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


@pytest.mark.parametrize("spread", [0, 0.3, 2])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    left_hashes, right_hashes = (
        mix64(np.arange(start, start + 100, dtype=np.uint64)) for start in (1, 11)
    )
    weights = np.exp(rng.normal(0, spread, 200) * (rng.random(200) < 0.5)).astype(
        np.float32
    )
    shingles = Shingles(
        np.concatenate([left_hashes, right_hashes]),
        np.ones(200),
        np.array([0, 100, 200]),
    )
    signatures = draw_samples(shingles, weights, 20_000, seed=1)
    expected = weighted_jaccard(left_hashes, weights[:100], right_hashes, weights[100:])
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.012)


@pytest.mark.parametrize(
    ("table_size", "tasks"), [(300, 7), (1 << 18, 1), (1 << 18, 7)]
)
def test_weights_use_exact_document_frequencies(spark, monkeypatch, table_size, tasks):
    monkeypatch.setattr("crewledger.llm.shingles.estimated_bytes", lambda df: 10**12)
    texts = [
        f"{generate_text(n)} {generate_text(1000 + n % 2, 12)} {generate_text(2000 + n % 30, 12) * 3}"
        for n in range(90)
    ]
    weighting, docs_df = fit_weighting(
        documents(spark, texts).repartition(tasks), 5, table_size
    )
    (batch,) = docs_df.orderBy("document").toArrow().combine_chunks().to_batches()
    shingles, weights, _ = weighting.weigh(batch)
    assert 0 < len(weighting.frequencies) <= table_size
    for actual, expected in zip(
        np.split(weights, shingles.bounds[1:-1]), compute_tf_idf(texts)
    ):
        assert sorted(actual) == pytest.approx(sorted(expected.values()), rel=1e-5)


def test_shingle_counting_limits_shuffle_disk_usage(spark, monkeypatch, tmp_path):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def record_disk_usage(batches):
        total_bytes = 0
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        (tmp_path / str(total_bytes)).touch()
        yield from batches

    def spy_freeze(df):
        return freeze(df.mapInArrow(record_disk_usage, df.schema))

    existing_files = list_shuffle_files()
    monkeypatch.setattr("crewledger.llm.shingles.freeze", spy_freeze)
    texts = [
        f"{generate_text(n, 1994)} {generate_text(1000 + n // 2, 10)}"
        for n in range(100)
    ]
    fit_weighting(documents(spark, texts), table_size=100)
    bytes_per_shingle = (
        max(int(marker_file.name) for marker_file in tmp_path.iterdir()) / 200_000
    )
    assert 1 < bytes_per_shingle < 8


def test_downweights_shared_passage_missing_from_idf_table(spark):
    texts = [f"{generate_text(0, 100)} {generate_text(1 + n, 10)}" for n in range(10)]
    clusters_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(idf_table_size=50)
    )
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == {
        n: n for n in range(10)
    }


def test_unique_edits_do_not_split_large_cluster(spark):
    texts = [f"{generate_text(0, 24)} edit{n}" for n in range(400)]
    actual = near_duplicate_classes(documents(spark, texts)).collect()
    assert Counter(row.class_id for row in actual) == {0: 400}


@pytest.mark.parametrize(("variants", "repeats"), [(2, 1), (300, 1), (100, 3)])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, variants, repeats):
    original = generate_text(0, 200)
    cluster = [
        original,
        *[replace_random_words(original, seed, 4) for seed in range(variants)]
        * repeats,
    ]
    texts = [*cluster, *(generate_text(1 + n) for n in range(20))]
    actual = near_duplicate_classes(documents(spark, texts)).collect()
    expected = {n: 0 if n < len(cluster) else n for n in range(len(texts))}
    assert {row.doc_id: row.class_id for row in actual} == expected


def test_clusters_match_brute_force(spark, small_groups):
    frequent_text = generate_text(0, 200)
    edit_chain = [generate_text(1, 300)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 500 + step, 3))
    texts = [
        *(
            replace_random_words(frequent_text, seed, 1 + seed % 8)
            for seed in range(60)
        ),
        *[frequent_text] * 30,
        *edit_chain[::2],
        *edit_chain[1::2],
        *(
            f"{generate_text(2, 100)} {generate_text(100 + n, 5 + 3 * n)}"
            for n in range(20)
        ),
        *(generate_text(200 + n) for n in range(40)),
    ]
    config = SimilarityConfig(
        bands=48, band_samples=4, idf_table_size=500, block_shingles=3000
    )
    actual = near_duplicate_classes(documents(spark, texts), config).collect()
    expected = cluster_by_brute_force(texts)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(row.representative == (row.doc_id == row.class_id) for row in actual)
    assert (
        len({expected[doc_id] for doc_id in range(90, 103)})
        == 1
        < len(set(expected.values())) - 60
    )


def test_resolves_large_group_via_neighbors_when_anchor_does_not_match(
    spark, monkeypatch
):
    unresolved_block_counts = []
    original_group_sizes = dedup._group_sizes

    def spy_group_sizes(*args):
        sizes_df = original_group_sizes(*args)
        unresolved_block_counts.append(
            sum(row.blocks for row in sizes_df.collect() if not row.group.settled)
        )
        return sizes_df

    monkeypatch.setattr(dedup, "_group_sizes", spy_group_sizes)
    base_text = generate_text(0, 300)
    edited_text = replace_random_words(base_text, 1000, 9)
    texts = [
        replace_random_words(base_text if n < 200 else edited_text, n, 1)
        for n in range(300)
    ]
    config = SimilarityConfig(
        bands=48, band_samples=3, idf_table_size=100, block_shingles=3000
    )
    actual = near_duplicate_classes(documents(spark, texts), config).collect()
    assert Counter(row.class_id for row in actual) == {0: 200, 200: 100}
    assert unresolved_block_counts[0] > 8 and unresolved_block_counts[1:] == [0]


def test_handles_edge_case_rows(spark):
    prefix = generate_text(1, 20_000)
    rows = [
        *[(1, None), (2, ""), (3, "?!"), (4, "...")],
        *[(5, "Two words"), (6, "two WORDS!"), (7, "two")],
        *[
            (None, generate_text(0)),
            (8, generate_text(0)),
            (8, generate_text(0)),
            (8, generate_text(3)),
            (None, generate_text(4)),
        ],
        *[
            (9, f"{prefix} {generate_text(5, 40_000)}"),
            (10, f"{prefix} {generate_text(6, 40_000)}"),
        ],
        (11, replace_random_words(f"{prefix} {generate_text(6, 40_000)}", 0, 50)),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "node", "digest", "class_id")
    actual = Counter(row[:2] for row in near_duplicate_classes(docs_df).collect())
    expected_class_ids = [1, 1, 3, 4, 5, 5, 7, 8, 8, 8, 8, None, 9, 10, 10]
    assert actual == Counter(zip((doc_id for doc_id, _ in rows), expected_class_ids))

    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 3, 4, 5, 7, 8, 8, None, 9, 10])


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []

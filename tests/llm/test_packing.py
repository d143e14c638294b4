import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from crewledger.llm.genetic import Island, pack_best_fit
from crewledger.llm.jobs import PACKING_TOKENIZER, pack_documents
from crewledger.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    evolve,
    pack_pieces,
)
from crewledger.llm.tokens import ID_TYPE, load_tokenizer, tokenize_pieces
from tests.llm.corpus import documents, generate_text, table, add_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 12,5% <|endoftext|> ΟΔΟΣ é ́a b\x0bc 字😀\r\n'll",
]


def generate_triplet_lengths(seed: int, num_bins: int) -> Counter:
    """Generate length triplets that exactly fill bins of capacity 1000, a hard case for best fit."""
    rng, lengths = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return Counter(lengths)


def assert_valid_packing(packing, demand, capacity):
    assert all(
        sum(lengths) <= capacity and count > 0 for lengths, count in packing.items()
    )
    assert (
        Counter(length for lengths in packing.elements() for length in lengths)
        == demand
    )


def validate_and_count_sequences(rows, capacity) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000, "cc"),
        *(generate_text(seed, seed) for seed in range(1, 40)),
    ]
    texts += [
        f"{char} a{char} {char}. .{char}A, a.{char}" for char in map(chr, range(0x500))
    ]
    pieces = tokenize_pieces(
        add_conflicting_columns(documents(spark, texts), "ids"), file, 64
    ).collect()
    tokenizer = load_tokenizer(file)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = np.array(ids[start : start + 64], ID_TYPE)
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert list(map(tuple, pieces)) == expected


@pytest.mark.parametrize("seed", range(10))
def test_count_based_best_fit_matches_naive_implementation(seed):
    lengths = random.Random(seed).choices(range(1, 31), k=300)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [i for i, load in enumerate(bin_loads) if load + length <= 40]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    packing = pack_best_fit({}, Counter(lengths), 40)
    assert_valid_packing(packing, Counter(lengths), 40)
    assert sorted(map(sum, packing.elements())) == sorted(bin_loads)


def test_offspring_are_valid_and_inherit_a_full_donor_bin():
    demand = generate_triplet_lengths(0, 60)
    island = Island(demand, 1000, [0])
    receiver, *donors = island.founders()
    for donor in donors:
        child = island.crossover(receiver, donor)
        assert_valid_packing(child, demand, 1000)
        assert_valid_packing(island.mutate(child), demand, 1000)
        assert any(sum(lengths) == 1000 for lengths in child.keys() & donor.keys())


def test_evolution_finds_optimum_absent_from_initial_population():
    island = Island(
        Counter(random.Random(0).choices(range(200, 601), k=600)), 1000, [0]
    )
    initial_population = island.founders()
    best = island.evolve(initial_population, 200)[0]
    assert (
        best.total()
        == island.fewest_bins
        < min(packing.total() for packing in initial_population)
    )


def test_genetic_search_outperforms_best_fit_on_triplets():
    demand = generate_triplet_lengths(1, 200)
    island = Island(demand, 1000, [0])
    assert island.evolve(island.founders(), 20)[0].total() <= 202
    assert pack_best_fit({}, demand, 1000).total() > 225


def test_more_epochs_with_migration_improve_packing(spark):
    demand = generate_triplet_lengths(2, 200)
    single_epoch, multi_epoch = (
        evolve(spark, demand, 1000, GeneticSearchConfig(3, epochs, 10))
        for epochs in (1, 4)
    )
    assert_valid_packing(multi_epoch, demand, 1000)
    island = Island(demand, 1000, [0])
    assert island.cost(multi_epoch) < island.cost(single_epoch)


def test_bin_pattern_count_stays_bounded_for_large_corpus():
    demand = {length: 10**9 + length for length in range(1, 257)}
    island = Island(demand, 256, [0])
    best = island.evolve(island.founders(), 5)[0]
    assert len(best) <= 8 * 256 and best.total() <= island.fewest_bins * 1.0001


def test_handles_edge_case_pieces(spark):
    rows = [(None, 4)] * 50 + [(1, 6)] * 50 + [(2, None), (3, 0), (4, 11), (5, 10)]
    pieces = add_conflicting_columns(
        table(spark, rows, "doc_id long, length long"), "offset", "number"
    )
    packed = pack_pieces(pieces, 10).collect()
    assert sorted(row.doc_id for row in packed if row.sequence_id is None) == [2, 3, 4]
    assert (
        validate_and_count_sequences(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 51
    )
    assert len(packed) == len(rows) and packed[0].number == "extra"
    assert pack_pieces(pieces.limit(0), 10).collect() == []


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(1, 30)),
    ]
    packed = pack_pieces(
        tokenize_pieces(documents(spark, texts), PACKING_TOKENIZER, 100), 100
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packing_is_near_optimal_on_sample_data(spark, sample_firm):
    rows = pack_documents(spark, sample_firm).collect()
    assert (
        validate_and_count_sequences(rows, 2048)
        <= -(-sum(row.length for row in rows) // 2048) + 1
    )
    text = (
        spark.read.parquet(f"{sample_firm}/documents.parquet")
        .filter("doc_id = 0")
        .first()
        .text
    )
    ids = [
        *load_tokenizer(PACKING_TOKENIZER).encode(text, add_special_tokens=False).ids,
        0,
    ]
    (first_piece,) = (row for row in rows if (row.doc_id, row.piece) == (0, 0))
    assert first_piece.ids_crc32 == zlib.crc32(np.array(ids[:2048], ID_TYPE))

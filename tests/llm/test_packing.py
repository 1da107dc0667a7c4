"""Tests that sequence packing is lossless and that the genetic algorithm improves on best-fit decreasing."""

import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimrisk.llm import queries, tokenizing
from claimrisk.llm.bin_evolution import Island
from claimrisk.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    pack_pieces,
    run_epoch,
)
from claimrisk.llm.tokenizing import (
    ID_TYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from claimrisk.sources.literals import create_literal_df
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def generate_triplet_lengths(num_bins):
    """Generate triplets of lengths that exactly fill bins of 1,000, a hard case for greedy bin packing."""
    rng = np.random.default_rng(4)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(251, (1_000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1_000 - first - second])).astype(
        np.int32
    )


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                piece_ids := ids[start : start + capacity]
            ), piece_ids.tobytes()


def count_contiguous_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_evolved_packings_are_valid_and_beat_best_fit_decreasing():
    island = Island(generate_triplet_lengths(40), 1_000, np.random.default_rng(0))
    population = island.evolve([], 4, 300)
    assert all(
        packing.min() == 0
        and 0 < min(loads := island.fills(packing)) <= max(loads) <= 1_000
        for packing in population
    )
    assert island.cost(population[0])[0] <= 42 < island.cost(island.founder(0))[0]


def test_elite_packing_migrates_to_next_island():
    lengths = generate_triplet_lengths(40)
    island = Island(lengths, 1_000, np.random.default_rng(0))
    elite = island.evolve([], 4, 300)[0]
    input_table = pa.table(
        {
            "lot": [0, 0],
            "island": [2, 2],
            "lengths": [lengths, None],
            "packing": [None, elite],
        }
    )
    result = run_epoch(
        input_table, 1_000, EvolutionSettings(islands=3, generations=0), epoch=1
    )
    assert result["island"][0] == 2 and result["island"][-1] == 0
    assert np.array_equal(result["packing"][0], elite) and np.array_equal(
        result["packing"][-1], elite
    )


def test_evolution_beats_greedy_packing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(60)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    pieces_df = create_literal_df(spark, rows, "doc_id long, piece int, length long")
    config = EvolutionSettings(lot_pieces=90, generations=40)
    packed_rows = pack_pieces(pieces_df, 1_000, config).collect()
    greedy_packing = Island(lengths, 1_000, np.random.default_rng(0)).founder(0)
    assert count_contiguous_sequences(packed_rows, 1_000) < greedy_packing.max() - 2
    assert_same_rows(pack_pieces(pieces_df.repartition(3), 1_000, config), packed_rows)


def test_ordered_pieces_share_sequences_only_within_their_lot(spark, at_either_size):
    rows = [
        (-i, 0, length, 10 * i)
        for i, length in enumerate([3, 10, 6, 7, 4, 2, 6, 8, 10])
    ]
    pieces_df = create_literal_df(
        spark, rows, "doc_id long, piece int, length long, place long"
    ).repartition(3)
    packed_df = pack_pieces(
        pieces_df, 10, EvolutionSettings(lot_pieces=4), order="place"
    ).orderBy("place")
    expected = [(0, 0), (1, 0), (2, 0), (0, 3), (4, 0), (5, 0), (4, 4), (5, 2), (8, 0)]
    assert packed_df.select("sequence_id", "offset").collect() == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    texts = [
        "é ́x ΟΔΟΣ İ",
        "it's <|endoftext|>'ll a\x1cb\x85c  12.5%\n",
        "İ. ÉTÉ! <|ENDOFTEXT|>",
        None,
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_from_texts(spark, texts), resolve_tokenizer_path(name), 5
    )
    assert_same_rows(
        pieces_df, reference_pieces(enumerate(texts), resolve_tokenizer_path(name), 5)
    )


def test_word_cache_eviction_does_not_change_token_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 150)
    encode = tokenizing._WordEncoder(tokenizer_path)
    for text in (generate_text(40, seed) for seed in range(8)):
        ((*_, ids),) = reference_pieces([(0, text)], tokenizer_path, 1_000)
        assert encode(pa.array([text, ""])) == [ids[:-4], b""]


def test_edge_case_rows_round_trip(spark, tokenizer_path, at_either_size):
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "pieces", "ids"
        ),
        tokenizer_path,
        512,
    )
    conflicting_df = with_conflicting_columns(
        pieces_df, "offset", "place", "_piece_row"
    )
    packed_df = pack_pieces(
        conflicting_df, 512, EvolutionSettings(lot_pieces=5)
    ).checkpoint()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert count_contiguous_sequences(rows, 512) == len(sequences) and {
        row.place for row in rows
    } == {"mine"}
    restored = (
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    )
    assert_same_rows(
        restored, reference_pieces(make_edge_case_rows(), tokenizer_path, 512)
    )


def test_query_packs_within_one_sequence_of_lower_bound(
    spark, medium_data, sample_documents, tokenizer_path
):
    rows = queries.pack_documents(spark, medium_data).collect()
    expected = reference_pieces(sample_documents.text.items(), tokenizer_path, 2_048)
    assert_same_rows(
        (row[:5] for row in rows),
        ((*piece, zlib.crc32(ids)) for *piece, ids in expected),
    )
    assert (
        count_contiguous_sequences(rows, 2_048)
        <= ceil(sum(row.length for row in rows) / 2_048) + 1
    )

"""Tests that the effect of each pipeline stage carries through to the packed sequences."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from claimrisk.distributed.scratch import stash
from claimrisk.llm.packing import EvolutionSettings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus_tables,
)
from tests.llm.test_packing import count_contiguous_sequences, reference_pieces


def test_pipeline_end_to_end(spark, tmp_path, tokenizer_path):
    small_source_rows = [
        (i, generate_text(300, i), "xx", f"site{i % 5}", 0) for i in range(20)
    ]
    dominant_source_rows = [
        (100 + i, generate_text(300, 100 + i), None, "farm", 0) for i in range(39)
    ]
    rows_to_drop = [
        (200, None),
        (201, "404"),
        (202, small_source_rows[0][1].upper()),
        small_source_rows[1][:2],
    ]
    # The email address is synthetic test data.
    pii_row = (300, f"{generate_text(50, 300)} jane@example.org", "xx", "site0", 0)
    rows = [
        *small_source_rows,
        *dominant_source_rows,
        *((*row, "xx", "site1", 0) for row in rows_to_drop),
        pii_row,
    ]

    packed = corpus_pipeline.run(spark, write_corpus_tables(tmp_path, rows)).collect()
    assert Counter(row.doc_id // 100 for row in packed) == {0: 20, 1: 39, 3: 1}
    assert (
        len({row.doc_id for row in packed})
        == len(packed)
        > 2 * count_contiguous_sequences(packed, 2_048)
    )
    ((*_, redacted_token_ids),) = reference_pieces(
        [(300, f"{generate_text(50, 300)} [EMAIL]")], tokenizer_path, 2_048
    )
    assert [row.ids_crc32 for row in packed if row.doc_id == 300] == [
        zlib.crc32(redacted_token_ids)
    ]


def test_packing_preserves_mix_order(spark):
    texts = {"brief": "word " * 40, "wordy": "word " * 90}
    rows = [
        (doc_id, texts[source], "xx", source, 0)
        for doc_id, source in enumerate(sorted([*texts] * 4_500))
    ]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    positions = {
        doc_id: position
        for position, doc_id in enumerate(mixed.toArrow()["doc_id"].to_pylist())
    }
    packed = (
        corpus_pipeline.pack_sequences(spark, stash(mixed.repartition(3)), "")
        .drop("ids")
        .collect()
    )
    packed.sort(key=lambda row: (row.sequence_id, row.offset))
    batch_size = EvolutionSettings().lot_pieces
    assert [positions[row.doc_id] // batch_size for row in packed] == [
        position // batch_size for position in range(len(rows))
    ]
    first_positions = [positions[row.doc_id] for row in packed if row.offset == 0]
    assert first_positions == sorted(first_positions) and len(
        first_positions
    ) == count_contiguous_sequences(packed, 2_048)
    assert Counter(rows[row.doc_id][3] for row in packed[:batch_size]) == dict.fromkeys(
        texts, batch_size // 2
    )


def test_mix_keeps_all_documents_with_skewed_sources(spark):
    sizes = {"farm": 30_000, "news": 2_003, "books": 1_007, "code": 500, "letters": 12}
    sources = (source for source, size in sizes.items() for _ in range(size))
    docs = documents(
        spark,
        [(doc_id, "text", "xx", source, 4) for doc_id, source in enumerate(sources)],
    )
    source_counts = Counter(
        corpus_pipeline.mix_sources(spark, docs, "").toArrow()["source"].to_pylist()
    )
    assert source_counts == sizes


def test_mix_keeps_all_documents_with_many_small_sources(spark):
    docs = documents(
        spark,
        [(doc_id, "text", "xx", f"site{doc_id % 3_000}", 4) for doc_id in range(9_000)],
    )
    mixed_ids = (
        corpus_pipeline.mix_sources(spark, docs, "").toArrow()["doc_id"].to_pylist()
    )
    assert sorted(mixed_ids) == list(range(9_000))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_and_empty_input(spark, stage, rows):
    result = stash(
        stage(
            spark,
            with_conflicting_columns(
                documents(spark, rows), "position", "score", "spans", "length"
            ),
            "",
        )
    )
    assert result.isEmpty() == (not rows)
    added_dtypes = (
        [("position", "bigint")] if stage is corpus_pipeline.mix_sources else []
    )
    assert (
        stage is corpus_pipeline.pack_sequences
        or result.dtypes == documents(spark, []).dtypes + added_dtypes
    )

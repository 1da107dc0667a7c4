"""Tests that every corpus query returns the expected schema and row count on edge-case rows and empty tables."""

import pytest

from claimrisk.llm import queries
from tests.llm.corpora import make_edge_case_rows, write_corpus_tables

EXPECTED_SCHEMAS = {
    queries.find_personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    queries.score_likelihood: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double",
    queries.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.identify_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.score_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.judge_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.pack_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.mix_sources: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
# Filters that select one row per document, for queries that can return several.
ONE_ROW_PER_DOCUMENT_FILTERS = {
    queries.pack_documents: "piece = 0",
    queries.mix_sources: "epoch = 0",
}


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(None,) * 5], []], ids=["odd", "null", "empty"]
)
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_row_count(spark, tmp_path, query, rows):
    result_df = query(spark, write_corpus_tables(tmp_path, rows))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_SCHEMAS[query]
    )
    expected_count = (
        queries.NEIGHBOURS * (len(rows) > 1)
        if query is queries.nearest_vectors
        else len(rows)
    )
    assert (
        len(result_df.where(ONE_ROW_PER_DOCUMENT_FILTERS.get(query, "true")).collect())
        == expected_count
    )

"""Tests for text statistics, monotonic constraints in the boosted trees, and low-quality document filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm.boosting import fit_forest
from claimrisk.llm.quality import compute_text_stats, fit_quality_model, score_quality
from claimrisk.sources.literals import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "A ", "é#", "\n", " ", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_stats_match_reference(texts):
    counts = compute_text_stats(pa.array(["before", *texts])[1:])
    assert list(zip(*(counts[name].tolist() for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0.5
    ).astype(int)
    forest = fit_forest(features, labels, [1, -1, 0])

    def margin_diffs(feature):
        grids = (
            np.where(np.arange(3) == feature, value, features[:200])
            for value in np.linspace(0, 1, 60)
        )
        return np.diff([forest.margins(grid) for grid in grids], axis=0)

    assert (
        margin_diffs(0).min() > -1e-12
        and margin_diffs(0).max() > 0
        and margin_diffs(1).max() < 1e-12
    )
    assert margin_diffs(2).min() < 0 < margin_diffs(2).max()
    assert (
        (fit_forest(features, labels, [0, 0, 0]).margins(features) > 0) == labels
    ).mean() > 0.95


def test_handles_edge_case_rows_and_rule_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = make_edge_case_rows() + [
        (100 + i, " ".join(words), None, None, None)
        for i, words in enumerate(boundary_cases)
    ]
    conflicting_df = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "label"
    )
    null_labels_df = create_literal_df(
        spark, [(None, 0), (1, None)], "doc_id long, quality int"
    )
    scored_rows = score_quality(
        conflicting_df, fit_quality_model(conflicting_df, null_labels_df)
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        for row in scored_rows
    )
    assert all(row.kept != row.base_failed for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.kept} == {None, 8, 20, 101, 102}


def test_classifies_held_out_documents_accurately(spark, medium_data, sample_labels):
    corpus_df, labels_df = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        corpus_df, labels_df.where("doc_id % 3 > 0"), max_examples=250
    )
    held_out = collect_by_doc_id(
        score_quality(corpus_df.where("doc_id % 3 = 0"), model)
    ).join(sample_labels, how="inner")
    passed_rules = held_out[~held_out.base_failed]
    assert (passed_rules.quality == 0).any() and (
        passed_rules.kept == passed_rules.quality
    ).mean() > 0.98

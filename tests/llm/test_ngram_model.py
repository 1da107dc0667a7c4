"""Tests that the sharded n-gram trie gives the same probabilities as a dictionary-based reference model."""

from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm import queries
from claimrisk.llm.delivery import PayloadShuffle
from claimrisk.llm.elias_fano import EliasFano
from claimrisk.llm.ngram_scoring import score_texts
from claimrisk.llm.ngram_training import (
    NgramSettings,
    fit_ngram_model,
    load_ngram_model,
)
from claimrisk.llm.ngram_trie import LOG_STEP
from claimrisk.llm.parcels import pack, unpack
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = " "
VALUE_LISTS = (
    st.lists(st.integers(0, 300))
    | st.lists(st.integers(0, 2**63 - 1))
    | st.lists(st.integers(0, 3), min_size=70)
)


class ReferenceNgramModel:
    """Reference implementation of interpolated absolute discounting, computed directly from the formula."""

    def __init__(self, texts, config):
        self.chosen = config
        counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.counts = Counter(
            {
                ngram: n
                for ngram, n in counts.items()
                if len(ngram) == 1 or n >= config.min_count
            }
        )
        self.words = [ngram[0] for ngram in counts if len(ngram) == 1]
        self.tokens = sum(counts[word,] for word in self.words)
        self.spent = Counter()
        for ngram, count in self.counts.items():
            self.spent[ngram[:-1]] += count - config.discount

    def grams(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            tokens[max(0, end - self.chosen.order) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        discounted_count = max(self.counts[ngram] - self.chosen.discount, 0)
        return (
            (discounted_count + (context_count - self.spent[ngram[:-1]]) * backoff_prob)
            / context_count
            if context_count
            else backoff_prob
        )

    def check(self, text, row):
        ngrams = self.grams(text)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(log10(self.probability(ngram[-1:])) for ngram in ngrams), rel=1e-10
        )
        exact_score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(exact_score, abs=len(ngrams) * LOG_STEP / 2)


@settings(deadline=None, database=None)
@given(VALUE_LISTS, VALUE_LISTS)
def test_elias_fano_access_and_successor(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano.over(EliasFano.encode(values))
    indices, is_exact = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(indices, np.searchsorted(values, targets)) and np.array_equal(
        is_exact, np.isin(targets, values)
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(2**24, size=2**16))
    assert EliasFano.encode(values).nbytes * 8 / len(values) < 12


@settings(deadline=None, database=None)
@given(st.lists(VALUE_LISTS | st.lists(st.integers(-(2**63), 5)), max_size=4))
def test_pack_unpack_round_trip(arrays):
    assert [
        array.tolist()
        for array in unpack(pack(*(np.array(array, np.int64) for array in arrays)))
    ] == arrays


def test_reference_probabilities_sum_to_one():
    reference = ReferenceNgramModel(
        [generate_text(300, seed, ("a", "b")) for seed in range(5)], NgramSettings()
    )
    for context in (
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("unseen", "b"),
        ("a", "unseen"),
    ):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "chosen",
    [NgramSettings(), NgramSettings(2, 0.5, 1), NgramSettings(4, 0.7, 1)],
    ids=str,
)
def test_scores_match_reference_regardless_of_sharding(spark, chosen):
    texts = [
        generate_text(60, seed, ("a", "b", "C")) + " of the" * (seed % 30)
        for seed in range(120)
    ] + ["", None, "a"] * 40
    unseen_texts = [generate_text(60, seed, ("a", "b", "c", "d")) for seed in range(20)]
    reference = ReferenceNgramModel(texts, chosen)
    scores = []
    for shard_bytes in (10**7, 3_000):
        model = fit_ngram_model(
            create_documents_from_texts(spark, texts),
            replace(chosen, shard_bytes=shard_bytes),
        )
        scores.append(
            collect_by_doc_id(
                score_texts(
                    create_documents_from_texts(spark, texts + unseen_texts), model
                )
            )
        )
        for row in scores[-1].itertuples():
            reference.check(row.text, row)
    assert model.routing.shards > 10 and model.routing.hot[chosen.order - 2].any()
    assert (model.tokens, model.words) == (reference.tokens, len(reference.words))
    assert scores[0].score.equals(scores[1].score)


def test_multi_hop_shuffle_does_not_change_scores(spark):
    texts = [
        generate_text(60, seed, ("a", "b", "C")) + " of the" * (seed % 30)
        for seed in range(40)
    ] + ["", None, "a"]
    corpus_df = create_documents_from_texts(spark, texts)
    reference = ReferenceNgramModel(texts, NgramSettings())
    model = fit_ngram_model(corpus_df, NgramSettings(shard_bytes=1_800, fan_out=2))
    assert len(PayloadShuffle(model.routing.shards, model.settings.fan_out).spans) == 3
    multi_hop_scores = collect_by_doc_id(score_texts(corpus_df, model))
    for row in multi_hop_scores.itertuples():
        reference.check(row.text, row)
    single_hop_model = replace(model, settings=NgramSettings())
    assert len(multi_hop_scores) == len(texts) and multi_hop_scores.equals(
        collect_by_doc_id(score_texts(corpus_df, single_hop_model))
    )


@pytest.mark.parametrize("training", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_edge_case_rows(spark, training):
    model = fit_ngram_model(documents(spark, training))
    reference = ReferenceNgramModel([row[1] for row in training], NgramSettings())
    scored_rows = score_texts(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "score", "row", "_scored_row"
        ),
        model,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and {
        row["_scored_row"] for row in scored_rows
    } == {"mine"}
    for row in scored_rows:
        reference.check(row.text, row)
    assert score_texts(documents(spark, []), model).collect() == []


def test_saved_model_reloads_and_is_not_overwritten(spark, tmp_path):
    texts = [generate_text(200, 1)]
    model_dir = f"file:{tmp_path}/a model"
    fit_ngram_model(
        create_documents_from_texts(spark, texts),
        NgramSettings(shard_bytes=500),
        model_dir,
    )
    scored_row = score_texts(
        create_documents_from_texts(spark, texts), load_ngram_model(spark, model_dir)
    ).first()
    ReferenceNgramModel(texts, NgramSettings()).check(texts[0], scored_row)
    with pytest.raises(FileExistsError):
        fit_ngram_model(create_documents_from_texts(spark, texts), folder=model_dir)


def test_query_fits_on_training_fold_and_beats_unigram_baseline(
    spark, medium_data, sample_documents
):
    scored = collect_by_doc_id(queries.score_likelihood(spark, medium_data)).join(
        sample_documents
    )
    reference = ReferenceNgramModel(scored.text[~scored.held_out], NgramSettings())
    held_out = scored[scored.held_out]
    for row in held_out.itertuples():
        reference.check(row.text, row)
    assert (
        set(scored.train_tokens) == {reference.tokens}
        and held_out.score.sum() > held_out.base_score.sum()
    )

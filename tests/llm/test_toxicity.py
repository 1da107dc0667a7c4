"""Tests for text deobfuscation and toxicity scoring. All insults and corrupted texts are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from claimrisk.llm import queries
from claimrisk.llm.deobfuscation import ORDER
from claimrisk.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity
from claimrisk.sources.literals import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t!": "idiot",
    "$tup1d": "stupid",
    "stuuuupiiid": "stupid",
    "stuupid": "stupid",
    "iiddiioott": "idiot",
    "woorthless": "worthless",
    "st*pid": "stupid",
    "l 0 s 3 r": "loser",
    "lоser": "loser",
    "w0rth-le$$$$": "worthless",
    "stupid/loser": "stupid loser",
    "id iot": "idiot",
    "stu pid": "stupid",
    "st up id": "stupid",
    "1d 10t": "idiot",
    "wor thl ess": "worthless",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_insult_suffix(seed):
        return f" {INSULTS[seed // 5 % 4]} {INSULTS[seed // 20 % 4]}" * (seed % 5 == 0)

    corpus = create_documents_from_texts(
        spark,
        (generate_text(60, seed) + make_insult_suffix(seed) for seed in range(400)),
    )
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
        (None, 1),
        (1, None),
    ]
    return fit_toxicity_model(
        corpus, create_literal_df(spark, labels, "doc_id long, toxic int")
    )


def enumerate_path_costs(char_model, observed):
    """Yield the decoded words and total cost of every path through the lattice."""
    alphabet_size = len(char_model.letters) + 2
    candidates = (
        char_model._readings(char, char == prev_char)
        for prev_char, char in zip(f"\n{observed}", f"{observed}\n")
    )
    for path in product(*candidates):
        words, cost = "".join(chr(code) for code, _, _ in path if code).split(), sum(
            cost for *_, cost in path
        )
        for word in words:
            symbols = (
                [0] * (ORDER - 1)
                + [char_model.letters.find(letter) + 2 for letter in word]
                + [0]
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(symbols, ORDER).T
            cost += char_model.costs.reshape((alphabet_size,) * ORDER)[
                tuple(ngrams)
            ].sum()
        yield words, cost


def test_character_model_probabilities_sum_to_one(model):
    probs_by_context = np.exp(-model.characters.costs).reshape(
        -1, len(model.characters.letters) + 2
    )
    assert probs_by_context.sum(axis=1) == pytest.approx(1, 1e-4)


def test_viterbi_finds_minimum_cost_path(model):
    spans = ["1d10t", "t4-n3", "s000", "$", "r1 t@", "ж|a"]
    for observed, decoded in zip(spans, model.characters.decode(spans), strict=True):
        paths = list(enumerate_path_costs(model.characters, observed))
        decoded_cost = min(cost for words, cost in paths if words == decoded.split())
        assert decoded_cost == pytest.approx(min(cost for _, cost in paths), abs=1e-3)


def test_deobfuscates_insults_and_preserves_plain_words(spark, model):
    texts = [f"Tane {obfuscated} kado." for obfuscated in OBFUSCATED_INSULTS] + [
        "Unheard-of words, 2024",
        None,
    ]
    restored = collect_by_doc_id(
        deobfuscate_texts(create_documents_from_texts(spark, texts), model.characters)
    ).restored_text.tolist()
    assert restored[:-2] == [
        f"tane {plain} kado" for plain in OBFUSCATED_INSULTS.values()
    ]
    assert restored[-2].endswith("words 2024") and restored[-1] == ""


def test_restores_spaced_insult_at_any_offset_in_long_text(model):
    texts = [
        f"{'- ' * offset}{' '.join('tanekado' * 4)} - i d i o t - {' '.join('solu' * 20)}"
        for offset in range(70)
    ]
    assert all(
        "idiot" in text.split()
        for text in model.characters.restore(pa.array(texts)).joined().to_pylist()
    )


def test_short_words_are_not_merged_within_or_across_texts(model):
    texts = [generate_text(2_000, 7).replace(".", ""), "id", "iot", "", "10 20"]
    assert model.characters.restore(pa.array(texts)).joined().to_pylist() == texts


def test_doubled_letters_seen_in_corpus_are_not_flagged(model):
    tokens = pa.array(["worthless", "", "losser", "2000", "😀😀"])
    assert model.characters._oddly_doubled(tokens).tolist() == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_single_obfuscated_insult_makes_long_text_score_as_toxic(model):
    clean_text = generate_text(20_000, 999)
    scores = model.scores(
        pa.array(
            [
                clean_text,
                *(f"{clean_text} {obfuscated}" for obfuscated in OBFUSCATED_INSULTS),
            ]
        )
    )
    assert scores[0] < 0.1 and scores[1:].min() > 0.9


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored = score_toxicity(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "score", "predicted"
        ),
        model,
    ).collect()
    assert (
        len(scored) == len(make_edge_case_rows())
        and len({row.score for row in scored}) == 1
    )
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scored)


def test_holdout_accuracy_and_recall(spark, medium_data, sample_labels):
    scored = collect_by_doc_id(queries.score_toxicity(spark, medium_data)).join(
        sample_labels, how="inner"
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.95 and held_out.predicted[
        held_out.toxic == 1
    ].mean() > 0.7

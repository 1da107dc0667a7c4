"""Tests that cross-parsing phrase counts match a naive search and identify the language of held-out documents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm import queries
from claimrisk.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_identified_languages,
)
from claimrisk.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SECOND_LANGUAGE_SYLLABLES = ("sch", "ung", "keit", "ö", "ver", "te", "ri")


def bilingual_corpus(spark):
    rows = [(seed, generate_text(200, seed), "xx", None, None) for seed in range(20)]
    rows += [
        (None, generate_text(900, 0, SECOND_LANGUAGE_SYLLABLES), "yy", None, None),
        (1, "?", "zz", None, None),
    ]
    return documents(spark, rows)


def reference_phrases(text, reference):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=60), st.lists(st.text("abcd", max_size=30), min_size=1))
def test_phrases_are_greedy_longest_matches(reference, texts):
    padded_bytes = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    ).T
    phrase_counts = SuffixAutomaton(reference.encode()).count_phrases(padded_bytes)
    assert phrase_counts.tolist() == [
        reference_phrases(text, reference) for text in texts
    ]


def test_prediction_uses_full_text_and_reference_size_is_bounded(spark):
    model = fit_language_model(bilingual_corpus(spark), reference_bytes=2_000)
    assert model.languages == ("xx", "yy") and max(map(len, model.references)) <= 2_000
    assert (
        fit_language_model(
            bilingual_corpus(spark).repartition(3), reference_bytes=2_000
        )
        == model
    )
    mixed_language_text = f"{generate_text(2_000, 50)} {generate_text(9_000, 51, SECOND_LANGUAGE_SYLLABLES).upper()}"
    predictions = collect_by_doc_id(
        identify_language(
            create_documents_from_texts(
                spark, [mixed_language_text, generate_text(9, 52)]
            ),
            model,
        )
    )
    assert list(predictions.lang_pred) == ["yy", "xx"]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "draw", "_language"
    )
    model = fit_language_model(
        docs.unionByName(bilingual_corpus(spark), allowMissingColumns=True)
    )
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (5, 0)}
    assert identify_language(documents(spark, []), model).collect() == []


def test_filter_drops_documents_in_unknown_languages(spark):
    texts = [
        generate_text(50, 70, SECOND_LANGUAGE_SYLLABLES),
        None,
        "12 + 3",
        "Ελληνικό κείμενο χωρίς ετικέτα",
    ]
    filtered = filter_identified_languages(
        with_conflicting_columns(
            create_documents_from_texts(spark, texts), "_language"
        ),
        fit_language_model(bilingual_corpus(spark)),
    )
    assert filtered.select("doc_id", "lang", "_language").collect() == [
        (0, "yy", "mine")
    ]


def test_noisy_label_on_short_text_does_not_affect_other_documents(spark):
    model = fit_language_model(
        bilingual_corpus(spark).union(documents(spark, [(2, "ok", "qq", None, None)]))
    )
    filtered = filter_identified_languages(
        create_documents_from_texts(
            spark,
            [
                generate_text(50, 70),
                generate_text(50, 71, SECOND_LANGUAGE_SYLLABLES),
                "ok",
            ],
        ),
        model,
    )
    assert collect_by_doc_id(filtered).lang.tolist() == ["xx", "yy", "qq"]


def test_identifies_hundreds_of_languages(spark):
    rng = np.random.default_rng(0)
    syllables_by_language = [
        ["".join(rng.choice(list("abcdefghijklmnop"), 3)) for _ in range(5)]
        for _ in range(300)
    ]
    rows = [
        (i, generate_text(500, i, syllables), f"l{i:03d}", None, None)
        for i, syllables in enumerate(syllables_by_language)
    ]
    model = fit_language_model(documents(spark, rows))
    assert min(map(len, model.references)) > 1_750
    filtered = filter_identified_languages(
        create_documents_from_texts(
            spark,
            [
                generate_text(30, 1_000, syllables)
                for syllables in syllables_by_language
            ],
        ),
        model,
    )
    assert collect_by_doc_id(filtered).lang.tolist() == [row[2] for row in rows]


def test_handles_ties_and_empty_model(spark):
    tied_prediction = identify_language(
        create_documents_from_texts(spark, ["ab"]),
        LanguageModel(("aa", "bb"), (b"ab ", b"ab ")),
    ).first()
    assert (tied_prediction.lang_pred, tied_prediction.score) == ("aa", 0.5)
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_language(create_documents_from_texts(spark, ["text"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        filter_identified_languages(
            create_documents_from_texts(spark, ["text"]), empty_model
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, medium_data, sample_documents):
    predictions = collect_by_doc_id(
        queries.identify_languages(spark, medium_data)
    ).join(sample_documents)
    assert (
        150 < predictions.held_out.sum() < 250
        and (predictions.lang == predictions.lang_pred)[predictions.held_out].mean()
        > 0.98
    )

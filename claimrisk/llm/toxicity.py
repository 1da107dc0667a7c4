"""Toxicity scoring that is robust to obfuscated spelling.

Texts are deobfuscated by the noisy-channel decoder, then scored by a logistic regression on binary
cue features (words and word stems). Weights are non-negative, so the score of an insult is not
diluted by the length of the surrounding document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from claimrisk.distributed.scratch import stash
from claimrisk.llm.arrays import (
    group_indices_by_value,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from claimrisk.llm.boosting import sigmoid
from claimrisk.llm.deobfuscation import CharacterModel, fit_character_model
from claimrisk.llm.examples import sample_labelled_examples
from claimrisk.llm.frames import Columns, map_batches, map_text_batches
from claimrisk.llm.texts import Words, iter_text_slices

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio of a cue's toxic rate against the base rate of all examples.
MIN_EVIDENCE = 6.0
MIN_CUE_PRECISION = 0.5

_COORDINATE_DESCENT_PASSES = 30


@dataclass(frozen=True)
class ToxicityModel:
    """The decoder's language model, plus the cue weights and ``bias`` of the logistic regression."""

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        matches = _extract_cues(self.characters.restore(texts), self.cues).distinct()
        return sigmoid(
            self.bias
            + np.bincount(matches.owners, self.weights[matches.ids], len(texts))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
) -> ToxicityModel:
    """Fit the character model on all documents, and a ``labels.toxic`` classifier on up to ``max_examples``.

    Duplicate texts count once. The regression uses the ``max_cues`` cues with the highest
    log-likelihood ratio, and regularises weaker cues more heavily. Without toxic examples, no text
    reaches a score of 0.5.
    """
    char_model = fit_character_model(documents)
    labelled = sample_labelled_examples(documents, labels, "toxic", max_examples)
    examples = stash(
        deobfuscate_texts(labelled, char_model)
        .select("restored_text", "label")
        .distinct()
    )
    cues, evidence = _select_cues(examples, max_cues)

    def featurize(texts: pa.Array) -> Columns:
        matches = _extract_cues(Words.of(texts), cues).distinct()
        return {"cues": np.split(matches.ids, matches.offsets[1:-1])}

    features = map_text_batches(
        examples.withColumnRenamed("restored_text", "text"),
        featurize,
        "cues array<long>",
    )
    ordered = features.select("cues", "label", xxhash64("text").alias("draw")).orderBy(
        "draw", "label"
    )
    table = ordered.limit(max_examples).toArrow()
    penalties = (MIN_EVIDENCE / evidence) ** 2
    return ToxicityModel(
        char_model,
        cues,
        *_fit_weights(table["cues"], table["label"].to_numpy(), penalties),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 at a score of 0.5 or more.

    The score depends only on the text, which is not truncated. Null or empty text gets the minimum
    score, like any text without cues. Duplicate rows get the same score, and empty input gives empty
    output. Other columns pass through; existing ``score`` or ``predicted`` columns are replaced.
    """
    # The model size is bounded by the alphabet and the number of cues, at about 21 MB.
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    scored = map_text_batches(
        documents, lambda texts: {"score": model_bc.value.scores(texts)}, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def deobfuscate_texts(documents: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add ``restored_text``: the decoded words, joined by single spaces. It is empty for a null text."""
    model_bc = documents.sparkSession.sparkContext.broadcast(char_model)
    return map_text_batches(
        documents,
        lambda texts: {"restored_text": model_bc.value.restore(texts).joined()},
        "restored_text string",
    )


def _extract_cues(words: Words, cue_vocab: pa.Array | None = None) -> Words:
    """Extract each text's cues, restricted to ``cue_vocab`` if given. Whole-word cues end in a space."""
    empty, space = (pa.scalar(text, words.vocabulary.type) for text in ("", " "))
    whole = pc.binary_join_element_wise(words.vocabulary, empty, space)
    lengths = pc.utf8_length(words.vocabulary)
    stems = (
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(whole, 0, n))
        for n in STEM_LENGTHS
    )
    candidates = pa.concat_arrays([whole, *stems])
    cue_vocab = pc.unique(candidates).drop_null() if cue_vocab is None else cue_vocab
    cues_by_word = (
        pc.index_in(candidates, cue_vocab)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)
        .T
    )
    counts = (cues_by_word >= 0).sum(axis=1)[words.ids]
    cue_ids = cues_by_word[words.ids[counts > 0]]
    return Words(
        cue_vocab, cue_ids[cue_ids >= 0], lengths_to_offsets(counts)[words.offsets]
    )


def _select_cues(examples: DataFrame, max_cues: int) -> tuple[pa.Array, np.ndarray]:
    """Return the top ``max_cues`` toxic cues and their log-likelihood ratios.

    A cue is counted once per distinct word in each text, so a stem with many toxic variants needs
    only a few examples to be selected.
    """
    total, toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    batch_counts = map_batches(
        examples, _count_cues, "cue string, met long, toxic long, toxic_texts long"
    )
    cue_counts = batch_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
    )

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / (col("met") * expected_rate))

    base_rate = (toxic + 0.5) / (total + 1)
    evidence = llr_term(col("toxic"), base_rate) + llr_term(
        col("met") - col("toxic"), 1 - base_rate
    )
    mostly_toxic = col("toxic") > col("met") * max(base_rate, MIN_CUE_PRECISION)
    eligible = cue_counts.where(
        mostly_toxic & (evidence >= MIN_EVIDENCE) & (col("toxic_texts") > 1)
    )
    top_cues = (
        eligible.withColumn("evidence", evidence)
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    return top_cues["cue"].combine_chunks(), top_cues["evidence"].to_numpy()


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts, labels in (batch.columns for batch in batches):
        for rows in iter_text_slices(texts):
            cues, is_toxic = (
                _extract_cues(Words.of(texts[rows]).distinct()),
                labels[rows].to_numpy() == 1,
            )
            toxic, toxic_texts = (
                np.bincount(
                    matches.ids[is_toxic[matches.owners]],
                    minlength=len(cues.vocabulary),
                )
                for matches in (cues, cues.distinct())
            )
            yield {
                "cue": cues.vocabulary,
                "met": np.bincount(cues.ids),
                "toxic": toxic,
                "toxic_texts": toxic_texts,
            }


def _fit_weights(
    cues: pa.ChunkedArray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative ridge logistic regression by coordinate descent with damped Newton steps."""
    row_ids, cues, labels = _augment_with_dropout(cues, labels)
    rows_by_cue = [
        (cue, row_ids[indices]) for cue, indices in group_indices_by_value(cues)
    ]
    weights = np.zeros(len(penalties))
    weight_sums = np.zeros(len(labels))
    bias = 0.0
    for _ in range(_COORDINATE_DESCENT_PASSES):
        # A pseudo-example with label 0.25 keeps the bias finite, and negative when there are no real examples.
        p = sigmoid(bias + np.append(weight_sums, 0))
        bias += np.clip((labels.sum() + 0.25 - p.sum()) / (p @ (1 - p)), -1, 1)
        for cue, rows in rows_by_cue:
            p = sigmoid(bias + weight_sums[rows])
            gradient = (labels[rows] - p).sum() - penalties[cue] * weights[cue]
            step = max(
                min(gradient / (p @ (1 - p) + penalties[cue]), 1), -1, -weights[cue]
            )
            weights[cue] += step
            weight_sums[rows] += step
    return weights, float(bias)


def _augment_with_dropout(
    cue_lists: pa.ChunkedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append a copy of each toxic example with about half of its cues, and return row ids, cues and labels.

    Insults tend to co-occur. Without dropout the weight would be spread across them, and none would
    be enough on its own to classify a text as toxic.
    """
    rows = lengths_to_segment_ids(pc.list_value_length(cue_lists).to_numpy())
    cues = pc.list_flatten(cue_lists).to_numpy()
    mask = (np.random.default_rng(0).random(len(cues)) < 0.5) & (labels[rows] == 1)
    copied, copy_ids = np.unique(rows[mask], return_inverse=True)
    return (
        np.append(rows, len(labels) + copy_ids),
        np.append(cues, cues[mask]),
        np.append(labels, np.ones_like(copied)),
    )

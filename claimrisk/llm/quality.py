"""Quality filtering: heuristic rules first, then gradient-boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from claimrisk.llm.arrays import factorize, lengths_to_segment_ids, segment_sums
from claimrisk.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from claimrisk.llm.examples import sample_labelled_examples
from claimrisk.llm.frames import Columns, map_text_batches
from claimrisk.llm.texts import Words, to_utf8_buffer

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Ratio features as (numerator, denominator, monotone constraint): 1 = increasing, -1 = decreasing, 0 = unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_plain_words", "n_words", 1),
    ("n_finished_lines", "n_lines", 1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a model to predict ``labels.quality`` from up to ``max_examples`` deduplicated documents.

    With no labelled documents, the model accepts everything that passes the heuristic rules.
    """

    def featurize(texts: pa.Array) -> Columns:
        return {"features": list(_build_feature_matrix(compute_text_stats(texts)))}

    examples = sample_labelled_examples(documents, labels, "quality", max_examples)
    featurized = (
        map_text_batches(examples, featurize, "features array<double>")
        .select("features", "label")
        .distinct()
    )
    table = (
        featurized.orderBy(xxhash64("features"), "label").limit(max_examples).toArrow()
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_forest(
        features,
        table["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        settings,
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add the counts used by the heuristic rules, ``base_failed``, ``kept`` and the model's ``quality_score``.

    A text fails the rules if it has fewer than 50 words, or if more than half of its words are in
    repeated trigrams. Otherwise it is kept if its score is at least 0.5. Each text is scored in full
    and independently, so duplicate rows get the same result. Null or empty texts have no words and
    fail. Empty input gives empty output. Existing columns named like an output column are
    overwritten; other columns pass through.
    """

    def score_batch(texts: pa.Array) -> Columns:
        counts = compute_text_stats(texts)
        num_words = counts["n_words"]
        failed = (num_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
        )
        scores = sigmoid(model.margins(_build_feature_matrix(counts)))
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (scores >= 0.5),
            "quality_score": scores,
        }

    return map_text_batches(documents, score_batch, _QUALITY_SCHEMA)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the word, line and byte-class counts for each text."""
    return _word_counts(Words.of(texts)) | _line_counts(texts) | _byte_counts(texts)


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.vocabulary)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_short_words": words.total(pc.less_equal(lengths, 3)),
        "n_plain_words": words.total(pc.utf8_is_alpha(words.vocabulary)),
        "n_distinct_words": words.distinct().counts,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    text_indices = words.owners
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(text_indices), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(covered, words.offsets)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.vocabulary))
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    return {
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word) - lines.distinct().total(has_word),
        "n_finished_lines": lines.total(pc.match_substring_regex(last_chars, '[.?!"]')),
    }


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    buffer, offsets = to_utf8_buffer(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(members)] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        lengths_to_segment_ids(np.diff(offsets)) * num_classes + byte_to_class[buffer],
        minlength=len(texts) * num_classes,
    )
    return dict(zip(_BYTE_CLASSES, counts.reshape(-1, num_classes).T[1:], strict=True))

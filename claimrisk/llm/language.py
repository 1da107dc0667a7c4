"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's reference text. With c
phrases against a reference of m bytes, c * log2(m) estimates the bits needed to encode the text in
that language (Ziv and Merhav, 1993), and the language with the lowest cost is predicted. A phrase may
also be a literal byte, so m includes the literals; otherwise a tiny reference would encode any text cheaply.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.functions.nulls import present
from claimrisk.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from claimrisk.llm.examples import OVERSAMPLING, uniform_hash
from claimrisk.llm.frames import (
    Columns,
    kept_in_worker,
    unique_column_name,
    sanitize_text,
    map_text_batches,
)
from claimrisk.llm.suffix_automaton import PADDING, SuffixAutomaton
from claimrisk.llm.texts import as_bytes, as_numpy

UNDETERMINED = "und"
# A worker builds automata for this much reference text at a time.
GROUP_REFERENCE_BYTES = 2**19
MIN_REFERENCE_BYTES = 2**11
# Parsing is vectorised over fixed-size chunks. A chunk boundary adds at most one phrase for any language.
CHUNK_BYTES = 256

_LITERALS = 256
_PASSAGE_CHARS = 256
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with a normalised reference text for each."""

    languages: tuple[str, ...]
    references: tuple[bytes, ...]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the prediction columns that ``identify_language`` adds."""
        if not self.languages:
            zeros = np.zeros(len(texts))
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": zeros,
                "match_length": zeros,
            }
        normalised = _normalise_texts(texts)
        sizes = np.array([len(text) for text in normalised])
        chunk_counts = -(-sizes // CHUNK_BYTES)
        padded = (
            text.ljust(n * CHUNK_BYTES, bytes([PADDING]))
            for text, n in zip(normalised, chunk_counts.tolist())
        )
        chunk_matrix = np.ascontiguousarray(
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES).T
        )

        best_lang_ids = np.zeros(len(texts), int)
        best_bits = np.full(len(texts), np.inf)
        best_phrase_counts = np.ones(len(texts))
        normaliser = np.zeros(len(texts))
        for lang_id, chunk_phrase_counts in enumerate(self._parsed(chunk_matrix)):
            phrase_counts = segment_sums(
                chunk_phrase_counts, lengths_to_offsets(chunk_counts)
            )
            bits = phrase_counts * np.log2(len(self.references[lang_id]) + _LITERALS)
            improved = bits < best_bits
            min_bits = np.minimum(bits, best_bits)
            normaliser = normaliser * np.exp2(min_bits - best_bits) + np.exp2(
                min_bits - bits
            )
            best_lang_ids[improved], best_phrase_counts[improved], best_bits = (
                lang_id,
                phrase_counts[improved],
                min_bits,
            )
        has_letter = as_numpy(pc.match_substring_regex(texts, r"\pL"))
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[best_lang_ids],
                UNDETERMINED,
            ),
            "score": has_letter / normaliser,
            "match_length": has_letter * sizes / best_phrase_counts,
        }

    def _parsed(self, chunk_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-chunk phrase counts for each language in order."""
        for group in iter_bounded_slices(
            np.array(list(map(len, self.references))), GROUP_REFERENCE_BYTES
        ):
            for automaton in kept_in_worker(_build_automata, self.references[group]):
                yield automaton.count_phrases(chunk_matrix)


def fit_language_model(
    labelled_df: DataFrame, reference_bytes: int = 2**16
) -> LanguageModel:
    """Sample up to ``reference_bytes`` of passages per ``lang``, from as many distinct documents as possible.

    Rows with no language or no letters are skipped. All remaining languages are learned. They share a budget of
    ``GROUP_REFERENCE_BYTES`` until each is down to ``MIN_REFERENCE_BYTES``; beyond that, the model size grows.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), "doc_id", sanitize_text().alias("text")
    ).where(present("lang"))
    doc_counts = Lookup.of(texts_df.groupBy("lang").count(), "lang")
    num_languages = doc_counts.rows.count()
    if not num_languages:
        return LanguageModel((), ())
    reference_bytes = min(
        reference_bytes,
        max(GROUP_REFERENCE_BYTES // num_languages, MIN_REFERENCE_BYTES),
    )
    sample = _sample_passages(
        texts_df, doc_counts, ceil(reference_bytes / _PASSAGE_CHARS)
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("turn", "ascending")])
    labels = sample["lang"].to_numpy()
    offsets = run_offsets(labels)
    passages = (
        sample["passage"][start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    )
    references = tuple(
        b"".join(_normalise_texts(texts))[:reference_bytes] for texts in passages
    )
    return LanguageModel(tuple(labels[offsets[:-1]]), references)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` from 0 to 1, and ``match_length``, the mean phrase length in bytes.

    Predictions depend only on the full text, ignoring case, digits and ASCII punctuation. Null or empty
    texts, texts with no letters, and all texts under a model with no languages get ``und`` and zeros.
    Ties go to the language that sorts first, and duplicate rows get the same prediction. Empty input
    gives empty output. Other columns pass through, unless they share a name with an added column, which replaces them.
    """
    return map_text_batches(
        documents, model.predict, "lang_pred string, score double, match_length double"
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_match_length: float = 1.5,
) -> DataFrame:
    """Keep documents identified as one of the model's languages, and set ``lang`` to the prediction.

    Documents are dropped if they are undetermined, score below ``min_score``, or fall below
    ``min_match_length``, as happens when an unknown script matches only about one byte at a time.
    A model with no languages has no basis for filtering, so the input is returned unchanged.
    """
    if not model.languages:
        return documents
    prediction_col = unique_column_name(documents, "_language")

    def predict_with_thresholds(texts: pa.Array) -> Columns:
        predictions = model.predict(texts)
        is_confident = (predictions["score"] >= min_score) & (
            predictions["match_length"] >= min_match_length
        )
        return {
            prediction_col: np.where(
                is_confident & (predictions["lang_pred"] != UNDETERMINED),
                predictions["lang_pred"],
                None,
            )
        }

    predicted_df = map_text_batches(
        documents, predict_with_thresholds, f"{prediction_col} string"
    )
    return (
        predicted_df.where(col(prediction_col).isNotNull())
        .withColumn("lang", col(prediction_col))
        .drop(prediction_col)
    )


def _sample_passages(
    texts_df: DataFrame, doc_counts: Lookup, max_passages: int
) -> DataFrame:
    """Sample up to ``max_passages`` passages per language, round-robin across documents."""

    def limit_per_language(df: DataFrame, *order_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
        return df.withColumn("turn", row_number).where(col("turn") <= max_passages)

    hashed_df = doc_counts.attach(texts_df).withColumn(
        "draw", uniform_hash("doc_id", "text")
    )
    sampled_df = hashed_df.where(
        col("draw") * col("count") < OVERSAMPLING * max_passages
    )
    passages = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
    )
    shuffled = array_sort(
        transform(
            passages, lambda passage: struct(xxhash64(passage), passage.alias("text"))
        )
    )
    exploded = posexplode(F.slice(shuffled["text"], 1, max_passages)).alias(
        "round", "passage"
    )
    passages_df = limit_per_language(
        sampled_df.where(col("text").rlike(r"\p{L}")), "draw"
    ).select("lang", "draw", exploded)
    return limit_per_language(passages_df, "round", "draw").select(
        "lang", "turn", "passage"
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise each text to lower-case words, each followed by a single space."""
    return [
        b" ".join(text.translate(_LETTERS_ONLY_TABLE).split()) + b" "
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def _build_automata(references: tuple[bytes, ...]) -> list[SuffixAutomaton]:
    """Build a suffix automaton per reference. Runs on workers, as the tables are a few hundred times the input size."""
    return [SuffixAutomaton(reference) for reference in references]

"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Strict patterns find the base spans, which are always kept. Loose patterns then generate overlapping
candidates, which the trees score on format and context. Candidates that reach their kind's calibrated
threshold are selected greedily by score, skipping any that conflict with a span already selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from claimrisk.distributed.scratch import materialize
from claimrisk.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from claimrisk.llm.examples import bounded_sample
from claimrisk.llm.frames import (
    Columns,
    map_batches,
    unique_column_name,
    sanitize_text,
    map_text_batches,
)
from claimrisk.llm.pii_planting import plant
from claimrisk.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)
from claimrisk.llm.texts import as_numpy

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>"
_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
_FEATURES = tuple(extract_span_features("0", Span("ip", 0, 1)))
_MONOTONE_CONSTRAINTS = {
    "luhn": 1,
    "valid_address": 1,
    "cue": 1,
    "counter_cue": -1,
    "touches_word": -1,
    "inside_number": -1,
}
_PASSAGE_CHARS = 120
_CANDIDATES_PER_BATCH = 10_000
_FREE, _BASE, _ADDED = range(3)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, Platt scaling coefficients that calibrate their margins, and a decision threshold per kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's (kind, start, end, base, probability) tuples, sorted by start and then kind."""
        spans_by_row = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(
            as_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        )
        candidate_texts = dict(
            zip(
                candidate_rows.tolist(),
                texts.take(candidate_rows).to_pylist(),
                strict=True,
            )
        )
        coverage = {
            row: bytearray(len(text) + 1) for row, text in candidate_texts.items()
        }
        base_spans = [
            (row, span, True, 1.0)
            for row, text in candidate_texts.items()
            for span in find_base_spans(text)
        ]
        model_spans = sorted(
            self._accepted(candidate_texts),
            key=lambda entry: (-entry[-1], entry[1].start - entry[1].end),
        )
        for row, (kind, start, end), is_base, probability in base_spans + model_spans:
            # Coverage is tracked per character boundary. A model span may contain base spans, but not split or duplicate one.
            first, *inner, last = coverage[row][start : end + 1]
            if is_base or (
                first == last == _FREE and _FREE in inner and _ADDED not in inner
            ):
                coverage[row][start + 1 : end] = [_BASE if is_base else _ADDED] * len(
                    inner
                )
                spans_by_row[row].append((kind, start, end, is_base, probability))
        return [
            sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
            for spans in spans_by_row
        ]

    def _accepted(
        self, texts: dict[int, str]
    ) -> Iterator[tuple[int, Span, bool, float]]:
        candidates = (
            (row, span)
            for row, text in texts.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [
                    list(extract_span_features(texts[row], span).values())
                    for row, span in batch
                ],
                float,
            )
            probabilities = sigmoid(
                self.slope * self.forest.margins(features) + self.intercept
            )
            for (row, span), probability in zip(
                batch, probabilities.tolist(), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    yield row, span, False, probability


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = 4_000
) -> DataFrame:
    """Generate about ``num_examples`` annotated texts by injecting synthetic values into sampled document passages."""
    start = (
        pmod(
            F.hash("doc_id"), greatest(length(sanitize_text()) - _PASSAGE_CHARS, lit(1))
        )
        + 1
    )
    excerpts = documents.select(
        "doc_id", substring(sanitize_text(), start, _PASSAGE_CHARS).alias("text")
    )
    passages = materialize(bounded_sample(excerpts, num_examples, "doc_id"))
    repeat_index = explode(
        sequence(lit(1), lit(ceil(num_examples / max(passages.count(), 1))))
    )
    seeded = passages.withColumn("use", repeat_index).select(
        "text", xxhash64("doc_id", "use")
    )

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            examples = list(map(plant, *batch.to_pydict().values()))
            yield {
                "text": [text for text, _ in examples],
                "spans": [spans for _, spans in examples],
            }

    return map_batches(seeded, annotate, _ANNOTATED_SCHEMA)


def fit_pii_model(
    annotated: DataFrame,
    max_candidates: int = 30_000,
    target_precision: float = 0.98,
    settings: BoostingSettings = BoostingSettings(trees=40, depth=6, learning_rate=0.4),
) -> PiiModel:
    """Train on ``text`` and its ground-truth ``spans`` (kind, start, end), using up to ``max_candidates`` candidates.

    A quarter of the texts is held out to calibrate the margins and to select, for each kind, the
    lowest threshold of at least 0.5 that reaches ``target_precision``. A kind that never reaches
    it, for example because it has no examples, falls back to its base pattern alone.
    """
    schema = (
        "text_hash long, number int, kind string, features array<double>, label int"
    )
    texts = annotated.select(xxhash64("text"), sanitize_text(), "spans")
    candidates = materialize(map_batches(texts, _label_candidates, schema))
    table = bounded_sample(candidates, max_candidates, "text_hash", "number").toArrow()
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(_FEATURES))
    labels, kinds, held_out = (
        table["label"].to_numpy(),
        table["kind"].to_numpy(),
        table["text_hash"].to_numpy() % 4 == 0,
    )

    forest = fit_forest(
        features[~held_out],
        labels[~held_out],
        [_MONOTONE_CONSTRAINTS.get(name, 0) for name in _FEATURES],
        settings,
    )
    margins, labels, kinds = (
        forest.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = _fit_platt_scaling(margins, labels)
    calibrated = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            calibrated[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(forest, slope, intercept, thresholds)


def detect_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of structs with ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Offsets are in code points of the full text, with ``end`` exclusive. Base spans of different
    kinds may overlap. Model spans may contain a base span that matched only part of a value, but
    never overlap each other; ties in probability go to the longer span. Null or empty texts have no
    spans, and duplicate rows get identical spans. Empty input gives empty output. An existing
    ``spans`` column is overwritten; other columns pass through.
    """
    return map_text_batches(
        documents, lambda texts: {"spans": model.find(texts)}, _SPANS_SCHEMA
    )


def redact_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``[EMAIL]``. Overlapping spans share one.

    All rows and columns are preserved. Texts without spans, including nulls, are left unchanged.
    """
    redacted_col = unique_column_name(documents, "_redacted")

    def redact(texts: pa.Array) -> Columns:
        texts_with_spans = zip(texts, model.find(texts), strict=True)
        return {
            redacted_col: [
                _redacted(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    redacted = map_text_batches(documents, redact, f"{redacted_col} string")
    return redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _redacted(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Featurize and label candidates. A candidate is positive only if its kind, start and end match a ground-truth span."""
    for batch in batches:
        rows = []
        for text_hash, text, spans in zip(*batch.to_pydict().values(), strict=True):
            true_spans = {
                Span(span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            rows += [
                (
                    text_hash,
                    index,
                    span.kind,
                    list(map(float, extract_span_features(text, span).values())),
                    int(span in true_spans),
                )
                for index, span in enumerate(find_candidate_spans(text))
            ]
        if rows:
            yield dict(
                zip(
                    ("text_hash", "number", "kind", "features", "label"),
                    zip(*rows),
                    strict=True,
                )
            )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins, with weak L2 regularization towards slope 1 and intercept 0."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + coefficients - prior
        )
    return tuple(coefficients.tolist())


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        if (
            accepted := labels[probabilities >= threshold]
        ).size and accepted.mean() >= target_precision:
            return float(threshold)
    return np.inf

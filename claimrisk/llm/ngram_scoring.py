"""Score documents against a sharded n-gram model.

The model grows with its corpus, so it is never broadcast. A document's n-grams are shuffled to their
shards in binary payloads, and each shard that receives any sends one partial sum to the partition
that aggregates that document's score.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from claimrisk.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
)
from claimrisk.llm.delivery import (
    PayloadShuffle,
    Load,
    iter_payloads_by_target,
    unpack_table,
)
from claimrisk.llm.frames import (
    Columns,
    map_groups,
    unique_column_name,
    sanitize_text,
    with_row_origin,
)
from claimrisk.llm.ngram_routing import Grams, ShardRouting
from claimrisk.llm.ngram_training import NgramModel
from claimrisk.llm.ngram_trie import LOG_STEP, Trie
from claimrisk.llm.texts import iter_text_slices

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

# This many consecutive rows share an aggregation partition, so that their row numbers compress well.
_ROWS_PER_GROUP = 64


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, and two log10 probabilities of the full text.

    ``score`` uses the full model, accurate to half a quantisation step per token, and ``base_score`` uses
    only add-one unigram probabilities. Tokens are the words plus an end-of-text token, so a null or empty
    text has one. Duplicate rows and rows without an id are each scored. Empty input gives empty output.
    Other columns pass through; existing columns named in ``SCORE_COLUMNS`` are replaced.
    """
    origin_col = unique_column_name(documents, "_scored_row")
    routing = model.routing
    documents = with_row_origin(documents.drop(*SCORE_COLUMNS), origin_col)
    requests_df = PayloadShuffle(routing.shards, model.settings.fan_out).parcels(
        documents.select(f"{origin_col}.*", sanitize_text()),
        partial(_build_shard_requests, model=model),
        lambda payloads: _Request.opened(routing, payloads).load(routing),
    )
    # Any task can open any shard, so Spark is free to split a skewed shard's requests across tasks.
    rebalanced_df = requests_df.hint("rebalance", "target").sortWithinPartitions(
        "target"
    )
    score_shuffle = model.settings.delivery_for(documents)
    partial_sums_df = score_shuffle.parcels(
        rebalanced_df,
        partial(_look_up_ngrams, model=model, homes=score_shuffle.targets),
    )
    schema = "file long, row long, n_tokens long, n_known long, base_score double, score double"
    scores_df = map_groups(
        score_shuffle.gather(partial_sums_df),
        ["target"],
        _sum_shard_scores,
        schema,
        model,
    )
    return documents.join(
        scores_df.select(struct("file", "row").alias(origin_col), *SCORE_COLUMNS),
        origin_col,
    ).drop(origin_col)


class _Request(NamedTuple):
    """N-grams to look up, in per-text runs of ``lengths``. Each column of ``origins`` holds a run's file and row."""

    grams: Grams
    lengths: np.ndarray
    origins: np.ndarray

    @classmethod
    def opened(cls, routing: ShardRouting, payloads: Sequence[bytes]) -> "_Request":
        ngrams, extras = routing.open_parcels(payloads)
        origins = np.hstack([np.cumsum(deltas, axis=1) for _, *deltas in extras])
        return cls(ngrams, np.concatenate([lengths for lengths, *_ in extras]), origins)

    def load(self, routing: ShardRouting) -> Load:
        run_ids = lengths_to_segment_ids(self.lengths)

        def encode_runs(tokens: np.ndarray) -> tuple[np.ndarray, ...]:
            offsets = run_offsets(run_ids[tokens])
            return (
                tokens,
                np.diff(offsets),
                *np.diff(self.origins[:, run_ids[tokens[offsets[:-1]]]], prepend=0),
            )

        return routing.load(self.grams, encode_runs)


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[Load]:
    for files, row_numbers, texts in (batch.columns for batch in batches):
        origins = np.stack([files.to_numpy(), row_numbers.to_numpy()])
        for row_slice in iter_text_slices(texts, model.settings.shard_bytes):
            ngrams = Grams.of(texts[row_slice], model.routing.order)
            yield _Request(ngrams, ngrams.text_lengths, origins[:, row_slice]).load(
                model.routing
            )


def _look_up_ngrams(
    batches: Iterator[pa.RecordBatch], model: NgramModel, homes: int
) -> Iterator[Load]:
    """Yield per-run sums of tokens, known tokens, model values and log add-one counts (bit-cast to int64)."""
    unknown_value = round(-log10(model.word_mass) / LOG_STEP)
    open_trie = lru_cache(maxsize=1)(Trie)
    for shard, payloads in iter_payloads_by_target(batches):
        ngrams, run_lengths, (files, rows) = _Request.opened(model.routing, payloads)
        counts, values = open_trie(model.trie_uri(shard)).look_up(
            ngrams.words, ngrams.ids, unknown_value
        )
        sums = (
            segment_sums(per_token, lengths_to_offsets(run_lengths))
            for per_token in (counts > 0, values)
        )
        log_counts = np.bincount(
            lengths_to_segment_ids(run_lengths), np.log10(counts + 1)
        ).view(np.int64)
        key_columns = (
            (files + rows // _ROWS_PER_GROUP) % homes,
            np.full_like(rows, shard),
            files,
            rows,
        )
        yield Load.of_table(np.stack([*key_columns, run_lengths, *sums, log_counts]))


def _sum_shard_scores(group: pa.Table, model: NgramModel) -> Columns:
    """Aggregate partial sums per document. Floats are summed in shard order, so that retries give identical results."""
    _, shards, files, rows, *int_sums, log_counts = unpack_table(
        group["parcel"].to_pylist()
    )
    file_codes, files = factorize(files)
    doc_codes, doc_keys = factorize(rows * len(files) + file_codes)
    n_tokens, n_known, values = (
        np.bincount(doc_codes, sums).astype(np.int64) for sums in int_sums
    )
    shard_order = np.argsort(shards, kind="stable")
    return {
        "file": files[doc_keys % len(files)],
        "row": doc_keys // len(files),
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": np.bincount(
            doc_codes[shard_order], log_counts.view(np.float64)[shard_order]
        )
        - n_tokens * log10(model.word_mass),
        "score": values * LOG_STEP,
    }

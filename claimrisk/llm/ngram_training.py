"""Train a sharded n-gram language model of any size.

Unigrams use add-one smoothing, and longer n-grams use interpolated absolute discounting:

    p(w | h) = (count(h w) - D) / count(h) + backoff(h) * p(w | h without its first word)

The backoff is the probability mass left by the stored continuations of h. Backoffs are folded into the
stored probabilities (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage",
2012), so a text's log probability is just the sum of each token's longest match.

N-grams are counted per batch, then per shard. A context and its continuations are counted in different
shards, so each shard then sends its partial counts for a key to the shard that owns the key and receives
the totals. Finally, each shard writes its trie to the shared folder. Only two size-bounded lists and a
few totals are ever collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, size

from claimrisk.distributed.scratch import freeing_shuffles, new_scratch_path, stash
from claimrisk.llm.arrays import (
    factorize_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    argsort_runs,
    segment_sums,
)
from claimrisk.llm.delivery import PayloadShuffle, Load, unpack_table
from claimrisk.llm.frames import Columns, map_batches, map_groups, sanitize_text
from claimrisk.llm.ngram_routing import (
    NOTHING,
    ROOT_KEY,
    Grams,
    ShardRouting,
    extend_keys,
)
from claimrisk.llm.ngram_trie import TrieLevel, write_trie
from claimrisk.llm.parcels import pack, unpack
from claimrisk.llm.texts import iter_text_slices
from claimrisk.sources.files import Location

# Size limit for each of the hot suffix and common word lists sent to every task.
MAX_LISTED = 2**16

_SAMPLE_BYTES_PER_SHARD = 100_000
_BYTES_PER_TOKEN = 6
# A suffix is hot if it would fill at least this fraction of a shard.
_HOT_SHARE = 0.25
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class NgramSettings:
    """Model hyperparameters and partitioning settings. Partitioning does not affect scores.

    All unigrams are stored. Longer n-grams seen fewer than ``min_count`` times are pruned; their mass goes to the backoff.
    Each task processes ``shard_bytes`` of text and splits its output into at most ``fan_out`` payloads.
    """

    order: int = 3
    discount: float = 0.9
    min_count: int = 2
    shard_bytes: int = 10 * 1024**2
    fan_out: int = 1_024

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 < self.discount < self.min_count:
            raise ValueError(
                "The order must be 2 or more, and the discount between 0 and the minimum count"
            )
        if self.shard_bytes < 1 or self.fan_out < 2:
            raise ValueError(
                "A shard must hold some text, and the fan-out must be 2 or more"
            )

    def delivery_for(self, documents: DataFrame) -> PayloadShuffle:
        """Create a shuffle with one target per ``shard_bytes`` of text."""
        total_bytes = (
            documents.agg(F.sum(octet_length(sanitize_text()) + 1)).first()[0] or 1
        )
        return PayloadShuffle(ceil(total_bytes / self.shard_bytes), self.fan_out)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the location of its tries, and the number of ``tokens`` and distinct ``words`` in its corpus."""

    folder: str
    routing: ShardRouting
    settings: NgramSettings
    tokens: int
    words: int

    @property
    def word_mass(self) -> int:
        """The denominator for add-one smoothing, which reserves mass for one unknown word."""
        return self.tokens + self.words + 1

    def trie_uri(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/shard-{shard:06d}.arrow"


def fit_ngram_model(
    documents: DataFrame, settings: NgramSettings = NgramSettings(), folder: str = ""
) -> NgramModel:
    """Train on the full text of all documents and save the model to a new ``folder``, by default in shared scratch.

    A null or empty text contributes only an end-of-text token, and duplicate rows are each counted. Empty
    input gives a model with an empty vocabulary.
    """
    spark = documents.sparkSession
    texts_df = documents.select(sanitize_text().alias("text"))
    if folder and Location(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    shuffle = settings.delivery_for(texts_df)
    routing = _estimate_routing(texts_df, shuffle.targets, settings)

    def map_shards(parcels: DataFrame, *args: object) -> DataFrame:
        return map_groups(shuffle.gather(parcels), ["target"], *args)

    count_ngrams = partial(_count_batches, routing=routing, settings=settings)
    partial_counts_df = shuffle.parcels(
        texts_df, count_ngrams, partial(_merge_counts, routing=routing)
    ).drop("items")
    hot_suffixes_df = spark.range(routing.shards).select(
        col("id").cast("int"), lit(routing.hot_parcel())
    )
    with freeing_shuffles(spark):
        schema = "shard int, parcel binary, tokens long, words long"
        shard_counts_df = stash(
            map_shards(
                partial_counts_df.union(hot_suffixes_df),
                _count_shard,
                schema,
                routing,
                settings,
            )
        )
        totals = shard_counts_df.agg(F.sum("tokens"), F.sum("words")).first()
        model = NgramModel(
            folder or new_scratch_path(spark, "ngrams"), routing, settings, *totals
        )

        requests_df = shuffle.parcels(
            shard_counts_df, partial(_build_count_requests, routing=routing)
        )
        responses_df = shuffle.parcels(
            shuffle.gather(requests_df), _serve_count_requests
        )
        local_counts_df = shard_counts_df.selectExpr("shard", "parcel", "false")
        inputs_df = responses_df.selectExpr(
            "target", "parcel", "true AS is_answer"
        ).union(local_counts_df)
        (trie_bytes,) = (
            map_shards(inputs_df, _build_shard, "bytes long", model)
            .agg(F.sum("bytes"))
            .first()
        )

    routing_metadata = {
        "shards": routing.shards,
        "hot": routing.hot.tolist(),
        "common": routing.common.tolist(),
    }
    stats = {"tokens": model.tokens, "words": model.words, "trie_bytes": trie_bytes}
    Location(spark, f"{model.folder}/{_METADATA_FILE}").write_json(
        {"settings": asdict(settings)} | stats | routing_metadata
    )
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that a completed ``fit_ngram_model`` run saved to ``folder``."""
    metadata = Location(spark, f"{folder}/{_METADATA_FILE}").read_json()
    routing = ShardRouting(
        metadata["shards"],
        *(np.array(metadata[name], np.int64) for name in ("hot", "common")),
    )
    return NgramModel(
        folder,
        routing,
        NgramSettings(**metadata["settings"]),
        metadata["tokens"],
        metadata["words"],
    )


def _estimate_routing(
    texts_df: DataFrame, num_shards: int, settings: NgramSettings
) -> ShardRouting:
    """Estimate hot suffixes and common words from a sample. These affect only routing and encoding, never scores."""
    sample_bytes = min(_SAMPLE_BYTES_PER_SHARD, settings.shard_bytes)

    def count_frequent_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ngrams in _extract_ngrams(batches, settings):
            for length in range(1, settings.order):
                tokens, counts = ngrams.tally(
                    np.flatnonzero(ngrams.ids[length - 1] != NOTHING), length
                )
                is_candidate = (length == 1) | (
                    2 * counts * num_shards >= _HOT_SHARE * ngrams.ids.shape[1]
                )
                yield {
                    "suffix": ngrams.words[
                        ngrams.ids[:length, tokens[is_candidate]]
                    ].T.tolist(),
                    "n": counts[is_candidate],
                }

    def collect_top_suffixes(condition: Column) -> list[list[int]]:
        return (
            counts_df.where(condition)
            .orderBy(desc("n"), "suffix")
            .limit(MAX_LISTED)
            .toArrow()["suffix"]
            .to_pylist()
        )

    sample_df = map_batches(
        texts_df.sample(sample_bytes / settings.shard_bytes, 0),
        count_frequent_suffixes,
        "suffix array<long>, n long",
    )
    counts_df = stash(
        sample_df.groupBy("suffix").agg(F.sum("n").alias("n")).where("n > 1")
    )
    top_suffixes = collect_top_suffixes(
        col("n")
        >= max(settings.min_count, _HOT_SHARE * sample_bytes / _BYTES_PER_TOKEN)
    )
    all_suffixes = (
        suffix[:end] for suffix in top_suffixes for end in range(1, len(suffix) + 1)
    )
    hot_suffixes = {
        (*suffix, *[NOTHING] * (settings.order - len(suffix)))
        for suffix in all_suffixes
    }
    common_words = np.array(
        sorted(word for (word,) in collect_top_suffixes(size("suffix") == 1)), np.int64
    )
    return ShardRouting(
        num_shards,
        np.array(sorted(hot_suffixes), np.int64).reshape(-1, settings.order).T.copy(),
        common_words,
    )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], settings: NgramSettings
) -> Iterator[Grams]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], settings.shard_bytes):
            yield Grams.of(batch["text"][row_slice], settings.order)


def _count_batches(
    batches: Iterator[pa.RecordBatch], routing: ShardRouting, settings: NgramSettings
) -> Iterator[Load]:
    return (
        routing.load(ngrams, partial(ngrams.tally, length=routing.order))
        for ngrams in _extract_ngrams(batches, settings)
    )


def _merge_counts(parcels: Sequence[bytes], routing: ShardRouting) -> Load:
    ngrams, counts = _unpack_counts(parcels, routing)
    return routing.load(
        ngrams, partial(ngrams.tally, length=routing.order, counts=counts)
    )


def _unpack_counts(
    parcels: Sequence[bytes], routing: ShardRouting
) -> tuple[Grams, np.ndarray]:
    ngrams, extras = routing.open_parcels(parcels)
    return ngrams, np.concatenate([counts for (counts,) in extras])


def _count_shard(
    group: pa.Table, routing: ShardRouting, settings: NgramSettings
) -> Columns:
    """Merge a shard's payloads into trie levels, pruning rare n-grams other than unigrams and hot suffixes."""
    ngrams, partial_counts = _unpack_counts(group["parcel"].to_pylist(), routing)
    word_ranks, words = factorize_sorted(ngrams.words)
    word_bits = len(words).bit_length()
    tokens = np.arange(len(partial_counts))
    nodes = np.zeros(len(partial_counts), np.int64)
    keys = ROOT_KEY
    levels = []
    for length, level_ids in enumerate(ngrams.ids, 1):
        sort_order, offsets, edges = argsort_runs(
            nodes << word_bits | word_ranks.take(level_ids[tokens])
        )
        tokens = tokens[sort_order]
        parents = edges >> word_bits
        word_ids = edges & 2**word_bits - 1
        counts, keys = segment_sums(partial_counts[tokens], offsets), extend_keys(
            keys[parents], word_hashes := words[word_ids]
        )
        keep_mask = (
            (counts >= settings.min_count)
            | (length == 1)
            | routing.is_hot(keys, length)
        )
        keep_idx = np.flatnonzero(keep_mask & (word_hashes != NOTHING))
        levels.append(
            TrieLevel(parents[keep_idx], word_ids[keep_idx], counts[keep_idx])
        )
        run_lengths = offsets[keep_idx + 1] - offsets[keep_idx]
        tokens = tokens[concat_ranges(offsets[keep_idx], run_lengths)]
        nodes = lengths_to_segment_ids(run_lengths)
        keys = keys[keep_idx]

    shard = _Shard.of_used_words(group["target"][0].as_py(), routing, words, levels)
    totals = {
        "tokens": [levels[0].counts.sum()],
        "words": [next(shard.nodes()).is_own.sum()],
    }
    return {"shard": [shard.number], "parcel": [shard.packed()]} | totals


@dataclass(frozen=True)
class _KeyedLevel:
    """A trie level with its n-gram and context keys. For a hot n-gram, ``is_own`` is true in only one shard."""

    level: TrieLevel
    keys: np.ndarray
    contexts: np.ndarray
    is_own: np.ndarray


@dataclass(frozen=True)
class _Shard:
    number: int
    routing: ShardRouting
    vocabulary: np.ndarray
    levels: list[TrieLevel]

    @classmethod
    def of_used_words(
        cls,
        shard_id: int,
        routing: ShardRouting,
        words: np.ndarray,
        levels: list[TrieLevel],
    ) -> "_Shard":
        is_used = (
            np.bincount(
                np.concatenate([level.words for level in levels]), minlength=len(words)
            )
            > 0
        )
        ranks = np.cumsum(is_used) - 1
        return cls(
            shard_id,
            routing,
            words[is_used],
            [level._replace(words=ranks[level.words]) for level in levels],
        )

    @classmethod
    def unpacked(cls, shard_id: int, routing: ShardRouting, payload: bytes) -> "_Shard":
        vocabulary_deltas, *arrays = unpack(payload)
        levels = zip(
            map(np.cumsum, arrays[0::3]), arrays[1::3], arrays[2::3], strict=True
        )
        return cls(
            shard_id,
            routing,
            np.cumsum(vocabulary_deltas),
            [TrieLevel(*level) for level in levels],
        )

    def packed(self) -> bytes:
        levels = (
            (np.diff(level.parents, prepend=0), level.words, level.counts)
            for level in self.levels
        )
        return pack(
            np.diff(self.vocabulary, prepend=0),
            *(array for level in levels for array in level),
        )

    def nodes(self) -> Iterator[_KeyedLevel]:
        keys = contexts = ROOT_KEY
        for length, level in enumerate(self.levels, 1):
            words = self.vocabulary[level.words]
            keys = extend_keys(keys[level.parents], words)
            contexts = (
                extend_keys(contexts[level.parents], words)
                if length > 1
                else contexts[level.parents]
            )
            is_own = ~self.routing.is_hot(keys, length) | (
                self.routing.home(keys) == self.number
            )
            yield _KeyedLevel(level, keys, contexts, is_own)

    def ledger(self) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Compute this shard's partial statistics for the n-grams that are, or could be, contexts.

        Returns a matrix whose rows are their keys, their counts, and the total count and number of their stored
        continuations, followed by the column indices of each level's nodes and of the next level's contexts.
        """
        keyed_levels = list(self.nodes())
        key_arrays = [level.keys for level in keyed_levels[:-1]] + [
            level.contexts for level in keyed_levels[1:]
        ]
        codes, keys = factorize_sorted(np.concatenate(key_arrays))
        columns = np.split(
            codes, lengths_to_offsets([len(array) for array in key_arrays])[1:-1]
        )
        node_indices = columns[: len(keyed_levels) - 1]
        context_indices = columns[len(keyed_levels) - 1 :]
        stats = np.zeros((4, len(keys)), np.int64)
        stats[0] = keys
        for lower_order, higher_order, node_idx, context_idx in zip(
            keyed_levels, keyed_levels[1:], node_indices, context_indices
        ):
            np.add.at(stats[1], node_idx, lower_order.level.counts)
            np.add.at(stats[2], context_idx, higher_order.level.counts)
            np.add.at(stats[3], context_idx, higher_order.is_own.astype(np.int64))
        return stats, node_indices, context_indices


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], routing: ShardRouting
) -> Iterator[Load]:
    for batch in batches:
        for shard_id, payload in zip(
            batch["shard"].to_pylist(), batch["parcel"], strict=True
        ):
            stats, *_ = _Shard.unpacked(shard_id, routing, payload.as_py()).ledger()
            yield Load.of_table(
                np.vstack(
                    [routing.home(stats[0]), np.full_like(stats[0], shard_id), stats]
                )
            )


def _serve_count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Load]:
    """Sum all shards' partial counts for this task's keys, and return the totals to each shard in request order."""
    if payloads := [
        payload for batch in batches for payload in batch["parcel"].to_pylist()
    ]:
        owners, requesters, keys, *partial_counts = unpack_table(payloads)
        codes, _ = factorize_sorted(keys)
        yield Load.of_table(
            np.array(
                [
                    requesters,
                    owners,
                    *(np.bincount(codes, counts)[codes] for counts in partial_counts),
                ],
                np.int64,
            )
        )


def _build_shard(group: pa.Table, model: NgramModel) -> Columns:
    (local_counts,) = group.filter(~pc.field("is_answer")).to_pylist()
    shard = _Shard.unpacked(
        local_counts["target"], model.routing, local_counts["parcel"]
    )
    stats, node_indices, context_indices = shard.ledger()
    if responses := group.filter(pc.field("is_answer"))["parcel"].to_pylist():
        _, owners, *totals = unpack_table(responses)
        owner_arrays = (model.routing.home(stats[0]), owners)
        shard_dtype = np.min_scalar_type(model.routing.shards)
        request_order, response_order = (
            np.argsort(array.astype(shard_dtype), kind="stable")
            for array in owner_arrays
        )
        stats[1:, request_order] = [total[response_order] for total in totals]
    _, counts, continuation_totals, num_continuations = stats
    discount = model.settings.discount
    backoffs = (counts - continuation_totals + discount * num_continuations) / counts

    # Fold in the backoffs of all contexts ending at a token, and cancel those of the preceding contexts it matched.
    probabilities = (counts[node_indices[0]] + 1) / model.word_mass
    backoff_adjustment = np.log10(backoffs[node_indices[0]])
    log_values = [np.log10(probabilities) + backoff_adjustment]
    for level, context_idx, node_idx in zip(
        shard.levels[1:], context_indices, [*node_indices[1:], None], strict=True
    ):
        count, node_backoff = (
            (level.counts, 1)
            if node_idx is None
            else (counts[node_idx], backoffs[node_idx])
        )
        probabilities = (count - discount) / counts[context_idx] + backoffs[
            context_idx
        ] * probabilities[level.parents]
        backoff_adjustment = backoff_adjustment[level.parents] + np.log10(
            node_backoff / backoffs[context_idx]
        )
        log_values.append(np.log10(probabilities) + backoff_adjustment)
    trie_bytes = write_trie(
        model.trie_uri(shard.number),
        shard.vocabulary,
        shard.levels,
        counts[node_indices[0]],
        log_values,
    )
    return {"bytes": [trie_bytes]}

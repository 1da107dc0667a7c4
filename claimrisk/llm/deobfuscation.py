"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each character of a candidate token has several interpretations, such as a look-alike letter, a word
break or a deletion, and each has a channel cost. The Viterbi algorithm finds the path through this
lattice that minimizes the channel cost plus the cost under a character language model of the corpus.
A plain word is left unchanged unless it contains a double letter that is rare in the corpus, or it
is short and more likely to form a single word with an adjacent short token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, map_from_arrays

from claimrisk.distributed.scratch import stash
from claimrisk.llm.arrays import (
    iter_bounded_slices,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from claimrisk.llm.frames import Columns, map_batches, sanitize_text
from claimrisk.llm.texts import Words, as_numpy, iter_text_slices

ORDER = 4
MAX_LETTERS = 46

# The letters each character can stand for: leetspeak, then Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "х": "x",
    "у": "y",
}

# Channel costs in nats.
SUBSTITUTION_COST = 2.0
SPACING_COST = 1.5
REPETITION_COST = 1.0
BREAK_COST = 1.0
# A word is flagged for decoding if the language model cost of a double letter exceeds this threshold.
ODD_DOUBLING_COST = 6.0

_BREAK, _RARE_LETTER, _NOTHING = 0, 1, -1
_OPENING, _CLOSING = "\"'“‘«[{<#.,;:-_", "\"'”’»)]}>#%&*|.,;:!?-_"
_MIN_SPELLED_OUT = 3
_FRAGMENT_CHARS = 4
_LATTICE_CHARS = 96
# Large enough to cover a long word with spaces between its letters.
_OVERLAP_CHARS = 48
_CHARS_PER_BATCH = 25_000
_CODE_BITS = 16


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. ``costs[n]`` is the negative log probability of n-gram n's last symbol given its context.

    The symbols are the word break, one shared symbol for rare letters, and the ``letters``. The context
    resets at a break, so state 0 is the start of a word.
    """

    letters: str
    costs: np.ndarray

    def restore(self, texts: pa.Array) -> Words:
        """Tokenize the texts into lowercase, deobfuscated words without punctuation."""
        tokens = _normalize_tokens(Words.of(texts))
        tokens = _merge_token_runs(
            tokens,
            _spelled_out_continuation_mask(tokens) | self._continues_fragment(tokens),
        )
        is_candidate = _obfuscation_candidate_mask(
            tokens.vocabulary
        ) | self._oddly_doubled(tokens.vocabulary)
        decoded = pa.array(
            self.decode(as_numpy(tokens.vocabulary.filter(is_candidate))),
            tokens.vocabulary.type,
        )
        return tokens.rewritten(
            pc.replace_with_mask(tokens.vocabulary, is_candidate, decoded)
        )

    def decode(self, texts: np.ndarray) -> list[str]:
        """Return the most likely original of each text. Long texts are decoded in overlapping chunks for context."""
        chunked_texts = [list(_split_with_overlap(text)) for text in texts]
        chunks = list(
            dict.fromkeys(chunk for parts in chunked_texts for chunk, _ in parts)
        )
        decoded = {}
        chunks.sort(key=len)
        for batch in iter_bounded_slices(
            np.array([len(chunk) for chunk in chunks], int), _CHARS_PER_BATCH
        ):
            decoded.update(
                zip(
                    chunks[batch],
                    self._viterbi([f"{chunk}\n" for chunk in chunks[batch]]),
                    strict=True,
                )
            )
        return [
            "".join(decoded[chunk][core] for chunk, core in parts).replace("\0", "")
            for parts in chunked_texts
        ]

    def _continues_fragment(self, tokens: Words) -> np.ndarray:
        """Return a mask of short tokens that have a lower cost when merged with the preceding short token."""
        num_symbols = len(self.letters) + 2
        context_len = ORDER - 1
        lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
        short_vocab = (lengths <= _FRAGMENT_CHARS) & as_numpy(
            pc.match_substring_regex(tokens.vocabulary, r"\pL")
        )
        symbols = np.full(2**_CODE_BITS, _RARE_LETTER)
        symbols[_code_points("".join(CHAR_SUBSTITUTIONS))] = [
            self.letters.find(letters[0]) + 2 for letters in CHAR_SUBSTITUTIONS.values()
        ]
        symbols[ord(" ")], symbols[_code_points(self.letters)] = _BREAK, range(
            2, num_symbols
        )
        fragments = as_numpy(tokens.vocabulary.filter(short_vocab))
        affixes = "".join(
            text[:context_len].ljust(context_len)
            + text[-context_len:].rjust(context_len)
            for text in fragments
        )
        prefixes, suffixes = np.hsplit(
            symbols.take(_code_points(affixes), mode="clip").reshape(
                -1, 2 * context_len
            ),
            2,
        )

        def prefix_cost(state: np.ndarray, prefix: np.ndarray) -> np.ndarray:
            cost = np.zeros(len(prefix))
            active = np.ones(len(prefix), bool)
            for symbol in prefix.T:
                ngram = state * num_symbols + symbol
                cost += active * self.costs[ngram]
                state = ngram % num_symbols**context_len
                active = symbol != _BREAK
            return cost

        is_short = short_vocab[tokens.ids]
        is_continuation = is_short & ~run_start_mask(is_short, tokens.owners)
        positions = np.flatnonzero(is_continuation)
        fragment_ids = lengths_to_offsets(short_vocab)
        state = (suffixes @ num_symbols ** np.arange(context_len)[::-1])[
            fragment_ids[tokens.ids[positions - 1]]
        ]
        right_ids = fragment_ids[tokens.ids[positions]]
        split_cost = (
            self.costs[state * num_symbols + _BREAK]
            + prefix_cost(np.zeros(len(prefixes), int), prefixes)[right_ids]
        )
        is_continuation[positions] = (
            SPACING_COST + prefix_cost(state, prefixes[right_ids]) < split_cost
        )
        return is_continuation

    def _oddly_doubled(self, tokens: pa.Array) -> np.ndarray:
        """Return a mask of tokens containing a double letter that is unlikely under the model."""
        padding = " " * (ORDER - 1)
        num_symbols = len(self.letters) + 2
        codes = _code_points(padding + padding.join(as_numpy(tokens)))
        symbols = np.full(2**_CODE_BITS, _RARE_LETTER, np.int8)
        symbols[ord(" ")], symbols[_code_points(self.letters)] = _BREAK, range(
            2, num_symbols
        )
        doubled = np.flatnonzero(
            ~run_start_mask(codes) & (symbols.take(codes, mode="clip") > _RARE_LETTER)
        )
        ngrams = symbols.take(
            codes[doubled + np.arange(1 - ORDER, 1)[:, None]], mode="clip"
        )
        unlikely = doubled[
            self.costs.reshape((num_symbols,) * ORDER)[tuple(ngrams)]
            > ODD_DOUBLING_COST
        ]
        offsets = lengths_to_offsets(pc.utf8_length(tokens).to_numpy() + len(padding))
        return np.diff(np.searchsorted(unlikely, offsets)) > 0

    def _viterbi(self, chunks: list[str]) -> list[str]:
        """Decode all chunks in lockstep, emitting a null character for each deleted character.

        Each chunk must end in a newline, which makes all of its paths converge on one final state.
        """
        num_symbols = len(self.letters) + 2
        lengths = np.array([len(chunk) for chunk in chunks])
        offsets = lengths_to_offsets(lengths)
        codes = _code_points("".join(chunks)).astype(np.int64)
        observations, uniques = factorize(2 * codes + ~run_start_mask(codes))
        arc_lists = [
            self._readings(chr(code // 2), bool(code % 2)) for code in uniques.tolist()
        ]
        arc_offsets = lengths_to_offsets([len(arcs) for arcs in arc_lists])
        outputs, symbols, channel_costs = map(
            np.array, zip(*(arc for arcs in arc_lists for arc in arcs), strict=True)
        )

        chunk_id = np.arange(len(chunks))
        state = np.zeros(len(chunks), int)
        cost = np.zeros(len(chunks))
        trellis = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[chunk_id] > step)
            observation = observations[offsets[chunk_id[active]] + step]
            arc_counts = np.diff(arc_offsets)[observation]
            parent, arc = active.repeat(arc_counts), concat_ranges(
                arc_offsets[observation], arc_counts
            )
            chunk_id = chunk_id[parent]
            state = state[parent]
            symbol = symbols[arc]
            ngram = state * num_symbols + symbol
            is_epsilon = (symbol == _NOTHING) | (ngram == _BREAK)
            cost = (
                cost[parent]
                + channel_costs[arc]
                + np.where(is_epsilon, 0, self.costs[ngram])
            )
            state = np.where(
                is_epsilon,
                state,
                ngram % num_symbols ** (ORDER - 1) * (symbol != _BREAK),
            )
            best = _argmin_by_key(chunk_id * num_symbols**ORDER + state, cost)
            chunk_id = chunk_id[best]
            state = state[best]
            cost = cost[best]
            trellis.append((chunk_id, parent[best], outputs[arc[best]]))

        decoded = np.zeros(len(codes), np.uint32)
        path = np.empty(0, int)
        for step, (chunk_id, parent, output) in reversed(list(enumerate(trellis))):
            path = np.append(path, np.flatnonzero(lengths[chunk_id] == step + 1))
            decoded[offsets[chunk_id[path]] + step], path = output[path], parent[path]
        text = decoded.tobytes().decode("utf-32-le")
        return [
            text[start:end]
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def _readings(self, char: str, is_repeat: bool) -> list[tuple[int, int, float]]:
        """Return the lattice arcs for one character as (output code point, symbol, channel cost) tuples."""

        def letter_arc(letter: str, cost: float) -> tuple[int, int, float]:
            return ord(letter), self.letters.find(letter) + 2, cost

        if char == "\n":
            return [(ord(" "), _BREAK, 0.0)]
        arcs = [
            (
                letter_arc(char, 0.0)
                if char.isalpha()
                else (ord(" "), _BREAK, BREAK_COST * (char in CHAR_SUBSTITUTIONS))
            )
        ]
        arcs += [
            letter_arc(letter, SUBSTITUTION_COST)
            for letter in CHAR_SUBSTITUTIONS.get(char, "")
        ]
        if is_repeat or not char.isalpha():
            arcs.append(
                (
                    0,
                    _NOTHING,
                    (
                        REPETITION_COST
                        if is_repeat
                        else SPACING_COST + SUBSTITUTION_COST * char.isdigit()
                    ),
                )
            )
        return arcs


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character n-gram model to the alphabetic words of all texts, with Witten-Bell smoothing.

    Only the ``MAX_LETTERS`` most frequent letters get their own symbol, which bounds the model size.
    """
    char_cols = [f"c{i}" for i in range(ORDER)]
    schema = ", ".join(f"{name} int" for name in char_cols) + ", n long"
    ngrams_df = map_batches(documents.select(sanitize_text()), _count_ngrams, schema)
    counts_df = stash(ngrams_df.groupBy(*char_cols).agg(F.sum("n").alias("n")))
    letters_df = (
        counts_df.where(col(char_cols[-1]) != ord(" "))
        .groupBy(char_cols[-1])
        .agg(F.sum("n").alias("n"))
    )
    codes = sorted(
        code
        for code, _ in letters_df.orderBy(desc("n"), char_cols[-1])
        .limit(MAX_LETTERS)
        .collect()
    )

    symbol_map = map_from_arrays(
        lit([ord(" "), *codes]), lit([_BREAK, *range(2, len(codes) + 2)])
    )
    symbol_cols = (
        coalesce(symbol_map[col(name)], lit(_RARE_LETTER)).alias(name)
        for name in char_cols
    )
    table = counts_df.groupBy(*symbol_cols).agg(F.sum("n").alias("n")).toArrow()
    dense_counts = np.zeros((len(codes) + 2,) * ORDER, np.float32)
    dense_counts[tuple(table[name].to_numpy() for name in char_cols)] = table[
        "n"
    ].to_numpy()
    return CharacterModel(
        "".join(map(chr, codes)), -np.log(_smooth_counts(dense_counts)).ravel()
    )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last symbol given its context. Lower-order models always keep some weight."""
    lower_order = (
        _smooth_counts(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / len(counts))
    )
    total = counts.sum(axis=-1, keepdims=True)
    backoff_weight = (
        np.maximum(np.sign(counts).sum(axis=-1, keepdims=True), 1) + total / 50
    )
    return (counts + backoff_weight * lower_order) / (total + backoff_weight)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    padding = " " * (ORDER - 1)
    for (texts,) in (batch.columns for batch in batches):
        for rows in iter_text_slices(texts):
            words = _normalize_tokens(Words.of(texts[rows]))
            is_alpha = as_numpy(pc.utf8_is_alpha(words.vocabulary))
            vocab = words.vocabulary.filter(is_alpha)
            freqs = np.bincount(words.ids, minlength=len(is_alpha))[is_alpha]
            codes = np.minimum(
                _code_points(padding + padding.join(as_numpy(vocab)) + padding),
                2**_CODE_BITS - 1,
            )
            weights = freqs.repeat(pc.utf8_length(vocab).to_numpy() + len(padding))
            windows = np.lib.stride_tricks.sliding_window_view(
                codes.astype(np.uint16), ORDER
            )[: len(weights)]
            ngram_ids, uniques = factorize(
                np.ascontiguousarray(windows).view(np.uint64).ravel()
            )
            ngrams = uniques.view(np.uint16).reshape(-1, ORDER)
            in_word = (ngrams[:, -2:] != ord(" ")).any(axis=1)
            counts = np.bincount(ngram_ids, weights)[in_word].astype(np.int64)
            yield {f"c{i}": ngrams[in_word, i] for i in range(ORDER)} | {"n": counts}


def _normalize_tokens(tokens: Words) -> Words:
    """Lowercase the tokens and strip surrounding punctuation. Single-character tokens are not stripped."""
    lower = pc.utf8_lower(tokens.vocabulary)
    stripped = pc.utf8_rtrim(pc.utf8_ltrim(lower, _OPENING), _CLOSING)
    encoded = pc.if_else(
        pc.equal(pc.utf8_length(lower), 1), lower, stripped
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[tokens.ids], tokens.offsets
    )


def _split_with_overlap(text: str) -> Iterator[tuple[str, slice]]:
    """Yield overlapping chunks, each with the slice of the chunk that excludes the overlap."""
    for offset in range(0, len(text), _LATTICE_CHARS):
        start = max(offset - _OVERLAP_CHARS, 0)
        end = min(offset + _LATTICE_CHARS, len(text))
        yield text[start : end + _OVERLAP_CHARS], slice(offset - start, end - start)


def _spelled_out_continuation_mask(tokens: Words) -> np.ndarray:
    """Return a mask of all but the first token in each run of at least ``_MIN_SPELLED_OUT`` single characters."""
    is_single_char = as_numpy(pc.equal(pc.utf8_length(tokens.vocabulary), 1))[
        tokens.ids
    ]
    offsets = run_offsets(is_single_char, tokens.owners)
    is_continuation = is_single_char & (np.diff(offsets) >= _MIN_SPELLED_OUT).repeat(
        np.diff(offsets)
    )
    is_continuation[offsets[:-1]] = False
    return is_continuation


def _merge_token_runs(tokens: Words, is_continuation: np.ndarray) -> Words:
    """Merge each token with its continuations into a single token, keeping the spaces between them."""
    offsets = np.append(np.flatnonzero(~is_continuation), len(is_continuation))
    is_multi_token = np.diff(offsets) > 1
    starts = offsets[:-1][is_multi_token]
    lengths = np.diff(offsets)[is_multi_token]
    merged = Words(
        tokens.vocabulary,
        tokens.ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    ).joined()
    ids, keep = tokens.ids.copy(), ~is_continuation
    ids[starts] = len(tokens.vocabulary) + np.arange(len(starts))
    return Words(
        pa.concat_arrays([tokens.vocabulary, merged]),
        ids[keep],
        lengths_to_offsets(keep)[tokens.offsets],
    )


def _obfuscation_candidate_mask(tokens: pa.Array) -> np.ndarray:
    """Return a mask of non-numeric tokens with a non-letter, a tripled letter, or mixed Cyrillic and ASCII."""
    codes = _code_points("".join(as_numpy(tokens)))
    token_ids = lengths_to_segment_ids(pc.utf8_length(tokens).to_numpy())

    def has_any(char_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(token_ids[: len(char_mask)][char_mask], minlength=len(tokens))
            > 0
        )

    is_tripled = (
        (codes[:-2] == codes[1:-1])
        & (codes[:-2] == codes[2:])
        & (token_ids[:-2] == token_ids[2:])
    )
    is_cyrillic = (codes >= ord("а")) & (codes <= ord("џ"))
    is_plain = (
        as_numpy(pc.utf8_is_alpha(tokens))
        & ~has_any(is_tripled)
        & ~(has_any(is_cyrillic) & has_any(codes < 128))
    )
    return ~is_plain & ~as_numpy(pc.utf8_is_digit(tokens))


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    min_indices = order[
        costs[order]
        == np.minimum.reduceat(costs[order], offsets[:-1]).repeat(np.diff(offsets))
    ]
    return min_indices[run_start_mask(keys[min_indices])]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)

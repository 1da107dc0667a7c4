"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Sequence
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from claimrisk.llm.arrays import lengths_to_offsets, concat_ranges
from claimrisk.llm.frames import Columns, kept_in_worker, map_text_batches
from claimrisk.llm.texts import Words, as_numpy

ID_TYPE = np.dtype("<u4")

_REMEMBERED_IDS = 5_000_000
_WORDS_PER_CALL = 100
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE = " It's 12  WORDS,\n\tor Café!? so .\r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the token ids as little-endian 32-bit integers. Each document is its full tokenized
    text followed by ``eos_id``, so a null or empty text is one token long. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. Duplicate rows and rows with a null id are
    processed like any other. The ``carried`` columns pass through to every piece of a document, and
    other columns are ignored. The ``tokenizers`` file must be readable on every executor.
    """
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def encode_and_split(texts: pa.Array) -> Columns:
        encoded = (
            ids + eos_bytes
            for ids in kept_in_worker(_build_encoder, tokenizer_path)(texts)
        )
        return {
            "pieces": [
                [
                    ids[offset : offset + piece_bytes]
                    for offset in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded
            ]
        }

    tokenized_df = map_text_batches(
        documents.select("doc_id", "text", *carried),
        encode_and_split,
        "pieces array<binary>",
    )
    return tokenized_df.select(
        "doc_id", *carried, posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
        *carried,
    )


class _WordEncoder:
    """Caches token ids per word. Requires a tokenizer that ignores whitespace and case and splits off punctuation."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        # Words never contain a newline, so it can be the separator token when encoding many words in one call.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = lengths_to_offsets([])

    def __call__(self, texts: pa.Array) -> list[bytes]:
        words = _normalize_words(Words.of(texts))
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))[words.ids]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        ids_per_text = np.split(
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets[1:-1]],
        )
        # Cap the cache by keeping the earliest-seen words, which include the frequent ones.
        self._offsets = self._offsets[
            : np.searchsorted(self._offsets, _REMEMBERED_IDS, "right")
        ]
        self._words, self._ids = (
            self._words[: len(self._offsets) - 1],
            self._ids[: self._offsets[-1]],
        )
        return [ids.tobytes() for ids in ids_per_text]

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and appending any words that are not yet cached."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        word_strings = as_numpy(new_words)
        chunks = (
            "\n".join(word_strings[offset : offset + _WORDS_PER_CALL]) + "\n"
            for offset in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = np.frombuffer(
            b"".join(_encode_text(self._tokenizer, text) for text in chunks), ID_TYPE
        )
        end_offsets = (
            len(self._ids)
            + np.flatnonzero(ids == self._separator)
            - np.arange(len(new_words))
        )
        self._words, self._offsets = pa.concat_arrays(
            [self._words, new_words]
        ), np.append(self._offsets, end_offsets)
        self._ids = np.append(self._ids, ids[ids != self._separator])
        return cache_indices


def _normalize_words(words: Words) -> Words:
    """Lowercase words that consist only of letters and trailing punctuation, and split off the punctuation."""
    stems = pc.ascii_rtrim(words.vocabulary, punctuation)
    suffixes = pc.utf8_ltrim(words.vocabulary, _LATIN_LETTERS)
    is_simple = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words.vocabulary),
    )
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(stems), suffixes, pa.scalar(" ", stems.type)
    )
    return words.rewritten(pc.if_else(is_simple, normalized, words.vocabulary))


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    ).tobytes()


def _build_encoder(tokenizer_path: str) -> Callable[[pa.Array], list[bytes]]:
    """Return the much faster per-word encoder if it matches the tokenizer on a probe text, else a full-text one."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    word_encoder = _WordEncoder(tokenizer_path)
    if word_encoder(pa.array([_PROBE])) == [_encode_text(tokenizer, _PROBE)]:
        return word_encoder
    return lambda texts: [_encode_text(tokenizer, text) for text in as_numpy(texts)]

"""Tokenize texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import to_binary_array, get_bytes_and_offsets
from tillbook.llm.tasks import text_slices
from tillbook.sources import files

# Tables store token ids as binary values of this dtype, which Spark moves far faster than arrays.
TOKEN_ID_DTYPE = np.dtype("<u4")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTES_PER_BATCH = 1 << 22
_WORDS_PER_BATCH = 128
_MAX_CACHE_BYTES = 1 << 25

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")*#$%&'))

_PROBE_TEXT = (
    "It's one of the  2024 tests, isn't it?\nYes.\n\n  (Ça va) \n end of the line "
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer from any file system, by default from the local ``$TOKENIZER_DIR``."""
        if not folder:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ConfigurationError(
                    f"pass the tokenizer's folder or set {TOKENIZER_DIR_ENV_VAR}"
                )
            folder = f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}"
        return cls(files.read_text(spark, f"{folder}/{name}"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that an encoded text can contain."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, offsets) per batch, appending ``end_id`` to each text.

        The ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.
        """
        encoder = _get_encoder(self.definition)
        for row_slice in text_slices(texts, _BYTES_PER_BATCH):
            token_ids, offsets = encoder.encode(texts[row_slice])
            yield row_slice, np.insert(
                token_ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class _WordEncoder:
    """Encodes word by word, splitting before each word's leading space and trailing punctuation.

    Byte-level and word-level vocabularies never merge tokens across these splits. If splitting
    changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Whitespace before a special token ends a text segment and is encoded as a single run.
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        non_word_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in special_tokens),
        ]
        self._begins_word = (np.arange(256) > 0x20) & ~np.isin(
            np.arange(256), non_word_bytes
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_are_safe = (
            self._encode(pa.array([_PROBE_TEXT]), by_word=True)[0].tolist()
            == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the per-text offsets."""
        return self._encode(texts, self._cuts_are_safe)

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(content) + 1, bool)
        if by_word:
            space_positions = np.flatnonzero(
                (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
            )
            is_split[space_positions] = self._begins_word[content[space_positions + 1]]
            # Don't split at a text's trailing space: the following word belongs to the next text.
            is_split[offsets - 1] = False
            before_punctuation = np.flatnonzero(_IS_PUNCTUATION[content[1:]])
            is_split[before_punctuation + 1] = _IS_LETTER[content[before_punctuation]]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        token_ids = self._look_up(to_binary_array(content, split_offsets))
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[split_offsets.searchsorted(offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # Look up the cached words in the batch, since the batch is the smaller side to index.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *self._tokenize(uncached_words)])
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return token_ids

    def _tokenize(self, words: pa.Array) -> Iterator[pa.Array]:
        for row_slice in text_slices(words, max_rows=_WORDS_PER_BATCH):
            strings = words[row_slice].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WordEncoder:
    """Return this Python worker's encoder, cached across tasks. Parallelism is left to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(definition)

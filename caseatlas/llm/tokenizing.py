"""Tokenize texts, caching the token ids of repeated words."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseatlas.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    pack_span_prefixes,
    get_utf8_buffers,
)
from caseatlas.llm.tasks import WORKER_CACHE

# Each worker keeps a fixed-size, direct-mapped word cache (24 MB for 16-bit ids).
# A slot stores a word's bytes, byte length, token ids and token count.
_CACHE_SLOTS = 1 << 19
_MOST_BYTES, _MOST_IDS = 23, 11

# UTF-8 lead bytes that never start whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)}
# A word of Latin letters, with an optional leading space, that common pre-tokenizers do not split.
_PLAIN_WORD_PATTERN = r"^ ?[A-Z]?[a-z\xdf-\xf6\xf8-\xff]+$"

# Texts used to detect whether a tokenizer depends on context across word boundaries.
_PROBE_TEXTS = [
    "It's one, two.Three  four \n\nFive\tsix .. 7,8 'tis\r\n x\ny ",
    " été \u0301a\u00a0 b \u3000c ΟΣ 中文.\n<|endoftext|> d\n",
]


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast ``tokenizers`` definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        largest_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), end_id, largest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        token_ids, offsets = WORKER_CACHE.get(
            _build_encoder, self.definition.value, self.largest_id
        ).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class WordEncoder:
    """A much faster, cached equivalent of ``tokenizer.encode(text, add_special_tokens=False)``.

    BPE never merges across pre-tokenizer boundaries, so texts are split at those boundaries and
    each word is looked up in a cache. On a miss, a word of plain letters is mapped to its
    pre-tokenized form and passed directly to the model. If this changes any token id for the probe
    texts or the tokenizer's added tokens, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, largest_id: int, places: int = _CACHE_SLOTS
    ):
        self._tokenizer = tokenizer
        self._words = np.zeros((places, 3), np.uint64)
        self._ids = np.zeros((places, 1 + _MOST_IDS), np.min_scalar_type(largest_id))
        self._spelling = {
            code: _pre_tokenize_char(tokenizer, chr(code)) for code in range(256)
        }
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # The tokenizer treats whitespace before an added token as trailing, not as a word prefix.
        word_start_bytes = _VISIBLE_BYTES - {
            token.encode()[0] for token in added_tokens
        }
        self._opens_word = np.isin(np.arange(256), list(word_start_bytes))
        self.cuts_words = True
        probe_texts = pa.array(
            [
                *_PROBE_TEXTS,
                *(f"a{token}b 1 {token}.\n\n{token}" for token in added_tokens),
            ]
        )
        self.cuts_words = np.array_equal(
            self.encode(probe_texts)[0], self._tokenize(probe_texts)[0]
        )
        self._words[:] = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, byte_offsets = get_utf8_buffers(texts)
        is_boundary = _word_start_mask(data, self._opens_word[data]) & self.cuts_words
        # Never split before a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[byte_offsets - 1] = False
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        words = words.dictionary_encode()
        token_ids, token_starts, token_counts = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_offsets = lengths_to_offsets(token_counts[word_indices])[
            np.searchsorted(starts, byte_offsets)
        ]
        return (
            token_ids[
                concat_ranges(token_starts[word_indices], token_counts[word_indices])
            ],
            token_offsets,
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up distinct words in the cache, tokenizing misses and caching those that fit.

        Returns a token id buffer, and each word's start offset and token count in that buffer.
        """
        data, offsets = get_utf8_buffers(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        key_offsets = np.array([0, 8, 16])
        keys = pack_span_prefixes(
            data, starts[:, None] + key_offsets, lengths[:, None] - key_offsets
        )
        keys[:, -1] |= lengths.astype(np.uint64) << 56
        slots = hash_spans(data, starts, lengths) % len(self._words)
        cached = self._ids[slots]
        fits_key = lengths <= _MOST_BYTES
        misses = np.flatnonzero(~fits_key | (self._words[slots] != keys).any(axis=1))
        new_ids, new_counts = self._tokenize(words.take(misses))

        token_ids = np.concatenate([cached.ravel(), new_ids], dtype="<u4")
        token_starts = np.arange(1, cached.size, 1 + _MOST_IDS)
        token_counts = cached[:, 0].astype(np.int64)
        token_starts[misses], token_counts[misses] = (
            cached.size + lengths_to_offsets(new_counts)[:-1],
            new_counts,
        )
        cacheable = misses[fits_key[misses] & (new_counts <= _MOST_IDS)]
        target_slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_per_slot]
        self._words[target_slots], self._ids[target_slots, 0] = (
            keys[to_cache],
            token_counts[to_cache],
        )
        self._ids[target_slots, 1:] = token_ids.take(
            token_starts[to_cache, None] + np.arange(_MOST_IDS), mode="clip"
        )
        return token_ids, token_starts, token_counts

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model = self._tokenizer.model
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        token_ids, offsets = [], [0]
        for word, is_plain in zip(
            words.to_pylist(), plain_mask.to_pylist(), strict=True
        ):
            if is_plain and self.cuts_words:
                token_ids += [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                token_ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(token_ids))
        return np.array(token_ids, "<u4"), np.diff(offsets)


def _pre_tokenize_char(tokenizer: Tokenizer, character: str) -> str:
    """Return the normalized, pre-tokenized form of a character when it precedes a letter."""
    text = f"{character}a"
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text.removesuffix("a")


def _word_start_mask(data: np.ndarray, is_visible: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that common pre-tokenizers split before, regardless of context."""
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    line_start = (data[:-1] == ord("\n")) & is_visible[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((data[:-1] == ord(" ")) & is_visible[1:]) | line_start
    is_boundary[1:-1] |= line_start | (is_lowercase[:-1] & is_punctuation[1:])
    return is_boundary


def _build_encoder(definition: str, largest_id: int) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(definition), largest_id)

"""Text quality metrics and the ``FilterCascade`` rules built on them."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow.compute as pc

from caseatlas.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_run_ids,
    concat_ranges,
)
from caseatlas.llm.cascade import Measure, FilterRule
from caseatlas.llm.texts import TextBatch

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def n_words(texts: TextBatch) -> np.ndarray:
    return texts.word_counts


def word_chars(texts: TextBatch) -> np.ndarray:
    """Count non-whitespace code points."""
    return pc.utf8_length(texts.strings).to_numpy() - texts.count_bytes(texts.is_space)


def n_symbols(texts: TextBatch) -> np.ndarray:
    """Count characters typical of markup, tables and spam."""
    return texts.count_bytes(
        np.logical_or.reduce([texts.bytes == symbol for symbol in SYMBOLS])
    )


def n_capitals(texts: TextBatch) -> np.ndarray:
    return texts.count_bytes((texts.bytes >= ord("A")) & (texts.bytes <= ord("Z")))


def n_non_letters(texts: TextBatch) -> np.ndarray:
    """Count code points other than letters, combining marks and whitespace."""
    return pc.count_substring_regex(texts.strings, r"[^\pL\pM\x20\x09-\x0D]").to_numpy()


def n_lines(texts: TextBatch) -> np.ndarray:
    return texts.count_bytes(texts.bytes == ord("\n")) + 1


def n_dup_lines(texts: TextBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines, line_counts = texts.lines
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort((lengths_to_run_ids(line_counts) << 32 | codes)[is_non_blank])
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def n_repeat_words(texts: TextBatch) -> np.ndarray:
    """Count words covered by a 5-gram that occurs more than once in the same text."""
    hashes, ngram_counts = texts.window_hashes(REPEAT_WINDOW)
    hashes += lengths_to_run_ids(ngram_counts).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(~run_start_mask(hashes[order]))
    word_offsets = lengths_to_offsets(texts.word_counts)
    ngram_starts = concat_ranges(word_offsets[:-1], ngram_counts)[
        order[np.concatenate([duplicates - 1, duplicates])]
    ]
    covered = np.zeros(word_offsets[-1], bool)
    for offset in range(REPEAT_WINDOW):
        covered[ngram_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), word_offsets))


def min_count_rule(name: str, measure: Measure, min_count: int) -> FilterRule:
    return FilterRule(name, lambda texts: texts[measure] < min_count)


def max_percent_rule(
    name: str, numerator: Measure, percent: int, denominator: Measure, allowed: int = 0
) -> FilterRule:
    """Reject texts where ``numerator`` exceeds both ``allowed`` and ``percent`` of ``denominator``."""

    def rejects(texts: TextBatch) -> np.ndarray:
        counts = texts[numerator].astype(np.int64)
        return (counts > allowed) & (
            100 * counts > percent * texts[denominator].astype(np.int64)
        )

    return FilterRule(name, rejects)


def blocklist_rule(name: str, words: Iterable[str], allowed: int = 0) -> FilterRule:
    """Reject texts with more than ``allowed`` case-insensitive matches of blocklisted words."""
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"

    def rejects(texts: TextBatch) -> np.ndarray:
        return pc.count_substring_regex(texts.strings, pattern).to_numpy() > allowed

    return FilterRule(name, rejects)


MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

STANDARD_RULES = (
    min_count_rule("too_short", n_words, MIN_WORDS),
    max_percent_rule("repeated_phrases", n_repeat_words, MAX_REPEAT_PERCENT, n_words),
    max_percent_rule("repeated_lines", n_dup_lines, 30, n_lines, allowed=3),
    max_percent_rule("symbols", n_symbols, 10, n_words, allowed=3),
    max_percent_rule("shouting", n_capitals, 50, word_chars),
    max_percent_rule("few_letters", n_non_letters, 50, word_chars),
    max_percent_rule("words_too_short", n_words, 50, word_chars),
    max_percent_rule("words_too_long", word_chars, 1500, n_words),
)

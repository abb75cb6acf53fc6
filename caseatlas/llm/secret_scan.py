"""Detect credentials in text using known patterns and a randomness model.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are
trained on labelled samples and compared by log-likelihood ratio. Training and scanning use native
DataFrame expressions, and scanning requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.frames import sample_per_group, let, text_or_empty

# Known secret patterns: assignments to sensitive names, access key ids and long hex keys.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Initial Markov chain state, before the first character of a string.
_START_SYMBOL = ","
# ASCII codes that index the rows and columns of the log-likelihood ratio table.
_CODE_POINTS = range(ord("+"), ord("z") + 1)
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, ln(P(random) / P(ordinary)), for each character transition."""

    ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Train on samples with a ``text`` column and a boolean ``is_random`` label.

        Null texts and labels are ignored. Only character bigram counts are collected to the driver,
        at most 8,844 rows. If either class has no samples, the model flags nothing as random.
        """
        tokens = F.explode(
            F.regexp_extract_all("text", F.lit(f"{_TOKEN_CHAR_PATTERN}+"), 0)
        )
        labelled = samples.filter("is_random IS NOT NULL").select(
            "is_random", tokens.alias("token")
        )
        bigrams = F.regexp_extract_all(
            F.concat(F.lit(_START_SYMBOL), "token"), F.lit("(?=(..))"), 1
        )
        transitions = labelled.select("is_random", F.explode(bigrams).alias("pair"))
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        random_logp = _log_probabilities(counts[True])
        ordinary_logp = _log_probabilities(counts[False])
        is_trained = all(counts.values())
        all_bigrams = (
            chr(prev_code) + chr(next_code)
            for prev_code in _CODE_POINTS
            for next_code in _CODE_POINTS
        )
        return cls(
            tuple(
                is_trained * (random_logp.get(bigram, 0) - ordinary_logp.get(bigram, 0))
                for bigram in all_bigrams
            )
        )

    def score(self, token: Column) -> Column:
        """Return the per-character log-likelihood ratio for a token of alphanumerics and ``+/_-``."""
        # The optimizer constant-folds this into a single array literal.
        ratios_csv = F.lit(",".join(f"{ratio:.3g}" for ratio in self.ratios))
        ratios = F.split(ratios_csv, ",").cast("array<double>")

        def add_transition(state: Column, character: Column) -> Column:
            code = F.ascii(character) - _CODE_POINTS.start
            total = state.total + F.get(ratios, state.code * len(_CODE_POINTS) + code)
            return F.struct(code.alias("code"), total.alias("total"))

        initial_state = F.struct(
            F.lit(_CODE_POINTS.index(ord(_START_SYMBOL))).alias("code"),
            F.lit(0.0).alias("total"),
        )
        return F.try_divide(
            F.aggregate(F.split(token, ""), initial_state, add_transition).total,
            F.length(token),
        )


def generate_training_samples(docs: DataFrame, sample_size: int = 400) -> DataFrame:
    """Generate synthetic labelled samples from at most ``sample_size`` full documents.

    Use this when no labelled data is available. Each group of three words becomes an ordinary
    identifier in a common naming style, and its hash becomes a random string in a common key
    encoding.
    """
    words = F.regexp_extract_all(
        F.lower("text"), F.lit("(?<![a-z0-9])[a-z]+(?![a-z0-9])"), 0
    )
    tokenized = (
        sample_per_group(docs, sample_size)
        .select(words.alias("words"))
        .filter("size(words) > 0")
    )
    word_triples = F.transform(
        F.sequence(F.lit(1), F.size("words"), F.lit(3)),
        lambda start: F.slice("words", start, 3),
    )
    phrases = tokenized.select(F.explode(word_triples).alias("words")).distinct()

    def join_words(separator: str) -> Column:
        return F.array_join("words", separator)

    def choose_by_hash(seed: int, *choices: Column) -> Column:
        return F.elt(
            F.pmod(F.hash("words", F.lit(seed)), F.lit(len(choices))) + 1, *choices
        )

    number = F.pmod(F.hash("words"), F.lit(100_000))
    capitalised = F.initcap(join_words(" "))
    identifier = choose_by_hash(
        1,
        *map(join_words, ("", "_", "-", "/")),
        F.replace(capitalised, F.lit(" ")),
        F.translate(capitalised, " ", "-"),
        F.upper(join_words("_")),
        F.concat_ws("_", join_words("_"), number),
        F.concat_ws("-", number % 100, number, join_words("-")),
    )
    digest = F.sha1(join_words(" "))
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    random_key = choose_by_hash(
        2, digest, base64, url_safe, base62, F.upper(base62), F.lower(base62)
    )
    samples = F.stack(F.lit(2), identifier, F.lit(False), random_key, F.lit(True))
    return phrases.select(samples.alias("text", "is_random"))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``secrets``: each finding's ``start``, exclusive ``end`` (code points) and ``kind``.

    Each kind is matched independently against the full text, so findings of different kinds may
    overlap. They are ordered by start, then kind: ``assign`` (name and value), ``access``, ``hex``,
    and ``random`` (at least ``min_length`` characters with a score of at least ``min_score``).
    Null or empty text has no findings. Rows are scanned independently, regardless of id. Other
    columns pass through, and empty input produces empty output.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    detectors = (
        (_ASSIGNMENT_PATTERN, has_long_value),
        (_ACCESS_KEY_PATTERN, F.isnotnull),
        (_HEX_KEY_PATTERN, F.isnotnull),
        (
            f"{_TOKEN_CHAR_PATTERN}{{{min_length},}}",
            lambda match: model.score(match) >= min_score,
        ),
    )
    kinds = F.lit([*PATTERN_KINDS, MODEL_KIND])
    spans = F.concat(
        *(_find_match_spans(rank, *detector) for rank, detector in enumerate(detectors))
    )

    def label_span(span: Column) -> Column:
        kind = kinds[span.rank].alias("kind")
        return F.struct(span.start.alias("start"), span.end.alias("end"), kind)

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), label_span))


def _log_probabilities(counts: Counter) -> dict[str, float]:
    log_probs = {}
    for prev_char in _START_SYMBOL + _ALPHABET:
        smoothed = {
            prev_char + next_char: counts[prev_char + next_char] + _SMOOTHING
            for next_char in _ALPHABET
        }
        total = sum(smoothed.values())
        log_probs |= {
            bigram: math.log(count / total) for bigram, count in smoothed.items()
        }
    return log_probs


def _find_match_spans(
    rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark returns the matches and the gaps between them, so offsets are computed from their
    cumulative lengths. A text is split into gaps only if it has an accepted match.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
        )
        return F.when(predicate(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text_or_empty(), pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, _prefix_sums(lengths), build_span), F.isnotnull
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling in O(n log n); appending each sum would be quadratic."""

    def add_shifted(sums: Column, power: Column) -> Column:
        shift = F.pow(2, power).cast("int")
        zero = F.lit(0)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), zero)
        )

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(powers, values, add_shifted)

    return let(numbers, scan)

"""Identify a text's language by nearest centroid, using several TF-IDF centroids per language."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.arrays import lengths_to_offsets, run_start_mask
from caseatlas.llm.frames import sample_distinct_per_group
from caseatlas.llm.tasks import pack_arrays, unpack_arrays, with_text_columns
from caseatlas.session import ScratchSpace

UNDETERMINED = "und"

# Character n-grams of one to three characters are hashed to this many features.
_FEATURE_BITS = 16
N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _NO_LETTER = ord(" "), ord("#")
_KMEANS_ITERATIONS = 10

# Minimum estimated Jaccard similarity of 12-character shingles for texts to be near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.25
_SHINGLE_LENGTH = 12
_SKETCH_BITS = 6


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids`` as columns, the language and ``noise`` of each, and ``idf`` weights.

    Sampling noise alone puts a short text far from every centroid: a text of n characters typically
    has a cosine similarity of sqrt(n / (n + noise)) to its own language.
    """

    languages: list[str]
    noise: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, n_centroids: int = 4, sample_size: int = 2000
    ) -> LanguageModel:
        """Train on the ``lang`` and full ``text`` of at most ``sample_size`` documents per language.

        Rows with a null ``lang`` or no letters are ignored. Exact and near-duplicate texts count
        once; otherwise they would form their own cluster and drive the noise estimate to zero.
        Each language is clustered in a single task, and only its centroids are collected.
        """
        labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
        schema = "features array<int>, weights binary, length long"
        with ScratchSpace(docs.sparkSession) as scratch:
            sample = _sample_deduplicated(labelled, sample_size, scratch)
            ngrams = with_text_columns(sample, _extract_block_ngrams, schema).filter(
                "length > 0"
            )
            ngrams = scratch.materialize(ngrams.drop("text"))
            doc_freq = np.zeros(N_FEATURES)
            doc_features = ngrams.select(F.explode("features").alias("feature"))
            for feature, count in doc_features.groupBy("feature").count().collect():
                doc_freq[feature] = count
            idf = (np.log((1 + ngrams.count()) / (1 + doc_freq)) + 1).astype(np.float32)
            clustered = ngrams.groupBy("lang").applyInArrow(
                lambda rows: _cluster_language(rows, idf, n_centroids),
                "lang string, noise double, centroid binary",
            )
            centroid_rows = sorted(clustered.collect())
        centroids = np.frombuffer(
            b"".join(row.centroid for row in centroid_rows), np.float32
        )
        centroid_matrix = np.ascontiguousarray(centroids.reshape(-1, N_FEATURES).T)
        languages = [row.lang for row in centroid_rows]
        noise = np.array([row.noise for row in centroid_rows])
        return cls(languages, noise, centroid_matrix, idf)

    def predict(self, docs: DataFrame, min_closeness: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, using only the full text.

        A text is rejected if its score is below ``min_closeness`` times the expected score for its
        length; it is still assigned the nearest language. A text that is null or has no letters is
        rejected as ``und`` with score 0. Ties go to the first language in code point order. An
        empty model predicts ``und`` for every text, but rejects only those with no letters. Rows
        are scored independently, other columns pass through, and empty input gives empty output.
        """
        # The broadcast takes 256 KB per centroid, regardless of corpus size.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_columns(
            docs,
            lambda texts: broadcast_model.value._predict_block(texts, min_closeness),
            "lang_pred string, score double, rejected boolean",
        )

    def _predict_block(self, texts: pa.Array, min_closeness: float) -> pa.RecordBatch:
        predictions = []
        for features, weights, length in _extract_ngrams(texts):
            if not length or not self.languages:
                predictions.append((UNDETERMINED, 0.0, not length))
                continue
            similarities = _l2_normalize(
                weights * self.idf[features]
            ) @ self.centroids.take(features, axis=0)
            nearest = similarities.argmax()
            score = min(float(similarities[nearest]), 1.0)
            expected_score = (length / (length + self.noise[nearest])) ** 0.5
            predictions.append(
                (self.languages[nearest], score, score < min_closeness * expected_score)
            )
        return pa.record_batch(
            list(zip(*predictions)), ["lang_pred", "score", "rejected"]
        )


def _sample_deduplicated(
    docs: DataFrame, sample_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample at most ``sample_size`` texts per language, with near-duplicates removed.

    If deduplication removes over half of a language's full sample, that language is resampled,
    excluding near-duplicates of the texts already selected. This stops a large cluster of
    near-duplicates from displacing the other texts.
    """
    candidates = docs
    while True:
        raw_sample = sample_distinct_per_group(
            candidates, sample_size, ["lang"]
        ).withColumn("key", F.xxhash64("text"))
        raw_sample = scratch.materialize(
            with_text_columns(raw_sample, _compute_block_sketches, "sketch binary")
        )
        sketches = raw_sample.drop("text")
        deduplicated = scratch.materialize(
            sketches.groupBy("lang").applyInArrow(_deduplicate_sample, sketches.schema)
        )
        sample = raw_sample.join(deduplicated, ["lang", "key"], "left_semi").select(
            "lang", "text"
        )
        fully_sampled = (
            raw_sample.groupBy("lang").count().filter(F.col("count") == sample_size)
        )
        undersized = (
            deduplicated.groupBy("lang")
            .count()
            .filter(2 * F.col("count") < sample_size)
        )
        langs_to_resample = [
            row.lang
            for row in undersized.join(fully_sampled, "lang", "left_semi").collect()
        ]
        if not langs_to_resample:
            return sample
        candidates = sample
        for lang in langs_to_resample:
            lang_filter = F.col("lang") == lang
            candidates = candidates.union(
                _exclude_near_duplicates(
                    docs.filter(lang_filter), deduplicated.filter(lang_filter)
                )
            )


def _deduplicate_sample(rows: pa.Table) -> pa.Table:
    """Scan rows in ``key`` order, dropping near-duplicates of any row already kept."""
    rows = rows.sort_by("key")
    sketches = np.array(unpack_arrays(rows["sketch"], np.uint32))
    kept_indices = []
    for index, sketch in enumerate(sketches):
        if not _is_near_duplicate(sketch, sketches[kept_indices]):
            kept_indices.append(index)
    return rows.take(kept_indices)


def _exclude_near_duplicates(docs: DataFrame, reference: DataFrame) -> DataFrame:
    """Drop documents that are near-duplicates of any text with a ``sketch`` in ``reference``."""
    sketches = [np.frombuffer(row.sketch, np.uint32) for row in reference.collect()]
    broadcast_sketches = docs.sparkSession.sparkContext.broadcast(np.array(sketches))

    def flag_near_duplicates(texts: pa.Array) -> pa.RecordBatch:
        is_duplicate = [
            _is_near_duplicate(sketch, broadcast_sketches.value)
            for sketch in _compute_sketches(texts)
        ]
        return pa.record_batch({"copied": is_duplicate})

    return (
        with_text_columns(docs, flag_near_duplicates, "copied boolean")
        .filter("NOT copied")
        .drop("copied")
    )


def _is_near_duplicate(sketch: np.ndarray, others: np.ndarray) -> bool:
    nonempty_bins = (others | sketch) > 0
    matching_bins = nonempty_bins & (others == sketch)
    return bool(
        (
            matching_bins.sum(axis=1)
            >= _NEAR_DUPLICATE_THRESHOLD * nonempty_bins.sum(axis=1)
        ).any()
    )


def _compute_sketches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a MinHash-style sketch per text: the maximum shingle hash in each bin, or 0 if empty.

    Cosine similarity cannot detect duplicates: it is near 1 for any two long texts in one language.
    """
    for text in texts.fill_null("").to_pylist():
        code_points = np.frombuffer(
            text.ljust(_SHINGLE_LENGTH).encode("utf-32-le"), "<u4"
        )
        characters = _build_normalization_table().take(code_points)
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for offset in range(_SHINGLE_LENGTH):
            hashes = (hashes[:-1] + characters[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
        sketch = np.zeros(1 << _SKETCH_BITS, np.uint32)
        np.maximum.at(sketch, hashes >> 32 - _SKETCH_BITS, hashes)
        yield sketch


def _compute_block_sketches(texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"sketch": pack_arrays(list(_compute_sketches(texts)))})


@cache
def _build_normalization_table() -> np.ndarray:
    """Map each code point to a lowercase letter, a space, or a placeholder for anything else."""

    def normalize(character: str) -> int:
        if character.isalpha():
            return ord(character.lower()[0])
        return _SPACE if character.isspace() else _NO_LETTER

    return np.fromiter(map(normalize, map(chr, range(sys.maxunicode + 1))), np.uint32)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each text's distinct n-gram features, their weights 1 + ln(count), and its length.

    The length is reported as 0 for a text with no letters.
    """
    padded = pc.binary_join_element_wise(
        " ", texts.fill_null("").cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    characters = _build_normalization_table().take(code_points)
    features_by_length = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + characters[offset:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        features_by_length.append(hashes * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS)
    bounds = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    letter_mask = np.maximum.reduceat(characters, bounds[:-1]) > _NO_LETTER
    for start, end, has_letter in zip(
        bounds.tolist(), bounds[1:].tolist(), letter_mask
    ):
        ngrams = np.concatenate(
            [
                features[start : end - offset]
                for offset, features in enumerate(features_by_length)
            ]
        )
        ngrams.sort()
        run_starts = np.flatnonzero(run_start_mask(ngrams))
        counts = np.append(run_starts[1:], len(ngrams)) - run_starts
        weights = np.log(counts, dtype=np.float32) + 1
        yield ngrams[run_starts].astype(np.int32), weights, (
            end - start - 2 if has_letter else 0
        )


def _extract_block_ngrams(texts: pa.Array) -> pa.RecordBatch:
    features, weights, lengths = zip(*_extract_ngrams(texts))
    return pa.record_batch(
        {"features": features, "weights": pack_arrays(weights), "length": lengths}
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)


def _cluster_language(rows: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initializing clusters by text length."""
    rows = rows.sort_by([("length", "ascending"), ("weights", "ascending")])
    features = [feature_list.values.to_numpy() for feature_list in rows["features"]]
    weights = unpack_arrays(rows["weights"], np.float32)
    vectors = [
        (indices, _l2_normalize(tf * idf[indices]))
        for indices, tf in zip(features, weights, strict=True)
    ]
    clusters = np.arange(len(vectors)) * n_centroids // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_centroids, N_FEATURES), np.float32)
        for cluster, (indices, values) in zip(clusters, vectors, strict=True):
            sums[cluster, indices] += values
        centroids = [_l2_normalize(total) for total in sums if total.any()]
        centroid_matrix = np.column_stack(centroids)
        similarities = np.array(
            [
                values @ centroid_matrix.take(indices, axis=0)
                for indices, values in vectors
            ]
        )
        if np.array_equal(clusters, nearest := similarities.argmax(axis=1)):
            break
        clusters = nearest
    noise = np.median(
        rows["length"].to_numpy() * (similarities.max(axis=1).clip(max=1) ** -2.0 - 1)
    )
    metadata = {"lang": rows["lang"][0].as_py(), "noise": float(noise)}
    return pa.Table.from_pylist(
        [{**metadata, "centroid": centroid.tobytes()} for centroid in centroids]
    )

"""Language identification by the nearest centroid of TF-IDF character n-gram vectors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.llm import arrays
from greensward.llm.tables import sample_per_group, deduplicate_by_key, sanitize_text
from greensward.runtime import save_and_reload

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 128 << 10
_TOLERANCE = 1e-4


class _NgramCounts(NamedTuple):
    """Hashed n-gram counts, flattened across texts, with the number of features in each text."""

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.sizes), np.float32)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, arrays.sizes_to_offsets(self.sizes)[:-1][non_empty]
        )
        return totals

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear TF-IDF weights, L2-normalized per text."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf.take(self.features)
        return weights / np.repeat(np.sqrt(self.sums(weights * weights)), self.sizes)

    def cosines(self, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per text and one column per centroid."""
        return np.column_stack(
            [
                self.sums(weights * centroid.take(self.features))
                for centroid in centroids
            ]
        )

    @property
    def bands(self) -> np.ndarray:
        """The size band of each text: the log2 of its distinct n-gram count, rounded down."""
        return np.log2(np.maximum(self.sizes, 1)).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with L2-normalized ``centroids`` and the language of each.

    ``typical`` holds the median cosine similarity of the training texts for each centroid's
    language and each size band. Short texts are farther from every centroid, so a single rejection
    threshold would not work.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    typical: np.ndarray

    def identify(self, text: str | Column, min_score_ratio: float = 0.4) -> Column:
        """Predict each text's language as a struct of ``lang``, ``score`` and ``rejected``.

        ``lang`` is the nearest centroid's language and ``score`` is the cosine similarity to it. A
        text is ``rejected`` if it scores below ``min_score_ratio`` times the ``typical`` value.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model
        with no languages also labels all other texts ``und``, but does not reject them.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            slices = arrays.slice_by_text_bytes(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [self._verdicts(texts[rows], min_score_ratio) for rows in slices]
            )

        schema = "lang string, score double, rejected boolean"
        return F.arrow_udf(identify_batch, schema)(sanitize_text(text))

    def _verdicts(self, texts: pa.Array, min_score_ratio: float) -> pa.StructArray:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        rejected = ~has_letters
        if self.languages:
            ngrams = _count_ngrams(texts)
            cosines = ngrams.cosines(ngrams.unit_weights(self.idf), self.centroids)
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).astype(float)
            rejected |= scores < min_score_ratio * self.typical[nearest, ngrams.bands]
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = {
            "lang": labels.take(np.where(has_letters, nearest, len(self.languages))),
            "score": np.where(has_letters, np.minimum(scores, 1), 0),
            "rejected": rejected,
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, rows_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Training uses the full texts of a sample, selected by ID hash and bounded by
    ``rows_per_language`` times the number of languages. Spherical k-means fits up to
    ``centroids_per_language`` centroids per language to cover different scripts or styles. IDs
    follow the package conventions. If there are no usable rows, the model has no languages.
    """
    labelled = (
        deduplicate_by_key(docs.select("doc_id", "text", "lang"))
        .select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), "lang"
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    )
    sampled_ids = sample_per_group(labelled, "lang", rows_per_language)
    sample = save_and_reload(
        labelled.join(sampled_ids, "doc_id", "left_semi").mapInArrow(
            _with_ngrams,
            "doc_id long, lang string, features array<int>, counts array<int>",
        )
    )
    feature_counts = (
        sample.select(F.explode("features").alias("feature")).groupBy("feature").count()
    )
    counts_table = feature_counts.toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[counts_table["feature"].to_numpy()] = counts_table["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freqs))).astype(np.float32)

    fit_centroids = partial(_cluster_language, idf, centroids_per_language)
    centroids_df = sample.groupBy("lang").applyInArrow(
        lambda texts: fit_centroids(texts),
        "lang string, number long, centroid array<float>, typical array<double>",
    )
    rows = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    return LanguageModel(
        idf,
        tuple(rows["lang"].to_pylist()),
        pc.list_flatten(rows["centroid"]).to_numpy().reshape(-1, _NUM_FEATURES),
        pc.list_flatten(rows["typical"]).to_numpy().reshape(-1, _FEATURE_BITS + 1),
    )


def _cluster_language(idf: np.ndarray, most: int, texts: pa.Table) -> pa.Table:
    """Run spherical k-means from evenly spaced seed texts until the mean similarity converges."""
    texts = texts.sort_by("doc_id")
    features = texts["features"].combine_chunks()
    counts = texts["counts"].combine_chunks()
    sizes = arrays.list_lengths(features)
    ngrams = _NgramCounts(
        features.flatten().to_numpy(), counts.flatten().to_numpy(), sizes
    )
    weights = ngrams.unit_weights(idf)
    seeds = np.unique(np.linspace(0, len(texts) - 1, most).astype(int))
    clusters, prev_mean_score = np.full(len(texts), -1), -1.0
    clusters[seeds] = np.arange(len(seeds))
    while True:
        masks = (
            np.repeat(clusters == cluster, sizes)
            for cluster in np.unique(clusters[clusters >= 0])
        )
        sums = np.array(
            [np.bincount(ngrams.features[m], weights[m], _NUM_FEATURES) for m in masks]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = ngrams.cosines(weights, centroids)
        clusters, scores = cosines.argmax(axis=1), cosines.max(axis=1)
        if not scores.mean() > prev_mean_score + _TOLERANCE:
            break
        prev_mean_score = scores.mean()
    return pa.table(
        {
            "lang": pa.repeat(texts["lang"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
            "typical": [_compute_median_cosines(ngrams.bands, scores)] * len(centroids),
        }
    )


def _compute_median_cosines(bands: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the median score per size band, capped so it never exceeds that of a larger band.

    Below the smallest observed band, scores are scaled by the square root of the n-gram count.
    """
    observed_bands = np.unique(bands)
    all_bands = np.arange(_FEATURE_BITS + 1)
    medians = np.interp(
        all_bands,
        observed_bands,
        [np.median(scores[bands == band]) for band in observed_bands],
    )
    scaled_medians = medians * np.sqrt(
        2.0 ** np.minimum(all_bands - observed_bands[0], 0)
    )
    return np.minimum.accumulate(scaled_medians[::-1])[::-1].copy()


def _with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        ngrams = _count_ngrams(batch["text"])
        result = batch.select(["doc_id", "lang"])
        for name, values in (("features", ngrams.features), ("counts", ngrams.counts)):
            lists = arrays.as_lists(values.astype(np.int32), ngrams.sizes)
            result = result.append_column(name, lists)
        yield result


def _count_ngrams(texts: pa.Array) -> _NgramCounts:
    """Count the character 1-, 2- and 3-grams of each lowercased, space-padded word."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    joined = arrays.utf8_bytes(padded)[0].tobytes().decode()
    code_points = _replace_non_letters(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes, pc.utf8_length(padded).to_numpy())
    is_letter = code_points != ord(" ")
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift, in_word in enumerate(
        [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    ):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        keys.append((key_prefixes[shift:] | hashes >> 32 - _FEATURE_BITS)[in_word])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    sizes = np.bincount(unique_keys >> _FEATURE_BITS, minlength=len(texts))
    return _NgramCounts(
        (unique_keys & _NUM_FEATURES - 1).astype(np.intp), counts, sizes
    )


def _replace_non_letters(code_points: np.ndarray) -> np.ndarray:
    """Replace all code points except letters and combining marks with spaces."""
    observed = np.flatnonzero(np.bincount(code_points))
    letters = [
        code for code in observed.tolist() if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup = np.full(observed.max(initial=0) + 1, ord(" "), np.uint32)
    lookup[letters] = letters
    return lookup.take(code_points)

"""Language identification with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character 1- to 3-grams. The model is trained with
follow-the-regularised-leader and elastic-net penalties (FTRL-Proximal; McMahan et al., 2013),
whose L1 term leaves most weights exactly zero. Temperature scaling, fitted on held-out texts, then
converts the margins into calibrated probabilities (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.arrays import (
    to_list_array,
    to_code_points,
    from_list_array,
    letter_lookup_table,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from hoopline.llm.frames import add_text_columns, sum_vectors, sanitized_text
from hoopline.llm.optimize import log_softmax

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS, _LONGEST_GRAM = 18, 3
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(1 / 16, 16, 65)
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: learning rate schedule, L1 and L2 penalties, and epochs."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 1.0
    epochs: int = 3
    seed: int = 0

    def fit(
        self, vectors: _SparseVectors, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Train on each example once per epoch and return the feature-by-class weight matrix."""
        linear = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)):
                row_slice = slice(*vectors.offsets[row : row + 2])
                features = vectors.features[row_slice]
                values = vectors.values[row_slice]
                old_sq_sum = grad_sq_sum[features]
                weights = self._weights(linear[features], old_sq_sum)
                errors = np.exp(log_softmax(values @ weights))
                errors[labels[row]] -= 1
                gradient = np.outer(values, errors)
                grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
                linear[features] += (
                    gradient
                    - weights * (new_sq_sum**0.5 - old_sq_sum**0.5) / self.alpha
                )
        return self._weights(linear, grad_sq_sum)

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + grad_sq_sum**0.5) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse vectors in CSR layout: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _ngram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's hash buckets for n-grams with a letter, treating non-letters as spaces."""
    padding = " " * (_LONGEST_GRAM - 1)
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), padding, "")
    code_points, offsets = to_code_points(pc.utf8_lower(padded))
    is_letter = letter_lookup_table()[code_points]
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    hashes = np.zeros(len(code_points), np.uint32)
    has_letter = np.zeros(len(code_points), bool)
    buckets = np.empty((_LONGEST_GRAM, len(code_points)), np.uint32)
    is_valid = np.empty(buckets.shape, bool)
    for shift in range(_LONGEST_GRAM):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + np.roll(code_points, -shift)
        ) * _HASH_MULTIPLIER
        has_letter |= np.roll(is_letter, -shift)
        buckets[shift], is_valid[shift] = (
            hashes >> np.uint32(32 - _BUCKET_BITS),
            has_letter,
        )
    for start, stop in pairwise(offsets.tolist()):
        text_slice = slice(start, stop - len(padding))
        yield buckets[:, text_slice][is_valid[:, text_slice]]


def _term_counts(texts: pa.Array) -> _SparseVectors:
    features, counts = [], []
    for buckets in _ngram_buckets(texts):
        buckets.sort()
        starts = run_starts(buckets)
        features.append(buckets[starts])
        counts.append(np.diff(starts, append=len(buckets)))
    offsets = lengths_to_offsets([len(row_features) for row_features in features])
    return _SparseVectors(
        np.concatenate(features).view(np.int32), np.concatenate(counts), offsets
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    term_counts = _term_counts(texts)
    row_indices = offsets_to_row_indices(term_counts.offsets)
    values = (1 + np.log(term_counts.values)) * idf[term_counts.features]
    values /= np.sqrt(np.bincount(row_indices, values**2, len(texts)))[row_indices]
    return replace(term_counts, values=values.astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose ``weights`` have one column per language and one row per active feature.

    ``features`` lists the active features. The weights are fitted on a class-balanced sample;
    ``log_priors`` correct for the actual frequency of each language.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated score per language and whether it contains a letter."""
        vectors = _tf_idf(texts, self.idf)
        bucket_to_row = np.full(_NUM_BUCKETS, -1)
        bucket_to_row[self.features] = np.arange(len(self.features))
        active_indices = np.flatnonzero(bucket_to_row[vectors.features] >= 0)
        weight_rows = bucket_to_row[vectors.features[active_indices]]
        values = vectors.values[active_indices]
        bounds = pairwise(np.searchsorted(active_indices, vectors.offsets).tolist())
        margins = [
            values[start:stop] @ self.weights[weight_rows[start:stop]]
            for start, stop in bounds
        ]
        return np.array(margins, np.float64), np.diff(vectors.offsets) > 0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability."""
        class_names = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return class_names.take(np.zeros(len(texts), int)), np.zeros(len(texts))
        margins, has_letter = self.margins(texts)
        probabilities = np.exp(
            log_softmax(margins / self.temperature + self.log_priors)
        )
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        return class_names.take(predictions), probabilities.max(axis=1) * has_letter


def fit_language_model(
    labelled: DataFrame, max_examples: int = 8_000, ftrl: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``labelled``, skipping rows with null ``lang``.

    Document frequencies are computed over all remaining rows. A fifth of the distinct texts is held
    out and used in full to fit the temperature. The weights are fitted on at most ``max_examples``
    of the rest, sampled by hash and balanced across languages as far as possible. A language's only
    text is never held out. Empty input gives a model with no languages.
    """
    rows = labelled.select(sanitized_text(), F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    rows = rows.withColumn("draw", F.xxhash64("text"))
    stats = rows.groupBy("lang").agg(F.count_distinct("draw"), F.min("draw"))
    stats = sorted(map(tuple, stats.take(MAX_LANGUAGES + 1)))
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_counts = {language: count for language, count, _ in stats}
    if not language_counts:
        return LanguageModel(
            (), np.ones(_NUM_BUCKETS), np.empty(0, int), np.empty((0, 0)), np.empty(0)
        )

    rows = rows.withColumn(
        "label", F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1
    )
    text_count = F.lit(list(language_counts.values()))[F.col("label")]
    min_hash = F.lit([text_hash for _, _, text_hash in stats])[F.col("label")]
    # Estimate each text's rank within its language when ordered by hash.
    rank = (F.col("draw").cast("double") - min_hash) / 2.0**64 * text_count
    is_holdout = (F.col("draw") % _CALIBRATION_FOLDS == 0) & (F.col("draw") != min_hash)
    sample = (
        rows.filter(~is_holdout & (rank < max_examples / len(language_counts)))
        .distinct()
        .select("text", "label", rank.alias("rank"))
    )
    model = _fit_weights(
        sample, max_examples, language_counts, _compute_idf(rows), ftrl
    )
    return replace(model, temperature=_fit_temperature(rows.filter(is_holdout), model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, classifying each full text independently.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Existing columns with these names are
    replaced, and empty input gives empty output.
    """
    return add_text_columns(
        docs, model.predict, {"lang_pred": "string", "score": "double"}
    )


def _compute_idf(rows: DataFrame) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        doc_frequencies = np.bincount(
            _term_counts(batch["text"]).features, minlength=_NUM_BUCKETS
        )
        return np.append(doc_frequencies, len(batch))

    counts = sum_vectors(rows, count_documents, _NUM_BUCKETS + 1)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_weights(
    sample: DataFrame,
    max_examples: int,
    language_counts: dict[str, int],
    idf: np.ndarray,
    ftrl: FtrlConfig,
) -> LanguageModel:
    """Fit on ``sample``; ``language_counts`` holds each language's total distinct text count."""

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        vectors = _tf_idf(texts, idf)
        return [
            to_list_array(flat, vectors.offsets)
            for flat in (vectors.features, vectors.values)
        ]

    examples = add_text_columns(
        sample, vectorize, {"features": "array<int>", "values": "array<float>"}
    )
    examples = (
        examples.drop("text").orderBy("rank", "label").limit(max_examples).toArrow()
    )
    buckets, offsets = from_list_array(examples["features"].combine_chunks())
    values, _ = from_list_array(examples["values"].combine_chunks())
    is_seen = np.bincount(buckets, minlength=_NUM_BUCKETS) > 0
    seen_buckets = np.flatnonzero(is_seen)
    features = (np.cumsum(is_seen, dtype=np.int32) - 1)[buckets]
    labels = examples["label"].to_numpy()
    shape = (len(seen_buckets), len(language_counts))
    weights = ftrl.fit(_SparseVectors(features, values, offsets), labels, shape)
    is_active = weights.any(axis=1)
    sample_counts = np.bincount(labels, minlength=len(language_counts)).clip(1)
    log_priors = np.log(list(language_counts.values()) / sample_counts)
    return LanguageModel(
        tuple(language_counts),
        idf,
        seen_buckets[is_active],
        weights[is_active],
        log_priors,
    )


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on ``holdout``, with a small bias towards 1."""

    def compute_losses(batch: pa.RecordBatch) -> np.ndarray:
        margins, has_letter = model.margins(batch["text"])
        label_indices = (
            np.flatnonzero(has_letter),
            batch["label"].to_numpy()[has_letter],
        )
        scaled_logits = (
            margins / temperature + model.log_priors for temperature in _TEMPERATURES
        )
        return np.array(
            [-log_softmax(logits)[label_indices].sum() for logits in scaled_logits]
        )

    total_losses = sum_vectors(holdout, compute_losses, len(_TEMPERATURES), "label")
    return float(
        _TEMPERATURES[np.argmin(total_losses + 0.1 * np.log(_TEMPERATURES) ** 2)]
    )

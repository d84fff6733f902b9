"""Toxicity scoring that first reverses the obfuscation used to evade word lists.

A character model is fitted on the whole corpus and used to deobfuscate each text
(``deobfuscation``). The result is scored by logistic regression on log-scaled feature counts. The
features (``cues``) are words and word prefixes overrepresented in texts labelled toxic. Weights are
non-negative and a text takes its maximum passage score, so benign text can neither dilute toxic
content nor accumulate into a false positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_slices,
)
from hoopline.llm.deobfuscation import NUM_NGRAMS, Deobfuscator, count_ngrams
from hoopline.llm.frames import (
    add_text_columns,
    map_batches,
    stored_steps,
    sum_vectors,
    sanitized_text,
)
from hoopline.llm.optimize import Adam, sigmoid

THRESHOLD = 0.5
PASSAGE_WORDS = 1024

_STEM_LENGTHS = (4, 5, 7)
# Feature selection thresholds: the toxic-to-clean rate ratio, and the G statistic for p = 0.01.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 8, 6.6
# The L2 penalty is divided by the squared G statistic, so that rare words from a mislabelled
# text keep small weights.
_L1_PENALTY = 0.01
_L2_PENALTY = 100.0
_FIT_STEPS = 300


def _extract_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their ``*``-terminated stems; a stem is null if the word is too short."""
    lengths, stems = pc.utf8_length(vocabulary), []
    for length in _STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        stems.append(pc.if_else(pc.greater_equal(lengths, length), stem, None))
    return [vocabulary, *stems]


class _FeatureCounts(NamedTuple):
    """Sparse counts of distinct (text, feature) pairs, in ascending pair order."""

    rows: np.ndarray
    cues: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, vocab_feature_ids: list[pa.Array]
    ) -> _FeatureCounts:
        """Count features per text, given the feature ids of each vocabulary word."""
        row_indices = offsets_to_row_indices(words.offsets)
        pairs = []
        for ids in vocab_feature_ids:
            feature_ids = ids.fill_null(-1).to_numpy()[words.codes]
            pairs.append(
                row_indices[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
            )
        unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return cls(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts)

    def values(self) -> np.ndarray:
        return np.log2(1 + self.counts)


def _match_features(words: TokenizedTexts, features: pa.Array) -> _FeatureCounts:
    feature_ids = [
        pc.index_in(group, value_set=features)
        for group in _extract_features(words.vocabulary)
    ]
    return _FeatureCounts.of(words, feature_ids)


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator plus the features, log-odds weights and bias of a logistic regression."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = TokenizedTexts.of(self.deobfuscator.restore(texts))
        num_passages = np.diff(words.offsets) // PASSAGE_WORDS + 1
        starts = np.repeat(
            words.offsets[:-1], num_passages
        ) + PASSAGE_WORDS * concat_ranges(0, num_passages)
        matches = _match_features(
            replace(words, offsets=np.append(starts, len(words.codes))), self.cues
        )
        margins = np.bincount(
            matches.rows, self.weights[matches.cues] * matches.values(), len(starts)
        )
        return sigmoid(
            self.bias
            + np.maximum.reduceat(margins, lengths_to_offsets(num_passages)[:-1])
        )


def fit_deobfuscator(corpus: DataFrame) -> Deobfuscator:
    """Fit the character n-gram model on the full text of every document in ``corpus``."""
    return Deobfuscator(
        sum_vectors(corpus, lambda batch: count_ngrams(batch["text"]), NUM_NGRAMS)
    )


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add ``restored``: the deobfuscated, lowercase, space-delimited words. Null counts as empty."""
    return add_text_columns(
        docs, lambda texts: [deobfuscator.restore(texts)], {"restored": "string"}
    )


def fit_toxicity_model(
    corpus: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the texts of ``corpus`` and on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The classifier is trained on at most ``max_examples`` labelled ids, sampled by hash; only this
    sample is broadcast. Identical texts are deduplicated and count as toxic if any copy is labelled
    toxic. Labels with a null id or value are ignored. Without toxic examples, no text reaches the
    threshold.
    """
    deobfuscator = fit_deobfuscator(corpus)
    sampled_labels = (
        labels.selectExpr("doc_id", "CAST(toxic AS INT) = 1 AS is_toxic")
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "is_toxic")
        .limit(max_examples)
    )
    examples = (
        corpus.select("doc_id", sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*named_columns(is_toxic="max(is_toxic)"))
    )
    with stored_steps(corpus.sparkSession) as materialize:
        deobfuscated = deobfuscate_texts(examples, deobfuscator)
        examples = materialize(deobfuscated.selectExpr("restored AS text", "is_toxic"))
        selected = _select_features(examples, max_features)
        features = selected["cue"].combine_chunks()

        def vectorize(texts: pa.Array) -> list[pa.Array]:
            matches = _match_features(
                TokenizedTexts.of(texts.cast(pa.string())), features
            )
            offsets = np.searchsorted(matches.rows, range(len(texts) + 1))
            return [
                to_list_array(matches.cues, offsets),
                to_list_array(matches.values(), offsets),
            ]

        columns = {"cues": "array<long>", "values": "array<double>"}
        vector_counts = (
            add_text_columns(examples, vectorize, columns)
            .groupBy(*columns, "is_toxic")
            .count()
        )
        weights_and_bias = _fit_weights(
            vector_counts.toArrow(), selected["evidence"].to_numpy()
        )
    return ToxicityModel(deobfuscator, features, *weights_and_bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Each row is scored independently on its full text. Null or empty text scores the same as text
    with no matching features. Existing columns with these names are replaced, and empty input
    produces empty output.
    """

    def predict(texts: pa.Array) -> list[np.ndarray]:
        scores = model.score(texts)
        return [scores, (scores >= THRESHOLD).astype(np.int32)]

    return add_text_columns(docs, predict, {"score": "double", "predicted": "int"})


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = TokenizedTexts.of(batch["text"][row_slice].cast(pa.string()))
            encoded_chunks = pc.dictionary_encode(
                pa.chunked_array(_extract_features(words.vocabulary))
            ).chunks
            if encoded_chunks:
                rows, feature_ids, _ = _FeatureCounts.of(
                    words, [chunk.indices for chunk in encoded_chunks]
                )
                is_toxic = batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False)[
                    rows
                ]
                feature_names = encoded_chunks[0].dictionary
                yield pa.record_batch(
                    {
                        "cue": feature_names,
                        "toxic": np.bincount(
                            feature_ids[is_toxic], minlength=len(feature_names)
                        ),
                        "clean": np.bincount(
                            feature_ids[~is_toxic], minlength=len(feature_names)
                        ),
                    }
                )


def _select_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Select features (``cue``) overrepresented in toxic texts, by G statistic (``evidence``)."""
    totals = examples.selectExpr("count_if(is_toxic) + 1", "count_if(NOT is_toxic) + 1")
    num_toxic, num_clean = totals.first()

    def build_g_term(count_col: str, class_size: int) -> str:
        expected = f"(toxic + clean) * {class_size / (num_toxic + num_clean)}D"
        return f"IF({count_col} = 0, 0, {count_col} * ln({count_col} / ({expected})))"

    g_statistic = (
        f"2 * ({build_g_term('toxic', num_toxic)} + {build_g_term('clean', num_clean)})"
    )
    selected = (
        map_batches(examples, _count_features, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(*named_columns(toxic="sum(toxic)", clean="sum(clean)"))
        .withColumn("evidence", F.expr(g_statistic))
        .filter(f"toxic / {num_toxic} >= {_MIN_RATE_RATIO} * clean / {num_clean}")
        .filter(f"evidence >= {_MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_features)
    )
    return selected.toArrow()


def _fit_weights(
    vector_counts: pa.Table, g_statistics: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit regularised logistic regression to count-weighted vectors by projected gradient descent."""
    feature_ids, offsets = from_list_array(vector_counts["cues"].combine_chunks())
    values, _ = from_list_array(vector_counts["values"].combine_chunks())
    rows = offsets_to_row_indices(offsets)
    l2_penalties = _L2_PENALTY / g_statistics**2
    counts = vector_counts["count"].to_numpy()
    is_toxic = vector_counts["is_toxic"].to_numpy()
    weights, bias = np.zeros(len(g_statistics)), 0.0
    weight_optimizer, bias_optimizer = Adam(), Adam()
    for learning_rate in np.linspace(0.3, 0.01, _FIT_STEPS):
        margins = bias + np.bincount(rows, weights[feature_ids] * values, len(counts))
        errors = counts * (sigmoid(margins) - is_toxic)
        gradient = np.bincount(feature_ids, errors[rows] * values, len(weights))
        gradient = gradient + _L1_PENALTY + l2_penalties * weights
        weights = np.maximum(
            weights - weight_optimizer.step(gradient, learning_rate), 0
        )
        # Pseudo-counts of featureless texts (1 clean, 0.1 toxic) keep the bias finite.
        bias -= bias_optimizer.step(
            errors.sum() + 1.1 * sigmoid(bias) - 0.1, learning_rate
        )
    return weights, float(bias)

"""A character-level CNN in NumPy that classifies a text span using its surrounding context.

A *window* has three segments: the left context, a chunk of the span, and the right context. Each
character's embedding also encodes whether it is inside the span. One convolution with ReLU follows.
Its channels are max-pooled over each segment and mean-pooled over the span, and a hidden layer maps
the pooled features to a single logit (the margin). Longer spans get one window per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hoopline.llm.arrays import lengths_to_offsets
from hoopline.llm.optimize import Adam, sigmoid

BEFORE, PIECE, AFTER = 24, 48, 8

_WINDOW_WIDTH = BEFORE + PIECE + AFTER
_WINDOW_SLICES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + PIECE),
    slice(BEFORE + PIECE, _WINDOW_WIDTH),
)
_PAD, _CHARACTERS = "\0", 128
_EMBEDDING = 12
_KERNEL = 5
_CHANNELS = 32
_HIDDEN = 32
_BATCH, _SCORING_BATCH = 64, 512


class Span(NamedTuple):
    """The substring ``text[start:end]``."""

    text: str
    start: int
    end: int


def windows(spans: Sequence[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes of all windows and the offsets that group them by span."""
    rows, window_counts = [], []
    for text, start, end in spans:
        left_context = text[max(start - BEFORE, 0) : start].rjust(BEFORE, _PAD)
        right_context = text[end : end + AFTER].ljust(AFTER, _PAD)
        # The last chunk overlaps the previous one to avoid a short trailing chunk.
        chunk_starts = [*range(start, end - PIECE, PIECE), max(start, end - PIECE)]
        chunks = (
            text[chunk_start : min(chunk_start + PIECE, end)]
            for chunk_start in chunk_starts
        )
        rows += (
            left_context + chunk.ljust(PIECE, _PAD) + right_context for chunk in chunks
        )
        window_counts.append(len(chunk_starts))
    code_points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32).reshape(
        -1, _WINDOW_WIDTH
    )
    return np.minimum(code_points, _CHARACTERS - 1).astype(
        np.uint8
    ), lengths_to_offsets(window_counts)


class _Activations(NamedTuple):
    """Forward pass values cached for backpropagation."""

    symbols: np.ndarray
    patches: np.ndarray
    channels: np.ndarray
    span_share: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    margins: np.ndarray


class CharNetwork:
    """A character-level CNN with its ``parameters`` and forward and backward passes."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)

        def init_weights(*shape: int, std: float | None = None) -> np.ndarray:
            return self._random.normal(0, std or (2 / shape[0]) ** 0.5, shape).astype(
                np.float32
            )

        # Give characters of the same class similar initial embeddings, since a small training set
        # is not enough to learn that similarity.
        characters = map(chr, range(_CHARACTERS))
        char_classes = [
            (char.isdigit(), char.isupper(), char.islower()) for char in characters
        ]
        embedding = init_weights(2, _CHARACTERS, _EMBEDDING, std=0.3)
        embedding[:, :, :3] += char_classes
        embedding[1, :, 3] += 1
        self.parameters = {
            "embedding": embedding.reshape(-1, _EMBEDDING),
            "kernel": init_weights(_KERNEL * _EMBEDDING, _CHANNELS),
            "kernel_bias": np.zeros(_CHANNELS, np.float32),
            "dense": init_weights(4 * _CHANNELS, _HIDDEN),
            "dense_bias": np.zeros(_HIDDEN, np.float32),
            "output": init_weights(_HIDDEN, std=0.05),
            "output_bias": np.zeros(1, np.float32),
        }

    def margins(self, spans: Sequence[Span]) -> np.ndarray:
        """Return the maximum logit over each span's windows."""
        codes, offsets = windows(spans)
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), _SCORING_BATCH):
            batch_slice = slice(start, start + _SCORING_BATCH)
            logits[batch_slice] = self._forward(codes[batch_slice]).margins
        return np.maximum.reduceat(logits, offsets[:-1])

    def fit(self, spans: Sequence[Span], labels: np.ndarray, steps: int) -> None:
        """Minimize log loss with Adam. Each step samples a mini-batch of spans, one window each."""
        codes, offsets = windows(spans)
        optimizers = {name: Adam() for name in self.parameters}
        for learning_rate in np.linspace(0.01, 0.0005, steps).tolist():
            span_indices = self._random.integers(len(spans), size=_BATCH)
            batch = codes[
                self._random.integers(offsets[span_indices], offsets[span_indices + 1])
            ]
            for name, gradient in self.gradients(batch, labels[span_indices]).items():
                self.parameters[name] -= optimizers[name].step(gradient, learning_rate)

    def loss(self, codes: np.ndarray, labels: np.ndarray) -> float:
        """Return the mean log loss over a batch of windows."""
        margins = self._forward(codes).margins
        return float(np.mean(np.logaddexp(0, margins) - labels * margins))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of ``loss`` with respect to each parameter."""
        weights = self.parameters
        cache = self._forward(codes)
        grad_margin = ((sigmoid(cache.margins) - labels) / len(codes)).astype(
            cache.margins.dtype
        )
        grad_hidden = np.outer(grad_margin, weights["output"]) * (cache.hidden > 0)
        grad_pooled = (grad_hidden @ weights["dense"].T).reshape(
            len(codes), 4, _CHANNELS
        )

        grad_channels = cache.span_share[:, :, None] * grad_pooled[:, None, 3]
        rows, channels = np.ogrid[: len(codes), :_CHANNELS]
        for i, segment in enumerate(_WINDOW_SLICES):
            max_positions = segment.start + cache.channels[:, segment].argmax(axis=1)
            grad_channels[rows, max_positions, channels] += grad_pooled[:, i]
        grad_channels = (grad_channels * (cache.channels > 0)).reshape(-1, _CHANNELS)

        grad_patches = (grad_channels @ weights["kernel"].T).reshape(
            -1, _WINDOW_WIDTH, _KERNEL, _EMBEDDING
        )
        grad_symbols = np.zeros((*cache.symbols.shape, _EMBEDDING), grad_patches.dtype)
        for shift in range(_KERNEL):
            grad_symbols[:, shift : shift + _WINDOW_WIDTH] += grad_patches[:, :, shift]
        flat_indices = cache.symbols[..., None] * _EMBEDDING + np.arange(_EMBEDDING)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_symbols.ravel(), weights["embedding"].size
        )
        return {
            "embedding": grad_embedding.reshape(-1, _EMBEDDING),
            "kernel": cache.patches.T @ grad_channels,
            "kernel_bias": grad_channels.sum(axis=0),
            "dense": cache.pooled.T @ grad_hidden,
            "dense_bias": grad_hidden.sum(axis=0),
            "output": cache.hidden.T @ grad_margin,
            "output_bias": grad_margin.sum(keepdims=True),
        }

    def _forward(self, codes: np.ndarray) -> _Activations:
        weights = self.parameters
        in_span = np.zeros(codes.shape, bool)
        in_span[:, _WINDOW_SLICES[1]] = codes[:, _WINDOW_SLICES[1]] > 0
        symbols = np.pad(
            codes + _CHARACTERS * in_span, [(0, 0), (_KERNEL // 2, _KERNEL // 2)]
        )
        receptive_fields = np.lib.stride_tricks.sliding_window_view(
            symbols, _KERNEL, axis=1
        )
        patches = (
            weights["embedding"]
            .take(receptive_fields, axis=0)
            .reshape(-1, _KERNEL * _EMBEDDING)
        )
        channels = np.maximum(patches @ weights["kernel"] + weights["kernel_bias"], 0)
        channels = channels.reshape(len(codes), _WINDOW_WIDTH, _CHANNELS)

        span_weights = (in_span / in_span.sum(axis=1, keepdims=True).clip(1)).astype(
            channels.dtype
        )
        max_pooled = [channels[:, segment].max(axis=1) for segment in _WINDOW_SLICES]
        pooled = np.hstack([*max_pooled, (span_weights[:, None] @ channels)[:, 0]])
        hidden = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)
        margins = hidden @ weights["output"] + weights["output_bias"]
        return _Activations(
            symbols, patches, channels, span_weights, pooled, hidden, margins
        )

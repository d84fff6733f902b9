"""Loss functions and calibration bins for a predicted probability and a 0/1 label."""

from __future__ import annotations

# Keeps the log loss finite when the true class is given zero probability.
PROBABILITY_EPSILON = 1e-15
# The first bin includes 0, so its label uses a lower edge just below 0.
FIRST_BIN_LABEL_EDGE = -0.001


def squared_error(probability: str, label: str) -> str:
    return f"(({probability} - {label}) * ({probability} - {label}))"


def log_loss(probability: str, label: str) -> str:
    true_class_probability = f"IF({label} = 1, {probability}, 1 - {probability})"
    return f"-ln(greatest({true_class_probability}, {PROBABILITY_EPSILON}))"


def _inner_edges(num_bins: int) -> list[float]:
    if num_bins < 1:
        raise ValueError(f"bins must be positive, not {num_bins}")
    return [index * (1 / num_bins) for index in range(1, num_bins)]


def bin_index(probability: str, num_bins: int) -> str:
    """Return the zero-based bin index, using equal-width, right-closed bins over [0, 1].

    Edges are compared one by one, since ``ceil(p * num_bins)`` misassigns values on a bin edge.
    """
    upper_edges = [*_inner_edges(num_bins), 1.0]
    cases = [
        f"WHEN {probability} <= {edge!r}D THEN {i}"
        for i, edge in enumerate(upper_edges)
    ]
    return f"CASE {' '.join(cases)} END"


def bin_label(index: str, num_bins: int) -> str:
    """Return a bin's interval label, such as ``(0.1, 0.2]``."""
    edges = [
        FIRST_BIN_LABEL_EDGE,
        *(round(edge, 3) for edge in _inner_edges(num_bins)),
        1.0,
    ]
    labels = [f"'({low}, {high}]'" for low, high in zip(edges, edges[1:])]
    return f"get(array({', '.join(labels)}), {index})"

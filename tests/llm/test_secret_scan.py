"""Tests for secret scanning rules, network and thresholds. All keys and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest
from hoopline.llm.char_network import CharNetwork, Span, windows
from tests.llm.support import documents, generate_text, collect_tuples

FINDING_COLUMNS = {
    "text": "string",
    "start": "int",
    "end": "int",
    "is_secret": "boolean",
}
HEX = "0123456789abcdef" * 2


def generate_findings(count, seed):
    """Generate labelled findings: random keys (secret unless after "build") and benign file names."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 70))
        )
        filename = generate_text(rng, 2).replace(" ", "_") + ".txt"
        marker, value = [
            ("pass: ", key),
            ("", key),
            ("build ", key),
            ("pass: ", filename),
        ][i % 4]
        prefix = f"{generate_text(rng, 4)} {marker}"
        text = f"{prefix}{value} {generate_text(rng, rng.randrange(3))}".rstrip()
        rows.append((text, len(prefix), len(prefix + value), i % 4 < 2))
    return rows


def test_gradients_match_finite_differences():
    network = CharNetwork()
    rng = np.random.default_rng(0)
    network.parameters = {
        name: value.astype(float) for name, value in network.parameters.items()
    }
    codes, _ = windows([Span(*row[:3]) for row in generate_findings(6, seed=0)])
    labels = np.arange(len(codes)) % 2
    for name, gradient in network.gradients(codes, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        losses = []
        for factor in (1, -2):
            network.parameters[name] += factor * delta
            losses.append(network.loss(codes, labels))
        network.parameters[name] += delta
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )

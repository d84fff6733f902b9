"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm import deobfuscation, queries
from hoopline.llm.deobfuscation import Deobfuscator, count_ngrams
from hoopline.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from hoopline.session import create_local_df
from tests.llm.support import (
    add_clashing_columns,
    documents,
    make_documents,
    generate_text,
    collect_tuples,
)

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["idiot", "stupid", "loser"]
SENTENCE = (
    "you are a stupid idiot and a silly loser, but the café looks good in all its blue "
)


@pytest.fixture(scope="module")
def deobfuscator():
    return Deobfuscator(count_ngrams(pa.array([SENTENCE * 50])))


def test_restores_obfuscated_words_and_preserves_plain_words(deobfuscator):
    cases = {
        "You 1d10t!": "you idiot",
        "5tup!d l0$3r": "stupid loser",
        "id*ot": "idiot",
        "idiooooot stuuupid sillllly": "idiot stupid silly",
        "iidiot": "idiot",
        "are a  s t u p i d  i d i o t.": "are a stupid idiot",
        "l.o.s.e.r i-d-1-o-t": "loser idiot",
        "b1ue a11": "blue all",
        "The CAFÉ looks good,but silly": "the café looks good but silly",
        "2026 ... ?": "",
        "": "",
    }
    assert dict(zip(cases, deobfuscator.restore(pa.array(cases)).to_pylist())) == cases
    assert deobfuscator.restore(pa.array(["", " "])).to_pylist() == ["", ""]


def test_viterbi_finds_minimum_cost_path(deobfuscator):
    def enumerate_paths(word):
        runs = [(char, min(len(list(run)), 3)) for char, run in groupby(word + "\n")]
        for arcs in product(
            *(deobfuscation._candidate_decodings(*run) for run in runs)
        ):
            decoded = "".join(
                replacement.replace("\0", char) * repeats
                for (char, _), (replacement, repeats, _) in zip(runs, arcs)
            )
            cost = sum(round(16 * arc[2]) for arc in arcs)
            for token in decoded.split():
                ngram = 0
                for letter in token + " ":
                    ngram = ngram % 32**3 * 32 + ord(letter) % 32
                    cost += int(deobfuscator._gram_cost[ngram])
            yield cost, " ".join(decoded.split())

    rng = random.Random(0)
    words = [
        "".join(rng.choices("idotsl1100$.", k=rng.randint(2, 6))) for _ in range(300)
    ]
    for word, restored in zip(words, deobfuscator.restore(pa.array(words)).to_pylist()):
        ranked_paths = sorted(enumerate_paths(word))
        assert (ranked_paths[0][0], restored) in ranked_paths


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)} {INSULTS[n % 3] * (n % 5 == 0)} {generate_text(rng, 9)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = add_clashing_columns(create_local_df(spark, labels, LABEL_COLUMNS))
    return fit_toxicity_model(
        add_clashing_columns(documents(spark, [*texts, None, ""])), labels
    )


def test_detects_obfuscated_insult_at_any_position(spark, model):
    long_text = generate_text(random.Random(2), 50_000)
    rows = [
        (1, "bake 1d10t"),
        (2, f"{long_text} s t u p i d"),
        (3, f"{'x.y-z' * 5000}.l0ser"),
        (4, long_text),
        (5, None),
        (6, ""),
        (6, ""),
        (None, "looooser"),
    ]
    docs_df = add_clashing_columns(make_documents(spark, rows))
    scored = collect_tuples(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[1] for row in scored] == [1, 1, 1, 0, 0, 0, 0, 1]
    assert all(
        0 < score < 1 and predicted == (score >= 0.5) for _, predicted, score in scored
    )

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "text", "score") == [
        (*row, "clutter") for row in rows[3:7]
    ]
    assert (
        deobfuscate_texts(docs_df, model.deobfuscator).first().restored == "bake idiot"
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a b", None], [(0, 0), (1, 0)])]
)
def test_predicts_non_toxic_without_positive_labels(spark, texts, labels):
    model = fit_toxicity_model(
        documents(spark, texts), create_local_df(spark, labels, LABEL_COLUMNS)
    )
    assert collect_tuples(
        score_toxicity(documents(spark, texts), model), "predicted"
    ) == [(0,)] * len(texts)
    assert 0 < model.score(pa.array(["idiot"]))[0] < 0.5


def test_holdout_recall_and_false_positive_rate(spark):
    # Smaller scale factors have too few labels to cover each language's insults even once.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_rows = scores_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in labelled_rows
    )
    held_out = [row for row in labelled_rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02

"""Test language identification on synthetic languages and held-out sample documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm import queries
from hoopline.llm.language_id import FtrlConfig, fit_language_model, identify_languages
from hoopline.session import create_local_df
from tests.llm.support import (
    add_clashing_columns,
    documents,
    make_documents,
    generate_text,
    collect_tuples,
)

SYLLABLES = {"aa": "ba ke lo mi", "bb": "ba ke tsch ün", "cc": "жи ва ло"}
COLUMNS = {"text": "string", "lang": "string"}


def generate_examples(count, noise=0.0, seed=0):
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    true_languages = rng.choices(languages, [6, 3, 1], k=count)
    return [
        (
            generate_text(rng, 12, SYLLABLES[lang]),
            rng.choice(languages) if rng.random() < noise else lang,
        )
        for lang in true_languages
    ]


def test_handles_edge_case_rows(spark):
    train_rows = [
        *generate_examples(200),
        ("αβγ δεζ", "dd"),
        (None, "aa"),
        ("", "bb"),
        ("qqq", None),
    ]
    model = fit_language_model(
        add_clashing_columns(create_local_df(spark, train_rows * 2, COLUMNS))
    )
    digit_prefixed_text = "1 " * 200_000 + "живало"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🏀"),
        (4, "LOMIBA"),
        (4, "LOMIBA"),
        (5, digit_prefixed_text),
    ]
    rows.append((None, "tschün"))
    result_df = identify_languages(
        add_clashing_columns(make_documents(spark, rows)), model
    )
    ids, languages, scores = zip(
        *collect_tuples(result_df, "doc_id", "lang_pred", "score")
    )
    assert model.languages == ("aa", "bb", "cc", "dd")
    assert ids == tuple(doc_id for doc_id, _ in rows)
    assert languages == ("und", "und", "und", "aa", "aa", "cc", "bb")
    assert scores[:3] == (0, 0, 0) and all(0.25 < score <= 1 for score in scores[3:])
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_l1_penalty_produces_sparser_model(spark):
    train_df = create_local_df(spark, generate_examples(200), COLUMNS).coalesce(2)
    configs = [FtrlConfig(alpha=2, beta=0.1, l1=l1, l2=0.01) for l1 in (0, 0.5)]
    dense_model, sparse_model = (
        fit_language_model(train_df, ftrl=config) for config in configs
    )
    assert 0 < len(sparse_model.features) < len(dense_model.features) / 2
    texts, languages = zip(*generate_examples(100, seed=1))
    assert sparse_model.predict(pa.array(texts))[0].to_pylist() == list(languages)


def test_scores_are_calibrated_with_noisy_labels(spark):
    train_df = create_local_df(
        spark, generate_examples(3000, noise=0.3), COLUMNS
    ).coalesce(2)
    model = fit_language_model(train_df, max_examples=900)
    texts, languages = zip(*generate_examples(2000, noise=0.3, seed=1))
    predicted, scores = model.predict(pa.array(texts))
    accuracy = np.mean(np.array(predicted) == languages)
    assert model.temperature != 1
    assert accuracy > 0.7 and scores.mean() == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize(
    ("labelled", "language"), [([], "und"), ([("1", "b"), (None, "a")], "a")]
)
def test_handles_empty_or_featureless_training_data(spark, labelled, language):
    model = fit_language_model(create_local_df(spark, labelled, COLUMNS))
    assert (
        identify_languages(documents(spark, ["word"]), model).first().lang_pred
        == language
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98

"""Test each corpus pipeline stage on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from hoopline.llm import definitions, queries
from tests.llm.support import collect_tuples
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def steps(spark, data_dir, tmp_path_factory):
    """Run the pipeline and return each stage's (input, output) DataFrames, keyed by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs = queries.read(spark, data_dir, "documents")
    stage_results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        stage_results[name] = docs, (docs := spark.read.parquet(str(output_dir / name)))
    return stage_results


def ids(df):
    return [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]


def query_reference_ids(data_dir, docs, reference_sql, condition):
    connection = connect_duckdb(data_dir)
    connection.register("documents", docs.toArrow())
    return sorted(
        row[0] for row in connection.sql(reference_sql).filter(condition).fetchall()
    )


def test_stages_preserve_schema_and_row_values(steps):
    for input_df, output_df in list(steps.values())[:-1]:
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) < set(input_df.collect())


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(spark, data_dir, steps):
    retained_ids = set(ids(steps["toxicity"][1]))
    labels = queries.read(spark, data_dir, "labels").collect()
    outcome_counts = Counter((row.toxic, row.doc_id in retained_ids) for row in labels)
    assert retained_ids == set(
        ids(queries.toxicity_scores(spark, data_dir).filter("predicted = 0"))
    )
    # About 10% of the documents labelled toxic contain no recognisable insult.
    assert outcome_counts[1, False] >= 0.85 * (
        outcome_counts[1, False] + outcome_counts[1, True]
    )
    assert outcome_counts[0, False] < 0.01 * outcome_counts[0, True]


def test_deduplication_keeps_one_document_per_group(data_dir, steps):
    input_df, output_df = steps["near_duplicates"]
    assert ids(output_df) == query_reference_ids(
        data_dir, input_df, definitions.NEAR_DUPLICATES_SQL, "doc_id = component_id"
    )


def test_decontamination_drops_contaminated_documents(data_dir, steps):
    input_df, output_df = steps["decontamination"]
    assert ids(output_df) == query_reference_ids(
        data_dir, input_df, definitions.BENCHMARK_OVERLAP_SQL, "NOT contaminated"
    )


def test_mixing_upsamples_documents_and_preserves_total_word_count(steps):
    input_words, output_words = Counter(), Counter()
    for word_counts, df in zip((input_words, output_words), steps["mixing"]):
        for row in df.collect():
            word_counts[row.source] += len(row.text.split())
    assert set(Counter(ids(steps["mixing"][1])).values()) in ({1, 2}, {1, 2, 3})
    assert output_words.total() == pytest.approx(input_words.total(), rel=0.02)
    min_weight_source, _, max_weight_source = sorted(input_words)[:3]
    assert output_words[max_weight_source] / output_words[
        min_weight_source
    ] == pytest.approx(3, rel=0.2)


def test_end_to_end_run_tokenizes_mixed_documents(spark, data_dir, steps):
    mixed_df, tokens_df = steps["token_ids"]
    columns = ("doc_id", "start", "n_tokens", "ids_crc32")
    assert ids(tokens_df) == ids(mixed_df)
    assert collect_tuples(
        corpus_pipeline.run(spark, data_dir), *columns
    ) == collect_tuples(tokens_df, *columns)

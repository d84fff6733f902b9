"""Pipeline that turns raw documents into a stream of token ids for training.

Each stage takes a session, the previous stage's output, and the directory that holds the label
and benchmark tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.llm import queries
from hoopline.llm.decontamination import drop_contaminated
from hoopline.llm.frames import stored_steps
from hoopline.llm.jaccard_join import drop_near_duplicates
from hoopline.llm.mixing import sample_whole_documents
from hoopline.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source's documents to reach its target."""
    return sample_whole_documents(docs, queries.plan_cyclic_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return queries.write_and_read_tokens(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet on shared storage."""
    *selection_stages, (_, final_stage) = PIPELINE_STAGES
    docs = queries.read(spark, sf_dir, "documents")
    with stored_steps(spark) as materialize:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # The result reads only the token files, so the intermediate tables can be deleted.
        return final_stage(spark, docs, sf_dir)

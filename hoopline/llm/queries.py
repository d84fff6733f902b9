"""Queries that run the corpus operators on a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Results
contain counts and digests instead of full text, so that runs are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.decontamination import find_contamination
from hoopline.llm.frames import fold_index
from hoopline.llm.jaccard_join import find_near_duplicate_groups
from hoopline.llm.language_id import fit_language_model, identify_languages
from hoopline.llm.mixing import MixPlan, plan_mix
from hoopline.llm.neighbours import nearest_neighbours
from hoopline.llm.token_files import read_token_files, write_token_files
from hoopline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from hoopline.llm.url_filter import fit_url_model, classify_urls
from hoopline.llm.warc import read_archive, write_archive
from hoopline.storage import new_work_folder

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def write_and_read_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files in a new work folder and read back per-document metadata.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``. The ``token_folder``
    column holds the output path.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, tokenizer_path, END_ID)
    return read_token_files(spark, folder, with_ids=False).withColumn(
        "token_folder", F.lit(folder)
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the range-coded token stream."""
    return write_and_read_tokens(read(spark, sf_dir, "documents")).drop("token_folder")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = fold_index(3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return fold_index(5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and 80% of the labels in ``sf_dir``."""
    train_labels = read(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(read(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. 20% of the labels are ``held_out`` for evaluation."""
    scored = score_toxicity(
        read(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_report(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify pages using ``URL_RULES``, falling back to a model trained on ``labelled_urls``."""
    classified = classify_urls(
        pages, pages.sparkSession.sql(URL_RULES), fit_url_model(labelled_urls)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    overlap = find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each ``vec_id`` divisible by 20."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a new work folder and read back the record metadata."""
    folder = new_work_folder(spark, "archive")
    write_archive(read(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder, with_payloads=False).selectExpr(
        "page_id",
        "payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def plan_cyclic_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix the size of ``docs``, weighting sources 1, 2, 3, 1, ... in name order."""
    return plan_mix(docs, weight=F.expr("(source_rank - 1) % 3 + 1"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    allocations = plan_cyclic_mix(read(spark, sf_dir, "documents")).documents
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )

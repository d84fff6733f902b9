"""Classify URLs as allowed or blocked using rules, falling back to a trained model.

The model is logistic regression on hashed character n-grams of host and path. Features, margins,
losses and gradients are all SQL expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.frames import temp_column_name
from hoopline.llm.optimize import minimize
from hoopline.storage import scratch_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
# Each n-gram present gets this fixed value, so padding a URL cannot dilute the other features.
_FEATURE_VALUE = 0.1


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    @property
    def buckets(self) -> int:
        return len(self.weights) - 1

    def margin(self, features: Column) -> Column:
        """Return the log-odds of blocking. The weights are constant-folded into the query plan."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return _FEATURE_VALUE * total


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` and the ``path`` of each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _hashed_features(buckets: int) -> Column:
    """Return the distinct hash buckets of ``host`` and ``path`` n-grams, plus the intercept's."""
    ngram_exprs = [
        f"transform(regexp_extract_all(concat('^', {column}, '$'), '(?s)(?=(.{{{length}}})).'), "
        f"gram -> pmod(hash('{column}', gram), {buckets}))"
        for column in ("host", "path")
        for length in _NGRAM_LENGTHS
    ]
    return F.expr(f"array_distinct(concat({', '.join(ngram_exprs)}, array({buckets})))")


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 14,
    penalty: float = 1e-4,
    max_examples: int = 20_000,
    max_passes: int = 20,
) -> UrlModel:
    """Fit a model on ``labelled`` (``url``, ``blocked``) using L-BFGS with an L2 ``penalty``.

    At most ``max_examples`` distinct examples are used, sampled by hash. Each pass runs one
    aggregation and collects only one row per bucket to the driver. Rows with a null label are
    ignored. With no examples, the model allows every URL.
    """
    examples = (
        with_host_and_path(labelled.selectExpr("url", "CAST(blocked AS INT) AS label"))
        .filter("label IS NOT NULL")
        .select("host", "path", "label")
        .distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_examples)
    )
    with scratch_tables(labelled.sparkSession) as materialize:
        # The bounded sample fits in one partition, which avoids a shuffle on each pass.
        examples = materialize(
            examples.select("label", _hashed_features(buckets).alias("features"))
        ).coalesce(1)
        num_examples = max(examples.count(), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margin = UrlModel(tuple(weights.tolist())).margin(F.col("features"))
            bucket_sums = (
                examples.withColumn("margin", margin)
                .selectExpr(
                    "features",
                    "1 / (1 + exp(-margin)) - label AS error",
                    "log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin AS loss",
                )
                .selectExpr("explode(features) AS bucket", "error", "loss")
                .groupBy("bucket")
                .agg(*named_columns(error="sum(error)", loss="sum(loss)"))
            )
            total_loss = penalty / 2 * weights @ weights
            gradient = penalty * weights
            for bucket, error, loss in bucket_sums.collect():
                gradient[bucket] += _FEATURE_VALUE * error / num_examples
                if bucket == buckets:
                    total_loss += loss / num_examples
            return total_loss, gradient

        return UrlModel(
            tuple(minimize(objective, np.zeros(buckets + 1), max_passes).tolist())
        )


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, the ``verdict`` and the model's ``score``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule takes
    precedence, with ties broken by the longer host and then in favour of ``block``. If no rule
    matches, ``rule`` is null and the URL is blocked if its score exceeds 0.5.

    Rules are joined once per host depth (number of domain labels), which scales to millions of
    rules; Spark broadcasts them only if they are small. Rules containing a null are ignored. Each
    row is classified independently, existing columns with these names are replaced, and empty input
    produces empty output.
    """
    rules_by_host = (
        rules.select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .dropna()
        .groupBy("host")
        .agg(
            F.expr(
                "collect_set(struct(length(host || path) AS length, length(host) AS host_length, "
                "verdict, host || path AS name, path)) AS rules"
            )
        )
        .withColumn("depth", F.expr("size(split(host, '[.]'))"))
    )
    labels_col, suffix_col, rules_col, best_rule_col = (
        temp_column_name() for _ in range(4)
    )
    result = with_host_and_path(pages).withColumn(labels_col, F.split("host", "[.]"))
    result = result.withColumn(
        best_rule_col,
        F.lit(None).cast(rules_by_host.schema["rules"].dataType.elementType),
    )
    for (depth,) in sorted(rules_by_host.select("depth").distinct().collect()):
        rules_at_depth = (
            rules_by_host.filter(F.col("depth") == depth)
            .drop("depth")
            .toDF(suffix_col, rules_col)
        )
        host_suffix = F.when(
            F.size(labels_col) >= depth,
            F.array_join(F.slice(labels_col, -depth, depth), "."),
        )
        matches = F.expr(f"filter({rules_col}, rule -> startswith(path, rule.path))")
        result = result.join(rules_at_depth, host_suffix == F.col(suffix_col), "left")
        result = result.withColumn(
            best_rule_col, F.greatest(best_rule_col, F.array_max(matches))
        ).drop(suffix_col, rules_col)

    result = result.withColumn(
        "score", 1 / (1 + F.exp(-model.margin(_hashed_features(model.buckets))))
    )
    model_verdict = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return result.withColumns(
        {
            "rule": F.col(best_rule_col)["name"],
            "verdict": F.coalesce(F.col(best_rule_col)["verdict"], model_verdict),
        }
    ).drop(labels_col, best_rule_col)

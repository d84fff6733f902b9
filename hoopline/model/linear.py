"""Logistic regression baseline whose weights show each feature's effect size and direction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.model.examples import as_vector
from hoopline.operators.features import FEATURES
from hoopline.operators.splits import NotEnoughGamesError
from hoopline.session import create_local_df
from hoopline.storage import checkpoint

_TERM_COLUMNS = {
    "term": "string",
    "feature_mean": "double",
    "feature_stddev": "double",
    "weight": "double",
}


def _compute_means(examples: DataFrame, **values: str) -> dict[str, float | None]:
    def build_mean_expr(expr: str) -> str:
        # Use a constant's exact value: rounding error in avg() could yield a spurious nonzero variance.
        avg_expr = f"avg(CAST({expr} AS DOUBLE))"
        return f"IF(min({expr}) = max({expr}), min({expr}), {avg_expr})"

    mean_cols = named_columns(
        **{name: build_mean_expr(expr) for name, expr in values.items()}
    )
    return examples.agg(*mean_cols).first().asDict()


def fit_logistic_terms(df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression for ``home_win`` on standardised features.

    Returns one row per feature weight and one for the intercept. The fit minimises the mean log
    loss plus ``penalty`` times the sum of squared weights. This L2 term also makes the weights
    unique when features are collinear.
    """
    examples = checkpoint(df.select(*FEATURES, "home_win"))
    means = _compute_means(examples, **{name: name for name in (*FEATURES, "home_win")})
    if means["home_win"] in (None, 0, 1):
        raise NotEnoughGamesError("Fitting needs both home wins and home losses.")
    centred = {name: f"({name} - {means[name]!r}D)" for name in FEATURES}
    variances = _compute_means(
        examples, **{name: f"pow({centred[name]}, 2)" for name in FEATURES}
    )
    stddevs = {name: variance**0.5 for name, variance in variances.items()}

    feature_vector = as_vector(
        f"try_divide({centred[name]}, {stddevs[name]!r}D)" for name in FEATURES
    )
    model = LogisticRegression(
        labelCol="home_win",
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
    ).fit(examples.select(feature_vector.alias("features"), "home_win"))

    weights = model.coefficients.toArray().tolist()
    terms = [
        (name, means[name], stddevs[name], weight)
        for name, weight in zip(FEATURES, weights)
    ]
    intercept = ("intercept", None, None, model.intercept)
    return create_local_df(df.sparkSession, [*terms, intercept], _TERM_COLUMNS)

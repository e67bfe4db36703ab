"""Weighted linear regression on pre-aggregated data.

Orders with identical features are first aggregated into one row with their mean label and their count.
This gives the same fit as the individual orders with far fewer rows.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, equal_null, exp, greatest, least, lit

# Just enough regularization to handle collinear features, such as a one-hot encoding with no level dropped.
_RIDGE_PENALTY = 1e-4


def one_hot_encode(column: str, levels: Sequence[str]) -> list[Column]:
    """Return one boolean indicator column per level."""
    return [equal_null(column, lit(level)) for level in levels]


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def fit(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> LinearRegressionModel:
    """Fit a weighted regression on rows with a non-null label. If there are none, the model predicts 0."""
    training_df = df.select(
        _assemble_features(features), label.alias("label"), weight.alias("weight")
    )
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        _assemble_features([lit(0)] * len(features)), lit(0.0), lit(1e-9)
    )
    regression = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(training_df.dropna(subset="label").union(prior_df))


def predict(
    model: LinearRegressionModel, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Add a `prediction` column, using column arithmetic to stay within whole-stage codegen."""
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * coef
        for feature, coef in zip(features, coefficients, strict=True)
    )
    return df.withColumn("prediction", sum(terms, lit(model.intercept)))


def inverse_log_transform(prediction: str) -> Column:
    """Exponentiate a log-scale prediction, clipping it so the result stays finite and positive when extrapolating."""
    return exp(greatest(least(prediction, lit(30.0)), lit(-5.0)))

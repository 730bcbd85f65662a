"""Logistic regression over an array column named ``features``, shared by all binary classifiers."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spendlink.sources.checkpoints import checkpoint

Model = GeneralizedLinearRegressionModel


def feature_array(features: Iterable[str]) -> Column:
    """Assemble SQL expressions into the ``features`` array column, replacing nulls with zero."""
    return expr(
        f"array({', '.join(f'coalesce(double({feature}), 0D)' for feature in features)}) AS features"
    )


def train(examples: DataFrame, num_features: int, path: str) -> Model:
    """Fit a model on the ``features``, ``label`` and ``weight`` columns, then save and reload it.

    Iteratively reweighted least squares converges to the unique optimum in a few iterations, so the aggregation order
    of partial sums has no noticeable effect. A low-weight prior row with label 0.5 keeps the fit defined on empty input.
    """
    prior_df = examples.sparkSession.sql(
        f"SELECT array_repeat(0D, {num_features}), 0.5D, 0.01D"
    )
    train_df = checkpoint(
        examples.selectExpr("features", "double(label)", "double(weight)").union(
            prior_df
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-2
    )
    regression.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        path
    )
    return Model.load(path)


def with_probability(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Replace ``features`` with the predicted probability, rounded to six decimals."""
    scored_df = model.transform(df.withColumn("features", array_to_vector("features")))
    return scored_df.selectExpr(
        "* EXCEPT (features, prediction)", f"round(prediction, 6) AS {output_col}"
    )

"""Warm-start ridge logistic regression on sparse features so that iterations do not grow with the row count.

MLlib's solver divides every feature by its standard deviation even when standardization is off. The effective penalty
on a rare category then grows in proportion to the row count, so the solver needs more iterations, each of which
sends a full gradient to the driver. Initialized near the optimum, it reaches the same tolerance in a few iterations.
"""

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unwrap_udt

from gatewind.sources.scratch import materialize

# Below this row count, a plain fit takes about as long as computing the initial coefficients.
MIN_ROWS = 25_000


def should_warm_start(estimator: Estimator, row_count: int) -> bool:
    """Check for an unweighted, unstandardized ridge logistic regression with enough rows to converge slowly."""
    if row_count < MIN_ROWS or not isinstance(estimator, LogisticRegression):
        return False
    is_ridge = (
        estimator.getRegParam() > 0
        and estimator.getElasticNetParam() == 0
        and not estimator.getStandardization()
    )
    input_cols = estimator.getLabelCol(), estimator.getFeaturesCol()
    return (
        is_ridge
        and input_cols == ("label", "features")
        and not estimator.isSet("weightCol")
    )


def fit(
    regression: LogisticRegression, train_df: DataFrame, row_count: int
) -> LogisticRegressionModel:
    """Fit on all `row_count` rows and their full sparse `features`, initializing the coefficients in two steps.

    First fit the frequent features alone. Regularization keeps the coefficients of rare features small and nearly
    independent, so one Newton step for each, computed from its rows' residuals, brings them close to the optimum.
    """
    train_df = materialize(train_df.select("label", "features"), "features")
    penalty = regression.getRegParam() * row_count
    feature_counts = _entries(train_df).groupBy("position").count()
    frequent_indices = sorted(
        row.position
        for row in feature_counts.filter(col("count") >= penalty / 2).collect()
    )
    if not frequent_indices:
        return regression.fit(train_df)
    sliced_df = VectorSlicer(
        inputCol="features", outputCol="common", indices=frequent_indices
    ).transform(train_df)
    reduced_model = regression.fit(sliced_df, {regression.featuresCol: "common"})

    predictions = reduced_model.transform(sliced_df).select(
        "label", "features", vector_to_array("probability")[1].alias("p")
    )
    step_expr = expr(
        f"sum((label - p) * x) / (sum(p * (1 - p) * x * x) + {penalty}D) AS step"
    )
    newton_steps = (
        _entries(predictions, "label", "p").groupBy("position").agg(step_expr).toArrow()
    )
    initial_coefficients = np.zeros(train_df.first().features.size)
    initial_coefficients[newton_steps["position"].to_numpy()] = newton_steps[
        "step"
    ].to_numpy()
    initial_coefficients[frequent_indices] = reduced_model.coefficients.toArray()
    return _fit_with_initial_coefficients(
        regression, train_df, initial_coefficients, reduced_model.intercept
    )


def _entries(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the sparse `features` vectors into one row per stored value `x`, with its index as `position`."""
    vectors = df.select(*passthrough_cols, unwrap_udt("features").alias("vector"))
    return vectors.selectExpr(
        *passthrough_cols,
        "inline(arrays_zip(vector.indices, vector.values)) AS (position, x)",
    )


def _fit_with_initial_coefficients(
    regression: LogisticRegression,
    train_df: DataFrame,
    coefficients: np.ndarray,
    intercept: float,
) -> LogisticRegressionModel:
    # `setInitialModel` is only available on the JVM estimator.
    estimator = regression.copy()
    model_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    initial_model = estimator._new_java_obj(
        model_class, estimator.uid, Vectors.dense(coefficients), intercept
    )
    estimator._java_obj.setInitialModel(initial_model)
    return estimator.fit(train_df)

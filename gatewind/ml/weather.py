"""Estimate the effect of weather on the odds of delay, and cluster observations into weather regimes."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from gatewind.session import in_parallel
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.scratch import materialize

EFFECT_TERMS = (
    "temp_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_mps",
    "visibility_m",
)
REGIME_MEASUREMENTS = (
    "temp_c",
    "pressure",
    "humidity",
    "wind_speed_mps",
    "visibility_m",
)
NUM_REGIMES = 6

# L2 regularization: MLlib adds half of this times the sum of squared coefficients to the mean log loss.
_EFFECT_REG_PARAM = 0.01

# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
_REGIME_SEEDS = (1, 2, 3)


def standardize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `features` vector of the columns' z-scores. A constant column becomes 0."""
    column_stats = df.selectExpr(
        *(
            f"struct(avg(double({name})), IF(min({name}) < max({name}), stddev({name}), 0))"
            for name in columns
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, column_stats)
    ]
    return df.withColumn("features", array_to_vector(array(*z_scores)))


def estimate_delay_effects(training_rows: DataFrame) -> DataFrame:
    """Estimate the change in delay log-odds per standard deviation of each measurement, holding the others fixed.

    Only rows with all five measurements are used. Coefficients are null unless both classes are present.
    """
    complete_df = materialize(
        training_rows.selectExpr(*EFFECT_TERMS, "is_delayed_15 AS label").dropna(),
        "effects",
    )
    row_count, has_both_classes = complete_df.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    coefficients = [None] * (1 + len(EFFECT_TERMS))
    if has_both_classes:
        regression = LogisticRegression(
            regParam=_EFFECT_REG_PARAM, standardization=False, tol=1e-10, maxIter=200
        )
        model = regression.fit(standardize_features(complete_df, EFFECT_TERMS))
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    term_structs = [
        struct(lit(term).alias("term"), lit(value).cast("double").alias("coefficient"))
        for term, value in zip(("intercept", *EFFECT_TERMS), coefficients)
    ]
    return complete_df.sparkSession.range(1).select(
        inline(array(*term_structs)), expr(f"bigint({row_count}) AS rows_used")
    )


def cluster_regimes(lake: Lakehouse, observations: DataFrame) -> DataFrame:
    """Cluster observations with no missing values using k-means, and save the centroids in the original units."""
    measurements = observations.selectExpr(
        "airport_iata", "obs_ts_utc", *REGIME_MEASUREMENTS
    )
    complete_df = materialize(measurements.dropna(), "points")
    if complete_df.isEmpty():
        clustered_df = complete_df.withColumn("regime", lit(0))
    else:
        points = standardize_features(complete_df, REGIME_MEASUREMENTS)
        models = in_parallel(
            lake.spark, *(partial(_fit_kmeans, points, seed) for seed in _REGIME_SEEDS)
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    centroid_exprs = [
        expr(f"avg(double({name})) AS {name}") for name in REGIME_MEASUREMENTS
    ]
    lake.save(
        "ml.regime_centres",
        clustered_df.groupBy("regime").agg(
            expr("count(*) AS observations"), *centroid_exprs
        ),
    )
    return clustered_df.select("airport_iata", "obs_ts_utc", "regime")


def _fit_kmeans(points: DataFrame, seed: int) -> KMeansModel:
    return KMeans(
        k=NUM_REGIMES, seed=seed, maxIter=1000, tol=1e-4, predictionCol="regime"
    ).fit(points)

"""Feature definitions and MLlib pipelines for the forecast models.

A saved pipeline includes its preprocessing stages, so it can score training rows directly. Numeric features
use fixed scales centred on a typical value, and categorical features are hashed. A missing value or
an unseen category therefore contributes nothing, and no vocabulary has to be fitted.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatewind.ml import warm_start
from gatewind.models.gold import FLIGHT_FEATURES, WEATHER_FEATURES
from gatewind.rules import DELAY_THRESHOLD_MIN

HASH_BUCKETS = 2**15
REG_PARAM = 0.002

# Target encoding smoothing: at about this many examples, a category's mean and the global mean have equal weight.
_SMOOTHING = 50.0


class FeatureGroup(NamedTuple):
    """Related numeric and categorical features, defined as SQL expressions over the training columns."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]


FEATURE_GROUPS: Mapping[str, FeatureGroup] = {
    "weather": FeatureGroup(
        numbers={
            "wind": "(wind_speed_mps - 5) / 4",
            "haze": "(10000 - least(visibility_m, 10000)) / 3000",
            "low_pressure": "(1015 - pressure_hpa) / 10",
            "dampness": "(humidity_pct - 60) / 15",
            "cold": "(8 - temp_c) / 8",
        },
        categories={"condition": "condition_main"},
    ),
    "airline": FeatureGroup(numbers={}, categories={"airline": "airline_iata"}),
    "airport": FeatureGroup(
        numbers={}, categories={"origin": "departure_airport_iata"}
    ),
    "time": FeatureGroup(
        numbers={
            "day_sine": "sin(sched_dep_hour_utc * pi() / 12)",
            "day_cosine": "cos(sched_dep_hour_utc * pi() / 12)",
        },
        categories={
            "hours": "sched_dep_hour_utc div 3",
            "weekday": "sched_dep_dow_utc",
        },
    ),
    # These features are rarely non-zero but highly predictive, so they are scaled up to be regularized less.
    "announced_delay": FeatureGroup(
        numbers={
            "delay": "5 * tanh(delay_so_far_min / 15)",
            "is_revised": "5 * int(delay_so_far_min != 0)",
            "is_late": f"5 * int(delay_so_far_min >= {DELAY_THRESHOLD_MIN})",
            "is_off": "5 * int(status_at_cutoff = 'cancelled')",
        },
        categories={},
    ),
}

# Fitting normally stops at `tol`. `maxIter` is only a safeguard against non-convergence.
_SOLVER_PARAMS = {"standardization": False, "maxIter": 1000, "tol": 1e-4}


def build_hashing_stages(
    groups: Iterable[str], output_col: str = "features"
) -> list[Transformer]:
    """Build the stages that hash training rows into a sparse feature vector for a linear model."""
    numeric_exprs, categorical_exprs = _collect_feature_exprs(groups)
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS,
        inputCols=[*numeric_exprs, *categorical_exprs],
        outputCol=output_col,
    )
    return [_build_sql_transformer(numeric_exprs | categorical_exprs), hasher]


def logistic(
    groups: Iterable[str] = FEATURE_GROUPS, penalty: float = REG_PARAM
) -> Pipeline:
    """Build a ridge logistic regression pipeline. Standardization is off so that rare categories shrink most."""
    regression = LogisticRegression(
        regParam=penalty, family="binomial", **_SOLVER_PARAMS
    )
    return Pipeline(stages=[*build_hashing_stages(groups), regression])


def ridge(groups: Iterable[str] = FEATURE_GROUPS, penalty: float = 0.5) -> Pipeline:
    """Build a ridge regression pipeline. MLlib divides the penalty by the label's stddev, here tens of minutes."""
    return Pipeline(
        stages=[
            *build_hashing_stages(groups),
            LinearRegression(regParam=penalty, solver="l-bfgs", **_SOLVER_PARAMS),
        ]
    )


def trees(classifier: Estimator, groups: Iterable[str] = FEATURE_GROUPS) -> Pipeline:
    """Build a tree ensemble pipeline on a small dense vector, with smoothed target encoding for categories."""
    numeric_exprs, categorical_exprs = _collect_feature_exprs(groups)
    bucket_exprs = {
        name: f"pmod(hash({expr}), {HASH_BUCKETS})"
        for name, expr in categorical_exprs.items()
    }
    encoded_cols = [f"{name}_rate" for name in bucket_exprs]
    encoder = TargetEncoder(
        inputCols=list(bucket_exprs),
        outputCols=encoded_cols,
        handleInvalid="keep",
        smoothing=_SMOOTHING,
    )
    # The encoder marks its output as categorical; adding 0 drops that metadata so it is treated as continuous.
    continuous_exprs = {f"{name}_value": f"{name} + 0" for name in encoded_cols}
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, *continuous_exprs], outputCol="features"
    )
    return Pipeline(
        stages=[
            _build_sql_transformer(numeric_exprs | bucket_exprs),
            encoder,
            _build_sql_transformer(continuous_exprs),
            assembler,
            classifier,
        ]
    )


def fit(pipeline: Pipeline, examples: DataFrame, label_expr: str) -> PipelineModel:
    """Fit the pipeline to the SQL expression `label_expr`, using only features known at the cutoff to avoid leakage.

    If the training set is empty or has a single label value, return a constant model. It predicts that label
    (0 if empty) for a regression, or the Laplace-smoothed probability for a classifier.
    """
    train_df = examples.selectExpr(
        *FLIGHT_FEATURES, *WEATHER_FEATURES, f"double({label_expr}) AS label"
    )
    row_count, min_label, max_label = train_df.selectExpr(
        "count(*)", "coalesce(min(label), 0)", "coalesce(max(label), 0)"
    ).first()
    *feature_stages, estimator = pipeline.getStages()
    if not min_label < max_label:
        return _build_constant_model(
            min_label
            if isinstance(estimator, LinearRegression)
            else (row_count * min_label + 1) / (row_count + 2)
        )
    is_hashed = bool(feature_stages) and isinstance(feature_stages[-1], FeatureHasher)
    if is_hashed and warm_start.should_warm_start(estimator, row_count):
        preprocessor = Pipeline(stages=feature_stages).fit(train_df)
        return PipelineModel(
            [
                *preprocessor.stages,
                warm_start.fit(estimator, preprocessor.transform(train_df), row_count),
            ]
        )
    return pipeline.fit(train_df)


def with_probability(
    model: PipelineModel, df: DataFrame, output_col: str = "delay_probability"
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = vector_to_array(col("probability"))[1]
    return (
        model.transform(df)
        .withColumn(output_col, probability)
        .selectExpr(*df.columns, output_col)
    )


def _build_constant_model(value: float) -> PipelineModel:
    output_exprs = {"complement": f"{1 - value!r}D", "prediction": f"{value!r}D"}
    return PipelineModel(
        [
            _build_sql_transformer(output_exprs),
            VectorAssembler(inputCols=list(output_exprs), outputCol="probability"),
        ]
    )


def _collect_feature_exprs(
    groups: Iterable[str],
) -> tuple[dict[str, str], dict[str, str]]:
    selected_groups = [FEATURE_GROUPS[group] for group in groups]
    numeric_exprs = {
        f"x_{name}": f"coalesce(double({expr}), 0)"
        for group in selected_groups
        for name, expr in group.numbers.items()
    }
    categorical_exprs = {
        f"x_{name}": f"string({expr})"
        for group in selected_groups
        for name, expr in group.categories.items()
    }
    return numeric_exprs, categorical_exprs


def _build_sql_transformer(column_exprs: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")

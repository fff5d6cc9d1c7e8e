"""The ready-made queries. Each is a function of a session and a data folder that returns a DataFrame."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gatewind.analytics import queries as analytics
from gatewind.bronze import queries as bronze
from gatewind.features import queries as features
from gatewind.landing import queries as landing
from gatewind.ml import queries as ml
from gatewind.models import queries as models
from gatewind.plans import queries as plans
from gatewind.quality import queries as quality
from gatewind.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# The public functions of each package's `queries` module, by name.
QUERIES: Mapping[str, Query] = {
    name: query
    for module in (
        landing,
        bronze,
        models,
        quality,
        plans,
        analytics,
        features,
        streaming,
        ml,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

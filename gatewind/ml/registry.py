"""Model registry under `<root>/models/<name>`. Versions are published atomically, and earlier ones are retained."""

import uuid

from pyspark.ml import PipelineModel

from gatewind.sources import files
from gatewind.sources.lakehouse import Lakehouse


def save_model(lake: Lakehouse, name: str, model: PipelineModel) -> None:
    """Save a model and publish it as the latest version of `name`."""
    model_dir = f"{lake.root}/models/{name}"
    version_path = f"{model_dir}/{uuid.uuid4().hex[:12]}"
    model.save(version_path)
    files.create_text_atomically(
        lake.spark,
        f"{model_dir}/{len(_list_releases(lake, model_dir)) + 1:06}.release",
        version_path,
    )


def load_model(lake: Lakehouse, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    model_dir = f"{lake.root}/models/{name}"
    if not (releases := _list_releases(lake, model_dir)):
        raise FileNotFoundError(f"no model has been saved at {model_dir}")
    return PipelineModel.load(
        files.read_text(lake.spark, f"{model_dir}/{releases[-1]}")
    )


def _list_releases(lake: Lakehouse, model_dir: str) -> list[str]:
    return [
        name
        for name in files.list_names(lake.spark, model_dir)
        if name.endswith(".release")
    ]

"""Save and load fitted models. Saving a new version does not affect readers of the previous one."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stockflow.sources.versions import VersionedFolder


def save_model(spark: SparkSession, model: PipelineModel, base_path: str) -> None:
    """Publish a new model version under ``<base_path>/model``."""
    VersionedFolder(spark, f"{base_path}/model").publish(
        lambda version: model.save(version.path)
    )


def load_model(spark: SparkSession, base_path: str) -> PipelineModel:
    """Load the latest model version published under ``<base_path>/model``."""
    version = VersionedFolder(spark, f"{base_path}/model").newest()
    if not version:
        raise FileNotFoundError(f"No model has been saved below {base_path}")
    return PipelineModel.load(version.path)

"""Versioned model storage. Each training run adds a version; none is ever overwritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from earshot.functions.clock import utc_now
from earshot.sources import folders


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model and its version directory."""

    model: PipelineModel
    folder: str

    def record_quality(self, metrics: DataFrame) -> None:
        """Write one row of evaluation metrics as JSON alongside the model."""
        metrics.write.json(folders.join(self.folder, "quality"), ignoreNullFields=False)


def save_version(model: PipelineModel, folder: str) -> ModelVersion:
    """Save ``model`` as a new version and reload it, so scoring uses the persisted model."""
    version_path = folders.join(folder, utc_now().strftime("%Y%m%dT%H%M%S%f"))
    model.save(folders.join(version_path, "model"))
    return _load(version_path)


def load_latest_version(spark: SparkSession, folder: str) -> ModelVersion:
    """Load the latest version whose training run completed."""
    for name in reversed(folders.list_children(spark, folder)):
        if folders.exists(spark, folders.join(folder, name, "quality")):
            return _load(folders.join(folder, name))
    raise FileNotFoundError(f"There is no trained model in {folder}.")


def _load(version_path: str) -> ModelVersion:
    return ModelVersion(
        PipelineModel.load(folders.join(version_path, "model")), version_path
    )

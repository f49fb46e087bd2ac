"""Versioned storage for Spark ML models. As with tables, a model is replaced by writing a newer version."""

import time

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from paysieve.sources import files


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new model version in ``model_dir``. A commit marker makes it visible only once it is fully written."""
    version_path = f"{model_dir}/{time.time_ns():020d}"
    model.save(version_path)
    files.create_text(spark, f"{version_path}.saved", "")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version from ``model_dir``."""
    version = files.find_max_name(spark, model_dir, ".saved")
    if version is None:
        raise FileNotFoundError(f"No model has been stored at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{version}")

"""Read and write cell-type models as a folder with ``model_weights.parquet`` and ``model_bias.parquet``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cytolake.operators.celltypes import CellTypeModels
from cytolake.sources.tables import StudyTables


def model_paths(folder: str) -> list[str]:
    return [f"{folder}/model_weights.parquet", f"{folder}/model_bias.parquet"]


def read_models(spark: SparkSession, folder: str) -> CellTypeModels:
    tables = StudyTables(spark, folder)
    return CellTypeModels(tables["model_weights"], tables["model_bias"])


def write_models(models: CellTypeModels, folder: str) -> None:
    """Write models to a folder, which must not already contain models."""
    for table, path in zip((models.weights, models.bias), model_paths(folder)):
        table.write.parquet(path)

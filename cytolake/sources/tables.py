"""Read a study stored as one folder of Parquet tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.sources.files import literal_path

SCHEMAS = {
    "input_files": (
        "source_file string, input_no int, file_ext string, assays array<string>, received_at timestamp"
    ),
    "features": "feature_code string, gene string, modality string, panel_no int, note string",
    "cells": "cell_id bigint, source_file string, barcode string, sample_name string, called_at timestamp",
    "rna_counts": "cell_id bigint, source_file string, gene string, raw_count double",
    "protein_counts": "cell_id bigint, source_file string, protein string, raw_count double",
    "cell_labels": "cell_id bigint, lineage string, cell_type string",
    "tag_updates": "update_id bigint, cell_id bigint, sample_name string, updated_at timestamp",
    "atlas_cells": (
        "atlas_id bigint, source_file string, sample_name string, "
        "rna_vec array<float>, prot_vec array<float>"
    ),
    "mtx_lines": "folder string, file_name string, line_no bigint, line_text string",
    "model_weights": "model string, label string, gene string, weight double, mean double, sd double",
    "model_bias": "model string, label string, bias double",
}


class StudyTables:
    """Access the tables at ``<folder>/<name>.parquet`` by name, e.g. ``tables["cells"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            literal_path(f"{self.folder}/{name}.parquet")
        )

    def counts(self, modality: str) -> DataFrame:
        """Return a modality's count rows. As in ``features``, the ``gene`` column also holds protein names."""
        table = {"rna": "rna_counts", "prot": "protein_counts"}[modality]
        return self[table].withColumnRenamed("protein", "gene")

    def features(self, modality: str) -> DataFrame:
        return self["features"].filter(F.col("modality") == modality)

"""Queries for cell type prediction, model comparison and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import celltypes
from cytolake.operators.matrix import filter_cells, compute_gene_totals
from cytolake.operators.normalize import log_normalize
from cytolake.operators.training import add_holdout_flag, train_models
from cytolake.queries.common import (
    PREDICTIONS_SQL,
    QC,
    WELL_COVERED_SQL,
    load_models_for_measured_genes,
    build_rna_matrix,
)
from cytolake.runtime import materialize, new_scratch_path
from cytolake.sources.dataset import DatasetWriter
from cytolake.sources.models import read_models, write_models
from cytolake.sources.tables import StudyTables

LABEL_COLUMNS = ("lineage", "cell_type")


def celltype_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the most probable type for every cell with each stored model."""
    tables = StudyTables(spark, tables_dir)
    return celltypes.predict(
        log_normalize(build_rna_matrix(tables)), load_models_for_measured_genes(tables)
    )


CELLTYPE_PREDICT_SQL = f"WITH {PREDICTIONS_SQL} SELECT * FROM predictions"


def celltype_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the decision score and probability for each cell and label, for inspecting ambiguous cells."""
    tables = StudyTables(spark, tables_dir)
    return celltypes.label_probabilities(
        log_normalize(build_rna_matrix(tables)), load_models_for_measured_genes(tables)
    )


CELLTYPE_PROBABILITIES_SQL = f"WITH {PREDICTIONS_SQL} SELECT * FROM decisions"


def celltype_model_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's gene count and weight fraction remaining after the coverage filters."""
    tables = StudyTables(spark, tables_dir)
    genes = compute_gene_totals(filter_cells(build_rna_matrix(tables), QC.min_genes))
    return celltypes.model_overlap(
        tables["model_weights"], genes.filter(F.col("n_cells") >= QC.min_cells)
    )


CELLTYPE_MODEL_OVERLAP_SQL = f"""
WITH {WELL_COVERED_SQL}, marked AS (SELECT *, gene IN (SELECT gene FROM covered) AS shared FROM model_weights)
SELECT model, count(DISTINCT label) AS n_labels, count(DISTINCT gene) AS n_model_genes,
    count(DISTINCT gene) FILTER (shared) AS n_shared_genes,
    sum(if(shared, abs(weight), 0)) / nullif(sum(abs(weight)), 0) AS weight_fraction
FROM marked GROUP BY model
"""


def celltype_majority_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's most frequently predicted label within each curated cell type."""
    groups = StudyTables(spark, tables_dir)["cell_labels"].selectExpr(
        "cell_id", "cell_type AS over_clustering"
    )
    predictions = celltype_predict(spark, tables_dir).join(groups.dropna(), "cell_id")
    votes = predictions.select(
        "cell_id", "model", "over_clustering", "predicted_labels"
    )
    return celltypes.majority_vote(materialize(votes))


CELLTYPE_MAJORITY_VOTE_SQL = f"""
WITH {PREDICTIONS_SQL},
ballots AS (
    SELECT cell_id, model, cell_type AS over_clustering, predicted_labels,
        count(*) OVER (PARTITION BY model, cell_type, predicted_labels) AS votes
    FROM predictions JOIN cell_labels USING (cell_id) WHERE cell_type IS NOT NULL
)
SELECT * EXCLUDE (votes),
    first_value(predicted_labels) OVER (voters ORDER BY votes DESC, predicted_labels) AS majority_voting,
    max(votes) OVER voters / count(*) OVER voters AS vote_fraction
FROM ballots WINDOW voters AS (PARTITION BY model, over_clustering)
"""


def celltype_train_models(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a lineage model and a cell type model on 80% of the curated labels.

    Return the saved models' predictions for every non-empty cell, along with its curated label.
    """
    tables = StudyTables(spark, tables_dir)
    output = output or new_scratch_path(spark, "models")
    counts = filter_cells(build_rna_matrix(tables), 1).join(
        tables["cell_labels"], "cell_id", "left"
    )
    matrix = log_normalize(materialize(counts))
    labelled = matrix.dropna("all", subset=list(LABEL_COLUMNS))
    split = add_holdout_flag(labelled.select("cell_id", *LABEL_COLUMNS), LABEL_COLUMNS)
    held_out = materialize(split.filter("held_out").select("cell_id", "held_out"))
    write_models(
        train_models(
            materialize(labelled.join(held_out, "cell_id", "left_anti")), LABEL_COLUMNS
        ),
        output,
    )

    predictions = celltypes.predict(matrix, read_models(spark, output)).join(
        held_out, "cell_id", "left"
    )
    true_label = F.coalesce(
        *[F.when(F.col("model") == name, F.col(name)) for name in LABEL_COLUMNS]
    )
    return predictions.withColumn("true_label", true_label).selectExpr(
        "model",
        "cell_id",
        "true_label",
        "held_out IS TRUE AND true_label IS NOT NULL AS held_out",
        "predicted_labels",
        "conf_score",
    )


def celltype_model_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate the predicted labels for each pair of models."""
    return celltypes.model_crosstab(celltype_predict(spark, tables_dir))


CELLTYPE_MODEL_CROSSTAB_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT a.model AS model_a, b.model AS model_b, a.predicted_labels AS label_a, b.predicted_labels AS label_b,
    count(*) AS n_cells, n_cells / sum(n_cells) OVER (PARTITION BY model_a, model_b, label_a) AS fraction_of_a
FROM predictions a JOIN predictions b ON a.cell_id = b.cell_id AND a.model < b.model GROUP BY 1, 2, 3, 4
"""


def celltype_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's confusion matrix against the curated cell types, to help choose a model for the study."""
    curated = StudyTables(spark, tables_dir)["cell_labels"]
    return celltypes.label_agreement(
        celltype_predict(spark, tables_dir).join(curated, "cell_id"), "cell_type"
    )


CELLTYPE_LABEL_AGREEMENT_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT model, cell_type, predicted_labels, count(*) AS n_cells, avg(conf_score) AS mean_conf_score,
    n_cells / sum(n_cells) OVER (PARTITION BY model, cell_type) AS fraction
FROM predictions JOIN cell_labels USING (cell_id) WHERE cell_type IS NOT NULL GROUP BY 1, 2, 3
"""


def export_annotation_columns(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cell table with label and confidence columns for each model, and return a per-model summary."""
    tables = StudyTables(spark, tables_dir)
    models = load_models_for_measured_genes(tables)
    predictions = celltypes.predict(log_normalize(build_rna_matrix(tables)), models)
    with DatasetWriter(
        spark, output or new_scratch_path(spark, "annotated")
    ) as dataset:
        dataset.put(
            "cells",
            celltypes.with_annotation_columns(
                tables["cells"], predictions, models.names
            ),
        )
    return celltypes.annotation_summary(dataset["cells"])


EXPORT_ANNOTATION_COLUMNS_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT model, row_number() OVER (ORDER BY model)::INT AS model_no, count(*) AS n_cells,
    count(DISTINCT predicted_labels) AS n_labels, avg(conf_score) AS mean_conf_score
FROM predictions GROUP BY model
"""

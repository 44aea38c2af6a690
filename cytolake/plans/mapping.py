"""Map new cells onto a stored reference study without recomputing or modifying it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.config import PreprocessConfig, config_from_dict
from cytolake.functions.names import column
from cytolake.operators import qc
from cytolake.operators.agreement import most_frequent_cluster
from cytolake.operators.markers import CLUSTERING_PREFIXES, unpivot_clusterings
from cytolake.operators.matrix import drop_genes, get_distinct_genes
from cytolake.operators.neighbors import find_nearest_references
from cytolake.operators.normalize import log_normalize
from cytolake.operators.pca import PCAModel, project
from cytolake.plans.filtering import run_cell_qc
from cytolake.plans.merge import merge_inputs
from cytolake.runtime import (
    run_concurrently,
    lookup,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from cytolake.sources.dataset import Dataset, DatasetWriter


def map_inputs(
    spark: SparkSession, source: str, inputs: Iterable, output: str
) -> Dataset:
    """Map cells from new inputs onto the PCA space, layout and clusters of the dataset at ``source``.

    New cells go through the study's QC, with thresholds computed from their own files. Cells that pass are normalised
    over the study's genes and projected using its means, standard deviations and loadings. Each is assigned the mean
    position and most frequent clusters of its nearest study cells in RNA space, independently of other new cells.

    The result contains ``cells`` (all new cells with their ``qc_status``, ``nearest_id``, ``distance`` and
    clusterings) and, for cells that passed QC, ``rna/scores``, ``rna/neighbors`` and ``layout``.
    """
    study = Dataset.open(spark, source)
    if "rna/scaling" not in study:
        raise ValueError(
            f"The dataset at {source} has no stored components to map into; preprocess it first"
        )
    config = config_from_dict(PreprocessConfig, study.notes["preprocessing"])
    pca_model = PCAModel.restore(
        study["rna/loadings"], study["rna/scaling"], "norm_data"
    )

    with scratch_scope(spark), DatasetWriter(spark, output) as mapped:
        mapped.notes["study"] = {"path": study.path, "version": study.version}
        merged = merge_inputs(spark, inputs, new_scratch_path(spark, "merged"), ["rna"])
        counts = merged["rna/matrix"].select("cell_id", "genes", "counts")
        cells = run_cell_qc(merged["cells"], counts, config.qc).cells
        passed = counts.join(lookup(qc.passed(cells).select("cell_id")), "cell_id")
        filtered = drop_genes(
            passed,
            get_distinct_genes(passed).join(study["rna/features"], "gene", "left_anti"),
        )
        scores = mapped.put("rna/scores", project(log_normalize(filtered), pca_model))

        points = [table.toDF("id", "vector") for table in (scores, study["rna/scores"])]
        neighbors = find_nearest_references(
            *points, config.embedding.n_neighbors - 1
        ).withColumnRenamed("id", "cell_id")
        _transfer_labels_and_layout(
            study,
            mapped.put("rna/neighbors", neighbors),
            cells,
            config.embedding.umap_n_components,
            mapped,
        )
    return mapped


def _transfer_labels_and_layout(
    study: Dataset,
    neighbors: DataFrame,
    cells: DataFrame,
    n_dims: int,
    mapped: DatasetWriter,
) -> None:
    """Write ``layout`` and ``cells``, deriving positions and cluster labels from each cell's nearest neighbours."""
    clusterings = [
        name for name in study["cells"].columns if name.startswith(CLUSTERING_PREFIXES)
    ]
    reference = (
        study["cells"]
        .select("cell_id", *map(column, clusterings))
        .join(study["layout"], "cell_id")
    )
    edges = neighbors.selectExpr("cell_id", "explode(neighbors) AS neighbor")
    neighbor_cells = materialize(
        edges.join(
            lookup(reference.withColumnRenamed("cell_id", "neighbor")), "neighbor"
        )
    )
    position = F.array(
        *[F.avg(F.col("position")[axis]) for axis in range(n_dims)]
    ).alias("position")

    assignments = neighbors.selectExpr(
        "cell_id", "get(neighbors, 0) AS nearest_id", "get(distances, 0) AS distance"
    )
    if clusterings:
        votes = (
            unpivot_clusterings(neighbor_cells)
            .groupBy("cell_id", "cluster_col", "cluster")
            .count()
        )
        labels = (
            votes.groupBy("cell_id")
            .pivot("cluster_col", clusterings)
            .agg(most_frequent_cluster("cluster", "count"))
        )
        assignments = assignments.join(labels, "cell_id", "left")
    run_concurrently(
        mapped.spark,
        lambda: mapped.put("layout", neighbor_cells.groupBy("cell_id").agg(position)),
        lambda: mapped.put(
            "cells",
            cells.drop(*assignments.columns[1:]).join(assignments, "cell_id", "left"),
        ),
    )


def union_study_and_mapped_cells(
    study: Dataset, mapped: Dataset | None, clustering: str
) -> DataFrame:
    """Return the union of study and mapped cells, each with its QC status, ``cluster`` and ``position``."""
    cluster_col = column(clustering).alias("cluster")
    reference = study["qc/cells"].select(
        "cell_id", F.lit(False).alias("is_new"), "qc_status"
    )
    reference = reference.selectExpr(
        "*", "bigint(NULL) AS nearest_id", "double(NULL) AS distance"
    )
    reference = reference.join(
        study["cells"].select("cell_id", cluster_col).join(study["layout"], "cell_id"),
        "cell_id",
        "left",
    )
    if mapped is None:
        return reference
    new_cells = mapped["cells"].select(
        "cell_id", F.lit(True), "qc_status", "nearest_id", "distance", cluster_col
    )
    return reference.union(new_cells.join(mapped["layout"], "cell_id", "left"))

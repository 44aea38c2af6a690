"""Second stage: filter, embed and cluster a merged dataset."""

from __future__ import annotations

import dataclasses
import functools
import logging

from pyspark.sql import DataFrame, SparkSession

from cytolake.config import EmbeddingConfig, PreprocessConfig
from cytolake.operators.communities import (
    pivot_clusterings,
    find_communities,
    build_clustering_grid,
)
from cytolake.operators.descent import approximate_neighbors
from cytolake.operators.graph import (
    BlockGraph,
    compute_connectivities,
    build_block_graph,
)
from cytolake.operators.layout import compute_umap_layout
from cytolake.operators.markers import CLUSTERING_PREFIXES
from cytolake.operators.matrix import collect_gene_names, get_distinct_genes
from cytolake.operators.neighbors import nearest_neighbors
from cytolake.operators.normalize import scale_proteins
from cytolake.operators.pca import (
    PCAModel,
    GeneScaling,
    fit_components,
    fit_pca_on_variable_genes,
    project,
)
from cytolake.operators.wnn import find_joint_neighbors
from cytolake.plans.filtering import filter_and_normalize
from cytolake.runtime import run_concurrently, scratch_scope
from cytolake.sources.dataset import MODALITIES, Dataset, DatasetWriter

log = logging.getLogger(__name__)

JOINT_GRAPH_NAME = "wnn"


def preprocess(
    spark: SparkSession,
    source: str,
    output: str,
    config: PreprocessConfig = PreprocessConfig(),
) -> Dataset:
    """Preprocess the dataset at ``source`` and write the result to ``output``.

    Cells are filtered on RNA only. If the dataset also has proteins, the layout and clusterings are computed on
    the joint graph of both modalities and clustering names get the suffix ``_wnn``. Counts for any other
    modality are copied for the retained cells.
    """
    merged = Dataset.open(spark, source)
    _require_rna(merged)
    with scratch_scope(spark), DatasetWriter(
        spark, output, n_buckets=merged.n_buckets
    ) as dataset:
        dataset.notes["preprocessing"] = dataclasses.asdict(config)
        filter_and_normalize(
            merged["cells"], merged.bucketed("rna/matrix"), config, dataset
        )
        if dataset.notes["n_cells"] == 0:
            log.warning(
                "No cell of %s passed quality control; see the table qc/cells", source
            )

        cells = dataset["cells"]
        for modality in (name for name in merged.modalities if name not in MODALITIES):
            dataset.put_matrix(
                f"{modality}/matrix",
                merged[f"{modality}/matrix"].join(cells, "cell_id", "left_semi"),
            )
            dataset.put(f"{modality}/features", get_measured_genes(merged, modality))
        cells = cells.drop(
            *[name for name in cells.columns if name.startswith(CLUSTERING_PREFIXES)]
        )
        if "prot" in merged.modalities:
            _build_joint_embedding(merged, dataset, config.embedding)
            graph, clusterings = load_graph(
                dataset, JOINT_GRAPH_NAME
            ), build_clustering_grid(config.clustering, f"_{JOINT_GRAPH_NAME}")
            cells = cells.drop("rna_weight", "prot_weight").join(
                dataset[f"{JOINT_GRAPH_NAME}/weights"], "cell_id"
            )
        else:
            _reduce_rna(merged, dataset, config.embedding)
            _build_modality_graph(dataset, "rna", config.embedding)
            graph, clusterings = load_graph(dataset, "rna"), build_clustering_grid(
                config.clustering
            )

        def write_layout() -> None:
            layout = compute_umap_layout(
                graph, config.embedding.umap_n_components, config.embedding.seed
            )
            dataset.put("layout", layout.withColumnRenamed("id", "cell_id"))

        def write_clustered_cells() -> None:
            clustered = cells
            if clusterings:
                communities = find_communities(
                    graph, clusterings, config.clustering.seed
                )
                cluster_labels = pivot_clusterings(
                    communities, clusterings
                ).withColumnRenamed("id", "cell_id")
                clustered = cells.join(cluster_labels, "cell_id")
            dataset.put("cells", clustered)

        run_concurrently(spark, write_layout, write_clustered_cells)
    return dataset


def _require_rna(dataset: Dataset) -> None:
    if "rna" not in dataset.modalities:
        raise ValueError(f"The dataset at {dataset.path} has no RNA modality")


def get_rna_matrix(dataset: Dataset) -> DataFrame:
    _require_rna(dataset)
    return dataset["rna/matrix"]


def get_raw_counts(dataset: Dataset) -> DataFrame:
    """Return the RNA matrix with only its ``counts`` layer."""
    matrix = get_rna_matrix(dataset)
    if "counts" not in matrix.columns:
        raise ValueError(
            f"The dataset at {dataset.path} has no raw counts; preprocess it with store_raw_counts"
        )
    return matrix.select("cell_id", "genes", "counts")


def get_measured_genes(
    dataset: Dataset, modality: str, *, listed_only: bool = False
) -> DataFrame:
    """Return a modality's genes, optionally restricted to those in the input feature lists."""
    if f"{modality}/features" not in dataset:
        return get_distinct_genes(dataset[f"{modality}/matrix"])
    features = dataset[f"{modality}/features"]
    return (
        features.filter("listed")
        if listed_only and "listed" in features.columns
        else features
    ).select("gene")


def load_graph(dataset: Dataset, name: str) -> BlockGraph:
    """Load the ``rna``, ``prot`` or ``wnn`` graph from a preprocessed dataset."""
    return build_block_graph(dataset[f"{name}/neighbors"], dataset[f"{name}/graph"])


def _reduce_rna(
    merged: Dataset, dataset: DatasetWriter, config: EmbeddingConfig
) -> None:
    pca_model, variability = fit_pca_on_variable_genes(
        dataset["rna/matrix"], config.n_top_genes, config.n_pcs
    )
    listed_genes = get_measured_genes(merged, "rna", listed_only=True).selectExpr(
        "gene", "true AS listed"
    )
    features = (
        dataset["rna/features"]
        .join(variability, "gene")
        .join(listed_genes, "gene", "left")
    )
    _store_reduction(dataset, "rna", pca_model, features.fillna({"listed": False}))


def _reduce_proteins(
    merged: Dataset, dataset: DatasetWriter, config: EmbeddingConfig
) -> None:
    panel = get_measured_genes(merged, "prot", listed_only=True)
    proteins = collect_gene_names(panel)
    counts = merged.bucketed("prot/matrix").join(
        dataset["cells"].select("cell_id"), "cell_id", "left_semi"
    )
    matrix = dataset.put_matrix("prot/matrix", scale_proteins(counts, proteins))
    pca_model = fit_components(
        matrix, GeneScaling.already_scaled(proteins, "scaled"), config.n_pcs_prot
    )
    _store_reduction(dataset, "prot", pca_model, panel)


def _store_reduction(
    dataset: DatasetWriter, modality: str, pca_model: PCAModel, features: DataFrame
) -> None:
    scores = project(dataset[f"{modality}/matrix"], pca_model).select(
        "cell_id", "vector"
    )
    run_concurrently(
        dataset.spark,
        lambda: dataset.put(f"{modality}/scores", scores),
        lambda: dataset.put(f"{modality}/loadings", pca_model.table(dataset.spark)),
        lambda: dataset.put(
            f"{modality}/scaling", pca_model.scaling_table(dataset.spark)
        ),
        lambda: dataset.put(f"{modality}/features", features),
    )


def _build_modality_graph(
    dataset: DatasetWriter, modality: str, config: EmbeddingConfig
) -> None:
    points = dataset[f"{modality}/scores"].withColumnRenamed("cell_id", "id")
    find_neighbors = (
        nearest_neighbors if config.exact_neighbors else approximate_neighbors
    )
    _store_graph(
        dataset,
        modality,
        find_neighbors(points, config.n_neighbors - 1).drop("n_compared"),
        config,
    )


def _store_graph(
    dataset: DatasetWriter, name: str, neighbors: DataFrame, config: EmbeddingConfig
) -> None:
    neighbors = dataset.put(f"{name}/neighbors", neighbors.drop("space"))
    dataset.put(f"{name}/graph", compute_connectivities(neighbors, config.n_neighbors))


def _build_joint_embedding(
    merged: Dataset, dataset: DatasetWriter, config: EmbeddingConfig
) -> None:
    run_concurrently(
        dataset.spark,
        lambda: _reduce_rna(merged, dataset, config),
        lambda: _reduce_proteins(merged, dataset, config),
    )

    def build_joint_graph() -> None:
        rna, prot = (dataset[f"{name}/scores"].toDF("id", name) for name in MODALITIES)
        joint = find_joint_neighbors(
            rna.join(prot, "id"), config.n_neighbors - 1, exact=config.exact_neighbors
        )
        dataset.put(
            f"{JOINT_GRAPH_NAME}/weights",
            joint.weights.withColumnRenamed("id", "cell_id"),
        )
        _store_graph(dataset, JOINT_GRAPH_NAME, joint.neighbors, config)

    graph_tasks = [
        functools.partial(_build_modality_graph, dataset, modality, config)
        for modality in MODALITIES
    ]
    run_concurrently(dataset.spark, build_joint_graph, *graph_tasks)

"""PCA of a standardised, clipped expression matrix.

The standardised matrix is dense, so it is only materialised in small blocks within tasks. The size of each
task's aggregate depends on the number of genes, not the number of cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.arrays import to_coo_entries, split_batches, with_vector_column
from cytolake.functions.values import SCALE_LIMIT
from cytolake.operators.matrix import get_cell_columns
from cytolake.operators.partial_sums import sum_over_partitions
from cytolake.operators.variable_genes import find_variable_genes
from cytolake.runtime import collect_bounded, materialize

# Gene limit for building the full covariance matrix (128 MiB). Above it, a matrix-free solver is used.
MAX_EXACT_GENES = 4096
MAX_GENES = 500_000
MAX_LOADINGS = 20_000_000
MIN_VARIANCE = 1e-9
OVERSAMPLING = 20
# Maximum number of blocks in the Krylov basis before restarting from the leading Ritz vectors.
MAX_BLOCKS = 8
# Approximate error bound on a loading at convergence, subject to floating-point precision.
MAX_LOADING_ERROR = 1e-10
MIN_RELATIVE_RESIDUAL = 1e-12


@dataclass(frozen=True)
class GeneScaling:
    """Standardisation parameters for one layer: the sorted genes with their means and standard deviations."""

    layer: str
    genes: pa.Array
    mean: np.ndarray
    sd: np.ndarray

    @staticmethod
    def of(genes: DataFrame, layer: str) -> GeneScaling:
        """Build the scaling from a DataFrame with ``gene``, ``gene_mean`` and ``gene_sd`` columns."""
        table = collect_bounded(
            genes.select("gene", "gene_mean", "gene_sd"), MAX_GENES, "genes to reduce"
        )
        table = table.sort_by("gene")
        return GeneScaling(
            layer,
            table["gene"].combine_chunks(),
            np.array(table["gene_mean"]),
            np.array(table["gene_sd"]),
        )

    @staticmethod
    def already_scaled(genes: list[str], layer: str) -> GeneScaling:
        return GeneScaling(
            layer,
            pa.array(sorted(genes), pa.string()),
            np.zeros(len(genes)),
            np.ones(len(genes)),
        )

    @property
    def zeros(self) -> np.ndarray:
        """The standardised, clipped value of an implicit zero for each gene."""
        return np.clip(-self.mean / self.sd, -SCALE_LIMIT, SCALE_LIMIT)

    def sparse(self, rows: pa.RecordBatch):
        row_idx, gene_idx, values = to_coo_entries(rows, self.layer, self.genes)
        return (
            row_idx,
            gene_idx,
            np.clip(
                (values - self.mean[gene_idx]) / self.sd[gene_idx],
                -SCALE_LIMIT,
                SCALE_LIMIT,
            ),
        )

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield dense standardised blocks. A trailing column of ones adds counts and sums to their Gram matrices."""
        default_row = np.append(self.zeros, 1.0)
        for batch in split_batches(batches, len(default_row) // 4):
            block = np.tile(default_row, (batch.num_rows, 1))
            row_idx, gene_idx, values = self.sparse(batch)
            block[row_idx, gene_idx] = values
            yield block


@dataclass(frozen=True)
class PCAModel:
    """A fitted PCA model. ``loadings`` has one row per gene and one column per component, by descending variance."""

    scaling: GeneScaling
    centre: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def table(self, spark: SparkSession) -> DataFrame:
        """Return loadings and explained variance, with one row per component (1-based) and gene."""
        n_genes, n_components = self.loadings.shape
        variance = np.repeat(self.variances, n_genes)
        columns = {
            "component": np.repeat(
                np.arange(1, n_components + 1, dtype=np.int32), n_genes
            ),
            "gene": self.scaling.genes.take(np.tile(np.arange(n_genes), n_components)),
            "loading": self.loadings.T.ravel(),
            "explained_variance": variance,
            "variance_ratio": variance / self.total_variance,
        }
        return spark.createDataFrame(pa.table(columns))

    def scaling_table(self, spark: SparkSession) -> DataFrame:
        """Return each gene's mean, standard deviation and ``centre`` (its mean after standardising and clipping)."""
        columns = {
            "gene": self.scaling.genes,
            "gene_mean": self.scaling.mean,
            "gene_sd": self.scaling.sd,
        }
        return spark.createDataFrame(pa.table(columns | {"centre": self.centre}))

    @staticmethod
    def restore(loadings_df: DataFrame, scaling_df: DataFrame, layer: str) -> PCAModel:
        """Rebuild a model from the output of ``table`` and ``scaling_table`` to project new cells."""
        genes = collect_bounded(scaling_df, MAX_GENES, "genes to reduce").sort_by(
            "gene"
        )
        mean, sd, centre = (
            np.array(genes[name], float) for name in ("gene_mean", "gene_sd", "centre")
        )
        rows = collect_bounded(
            loadings_df, min(len(genes) ** 2, MAX_LOADINGS), "loadings"
        )
        rows = rows.sort_by([("gene", "ascending"), ("component", "ascending")])
        n_components = len(rows) // max(len(genes), 1)
        loadings = np.array(rows["loading"], float).reshape(len(genes), n_components)
        variances = np.array(rows["explained_variance"][:n_components], float)
        total = (
            variances[0] / rows["variance_ratio"][0].as_py() if n_components else 0.0
        )
        return PCAModel(
            GeneScaling(layer, genes["gene"].combine_chunks(), mean, sd),
            centre,
            loadings,
            variances,
            total,
        )


def compute_top_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues above the numerical noise floor, and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_idx = np.flatnonzero(eigenvalues >= MIN_VARIANCE)[::-1][:n_components]
    return eigenvalues[top_idx], eigenvectors[:, top_idx]


def _normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip each component so that its largest-magnitude loading is positive, using the first in case of ties."""
    if loadings.size == 0:
        return loadings
    magnitudes = np.abs(loadings)
    max_idx = (magnitudes >= magnitudes.max(axis=0) - 1e-12).argmax(axis=0)
    return loadings * np.sign(loadings[max_idx, np.arange(loadings.shape[1])])


def fit_components(
    matrix: DataFrame, scaling: GeneScaling, n_components: int
) -> PCAModel:
    """Fit exact PCA in one pass by summing per-partition Gram matrices and decomposing the covariance.

    Above ``MAX_EXACT_GENES``, fall back to iterating until every component's residual is within tolerance.
    """
    n_cols = len(scaling.genes) + 1
    if n_cols > MAX_EXACT_GENES + 1:
        return _fit_iteratively(matrix, scaling, n_components, _has_converged, seed=0)

    def compute_gram_triangle(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((n_cols, n_cols))
        for block in scaling.blocks(batches):
            gram += block.T @ block
        return gram[np.tri(n_cols, dtype=bool)]

    gram = np.zeros((n_cols, n_cols))
    gram[np.tri(n_cols, dtype=bool)] = sum_over_partitions(
        matrix.select("genes", scaling.layer),
        compute_gram_triangle,
        n_cols * (n_cols + 1) // 2,
    )
    n_cells = gram[-1, -1]
    centre = gram[-1, :-1] / max(n_cells, 1)
    # Only the lower triangle is populated, which is all that eigh reads.
    covariance = (gram[:-1, :-1] - n_cells * np.outer(centre, centre)) / max(
        n_cells - 1, 1
    )
    variances, loadings = compute_top_eigenpairs(covariance, n_components)
    return PCAModel(
        scaling,
        centre,
        _normalize_signs(loadings),
        variances,
        float(np.trace(covariance)),
    )


def fit_components_iteratively(
    matrix: DataFrame,
    scaling: GeneScaling,
    n_components: int,
    *,
    tolerance: float = 0.01,
    seed: int = 0,
) -> PCAModel:
    """Fit the leading components by block Krylov iteration (Musco and Musco 2015), for any number of genes.

    Each pass multiplies the covariance by a small block of search directions. Iteration stops once the relative
    gain in explained variance is at most ``tolerance``. The loadings are orthonormal and their variances
    are exact, but they only approximate the optimal subspace.
    """
    variance_history = [0.0]

    def has_plateaued(variances: np.ndarray, residuals: np.ndarray) -> bool:
        variance_history.append(variances[: len(residuals)].sum())
        return (
            variance_history[-1] - variance_history[-2]
            <= tolerance * variance_history[-1]
        )

    return _fit_iteratively(matrix, scaling, n_components, has_plateaued, seed)


def _has_converged(variances: np.ndarray, residuals: np.ndarray) -> bool:
    """Check that each component's error bound, its residual norm divided by its eigengap, is within tolerance."""
    diffs = -np.diff(variances, prepend=np.inf, append=0.0)
    eigengaps = np.minimum(diffs[:-1], diffs[1:])[: len(residuals)]
    return bool(
        np.all(
            residuals
            <= MAX_LOADING_ERROR * eigengaps
            + MIN_RELATIVE_RESIDUAL * variances.max(initial=0)
        )
    )


def _fit_iteratively(
    matrix: DataFrame,
    scaling: GeneScaling,
    n_components: int,
    should_stop: Callable[[np.ndarray, np.ndarray], bool],
    seed: int,
) -> PCAModel:
    """Iterate until ``should_stop`` accepts the leading variances and the requested components' residual norms."""
    n_genes = len(scaling.genes)
    block_size = n_components + OVERSAMPLING
    matrix = materialize(matrix.select("genes", scaling.layer))
    basis = np.empty((n_genes, 0))
    cov_basis = np.empty((n_genes, 0))
    directions = _orthonormalize_against(
        np.random.default_rng(seed).normal(size=(n_genes, block_size)), basis
    )
    while True:
        cov_directions, centre, total_variance = _multiply_by_covariance(
            matrix, scaling, directions
        )
        basis = np.hstack([basis, directions])
        cov_basis = np.hstack([cov_basis, cov_directions])
        variances, eigenvectors = compute_top_eigenpairs(
            basis.T @ cov_basis, block_size
        )
        ritz_vectors = basis @ eigenvectors
        cov_ritz_vectors = cov_basis @ eigenvectors
        residuals = cov_ritz_vectors - ritz_vectors * variances
        if basis.shape[1] >= MAX_BLOCKS * block_size:
            basis, cov_basis = ritz_vectors, cov_ritz_vectors
        directions = _orthonormalize_against(residuals, basis)
        if (
            should_stop(variances, np.linalg.norm(residuals[:, :n_components], axis=0))
            or not directions.size
        ):
            loadings = _normalize_signs(ritz_vectors[:, :n_components])
            return PCAModel(
                scaling, centre, loadings, variances[:n_components], total_variance
            )


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the part of ``candidates`` that is orthogonal to ``basis``."""
    vectors, singular_values, _ = np.linalg.svd(
        candidates - basis @ (basis.T @ candidates), full_matrices=False
    )
    vectors = vectors[:, singular_values > 1e-9 * np.linalg.norm(candidates)]
    return np.linalg.qr(vectors - basis @ (basis.T @ vectors))[0]


def _multiply_by_covariance(
    matrix: DataFrame, scaling: GeneScaling, directions: np.ndarray
):
    """Return ``covariance @ directions``, the scaled gene means and the total variance.

    Each standardised row is a constant baseline plus a sparse delta, so cost scales with the stored entries.
    """
    n_genes, block_size = directions.shape
    shape = (n_genes + 1, block_size + 2)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums, baseline = np.zeros(shape), scaling.zeros
        for batch in split_batches(batches, n_genes):
            row_idx, gene_idx, values = scaling.sparse(batch)
            gene_idx = gene_idx.astype(np.intp)
            delta, n_rows = values - baseline[gene_idx], batch.num_rows
            scores = [
                baseline @ vec
                + np.bincount(row_idx, delta * vec.take(gene_idx), n_rows)
                for vec in directions.T
            ]
            for col_idx, score in enumerate([*scores, np.ones(n_rows)]):
                sums[:-1, col_idx] += baseline * score.sum() + np.bincount(
                    gene_idx, delta * score.take(row_idx), n_genes
                )
            sums[:-1, -1] += n_rows * baseline**2 + np.bincount(
                gene_idx, delta * (values + baseline[gene_idx]), n_genes
            )
            sums[-1, -1] += n_rows
        return sums

    sums = sum_over_partitions(
        matrix.select("genes", scaling.layer), compute_partial_sums, shape[0] * shape[1]
    ).reshape(shape)
    n_cells = sums[-1, -1]
    centre = sums[:-1, -2] / max(n_cells, 1)
    dof = max(n_cells - 1, 1)
    cov_directions = (
        sums[:-1, :block_size] - n_cells * np.outer(centre, centre @ directions)
    ) / dof
    return (
        cov_directions,
        centre,
        float(sums[:-1, -1].sum() - n_cells * centre @ centre) / dof,
    )


def project(matrix: DataFrame, model: PCAModel) -> DataFrame:
    """Return the matrix's cell columns plus a ``vector`` column of principal component scores."""
    scaling = model.scaling
    loadings = np.asfortranarray(model.loadings)
    baseline = scaling.zeros
    baseline_scores = (baseline - model.centre) @ loadings

    def compute_scores(rows: pa.RecordBatch) -> np.ndarray:
        row_idx, gene_idx, values = scaling.sparse(rows)
        # Sum in gene order so that identical cells get bitwise-identical scores regardless of storage layout.
        order = np.argsort(row_idx * len(baseline) + gene_idx)
        row_idx, gene_idx, delta = (
            row_idx[order],
            gene_idx[order],
            (values - baseline[gene_idx])[order],
        )
        scores = np.tile(baseline_scores, (rows.num_rows, 1))
        for component in range(loadings.shape[1]):
            scores[:, component] += np.bincount(
                row_idx, delta * loadings[gene_idx, component], rows.num_rows
            )
        return scores

    cell_columns = get_cell_columns(matrix)
    return with_vector_column(
        matrix.select(*cell_columns, "genes", scaling.layer),
        "vector",
        compute_scores,
        cell_columns,
    )


def fit_pca_on_variable_genes(
    matrix: DataFrame, n_top_genes: int, n_components: int
) -> tuple[PCAModel, DataFrame]:
    """Fit PCA on the highly variable genes of a log-normalised matrix, returning the model and the gene table."""
    genes = find_variable_genes(matrix, n_top_genes)
    return (
        fit_components(
            matrix,
            GeneScaling.of(genes.filter("highly_variable"), "norm_data"),
            n_components,
        ),
        genes,
    )


def explode_scores(scores: DataFrame) -> DataFrame:
    """Explode score vectors into one row per cell and component (1-based)."""
    exploded = scores.select("cell_id", F.posexplode("vector").alias("place", "score"))
    return exploded.selectExpr("cell_id", "place + 1 AS component", "score")

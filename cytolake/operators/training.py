"""Training of one-versus-rest logistic cell-type models from curated labels.

The weights are restricted to the leading principal components of the variable genes. This regularises
them and makes the problem small enough for Newton's method, which fits all labels of all models
together in a few passes over the data.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import to_matrix
from cytolake.operators.celltypes import CellTypeModels
from cytolake.operators.partial_sums import sum_over_partitions
from cytolake.operators.pca import PCAModel, fit_pca_on_variable_genes, project
from cytolake.operators.ranking import add_row_index
from cytolake.runtime import collect_bounded, create_local_dataframe, materialize

N_GENES = 2000
N_COMPONENTS = 50
RIDGE = 10.0
BIAS_RIDGE = 0.01
MAX_STEPS = 25
# Convergence threshold: fitting stops once the expected loss reduction per cell is below this for every label.
TOLERANCE = 1e-3
MAX_CLASSES = 2000


def add_holdout_flag(
    labelled: DataFrame, targets: Sequence[str], stride: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``held_out``, true for every ``stride``-th cell in a deterministic pseudorandom order.

    The split is stratified by which targets are non-null, so the holdout fraction applies to each target.
    """
    stratum = F.concat_ws(
        "", *[F.col(target).isNull().cast("int") for target in targets]
    )
    hashed = labelled.withColumns(
        {"stratum": stratum, "draw": F.xxhash64("cell_id", F.lit(seed))}
    )
    indexed = add_row_index(hashed, ["stratum"], "draw", "place")
    return indexed.select(
        *labelled.columns, (F.col("place") % stride == stride // 2).alias("held_out")
    )


def train_models(matrix: DataFrame, targets: Sequence[str]) -> CellTypeModels:
    """Fit one model per label column of a stored log-normalised matrix, named after the column.

    Cells with a null label are excluded when fitting that model.
    """
    pca_model, _ = fit_pca_on_variable_genes(matrix, N_GENES, N_COMPONENTS)
    scores = materialize(project(matrix, pca_model).select(*targets, "vector"))
    labels = scores.unpivot([], list(targets), "model", "label").dropna().distinct()
    classes = sorted(
        zip(*collect_bounded(labels, MAX_CLASSES, "classes").to_pydict().values())
    )
    coefficients = _fit_logistic_regression(
        scores, classes, width=len(pca_model.variances) + 1
    )
    return _convert_to_gene_weights(matrix, pca_model, classes, coefficients)


def _fit_logistic_regression(
    scores: DataFrame, classes: list[tuple[str, str]], width: int
) -> np.ndarray:
    """Return one row of fitted coefficients per class: one per component, followed by the intercept."""
    ridge = np.append(np.full(width - 1, RIDGE), BIAS_RIDGE)
    best_coefs = np.zeros((len(classes), width))
    step = np.zeros((len(classes), width))
    best_loss = np.full(len(classes), np.inf)
    n_cells = scores.count()
    for _ in range(MAX_STEPS if classes else 0):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            scores, classes, trial_coefs
        )
        loss = loss + (ridge * trial_coefs**2).sum(axis=1) / 2
        gradient = gradient + ridge * trial_coefs
        newton_step = -np.linalg.solve(hessian + np.diag(ridge), gradient[..., None])[
            ..., 0
        ]
        # Backtracking line search: halve the step for classes whose loss increased.
        improved = loss <= best_loss + 1e-9 * n_cells
        best_coefs[improved], best_loss[improved] = (
            trial_coefs[improved],
            loss[improved],
        )
        step = np.where(improved[:, None], newton_step, step / 2)
        if (
            improved.all()
            and -(gradient * newton_step).sum(axis=1).min() / 2 < TOLERANCE * n_cells
        ):
            return best_coefs + step
    if classes:
        warnings.warn(
            f"The cell-type models have not converged after {MAX_STEPS} steps",
            RuntimeWarning,
            stacklevel=3,
        )
    return best_coefs


def _compute_loss_and_derivatives(
    scores: DataFrame, classes: list[tuple[str, str]], coefficients: np.ndarray
):
    """Compute each class's logistic loss, gradient and Hessian, summed over all cells in one pass."""
    width = coefficients.shape[1]
    shape = (len(classes), width + 2, width)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            for model in dict.fromkeys(name for name, _ in classes):
                rows = batch.select([model, "vector"]).drop_null()
                if rows.num_rows == 0:
                    continue
                features = np.column_stack(
                    [to_matrix(rows["vector"]), np.ones(rows.num_rows)]
                )
                labels = rows[model]
                for class_idx in (
                    i for i, (name, _) in enumerate(classes) if name == model
                ):
                    is_positive = np.asarray(labels) == classes[class_idx][1]
                    logits = features @ coefficients[class_idx]
                    probability = (1 + np.tanh(logits / 2)) / 2
                    sums[class_idx, 0, 0] += (
                        np.logaddexp(0, logits) - is_positive * logits
                    ).sum()
                    sums[class_idx, 1] += (probability - is_positive) @ features
                    sums[class_idx, 2:] += (
                        features.T * (probability * (1 - probability))
                    ) @ features
        return sums

    sums = sum_over_partitions(
        scores, compute_partial_sums, int(np.prod(shape))
    ).reshape(shape)
    return sums[:, 0, 0], sums[:, 1], sums[:, 2:]


def _convert_to_gene_weights(
    matrix: DataFrame,
    pca_model: PCAModel,
    classes: list[tuple[str, str]],
    coefficients: np.ndarray,
) -> CellTypeModels:
    spark = matrix.sparkSession
    scaling = pca_model.scaling
    weights = coefficients[:, :-1] @ pca_model.loadings.T
    bias = coefficients[:, -1] - weights @ pca_model.centre
    class_params = create_local_dataframe(
        spark,
        [
            (*class_key, intercept, row)
            for class_key, intercept, row in zip(
                classes, bias.tolist(), weights.tolist()
            )
        ],
        "model string, label string, bias double, weights array<double>",
    )
    genes = create_local_dataframe(
        spark,
        zip(
            range(len(scaling.genes)),
            scaling.genes.to_pylist(),
            scaling.mean.tolist(),
            scaling.sd.tolist(),
        ),
        "place int, gene string, mean double, sd double",
    )
    rows = class_params.selectExpr(
        "model", "label", "posexplode(weights) AS (place, weight)"
    ).join(genes, "place")
    return CellTypeModels(
        rows.select("model", "label", "gene", "weight", "mean", "sd"),
        class_params.drop("weights"),
    )

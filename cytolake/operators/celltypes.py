"""Cell-type annotation with linear one-versus-rest models (Domínguez Conde et al. 2022)."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.arrays import to_coo_entries, with_vector_column
from cytolake.functions.names import column
from cytolake.functions.values import SCALE_LIMIT, array_literal, sigmoid
from cytolake.operators.matrix import get_cell_columns, entries
from cytolake.runtime import (
    TooManyRowsError,
    collect_bounded,
    create_local_dataframe,
    lookup,
)

MAX_LABELS = 50_000
# Models within these limits are sent to every task as a dense matrix; larger ones are joined to the matrix entries.
MAX_WEIGHT_ROWS = 2_000_000
MAX_DENSE_WEIGHTS = 16_000_000
LABEL_SUFFIX = "_predicted_labels"


@dataclass(frozen=True)
class CellTypeModels:
    """Linear classifiers stored as ``weights`` (model, label, gene, weight, mean, sd) and ``bias`` (model, label, bias).

    A cell's decision score for a label is the bias plus the weighted sum of its standardized expression values,
    each capped at 10.
    """

    weights: DataFrame
    bias: DataFrame

    @functools.cached_property
    def labels(self) -> list[tuple[str, str, float]]:
        """Sorted ``(model, label, bias)`` tuples. A label's index in this list is its ``slot``."""
        table = collect_bounded(
            self.bias.select("model", "label", "bias"), MAX_LABELS, "model labels"
        )
        return sorted(zip(*table.to_pydict().values()))

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys(model for model, _, _ in self.labels))

    def select(self, names: Sequence[str]) -> CellTypeModels:
        if unknown := sorted(set(names) - set(self.names)):
            raise ValueError(
                f"Unknown cell-type models {unknown}; available are {self.names}"
            )
        is_selected = F.col("model").isin(*names)
        return CellTypeModels(
            self.weights.filter(is_selected), self.bias.filter(is_selected)
        )

    def restricted_to(self, genes: DataFrame) -> CellTypeModels:
        """Drop the weights of genes that are not measured in the dataset."""
        return CellTypeModels(
            self.weights.join(genes.select("gene"), "gene", "left_semi"), self.bias
        )

    @functools.cached_property
    def slotted_weights(self) -> DataFrame:
        slots = [
            (model, label, slot) for slot, (model, label, _) in enumerate(self.labels)
        ]
        slot_lookup = create_local_dataframe(
            self.bias.sparkSession, slots, "model string, label string, slot int"
        )
        joined = self.weights.join(F.broadcast(slot_lookup), ["model", "label"])
        return joined.select("slot", "gene", "weight", "mean", "sd")

    @functools.cached_property
    def dense(self) -> _DenseModels | None:
        try:
            rows = collect_bounded(
                self.slotted_weights, MAX_WEIGHT_ROWS, "model weights"
            )
        except TooManyRowsError:
            return None
        return _DenseModels.build(rows, np.array([bias for _, _, bias in self.labels]))


@dataclass(frozen=True)
class _DenseModels:
    """All models combined into one dense weight matrix. Each term is a distinct ``(gene, mean, sd)`` feature."""

    genes: pa.Array
    term_gene: np.ndarray
    mean: np.ndarray
    sd: np.ndarray
    weights: np.ndarray
    weight_column: np.ndarray
    bias: np.ndarray

    @staticmethod
    def build(rows: pa.Table, bias: np.ndarray) -> _DenseModels | None:
        rows = rows.sort_by("gene")
        genes = rows["gene"].combine_chunks().dictionary_encode()
        term_keys = np.column_stack(
            [np.asarray(values) for values in (genes.indices, rows["mean"], rows["sd"])]
        )
        terms, term_idx = np.unique(term_keys, axis=0, return_inverse=True)
        if not 0 < len(terms) * len(bias) <= MAX_DENSE_WEIGHTS:
            return None
        weights = np.zeros((len(bias), len(terms)))
        weights[np.asarray(rows["slot"]), term_idx] = rows["weight"]
        # Labels with identical weights share one result column, so floating-point rounding cannot break their tie.
        first_slots = {}
        canonical_slots = np.array(
            [
                first_slots.setdefault(row.tobytes(), slot)
                for slot, row in enumerate(weights)
            ]
        )
        gene_idx, mean, sd = terms.T.copy()
        return _DenseModels(
            genes.dictionary,
            gene_idx.astype(np.int64),
            mean,
            sd,
            weights.T,
            canonical_slots,
            bias,
        )

    def decide(self, rows: pa.RecordBatch) -> np.ndarray:
        expression = np.zeros((rows.num_rows, len(self.genes)))
        row_idx, gene_idx, values = to_coo_entries(rows, "norm_data", self.genes)
        expression[row_idx, gene_idx] = values
        scaled = np.minimum(
            (expression.take(self.term_gene, axis=1) - self.mean) / self.sd, SCALE_LIMIT
        )
        return (scaled @ self.weights)[:, self.weight_column] + self.bias


def _score_in_tasks(matrix: DataFrame, dense_models: _DenseModels) -> DataFrame:
    cell_cols = get_cell_columns(matrix)
    rows = matrix.select(*cell_cols, "genes", "norm_data")
    return with_vector_column(
        rows,
        "decisions",
        dense_models.decide,
        cell_cols,
        width=len(dense_models.term_gene),
    )


def _score_by_join(matrix: DataFrame, models: CellTypeModels) -> DataFrame:
    """Compute decision scores as the baseline for an all-zero cell plus the deltas from each cell's sparse entries."""
    weights = models.slotted_weights.withColumn(
        "at_zero", F.expr(f"least(-mean / sd, {SCALE_LIMIT})")
    )
    baseline_scores = [bias for _, _, bias in models.labels]
    offsets = weights.groupBy("slot").agg(F.expr("sum(weight * at_zero) AS offset"))
    for row in collect_bounded(offsets, MAX_LABELS, "model labels").to_pylist():
        baseline_scores[row["slot"]] += row["offset"]
    deltas = (
        entries(matrix, "norm_data")
        .join(weights, "gene")
        .groupBy("cell_id", "slot")
        .agg(
            F.expr(
                f"sum(weight * (least((norm_data - mean) / sd, {SCALE_LIMIT}) - at_zero)) AS change"
            )
        )
        .groupBy("cell_id")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, change))) AS changes"))
    )
    scores = F.transform(
        array_literal(baseline_scores, "double"),
        lambda baseline, slot: baseline
        + F.coalesce(F.try_element_at("changes", slot), F.lit(0.0)),
    )
    cell_cols = get_cell_columns(matrix)
    return (
        matrix.select(*cell_cols)
        .join(deltas, "cell_id", "left")
        .select(*cell_cols, scores.alias("decisions"))
    )


def _compute_decision_scores(matrix: DataFrame, models: CellTypeModels) -> DataFrame:
    """Return one row per cell and model, with the parallel arrays ``labels`` (sorted) and ``decisions``."""
    scored = (
        _score_in_tasks(matrix, models.dense)
        if models.dense
        else _score_by_join(matrix, models)
    )
    model_slices = {}
    for slot, (model, label, _) in enumerate(models.labels):
        model_slices.setdefault(
            model, {"model": model, "start": slot + 1, "labels": []}
        )["labels"].append(label)
    slices = array_literal(
        list(model_slices.values()),
        "struct<model: string, start: int, labels: array<string>>",
    )
    return scored.select("*", F.inline(slices)).withColumn(
        "decisions", F.expr("slice(decisions, start, size(labels))")
    )


def predict(matrix: DataFrame, models: CellTypeModels) -> DataFrame:
    """Predict each cell's top label and its probability for each model, using the ``norm_data`` layer.

    The matrix's cell columns are preserved. Ties go to the first label in code point order.
    """
    max_score = F.array_max("decisions")
    return _compute_decision_scores(matrix, models).select(
        *get_cell_columns(matrix),
        "model",
        F.element_at(
            "labels", F.array_position("decisions", max_score).cast("int")
        ).alias("predicted_labels"),
        sigmoid(max_score).alias("conf_score"),
    )


def label_probabilities(matrix: DataFrame, models: CellTypeModels) -> DataFrame:
    """Return the decision score, probability and rank for every cell, model and label."""
    ranked = _compute_decision_scores(matrix, models).selectExpr(
        "cell_id",
        "model",
        "posexplode(sort_array(zip_with(decisions, labels, (d, l) -> struct(-d AS negated, l AS label))))",
    )
    score = -F.col("col.negated")
    return ranked.select(
        "cell_id",
        "model",
        "col.label",
        score.alias("decision"),
        sigmoid(score).alias("probability"),
        F.expr("pos + 1 AS label_rank"),
    )


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Add ``majority_voting``, each model's most frequent label in the cell's ``over_clustering`` group.

    ``vote_fraction`` is the fraction of the group with that label. ``predictions`` is scanned twice.
    """
    keys = ["model", "over_clustering"]
    majority_labels = (
        predictions.groupBy(*keys, "predicted_labels")
        .agg(F.count("*").alias("votes"))
        .groupBy(*keys)
        .agg(
            F.expr(
                "min_by(predicted_labels, struct(-votes, predicted_labels)) AS majority_voting"
            ),
            F.expr("max(votes) / sum(votes) AS vote_fraction"),
        )
    )
    joined = predictions.join(lookup(majority_labels), keys)
    return joined.select(*predictions.columns, "majority_voting", "vote_fraction")


def model_overlap(weights: DataFrame, genes: DataFrame) -> DataFrame:
    """Count each model's genes found in ``genes`` and compute their fraction of its total absolute weight.

    ``genes`` must not contain duplicates.
    """
    flagged = weights.join(genes.selectExpr("gene", "true AS shared"), "gene", "left")
    return flagged.groupBy("model").agg(
        F.expr("count(DISTINCT label) AS n_labels"),
        F.expr("count(DISTINCT gene) AS n_model_genes"),
        F.expr("count(DISTINCT gene) FILTER (WHERE shared) AS n_shared_genes"),
        F.expr(
            "try_divide(sum(if(shared, abs(weight), 0)), sum(abs(weight))) AS weight_fraction"
        ),
    )


def model_crosstab(predictions: DataFrame) -> DataFrame:
    """Cross-tabulate cell counts by predicted label for every pair of models.

    Cells are pre-aggregated by their full set of labels, so model pairs are generated once per distinct set.
    """
    labels_per_cell = predictions.groupBy("cell_id").agg(
        F.expr(
            "sort_array(collect_list(struct(model, predicted_labels AS label))) AS calls"
        )
    )
    counts = (
        labels_per_cell.groupBy("calls")
        .count()
        .selectExpr("count", "calls", "posexplode(calls) AS (place, a)")
        .selectExpr("count", "a", "explode(slice(calls, place + 2, size(calls))) AS b")
        .selectExpr(
            "a.model AS model_a",
            "b.model AS model_b",
            "a.label AS label_a",
            "b.label AS label_b",
            "count",
        )
        .groupBy("model_a", "model_b", "label_a", "label_b")
        .agg(F.sum("count").alias("n_cells"))
    )
    fraction = F.expr(
        "n_cells / sum(n_cells) OVER (PARTITION BY model_a, model_b, label_a)"
    )
    return counts.withColumn("fraction_of_a", fraction)


def label_agreement(predictions: DataFrame, ref_col: str) -> DataFrame:
    """Compute the distribution of each model's predicted labels within each curated class in ``ref_col``."""
    grouped = predictions.dropna(subset=ref_col).groupBy(
        "model", ref_col, "predicted_labels"
    )
    counts = grouped.agg(
        F.expr("count(*) AS n_cells"), F.expr("avg(conf_score) AS mean_conf_score")
    )
    return counts.withColumn(
        "fraction",
        F.col("n_cells") / F.sum("n_cells").over(Window.partitionBy("model", ref_col)),
    )


def with_annotation_columns(
    cells: DataFrame, annotations: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add a column ``<model>_<field>`` to ``cells`` for each model and each field of ``annotations``."""
    fields = [name for name in annotations.columns if name not in ("cell_id", "model")]
    pivot_exprs = {
        f"{model}_{field}": F.max(F.when(F.col("model") == model, F.col(field)))
        for model in models
        for field in fields
    }
    if not pivot_exprs:
        return cells
    pivoted = annotations.groupBy("cell_id").agg(
        *[expr.alias(name) for name, expr in pivot_exprs.items()]
    )
    return cells.drop(*pivot_exprs).join(pivoted, "cell_id", "left")


def annotated_models(cells: DataFrame) -> list[str]:
    """Return the sorted names of the models with label columns in ``cells``. Reports start with the first model."""
    return sorted(
        name.removesuffix(LABEL_SUFFIX)
        for name in cells.columns
        if name.endswith(LABEL_SUFFIX)
    )


def unpivot_annotations(
    cells: DataFrame, keep: Sequence[str] = ("cell_id",)
) -> DataFrame:
    """Unpivot a cell table's annotation columns to one row per cell and model, with a 1-based ``model_no``."""
    model_structs = [
        F.struct(
            F.lit(model),
            F.lit(model_no),
            column(f"{model}{LABEL_SUFFIX}"),
            column(f"{model}_conf_score"),
        ).cast(
            "struct<model: string, model_no: int, predicted_labels: string, conf_score: double>"
        )
        for model_no, model in enumerate(annotated_models(cells), start=1)
    ]
    if not model_structs:
        raise ValueError(f"The cell table has no column ending in {LABEL_SUFFIX!r}")
    return cells.select(*keep, F.inline(F.array(*model_structs)))


def annotation_summary(cells: DataFrame) -> DataFrame:
    """Return the labeled cell count, distinct label count and mean confidence for each model in a cell table."""
    return (
        unpivot_annotations(cells, keep=())
        .groupBy("model", "model_no")
        .agg(
            F.expr("count(predicted_labels) AS n_cells"),
            F.expr("count(DISTINCT predicted_labels) AS n_labels"),
            F.expr("avg(conf_score) AS mean_conf_score"),
        )
    )

"""Test against hand-calculated results for a synthetic three-cell study."""

import math

import numpy as np
import pytest

from cytolake.config import DoubletConfig, QcConfig
from cytolake.operators import diagnostics, qc, training
from cytolake.operators.doublets import doublet_rates
from cytolake.operators.merge import build_feature_table
from cytolake.operators.normalize import log_normalize
from cytolake.operators.reports import cells_per_cluster, celltype_composition
from cytolake.queries import celltypes, inputs, normalization, reports
from cytolake.queries.qc import qc_attrition_funnel, qc_removal_summary
from tests.made_up import START_TIME, make_matrix_df, simulate_counts, write_table

TABLES = {
    "cells": [
        (1, "a", "A", None, START_TIME),
        (2, "a", "B", None, START_TIME),
        (3, "b", "A", None, START_TIME),
    ],
    "rna_counts": [
        *[
            (1, "a", "g", 3.0),
            (1, "a", "g", 3.0),
            (1, "a", "h", 1.0),
            (9, "z", "g", 5.0),
        ],
        *[(2, "a", "g", 2.0), (2, "a", "neg", -1.0), (2, "a", "h", math.nan)],
    ],
    "protein_counts": [
        (1, "a", "p", 3.0),
        (1, "a", "g", None),
        (2, "a", "p", 0.0),
        (8, "c", "p", 7.0),
    ],
    "features": [
        *[
            ("1", "g", "rna", 2, None),
            ("2", "h", "rna", 1, None),
            ("3", "neg", "rna", None, None),
        ],
        *[("4", "p", "prot", None, None), ("5", "g", "prot", None, None)],
    ],
    "model_weights": [
        ("m1", "on", "g", 1.0, 0.0, 1.0),
        ("m2", "x", "h", 1.0, 0.0, 1.0),
    ],
    "model_bias": [
        ("m1", "on", 0.0),
        ("m1", "off", 1.0),
        ("m2", "x", 0.0),
        ("m2", "y", 1.0),
    ],
    "cell_labels": [(1, "l", "T"), (2, "l", "T"), (3, "l", None)],
}
# H is the log-normalized value of gene h in one of the three cells.
H, ROOT_3 = math.log(2501), math.sqrt(3)

EXAMPLES = {
    normalization.clean_matrix: (
        "true",
        [(1, "g", 3, 10), (1, "h", 1, 1), (2, "g", 2, 10), (9, "g", 5, 10)],
    ),
    normalization.scale_genes: (
        "gene = 'h'",
        [(1, "h", 2 / ROOT_3, -1 / ROOT_3, H / 3, H / ROOT_3)],
    ),
    normalization.protein_clr: ("true", [(1, "p", 3, math.log(2.5))]),
    inputs.dataset_shape: (
        "true",
        [("prot", 3, 2, 2, 1 / 3, 0, 7, True), ("rna", 3, 3, 4, 4 / 9, -1, 3, True)],
    ),
    inputs.modality_overlap: (
        "true",
        [("a", 2, 0, 0, 1), ("b", 0, 1, 0, 0), ("c", 0, 0, 1, 0)],
    ),
    reports.qc_histogram_by_file: (
        "metric = 'total_counts' AND source_file = 'a'",
        [
            ("a", "total_counts", 25, 2, 2.08, 1, 0.5),
            ("a", "total_counts", 49, 3.92, 4, 1, 0.5),
        ],
    ),
    reports.feature_menu: (
        "true",
        [
            ("prot", "g", 1, True, 0),
            ("prot", "p", 2, False, 1),
            ("rna", "g", 2, False, 2),
            ("rna", "h", 1, True, 1),
        ],
    ),
    celltypes.celltype_model_crosstab: (
        "true",
        [
            ("m1", "m2", "off", "y", 1, 1),
            ("m1", "m2", "on", "x", 1, 0.5),
            ("m1", "m2", "on", "y", 1, 0.5),
        ],
    ),
    celltypes.celltype_label_agreement: (
        "model = 'm2'",
        [
            ("m2", "T", "x", 1, 2501 / 2502, 0.5),
            ("m2", "T", "y", 1, 1 / (1 + math.exp(-1)), 0.5),
        ],
    ),
}


def write_tables(study_dir, tables):
    for name, rows in tables.items():
        write_table(study_dir / f"{name}.parquet", name, rows)
    return str(study_dir)


def assert_rows(actual_df, expected):
    assert sorted(map(tuple, actual_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, query):
    condition, expected = EXAMPLES[query]
    assert_rows(
        query(spark, write_tables(tmp_path, TABLES)).filter(condition), expected
    )


def test_model_overlap_counts_only_genes_detected_in_five_cells_passing_min_genes(
    spark, tmp_path
):
    counts = [
        (cell_id, "a", f"g{gene}", 1.0)
        for cell_id in range(5)
        for gene in range(200 + (cell_id < 4))
    ]
    weights = [
        ("m", "x", "g0", -3.0, 0.0, 1.0),
        ("m", "y", "g200", 0.5, 0.0, 1.0),
        ("m", "y", "G0", 0.5, 0.0, 1.0),
    ]
    cells = [(cell_id, "a", "A", None, START_TIME) for cell_id in range(5)]
    study_dir = write_tables(
        tmp_path,
        TABLES | {"cells": cells, "rna_counts": counts, "model_weights": weights},
    )
    assert_rows(
        celltypes.celltype_model_overlap(spark, study_dir), [("m", 2, 3, 1, 0.75)]
    )


def test_feature_table_counts_distinct_inputs_per_gene_for_any_input_number(table):
    input_numbers = [-1, 0, 1, 1, 63, 64, 65, 129]
    matrix_df = table(
        "input_no int, genes array<string>, counts array<double>",
        *[(n, ["g"], [2.0]) for n in input_numbers],
    )
    genes_df = build_feature_table(matrix_df, 8, table("gene string", ("unseen",)))
    assert sorted(genes_df.collect()) == [
        ("g", False, 7, 8, 16, 2),
        ("unseen", True, 0, 0, 0, 0),
    ]


def test_file_mixing(table):
    neighbors_df = table(
        "id bigint, neighbors array<bigint>", (1, [2]), (2, [1]), (3, [1]), (4, [3])
    )
    files_df = table(
        "id bigint, source_file string", (1, "a"), (2, "a"), (3, "b"), (4, "b")
    )
    assert_rows(
        diagnostics.file_mixing(neighbors_df, files_df),
        [("a", 2, 1, 1 / 3, 3), ("b", 2, 0.5, 1 / 3, 1.5)],
    )


@pytest.mark.parametrize(
    ("ignore_nan", "expected"),
    [(False, (None, None, 6, 0, 0)), (True, (-2, 8, 6, 0, 1))],
)
def test_nan_metric_disables_its_thresholds_unless_ignore_nan_is_set(
    table, ignore_nan, expected
):
    schema = ", ".join(
        f"{name} double" for name in ("n_genes_by_counts", *qc.OUTLIER_METRICS)
    )
    metrics_df = table(
        schema,
        *[(500.0, *[value] * 6) for value in (1.0, 2.0, 3.0, 4.0, 100.0, math.nan)],
    )
    status_df, thresholds = qc.assign_qc_status(
        metrics_df, QcConfig(ignore_nan=ignore_nan)
    )
    outliers_df = status_df.filter("qc_status = 'outlier'").selectExpr(
        "string(pct_counts_mt)"
    )
    assert sorted(value for (value,) in outliers_df.collect()) == (
        ["100.0", "NaN"] if ignore_nan else []
    )
    failures_df = qc.count_failures_by_metric(metrics_df, thresholds).filter(
        "metric = 'log1p_total_counts'"
    )
    assert tuple(failures_df.first())[2:] == expected


def test_training_warns_when_not_converged_within_max_steps(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_STEPS", 1)
    matrix_df = log_normalize(
        make_matrix_df(
            spark, simulate_counts(np.arange(40) % 2, 30, np.random.default_rng(0))
        )
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        training.train_models(
            matrix_df.selectExpr("*", "string(cell_id % 2) AS kind"), ["kind"]
        )


def test_manifest_check_removal_summary_and_attrition_funnel(spark, tmp_path):
    # File a has a median near 303 genes and a median absolute deviation of 2, so only its 20-gene cell is an outlier.
    n_genes = {1: 300, 2: 302, 3: 304, 4: 306, 5: 20, 6: 304, 7: 150}
    cells = [
        (
            cell_id,
            "b" if cell_id == 7 else "a",
            "A",
            "Multiplet" if cell_id == 6 else "s",
            START_TIME,
        )
        for cell_id in n_genes
    ]
    counts = [
        (cell_id, file, f"g{gene}", 3.0)
        for cell_id, file, *_ in cells
        for gene in range(n_genes[cell_id])
    ]
    files = [
        ("a", 1, ".H5MU", ["ADT", "RNA", None], START_TIME),
        ("b", 2, ".zip", ["rna"], START_TIME),
    ]
    files += [("c", 3, ".mtx", [], START_TIME)]
    for name, rows in {
        "cells": cells,
        "rna_counts": counts + counts[:1],
        "input_files": files,
    }.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)

    assert sorted(inputs.input_manifest_check(spark, str(tmp_path)).collect()) == [
        ("a", "multi", "prot,rna", True, True, 6, 1537),
        ("b", "unsupported", "rna", False, False, 1, 150),
        ("c", "text", "", False, False, 0, 0),
    ]
    removal_summary = (
        qc_removal_summary(spark, str(tmp_path))
        .sort("qc_mode", "is_total", "source_file")
        .collect()
    )
    assert [row[3:] for row in removal_summary[:3]] == [
        (6, 1, 1 / 6),
        (1, 0, 0),
        (7, 1, 1 / 7),
    ]
    assert [row[3:] for row in removal_summary[3:]] == [
        (6, 1, 1 / 6),
        (1, 1, 1),
        (7, 2, 2 / 7),
    ]
    funnel = sorted(qc_attrition_funnel(spark, str(tmp_path)).collect())
    assert funnel == [("a", 6, 5, 4, 4, 303, 909), ("b", 1, 1, 1, 0, None, None)]


def test_doublet_rates_cluster_sizes_and_celltype_composition(table):
    cells_df = table(
        "cell_id int, source_file string, sample_name string, predicted_doublet boolean, leiden_1 string",
        *[
            (1, "a", "s", True, "2"),
            (2, "a", "s", False, "2"),
            (3, "a", "s", False, "10"),
        ],
        *[(4, "a", None, False, "2"), (5, "b", "s", False, None)],
    )
    rates = (
        doublet_rates(cells_df, DoubletConfig())
        .sort("is_total", "source_file")
        .collect()
    )
    assert [row[2:] for row in rates] == [
        (4, 1, 3, 0.25, 0.1),
        (1, 0, 1, 0, 0.1),
        (5, 1, 4, 0.2, 0.1),
    ]
    cluster_sizes = sorted(row[1:] for row in cells_per_cluster(cells_df).collect())
    assert cluster_sizes == [("10", 1, 2, 0), ("2", 3, 1, 1), ("nan", 1, 3, 2)]
    labels_df = cells_df.selectExpr(
        "*", "'m' AS model", "if(cell_id = 1, 'B', 'T') AS predicted_labels"
    )
    composition = sorted(row[1:] for row in celltype_composition(labels_df).collect())
    assert composition == [
        ("a | nan", "T", 1, 1),
        ("a | s", "B", 1, 1 / 3),
        ("a | s", "T", 2, 2 / 3),
        ("b | s", "T", 1, 1),
    ]

"""Synthetic study tables for tests, with deliberately malformed and edge-case rows."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cytolake.runtime import create_local_dataframe, materialize
from cytolake.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
SOURCE_FILES = ["lane 1", "größe.v2", "_pooled[a]", "TOTAL", "lonely"]
SAMPLES = [
    "s1",
    "s1",
    "s2",
    "S1",
    " s2 ",
    "",
    None,
    "nan",
    'a,"b"',
    "検体",
    "x MULTIPLET",
    "undetermined ",
    "s3",
]
EDGE_CASE_GENES = [
    "MT-A",
    "mt-b",
    "MTOR",
    "RPS1",
    "Rpl2",
    "RPA",
    "HBA",
    "hbb",
    "HBP1",
    "HB",
    "HB(",
    "2E4",
    "007",
    "a,b",
    "é",
]
GENES = EDGE_CASE_GENES + [f"G{i}" for i in range(385)]
PROTEINS = ["G1", "α/β|7", "silent", *(f"P{i}" for i in range(11))]
CELL_TYPES = ["big, early", "γ-high", "7"]
INVALID_COUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    columns = {
        field: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (field, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def simulate_counts(
    cell_types: np.ndarray, n_genes: int, rng: np.random.Generator, depth: float = 2.0
) -> np.ndarray:
    """Simulate Poisson counts, giving each cell type its own highly expressed genes."""
    rates = rng.gamma(1.0, depth, n_genes) * np.where(
        rng.random((cell_types.max() + 1, n_genes)) < 0.1, 8, 1
    )
    return rng.poisson(
        rates[cell_types] * rng.uniform(0.7, 1.4, (len(cell_types), 1))
    ).astype(float)


def blobs(n_points: int, n_dims: int, n_blobs: int, seed: int = 0) -> np.ndarray:
    """Generate partially overlapping Gaussian clusters with low intrinsic dimension."""
    rng = np.random.default_rng(seed)
    labels = np.arange(n_points) % n_blobs
    offsets = np.einsum(
        "ij,ijk->ik",
        rng.normal(size=(n_points, 3)),
        rng.normal(size=(n_blobs, 3, n_dims))[labels],
    )
    return (
        rng.normal(scale=1.5, size=(n_blobs, n_dims))[labels]
        + 0.5 * offsets
        + rng.normal(scale=0.1, size=(n_points, n_dims))
    )


def make_matrix_df(
    spark: SparkSession, counts: np.ndarray, files: list[str] | None = None
) -> DataFrame:
    """Build a materialized matrix with row indices as cell ids and genes named ``g000``, ``g001``, ..."""
    rows = [
        (
            cell_id,
            files[cell_id] if files else "f",
            [f"g{gene:03}" for gene in np.flatnonzero(row)],
            row[row != 0].tolist(),
        )
        for cell_id, row in enumerate(counts)
    ]
    schema = (
        "cell_id bigint, source_file string, genes array<string>, counts array<double>"
    )
    return materialize(create_local_dataframe(spark, rows, schema))


def make_points_df(spark: SparkSession, **vectors: np.ndarray) -> DataFrame:
    """Build a materialized DataFrame with the row index as ``id`` and one vector column per keyword argument."""
    columns = [array.tolist() for array in vectors.values()]
    schema = ", ".join(["id bigint", *(f"{name} array<double>" for name in vectors)])
    return materialize(
        create_local_dataframe(spark, zip(range(len(columns[0])), *columns), schema)
    )


def _make_count_rows(
    counts: np.ndarray,
    cells: list[tuple],
    feature_names: list[str],
    rng: np.random.Generator,
) -> list[tuple]:
    rows = [
        (*cells[cell][:2], feature_names[gene], counts[cell, gene])
        for cell, gene in zip(*np.nonzero(counts))
    ]
    for i, row_idx in enumerate(rng.choice(len(rows), 30, replace=False)):
        rows[row_idx] = (*rows[row_idx][:3], INVALID_COUNTS[i % len(INVALID_COUNTS)])
        rows += [rows[row_idx]] * (i % 2)
    rows += [
        (999_000, "stray", feature_names[0], 4.0),
        (999_000, "also stray", feature_names[1], 1.0),
    ]
    rows += [(*cell[:2], "not listed", 2.0) for cell in cells[10:20]]
    rows += rows[::50] + rows[:1] * 200
    return [rows[row_idx] for row_idx in rng.permutation(len(rows))]


def _make_matrix_market_lines() -> list[tuple]:
    features = [
        "c1\tG1\tGene Expression",
        "c2\tP1\tAntibody Capture",
        "c3\tG1\tGene Expression\r",
        "c4",
        "c5\tNEW",
    ]
    entries = [
        "1 1 2",
        "1 1 3",
        " 3\t2  1.5e0 ",
        "2 1 9",
        "4 1 9",
        "5 2 1",
        "5 2 -1",
        "5 1 -2",
        "5 3 .5\r",
        "1 2 0",
    ]
    malformed = [
        "1 1",
        "1 x 2",
        "1 1 1 1",
        "0 1 1",
        "6 1 1",
        "1 9 1",
        "-1 1 1",
        "1 1 NaN",
        "9" * 30 + " 1 1",
        " % 1 1",
    ]
    files_by_folder = {
        "site a/panel é": {
            "matrix.mtx": [
                "%%MatrixMarket",
                "",
                "5 4 20",
                *entries,
                "% aside",
                " ",
                *malformed,
            ],
            "features.tsv": features,
            "genes.tsv": ["c9\tIGNORED"],
            "barcodes.tsv": ["007", "AC\r", "AC", "empty"],
        },
        "site b/lane 1": {
            "matrix.mtx": ["1 1 1", "1 1 4"],
            "genes.tsv": ["c1\tG1"],
            "barcodes.tsv": ["AC"],
        },
        "no barcodes": {"matrix.mtx": ["1 1", "1 1 4"], "genes.tsv": ["c1\tG1"]},
        "no matrix": {"barcodes.tsv": ["AC"]},
    }
    return [
        (folder, file_name, line_no, text)
        for folder, files in files_by_folder.items()
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_atlas_rows() -> list[tuple]:
    rna = blobs(120, 20, 3).tolist()
    prot = blobs(120, 10, 3, seed=1).tolist()
    rna[20:40] = [rna[20]] * 20
    rna[:5] = [
        None,
        rna[1][:19],
        [math.nan] + rna[2][1:],
        [None] + rna[3][1:],
        [0.0] * 20,
    ]
    prot[5:7] = [None, [0.0] * 10]
    return [
        (60 - i, f"study {i % 12}", SAMPLES[i % len(SAMPLES)], rna[i], prot[i])
        for i in range(120)
    ]


def write_study(output_dir: Path) -> str:
    rng = np.random.default_rng(0)
    n_cells = 150
    files = (
        [SOURCE_FILES[0]] * 70
        + [SOURCE_FILES[1]] * 45
        + [SOURCE_FILES[2]] * 24
        + [SOURCE_FILES[3]] * 8
        + [SOURCE_FILES[4]]
        + ["unlisted"] * 2
    )
    cells = [
        (
            3 * i - 20,
            files[i],
            f"{i % 33:04}",
            SAMPLES[i % len(SAMPLES)],
            START_TIME + timedelta(minutes=15 * i),
        )
        for i in range(n_cells)
    ]
    type_ids = rng.integers(0, len(CELL_TYPES), n_cells)
    rna = simulate_counts(type_ids, len(GENES), rng)
    proteins = simulate_counts(type_ids, len(PROTEINS), rng, depth=20)
    rna[:, -20:] *= rng.random((n_cells, 20)) < 0.03
    rna[[120, 141]], rna[3, 100:], rna[4, 0], rna[6], rna[8] = (
        0,
        0,
        900,
        rna[5],
        rna[7] / 4,
    )
    proteins[::9], proteins[:, PROTEINS.index("silent")] = 0, 0

    classes = [
        (model, label) for model in ("Fine.v2", "coarse") for label in CELL_TYPES
    ]
    weights = [
        (
            model,
            label,
            gene,
            rng.normal(scale=0.2),
            rng.uniform(0, 3),
            rng.uniform(0.05, 2),
        )
        for model, label in [*classes, ("coarse", "without bias")]
        for gene in [*GENES[::9], GENES[-1], "not listed", "never seen"]
    ]
    updates = [
        (
            i,
            cells[i % 7][0],
            SAMPLES[i % len(SAMPLES)],
            START_TIME + timedelta(days=i % 3),
        )
        for i in range(30)
    ]
    assays = [
        ["rna", "prot"],
        ["RNA", "ADT", None, "rna"],
        None,
        [],
        ["PEAKS"],
        ["rna"],
    ]
    extensions = [".H5MU", ".rds", ".mtx", "", ".h5Seurat", " .h5ad"]
    tables = {
        "input_files": [
            (name, 2 * i + 1, extensions[i], assays[i], START_TIME)
            for i, name in enumerate([*SOURCE_FILES, "none"])
        ],
        "features": [
            (f"r{i}", gene, "rna", 9 - i // 2 if i < 6 else None, None)
            for i, gene in enumerate(GENES)
        ]
        + [("r", "never counted", "rna", 1, "note")]
        + [(f"p{i}", name, "prot", None, None) for i, name in enumerate(PROTEINS)],
        "cells": cells,
        "rna_counts": _make_count_rows(rna, cells, GENES, rng),
        "protein_counts": _make_count_rows(proteins, cells, PROTEINS, rng)
        + [(*cells[0][:2], "silent", 0.0)],
        "cell_labels": [
            (
                cell[0],
                "one" if type_id else "other",
                CELL_TYPES[type_id] if i % 10 else None,
            )
            for i, (cell, type_id) in enumerate(zip(cells[:130], type_ids))
        ]
        + [(999_001, "one", "7"), (cells[135][0], "one", "only one cell")],
        "tag_updates": [*updates, *updates[:3], (99, 999_002, "s1", START_TIME)],
        "atlas_cells": _make_atlas_rows(),
        "mtx_lines": _make_matrix_market_lines(),
        "model_weights": weights,
        "model_bias": [(*class_key, rng.normal()) for class_key in classes]
        + [("bias only", "b", 1.0), ("bias only", "a", 1.0)],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)

"""First stage: read the inputs and merge them into a single dataset."""

from __future__ import annotations

import dataclasses
import functools
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cytolake.operators.matrix import build_matrix
from cytolake.operators.merge import (
    cells_with_rows,
    build_feature_table,
    add_cell_key_and_batch,
)
from cytolake.operators.ranking import get_max_group_size
from cytolake.runtime import run_concurrently, materialize, scratch_scope
from cytolake.sources.dataset import Dataset, DatasetWriter
from cytolake.sources.inputs import (
    InputSpec,
    RawInputs,
    parse_input_specs,
    read_inputs,
    matrix_market_to_inputs,
)
from cytolake.sources.matrix_market import MATRIX, MatrixMarket, read_lines

log = logging.getLogger(__name__)


def merge_inputs(
    spark: SparkSession,
    inputs: Iterable,
    output: str,
    modalities: Sequence[str] | None = None,
) -> Dataset:
    """Merge inputs of any supported format, overwriting the dataset at ``output``.

    All modalities in the inputs are merged unless ``modalities`` specifies a subset. Only cells present in
    every merged modality are kept, with all their columns. If a cell ID is duplicated across inputs, the
    cells are renumbered and their original ID is preserved as ``input_cell_id``.
    """
    specs = parse_input_specs(inputs)
    with scratch_scope(spark):
        raw = _read_with_distinct_ids(spark, specs)
        if missing := sorted(set(modalities or ()) - raw.counts.keys()):
            raise ValueError(f"No input holds the modalities {missing}")
        counts = {
            modality: raw.counts[modality] for modality in modalities or raw.counts
        }
        cells = add_cell_key_and_batch(raw.cells, lone_input=len(specs) == 1)
        return store_inputs(
            dataclasses.replace(raw, cells=cells, counts=counts), output
        )


def _read_with_distinct_ids(
    spark: SparkSession, specs: Sequence[InputSpec]
) -> RawInputs:
    for renumber in (False, True):
        raw = read_inputs(spark, specs, renumber=renumber)
        cells = materialize(raw.cells)
        if get_max_group_size(cells, ["cell_id"]) <= 1:
            return dataclasses.replace(raw, cells=cells)
    raise ValueError("A cell_id occurs more than once in one input")


def load_matrix_market(
    spark: SparkSession, folders: Sequence[str], output: str
) -> Dataset:
    """Load MatrixMarket folders into a dataset, preserving each value's source folder and coordinates.

    ``rna/entries`` contains the raw values and ``quarantine/lines`` contains the rejected lines.
    """
    specs = parse_input_specs(f"{folder}/{MATRIX}" for folder in folders)
    with scratch_scope(spark), DatasetWriter(spark, output) as dataset:
        parsed = MatrixMarket.parse(
            read_lines(spark, [spec.location for spec in specs])
        )
        raw = matrix_market_to_inputs(
            parsed, dataset.put("rna/entries", parsed.entries), specs
        )
        _write_raw_inputs(
            dataclasses.replace(
                raw, cells=add_cell_key_and_batch(raw.cells, lone_input=len(specs) == 1)
            ),
            dataset,
        )
    return dataset


def store_inputs(raw: RawInputs, output: str) -> Dataset:
    """Write existing cell and count DataFrames as a dataset."""
    with DatasetWriter(raw.cells.sparkSession, output) as dataset:
        _write_raw_inputs(raw, dataset)
    return dataset


def _write_raw_inputs(raw: RawInputs, dataset: DatasetWriter) -> None:
    non_rna_counts = [
        counts for modality, counts in raw.counts.items() if modality != "rna"
    ]
    cells = dataset.put(
        "cells", functools.reduce(cells_with_rows, non_rna_counts, raw.cells)
    )
    n_cells = dataset.notes["n_cells"] = cells.count()
    if non_rna_counts:
        dataset.notes["n_cells_not_shared"] = raw.cells.count() - n_cells
        log.info(
            "Left out %d cells that a modality has no rows for",
            dataset.notes["n_cells_not_shared"],
        )
    cell_sources = cells.select(
        *[
            name
            for name in ("cell_id", "source_file", "input_no")
            if name in cells.columns
        ]
    )

    def write_modality(modality: str) -> None:
        matrix = build_matrix(raw.counts[modality], cell_sources, dataset.n_buckets)
        stored_matrix = dataset.put_matrix(f"{modality}/matrix", matrix)
        listed_features = (
            None
            if raw.features is None
            else raw.features.filter(F.col("modality") == modality)
        )
        dataset.put(
            f"{modality}/features",
            build_feature_table(stored_matrix, n_cells, listed_features),
        )

    tasks = [functools.partial(write_modality, modality) for modality in raw.counts]
    if raw.bad_lines is not None:
        tasks.append(lambda: dataset.put("quarantine/lines", raw.bad_lines))
    run_concurrently(dataset.spark, *tasks)

"""Read counts from the HDF5 containers ``.h5ad`` (one matrix) and ``.h5mu`` (one matrix per modality).

Requires the optional h5py package on every node. Only shapes are read up front; tasks then read
slices of the main matrix ``X``, so a large file is never loaded in full by one process.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.runtime import spread
from cytolake.sources.files import HadoopFileSystem

ASSAY_MODALITIES = {"rna": "rna", "prot": "prot", "adt": "prot"}
NAMES_PER_SLICE = 1_000_000
VALUES_PER_SLICE = 2_000_000


@contextlib.contextmanager
def _open(uri: str):
    try:
        import h5py
    except ImportError as error:
        raise ImportError(f"Reading {uri} needs the package h5py") from error
    fs, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    with fs.open_input_file(path) as stream, h5py.File(stream, "r") as container:
        yield container


@dataclass(frozen=True)
class Assay:
    """The location and matrix storage layout of one modality in an input file."""

    input_no: int
    modality: str
    uri: str
    group: str
    n_cells: int
    n_genes: int
    n_values: int
    by_gene: bool


def find_assays(spark: SparkSession, path: str, input_no: int) -> list[Assay]:
    """Return the RNA and protein assays in a container, skipping all others."""
    uri = HadoopFileSystem(spark).absolute(path)
    assays = []
    with _open(uri) as container:
        groups = (
            {name.lower(): f"mod/{name}" for name in container["mod"]}
            if "mod" in container
            else {"rna": "/"}
        )
        for modality, group in {
            ASSAY_MODALITIES.get(name): group for name, group in groups.items()
        }.items():
            if modality is not None:
                matrix = container[group]["X"]
                is_sparse = isinstance(matrix, Mapping)
                n_cells, n_genes = map(
                    int, matrix.attrs["shape"] if is_sparse else matrix.shape
                )
                n_values = len(matrix["data"]) if is_sparse else n_cells * n_genes
                is_csc = is_sparse and matrix.attrs["encoding-type"] in (
                    "csc_matrix",
                    b"csc_matrix",
                )
                assays.append(
                    Assay(
                        input_no,
                        modality,
                        uri,
                        group,
                        n_cells,
                        n_genes,
                        n_values,
                        is_csc,
                    )
                )
    if not any(assay.modality == "rna" for assay in assays):
        raise ValueError(f"{path} has no RNA modality, only {sorted(groups)}")
    return assays


def read_cells(spark: SparkSession, assays: list[Assay]) -> DataFrame:
    """Read cell metadata as ``input_no, cell_no, barcode, sample_name``. Cells are numbered from 1."""

    def read_slice(group, assay: Assay, rows: slice) -> dict:
        obs = group["obs"]
        barcodes = _read_string_column(obs[obs.attrs["_index"]], rows)
        sample_cols = [name for name in obs if name.lower() == "sample_name"]
        names = (
            _read_string_column(obs[sample_cols[0]], rows)
            if sample_cols
            else pa.nulls(len(barcodes), pa.string())
        )
        return {
            "cell_no": np.arange(rows.start, rows.stop) + 1,
            "barcode": barcodes,
            "sample_name": names,
        }

    slices = [
        (assay, rows)
        for assay in assays
        for rows in _make_slices(assay.n_cells, NAMES_PER_SLICE)
    ]
    return _read_slices(
        spark, slices, read_slice, "cell_no bigint, barcode string, sample_name string"
    )


def read_genes(spark: SparkSession, assays: list[Assay]) -> DataFrame:
    """Read genes as ``input_no, gene``, adding a numeric suffix to duplicate symbols."""
    slices = [(assay, slice(None)) for assay in assays]
    return _read_slices(
        spark,
        slices,
        lambda group, *_: {"gene": _read_gene_names(group)},
        "gene string",
    )


def read_counts(spark: SparkSession, assays: list[Assay]) -> DataFrame:
    """Read stored sparse entries or nonzero dense entries as ``input_no, cell_no, gene, raw_count``."""

    def read_slice(group, assay: Assay, chunk: slice) -> dict:
        matrix = group["X"]
        if isinstance(matrix, Mapping):
            indptr = matrix["indptr"][chunk.start : chunk.stop + 1].astype(np.int64)
            major = np.repeat(np.arange(len(indptr) - 1), np.diff(indptr))
            minor, values = (
                matrix[name][indptr[0] : indptr[-1]] for name in ("indices", "data")
            )
        else:
            block = matrix[chunk]
            major, minor = np.nonzero(block)
            values = block[major, minor]
        cell_idx, gene_idx = (
            (minor, major + chunk.start)
            if assay.by_gene
            else (major + chunk.start, minor)
        )
        genes = _read_gene_names(group).take(gene_idx)
        return {
            "cell_no": cell_idx.astype(np.int64) + 1,
            "gene": genes,
            "raw_count": values.astype(np.float64),
        }

    slices = []
    for assay in assays:
        n_major = assay.n_genes if assay.by_gene else assay.n_cells
        slices += [
            (assay, chunk)
            for chunk in _make_slices(
                n_major, n_major * VALUES_PER_SLICE // max(assay.n_values, 1)
            )
        ]
    return _read_slices(
        spark, slices, read_slice, "cell_no bigint, gene string, raw_count double"
    )


def _make_slices(size: int, step: int) -> list[slice]:
    return [
        slice(start, min(start + max(step, 1), size))
        for start in range(0, size, max(step, 1))
    ]


def _read_slices(
    spark: SparkSession,
    slices: list[tuple[Assay, slice]],
    read_fn: Callable,
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for assay, chunk in (
            slices[slice_id]
            for batch in batches
            for slice_id in batch["slice"].to_pylist()
        ):
            with _open(assay.uri) as container:
                rows = pa.record_batch(read_fn(container[assay.group], assay, chunk))
            yield rows.add_column(
                0,
                "input_no",
                pa.array(np.full(rows.num_rows, assay.input_no, np.int32)),
            )

    slice_ids_df = spark.range(len(slices)).select(
        F.col("id").cast("int").alias("slice")
    )
    return spread(slice_ids_df, "slice", len(slices)).mapInArrow(
        read_partition, f"input_no int, {schema}"
    )


def _read_string_column(column, rows: slice) -> pa.Array:
    """Read a slice of a plain, nullable or categorical string column."""
    if not isinstance(column, Mapping):
        return pa.array(column[rows].tolist()).cast(pa.string())
    if "codes" in column:
        codes = column["codes"][rows]
        return _read_string_column(column["categories"], slice(None)).take(
            pa.array(codes, mask=codes < 0)
        )
    null_mask = column["mask"][rows]
    return _read_string_column(column["values"], rows).take(
        pa.array(np.arange(len(null_mask)), mask=null_mask)
    )


def _read_gene_names(group) -> pa.Array:
    symbols = _read_string_column(
        group["var"][group["var"].attrs["_index"]], slice(None)
    ).to_pandas()
    occurrence_idx = symbols.groupby(symbols).cumcount()
    return pa.array(
        symbols.where(occurrence_idx == 0, symbols + "-" + occurrence_idx.astype(str)),
        pa.string(),
    )

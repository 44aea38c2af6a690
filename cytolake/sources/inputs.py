"""Read a study's input files into a common schema, regardless of format.

``<name>.counts``
    A folder with the Parquet tables ``cells``, ``rna``, ``prot`` and ``features``, all optional. If
    ``features`` is missing, it is derived from the genes in the count tables. ``cells`` may have extra columns,
    and any other table is read as an additional modality. Inputs with independent cell ids can be renumbered.
``<name>/matrix.mtx``
    A MatrixMarket folder. Its cells get negative ids derived from the input number and the cell number.
``<name>.h5ad``, ``<name>.h5mu``
    HDF5 containers, with ids assigned the same way. This reader requires h5py and is untested on real files.

``<name>`` is percent-decoded and used as the cells' ``source_file``.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.names import column
from cytolake.operators.ranking import add_row_index
from cytolake.runtime import create_local_dataframe, lookup, materialize
from cytolake.sources import containers
from cytolake.sources.files import HadoopFileSystem, literal_path, normalize_scan_path
from cytolake.sources.matrix_market import MatrixMarket, read_lines

STORED, TEXT = ".counts", ".mtx"
COUNT_SCHEMA = "cell_id bigint, gene string, raw_count double"
STORED_SCHEMAS = {
    "cells": "cell_id bigint, barcode string, sample_name string",
    "rna": COUNT_SCHEMA,
    "prot": COUNT_SCHEMA,
    "features": "modality string, gene string",
}
CELL_COLUMNS = ("cell_id", "input_no", "source_file", "barcode", "sample_name")
# Columns that the non-Parquet readers use to locate a cell.
POSITION_COLUMNS = ("folder", "cell_no")


@dataclass(frozen=True)
class InputSpec:
    """An input path and the number that identifies its batch."""

    path: str
    number: int

    def __post_init__(self):
        if self.format not in READERS:
            raise ValueError(
                f"Unsupported input format {self.format!r} of {self.path}; expected {sorted(READERS)}"
            )

    @property
    def format(self) -> str:
        return posixpath.splitext(self.path.rstrip("/").lower().removesuffix(".gz"))[1]

    @property
    def location(self) -> str:
        """The file or folder that contains all of this input's data."""
        path = self.path.rstrip("/")
        return (posixpath.dirname(path) or ".") if self.format == TEXT else path

    @property
    def source_file(self) -> str:
        name = posixpath.basename(self.location)
        return unquote(name if self.format == TEXT else posixpath.splitext(name)[0])


def parse_input_specs(
    inputs: Iterable[str | Mapping | InputSpec],
) -> tuple[InputSpec, ...]:
    """Parse and validate a list of paths (numbered by position) or ``{"path": ..., "number": ...}`` mappings."""
    specs = []
    for position, item in enumerate(
        [inputs] if isinstance(inputs, str) else inputs, start=1
    ):
        if not isinstance(item, InputSpec):
            item = (
                InputSpec(**{"number": position, **item})
                if isinstance(item, Mapping)
                else InputSpec(str(item), position)
            )
        specs.append(item)
    if not specs:
        raise ValueError("The list of inputs is empty")
    if len({spec.number for spec in specs}) < len(specs) or len(
        {spec.location for spec in specs}
    ) < len(specs):
        raise ValueError("Every input needs a path and a number of its own")
    return tuple(specs)


@dataclass(frozen=True)
class RawInputs:
    """Unmerged cells, count rows by modality, the features listed by the inputs, and invalid lines."""

    cells: DataFrame
    counts: dict[str, DataFrame]
    features: DataFrame | None = None
    bad_lines: DataFrame | None = None


def read_inputs(
    spark: SparkSession, specs: Sequence[InputSpec], *, renumber: bool = False
) -> RawInputs:
    """Read all inputs with one scan per format and table, regardless of the number of inputs.

    Cell columns missing from an input are filled with null. With ``renumber``, cells from ``.counts`` inputs get ids
    derived from the input number and their position, as in other formats; ``input_cell_id`` keeps the original id.
    """
    readers = READERS | {STORED: functools.partial(_read_stored, renumber=renumber)}
    formats = sorted({spec.format for spec in specs})
    parts = [
        readers[fmt](spark, [spec for spec in specs if spec.format == fmt])
        for fmt in formats
    ]

    cells = _union_by_name(
        part.cells.drop(*() if fmt == STORED else POSITION_COLUMNS)
        for fmt, part in zip(formats, parts)
    )
    modalities = dict.fromkeys(modality for part in parts for modality in part.counts)
    return RawInputs(
        cells.select(*CELL_COLUMNS, *map(column, cells.drop(*CELL_COLUMNS).columns)),
        {
            modality: _union_by_name(part.counts.get(modality) for part in parts)
            for modality in modalities
        },
        _union_by_name(part.features for part in parts),
        _union_by_name(part.bad_lines for part in parts),
    )


def _union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    present_dfs = [df for df in dfs if df is not None]
    return (
        functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), present_dfs
        )
        if present_dfs
        else None
    )


def _scan_with_merged_schema(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Read all paths in one scan. If column types conflict, return one scan per path for a union to reconcile."""
    try:
        return [spark.read.parquet(*paths, mergeSchema=True)] if paths else []
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return [spark.read.parquet(path) for path in paths]


def _read_stored(
    spark: SparkSession, specs: Sequence[InputSpec], renumber: bool = False
) -> RawInputs:
    fs = HadoopFileSystem(spark)
    if missing := [spec.path for spec in specs if not fs.exists(spec.location)]:
        raise FileNotFoundError(f"There are no inputs at {missing}")
    tables_by_location = {spec.location: fs.children(spec.location) for spec in specs}

    def get_table_paths(
        table: str, locations: Iterable[str] = tables_by_location
    ) -> list[str]:
        return [
            literal_path(f"{location}/{table}")
            for location in locations
            if table in tables_by_location[location]
        ]

    def scan(table: str, locations: Iterable[str] = tables_by_location) -> DataFrame:
        return spark.read.schema(STORED_SCHEMAS.get(table, COUNT_SCHEMA)).parquet(
            *get_table_paths(table, locations)
        )

    table_names = {
        table
        for tables in tables_by_location.values()
        for table in tables
        if table.isidentifier()
    }
    modalities = ["rna", *sorted(table_names - {"cells", "features", "rna"})]
    features = scan("features")
    locations_without_features = [
        location
        for location, tables in tables_by_location.items()
        if "features" not in tables
    ]
    for modality in modalities if locations_without_features else ():
        inferred_features = scan(modality, locations_without_features).select(
            F.lit(modality).alias("modality"), "gene"
        )
        features = features.unionByName(inferred_features.distinct())

    input_rows = [
        (fs.bare(spec.location), spec.number, spec.source_file) for spec in specs
    ]
    inputs = F.broadcast(
        create_local_dataframe(
            spark, input_rows, "_place string, input_no int, source_file string"
        )
    )

    def scan_with_metadata(table: str) -> DataFrame:
        input_path = F.regexp_replace(
            normalize_scan_path("_metadata.file_path"), rf"/{table}(/[^/]+)?\z", ""
        )
        parts = (
            [scan(table, ()), *_scan_with_merged_schema(spark, get_table_paths(table))]
            if table == "cells"
            else [scan(table)]
        )
        df = _union_by_name(
            part.withColumn("_place", input_path) for part in parts
        ).drop("input_no", "source_file")
        return df.join(inputs, "_place").drop("_place")

    if not renumber:
        return RawInputs(
            scan_with_metadata("cells"),
            {modality: scan(modality) for modality in modalities},
            features,
        )
    original_cells = materialize(
        scan_with_metadata("cells").withColumn("input_cell_id", F.col("cell_id"))
    )
    indexed_cells = add_row_index(
        original_cells, ["input_no"], "input_cell_id", "cell_id"
    )
    cells = materialize(
        indexed_cells.withColumn(
            "cell_id", F.expr("cell_id - shiftleft(bigint(input_no), 40)")
        )
    )
    join_keys = ["input_no", "input_cell_id"]
    id_mapping = lookup(cells.select(*join_keys, "cell_id"), hashed=True)
    counts = {
        name: scan_with_metadata(name)
        .withColumnRenamed("cell_id", join_keys[1])
        .join(id_mapping, join_keys)
        for name in modalities
    }
    return RawInputs(
        cells,
        {name: df.drop(*join_keys, "source_file") for name, df in counts.items()},
        features,
    )


def assign_cell_ids(df: DataFrame, specs: Sequence[InputSpec]) -> DataFrame:
    """Add input metadata and ``cell_id`` to rows that have ``cell_no`` and either ``folder`` or ``input_no``."""
    input_rows = [(spec.location, spec.number, spec.source_file) for spec in specs]
    inputs = create_local_dataframe(
        df.sparkSession, input_rows, "folder string, input_no int, source_file string"
    )
    joined = df.join(
        F.broadcast(inputs), "folder" if "folder" in df.columns else "input_no"
    )
    return joined.withColumn(
        "cell_id", F.expr("cell_no - shiftleft(bigint(input_no), 40)")
    )


def matrix_market_to_inputs(
    parsed: MatrixMarket, entries: DataFrame, specs: Sequence[InputSpec]
) -> RawInputs:
    """Convert parsed MatrixMarket folders and their entries to the common input schema."""
    # Suffixing can give two features the same symbol, in which case their counts are summed.
    counts = (
        assign_cell_ids(entries, specs)
        .filter("raw_count > 0")
        .groupBy("cell_id", "gene")
    )
    return RawInputs(
        assign_cell_ids(parsed.barcodes, specs).withColumn(
            "sample_name", F.lit(None).cast("string")
        ),
        {"rna": counts.agg(F.sum("raw_count").alias("raw_count"))},
        parsed.features.filter("is_gene").selectExpr("'rna' AS modality", "gene"),
        parsed.bad_lines,
    )


def _read_text(spark: SparkSession, specs: Sequence[InputSpec]) -> RawInputs:
    parsed = MatrixMarket.parse(read_lines(spark, [spec.location for spec in specs]))
    return matrix_market_to_inputs(parsed, parsed.entries, specs)


def _read_containers(spark: SparkSession, specs: Sequence[InputSpec]) -> RawInputs:
    assays = [
        assay
        for spec in specs
        for assay in containers.find_assays(spark, spec.location, spec.number)
    ]
    rna, prot = (
        [assay for assay in assays if assay.modality == name]
        for name in ("rna", "prot")
    )
    cells = assign_cell_ids(containers.read_cells(spark, rna), specs)
    counts = {"rna": assign_cell_ids(containers.read_counts(spark, rna), specs)}
    features = containers.read_genes(spark, rna).selectExpr("'rna' AS modality", "gene")
    if prot:
        # Each modality lists its own cells. Join on barcode, matching duplicate barcodes by order of occurrence.
        join_keys = ["input_no", "barcode"]
        rna_cells, prot_cells = (
            add_row_index(materialize(df), join_keys, "cell_no", "earlier")
            for df in (cells, containers.read_cells(spark, prot))
        )
        id_mapping = prot_cells.join(
            rna_cells.select(*join_keys, "earlier", "cell_id"), [*join_keys, "earlier"]
        )
        counts["prot"] = containers.read_counts(spark, prot).join(
            id_mapping.hint("shuffle_hash"), ["input_no", "cell_no"]
        )
        features = features.unionByName(
            containers.read_genes(spark, prot).selectExpr("'prot' AS modality", "gene")
        )
    counts = {
        modality: df.select("cell_id", "gene", "raw_count")
        for modality, df in counts.items()
    }
    return RawInputs(cells, counts, features)


READERS = {
    STORED: _read_stored,
    TEXT: _read_text,
    ".h5ad": _read_containers,
    ".h5mu": _read_containers,
}

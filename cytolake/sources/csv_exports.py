"""Read and write a study's CSV exports for analysts and reporting tools."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cytolake.sources.files import HadoopFileSystem, TemporaryFolder, literal_path

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MARKER_COLUMNS = {
    "cluster_col": "string",
    "cluster_type": "string",
    "resolution": "double",
    "cluster": "string",
    "gene": "string",
    "avg_logFC": "double",
    "pct_in_cluster": "double",
    "pct_out_cluster": "double",
}

DOUBLET_QC_COLUMNS = {
    "cell_id": "bigint",
    "source_file": "string",
    "sample_name": "string",
    "total_counts": "double",
    "log1p_total_counts": "double",
    "n_genes": "bigint",
    "log1p_n_genes_by_counts": "double",
    "pct_counts_mt": "double",
    "pct_counts_ribo": "double",
    "pct_counts_hb": "double",
    "doublet_score": "double",
    "predicted_doublet": "boolean",
    "doublet_method": "string",
    "doublet_rate": "double",
    "detected_doublet_rate": "double",
}


def write_csv(df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write a folder of CSV part files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(folder, mode)


def read_csv(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    """Read a CSV file or folder with an explicit schema, failing on a header mismatch or a malformed value."""
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        literal_path(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def select_doublet_qc_columns(cells: DataFrame) -> DataFrame:
    """Select the doublet QC export columns that are present in ``cells``."""
    return cells.select(*[name for name in DOUBLET_QC_COLUMNS if name in cells.columns])


def write_marker_csv(markers: DataFrame, path: str) -> None:
    """Write the top markers to a single CSV file, sorted by cluster and rank, replacing it atomically."""
    fs = HadoopFileSystem(markers.sparkSession)
    # A single partition is safe: there are only a few rows per cluster, regardless of the cell count.
    sorted_df = markers.repartition(1).sortWithinPartitions(
        "cluster_col", "cluster", "marker_rank"
    )
    with TemporaryFolder(
        markers.sparkSession, posixpath.dirname(fs.absolute(path)), ".markers-"
    ) as staging_path:
        write_csv(
            sorted_df.select(*map(str.lower, MARKER_COLUMNS)).toDF(*MARKER_COLUMNS),
            f"{staging_path}/csv",
        )
        (part_file,) = fs.children(f"{staging_path}/csv")
        fs.publish(f"{staging_path}/csv/{part_file}", path)


def read_marker_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a marker export. Clusters and genes remain strings even when they look numeric."""
    return read_csv(spark, path, MARKER_COLUMNS).toDF(*map(str.lower, MARKER_COLUMNS))

"""Read MatrixMarket folders: ``matrix.mtx`` with its ``features.tsv`` (or ``genes.tsv``) and ``barcodes.tsv``.

Each of these may be a plain file, a ``.gz`` file, or a folder of part files ordered by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytolake.functions.names import with_repeat_suffix
from cytolake.runtime import create_local_dataframe, lookup, materialize
from cytolake.sources.files import HadoopFileSystem, literal_path, normalize_scan_path

MATRIX, FEATURES, OLD_FEATURES, BARCODES = FILE_NAMES = (
    "matrix.mtx",
    "features.tsv",
    "genes.tsv",
    "barcodes.tsv",
)
GENE_FEATURE_TYPE = "Gene Expression"
BANNER = "%%MatrixMarket matrix coordinate real general"
DECLARED_SIZES = ("declared_features", "declared_cells", "declared_entries")

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SIZE_LINE_PATTERN = r"\A[ \t]*\d+[ \t]+\d+[ \t]+\d+[ \t]*\z"
_ENTRY_LINE_PATTERN = rf"\A[ \t]*\d+[ \t]+\d+[ \t]+{_NUMBER_PATTERN}[ \t]*\z"


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the files of all folders in one scan as ``(folder, file_name, line_no, line_text)``.

    Lines are numbered without a shuffle: each split numbers its lines, offset by the line count of preceding splits.
    """
    fs = HadoopFileSystem(spark)
    paths = []
    for folder in folders:
        if not fs.exists(folder):
            raise FileNotFoundError(f"There is no MatrixMarket folder {folder}")
        files_by_name = {
            name.removesuffix(".gz"): name for name in reversed(fs.children(folder))
        }
        paths += [
            literal_path(f"{folder}/{files_by_name[name]}")
            for name in FILE_NAMES
            if name in files_by_name
        ]

    text = spark.read.schema("value string").text(paths, lineSep="\n")
    split_keys = ["file_path", "file_block_start"]
    lines = text.select(
        *[f"_metadata.{name}" for name in split_keys],
        F.monotonically_increasing_id(),
        "value",
    )
    lines = materialize(lines.toDF(*split_keys, "serial", "line_text"))

    folder_lookup = create_local_dataframe(
        spark,
        [(fs.bare(folder), folder) for folder in folders],
        "place string, folder string",
    )
    path_pattern = rf"(.*)/({'|'.join(map(re.escape, FILE_NAMES))})(\.gz)?(/[^/]+)?\z"
    file_window = Window.partitionBy("place", "file_name").orderBy(*split_keys)
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "place", F.regexp_extract(normalize_scan_path("file_path"), path_pattern, 1)
        )
        .withColumn(
            "file_name",
            F.regexp_extract(normalize_scan_path("file_path"), path_pattern, 2),
        )
        .withColumn("shift", F.sum("n_lines").over(file_window) - F.col("last_serial"))
        .join(folder_lookup, "place")
    )
    lines_with_offsets = lines.join(lookup(offsets), split_keys)
    return lines_with_offsets.selectExpr(
        "folder", "file_name", "serial + shift AS line_no", "line_text"
    )


@dataclass(frozen=True)
class MatrixMarket:
    """Parsed MatrixMarket folders. In ``entry_lines``, ``problem`` is the rejection reason, or null if valid."""

    folders: DataFrame
    features: DataFrame
    barcodes: DataFrame
    entry_lines: DataFrame

    @staticmethod
    def parse(lines: DataFrame) -> MatrixMarket:
        lines = lines.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))
        features = _parse_features(lines)
        barcodes = lines.filter(F.col("file_name") == BARCODES)
        barcodes = barcodes.selectExpr(
            "folder", "line_no AS cell_no", "line_text AS barcode"
        )

        text = F.col("line_text")
        trimmed = F.trim(text, F.lit(" \t"))
        has_content = (
            (F.col("file_name") == MATRIX) & (trimmed != "") & ~text.startswith("%")
        )
        size_line = F.min(F.when(has_content, F.col("line_no"))).alias("size_line")
        size_line_numbers = lookup(lines.groupBy("folder").agg(size_line))
        content = lines.filter(has_content).join(size_line_numbers, "folder")

        def parse_fields(df: DataFrame, pattern: str, **field_types: str) -> DataFrame:
            df = df.withColumn(
                "fields", F.when(text.rlike(pattern), F.split(trimmed, "[ \t]+"))
            )
            parsed = [
                F.get("fields", i).try_cast(dtype).alias(name)
                for i, (name, dtype) in enumerate(field_types.items())
            ]
            return df.select("folder", "line_no", "line_text", *parsed)

        sizes = parse_fields(
            content.filter("line_no = size_line"),
            _SIZE_LINE_PATTERN,
            **dict.fromkeys(DECLARED_SIZES, "bigint"),
        )
        folders = (
            size_line_numbers.select("folder")
            .unionByName(sizes, allowMissingColumns=True)
            .groupBy("folder")
        )
        entry_lines = (
            parse_fields(
                content.filter("line_no > size_line"),
                _ENTRY_LINE_PATTERN,
                feature_no="long",
                cell_no="long",
                value="double",
            )
            # Shuffle entries while rows are narrow. The hash join avoids a sort; a task holds only its partition's barcodes.
            .join(barcodes.hint("shuffle_hash"), ["folder", "cell_no"], "left")
            .join(
                lookup(features.drop("feature_code")), ["folder", "feature_no"], "left"
            )
            .withColumn(
                "problem",
                F.when(F.col("value").isNull(), "malformed")
                .when(F.col("is_gene").isNull(), "unknown_feature")
                .when(F.col("barcode").isNull(), "unknown_cell"),
            )
        )
        declared_sizes = folders.agg(
            *[F.max(name).alias(name) for name in DECLARED_SIZES]
        )
        return MatrixMarket(declared_sizes, features, barcodes, entry_lines)

    @property
    def entries(self) -> DataFrame:
        """``raw_count`` per folder, cell and gene feature. Duplicate coordinates are summed and zeros are dropped."""
        valid_entries = self.entry_lines.filter("problem IS NULL AND is_gene")
        grouped = valid_entries.groupBy("folder", "cell_no", "feature_no", "gene")
        return grouped.agg(F.sum("value").alias("raw_count")).filter("raw_count != 0")

    @property
    def bad_lines(self) -> DataFrame:
        return self.entry_lines.filter("problem IS NOT NULL").select(
            "folder", "line_no", "line_text", "problem"
        )

    def check(self) -> DataFrame:
        """Return declared and actual sizes per folder, marked ``complete`` if they match and no line is invalid."""
        counts = (
            self.features.groupBy("folder").agg(F.expr("count(*) AS n_features")),
            self.barcodes.groupBy("folder").agg(F.expr("count(*) AS n_barcodes")),
            self.entry_lines.groupBy("folder").agg(
                F.expr("count(*) AS n_entry_lines"),
                F.expr("count(problem) AS n_bad_lines"),
            ),
        )
        report = self.folders
        for counts_df in counts:
            report = report.join(counts_df, "folder", "left").fillna(
                0, counts_df.columns[1:]
            )
        is_complete = F.expr(
            """declared_features <=> n_features AND declared_cells <=> n_barcodes
               AND declared_entries <=> n_entry_lines AND n_bad_lines = 0"""
        )
        return report.withColumn("complete", is_complete)


def _parse_features(lines: DataFrame) -> DataFrame:
    """Return one row per feature line, with the original ``symbol`` and a ``gene`` name suffixed for duplicates."""
    feature_lines = lines.filter(F.col("file_name").isin(FEATURES, OLD_FEATURES))
    has_features_file = F.bool_or(F.col("file_name") == FEATURES).over(
        Window.partitionBy("folder")
    )
    selected_lines = feature_lines.withColumn(
        "chosen", (F.col("file_name") == FEATURES) == has_features_file
    ).filter("chosen")
    code, symbol, feature_type = (
        F.nullif(F.get(F.split("line_text", "\t"), i), F.lit("")) for i in range(3)
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy("folder", symbol).orderBy("line_no")) - 1
    )
    return selected_lines.select(
        "folder",
        F.col("line_no").alias("feature_no"),
        code.alias("feature_code"),
        F.coalesce(symbol, F.lit("")).alias("symbol"),
        with_repeat_suffix(symbol, duplicate_index).alias("gene"),
        (
            symbol.isNotNull()
            & (feature_type.isNull() | (feature_type == GENE_FEATURE_TYPE))
        ).alias("is_gene"),
    )

"""Validation and correction queries for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import validation
from cytolake.plans.updates import apply_tag_updates
from cytolake.runtime import new_scratch_path
from cytolake.sources.dataset import MODALITIES, DatasetWriter
from cytolake.sources.files import literal_path
from cytolake.sources.matrix_market import MatrixMarket
from cytolake.sources.tables import StudyTables


def input_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each configured input's format, modalities and size, and whether it passes validation."""
    tables = StudyTables(spark, tables_dir)
    return validation.check_manifest(
        tables["input_files"], tables["cells"], tables.counts("rna")
    )


INPUT_MANIFEST_CHECK_SQL = """
WITH described AS (
    SELECT source_file,
        CASE lower(file_ext) WHEN '.h5ad' THEN 'single' WHEN '.h5mu' THEN 'multi' WHEN '.mtx' THEN 'text'
            WHEN '.rds' THEN 'converted' WHEN '.h5seurat' THEN 'converted' ELSE 'unsupported' END AS format,
        list_sort(list_distinct([if(lower(a) = 'adt', 'prot', lower(a)) FOR a IN coalesce(assays, [])])) AS found
    FROM input_files
)
SELECT source_file, format, coalesce(array_to_string(found, ','), '') AS modalities,
    list_has_all(found, ['rna', 'prot']) AS multimodal,
    format != 'unsupported' AND list_contains(found, 'rna') AS accepted,
    (SELECT count(*) FROM cells WHERE source_file = described.source_file) AS n_cells,
    (SELECT count(*) FROM rna_counts WHERE source_file = described.source_file) AS n_rna_rows
FROM described
"""


def mtx_folder_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect truncated, malformed or incomplete MatrixMarket folders by comparing declared and actual sizes."""
    return MatrixMarket.parse(StudyTables(spark, tables_dir)["mtx_lines"]).check()


MATRIX_MARKET_SQL = r"""
lines AS (SELECT folder, file_name, line_no, rtrim(line_text, chr(13)) AS text FROM mtx_lines),
feature_lines AS (
    SELECT folder, line_no AS feature_no, split_part(text, chr(9), 2) AS symbol, split_part(text, chr(9), 3) AS kind,
        row_number() OVER (PARTITION BY folder, symbol ORDER BY line_no) - 1 AS earlier
    FROM lines
    WHERE file_name = 'features.tsv'
        OR file_name = 'genes.tsv' AND folder NOT IN (SELECT folder FROM lines WHERE file_name = 'features.tsv')
),
barcodes AS (SELECT folder, line_no AS cell_no, text AS barcode FROM lines WHERE file_name = 'barcodes.tsv'),
content AS (
    SELECT folder, trim(regexp_replace(text, '[ \t]+', ' ', 'g')) AS tidy,
        try_cast(split_part(tidy, ' ', 1) AS BIGINT) AS feature_no,
        try_cast(split_part(tidy, ' ', 2) AS BIGINT) AS cell_no,
        try_cast(split_part(tidy, ' ', 3) AS DOUBLE) AS amount,
        row_number() OVER (PARTITION BY folder ORDER BY line_no) = 1 AS is_size
    FROM lines WHERE file_name = 'matrix.mtx' AND tidy != '' AND NOT starts_with(text, '%')
),
entry_lines AS (
    SELECT *, regexp_full_match(tidy, '\d+ \d+ [+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND symbol IS NOT NULL AND barcode IS NOT NULL AS good
    FROM content LEFT JOIN feature_lines USING (folder, feature_no) LEFT JOIN barcodes USING (folder, cell_no)
    WHERE NOT is_size
)"""

MTX_FOLDER_CHECK_SQL = rf"""
WITH {MATRIX_MARKET_SQL},
sizes AS (
    SELECT folder, feature_no AS declared_features, cell_no AS declared_cells, amount::BIGINT AS declared_entries
    FROM content WHERE is_size AND regexp_full_match(tidy, '\d+ \d+ \d+')
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM feature_lines WHERE folder = f.folder) AS n_features,
        (SELECT count(*) FROM barcodes WHERE folder = f.folder) AS n_barcodes,
        (SELECT count(*) FROM entry_lines WHERE folder = f.folder) AS n_entry_lines,
        (SELECT count(*) FROM entry_lines WHERE folder = f.folder AND NOT good) AS n_bad_lines
    FROM (SELECT DISTINCT folder FROM lines) f LEFT JOIN sizes USING (folder)
)
SELECT *, coalesce(declared_features = n_features AND declared_cells = n_barcodes
    AND declared_entries = n_entry_lines AND n_bad_lines = 0, false) AS complete
FROM counted
"""


def validate_count_rows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Validate count rows and return the number of rows per modality, file and validation result.

    Valid rows are written to ``<output>/kind=clean`` and all other rows to ``<output>/kind=quarantine``.
    """
    tables = StudyTables(spark, tables_dir)
    output = output or new_scratch_path(spark, "validated")
    rna, prot = (
        validation.classify_count_rows(
            tables.counts(modality).withColumn("modality", F.lit(modality)),
            tables["cells"],
            tables.features(modality),
        )
        for modality in MODALITIES
    )
    classified_rows = rna.unionByName(prot).withColumn(
        "kind", F.expr("if(verdict = 'ok', 'clean', 'quarantine')")
    )
    classified_rows.write.parquet(output, partitionBy="kind")
    written_rows = spark.read.schema(classified_rows.schema).parquet(
        literal_path(output)
    )
    return written_rows.groupBy("modality", "source_file", "verdict").agg(
        F.sum("n_rows").alias("n_rows")
    )


VALIDATE_COUNT_ROWS_SQL = """
WITH both_tables AS (
    SELECT 'rna' AS modality, * FROM rna_counts UNION ALL SELECT 'prot', * FROM protein_counts
),
judged AS (
    SELECT modality, source_file, CASE
        WHEN row_number() OVER (PARTITION BY modality, cell_id, source_file, gene, raw_count) > 1 THEN 'repeat'
        WHEN cell_id NOT IN (SELECT cell_id FROM cells) THEN 'unknown_cell'
        WHEN feature_code IS NULL THEN 'unknown_feature'
        WHEN raw_count IS NULL THEN 'missing' WHEN isnan(raw_count) THEN 'nan' WHEN isinf(raw_count) THEN 'infinite'
        WHEN raw_count < 0 THEN 'negative' WHEN raw_count = 0 THEN 'zero' ELSE 'ok' END AS verdict
    FROM both_tables LEFT JOIN features USING (modality, gene)
)
SELECT *, count(*) AS n_rows FROM judged GROUP BY ALL
"""


def upsert_sample_tags(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cell table, merge in sample tag updates, and return the cells with a sample validity flag."""
    tables = StudyTables(spark, tables_dir)
    with DatasetWriter(spark, output or new_scratch_path(spark, "cells")) as dataset:
        dataset.put("cells", tables["cells"])
    updated_dataset = apply_tag_updates(dataset.path, tables["tag_updates"])
    return updated_dataset["cells"].select(
        "cell_id", "source_file", "sample_name", "update_id", "valid_sample"
    )


UPSERT_SAMPLE_TAGS_SQL = """
WITH winners AS (
    SELECT cell_id, update_id, sample_name AS new_name FROM tag_updates
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY updated_at DESC, update_id DESC) = 1
),
renamed AS (
    SELECT cell_id, source_file, if(update_id IS NULL, sample_name, new_name) AS sample_name, update_id
    FROM cells LEFT JOIN winners USING (cell_id)
)
SELECT *, NOT regexp_matches(lower(coalesce(sample_name, '')), 'multiplet|undetermined') AS valid_sample FROM renamed
"""


def modality_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the droplets per file that have both modalities, RNA only or protein only."""
    tables = StudyTables(spark, tables_dir)
    return validation.compute_modality_overlap(tables["cells"], tables.counts("prot"))


MODALITY_OVERLAP_SQL = """
WITH prot AS (SELECT cell_id, min(source_file) AS prot_file FROM protein_counts GROUP BY ALL)
SELECT coalesce(source_file, prot_file) AS source_file,
    count(*) FILTER (barcode IS NOT NULL AND prot_file IS NOT NULL) AS n_both,
    count(*) FILTER (prot_file IS NULL) AS n_rna_only, count(*) FILTER (barcode IS NULL) AS n_prot_only,
    n_both / count(*) AS shared_fraction
FROM cells FULL JOIN prot USING (cell_id) GROUP BY 1
"""


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dimensions, density and value range of each modality's matrix."""
    tables = StudyTables(spark, tables_dir)
    cells = {
        "rna": tables["cells"],
        "prot": tables.counts("prot").select("cell_id").distinct(),
    }
    rna, prot = (
        validation.summarize_matrix(
            tables.counts(modality), cells[modality], tables.features(modality)
        ).select(F.lit(modality).alias("modality"), "*")
        for modality in MODALITIES
    )
    return rna.unionByName(prot)


DATASET_SHAPE_SQL = """
WITH stored AS (
    SELECT 'rna' AS modality, * FROM rna_counts WHERE cell_id IN (SELECT cell_id FROM cells)
    UNION SELECT 'prot', * FROM protein_counts
),
cleaned AS (
    SELECT modality, coalesce(isfinite(raw_count), false) AS finite, if(finite, raw_count, 0) AS amount
    FROM stored SEMI JOIN features USING (modality, gene)
),
shapes AS (
    SELECT *, (SELECT count(*) FROM features WHERE modality = sized.modality) AS n_features
    FROM (
        SELECT 'rna' AS modality, count(*) AS n_cells FROM cells
        UNION ALL SELECT 'prot', count(DISTINCT cell_id) FROM protein_counts
    ) sized
)
SELECT modality, n_cells, n_features, count(*) FILTER (amount != 0) AS n_nonzero,
    n_nonzero / nullif(n_cells * n_features, 0) AS density,
    least(min(amount), if(density < 1, 0, NULL)) AS min_value,
    greatest(max(amount), if(density < 1, 0, NULL)) AS max_value,
    coalesce(bool_or(NOT finite), false) AS any_non_finite
FROM shapes LEFT JOIN cleaned USING (modality) GROUP BY 1, 2, 3
"""


def matrix_size_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct cell and gene counts per raw input and overall in a single scan."""
    return validation.estimate_sizes(StudyTables(spark, tables_dir).counts("rna"))

"""Test that streaming results match batch results regardless of row order, restarts and replays."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cytolake.operators.matrix import entries
from cytolake.queries.celltypes import CELLTYPE_PREDICT_SQL
from cytolake.queries.common import VALID_SAMPLE_SQL, load_models_for_measured_genes
from cytolake.queries.inputs import UPSERT_SAMPLE_TAGS_SQL
from cytolake.queries.qc import QC_CELL_METRICS_SQL, QC_MANUAL_FILTER_SQL
from cytolake.sources import buckets
from cytolake.sources.dataset import Dataset
from cytolake.sources.tables import StudyTables
from cytolake.streaming import cells, counts, runner
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.made_up import write_table

VALID_COUNT_FILTER = "raw_count > 0 AND isfinite(raw_count)"


@pytest.fixture
def tables(spark, odd_study):
    return StudyTables(spark, odd_study)


@pytest.fixture
def replay(spark, odd_study, tmp_path, monkeypatch):
    """Stream tables in three overlapping batches, restarting the query for each.

    The second run fails after publishing its batch but before Spark commits it, so the batch is replayed.
    """

    class FailAfterPublishWriter(runner.DatasetWriter):
        def __exit__(self, *exc_info):
            super().__exit__(*exc_info)
            raise ConnectionError("lost after publishing")

    def process_and_stop(query):
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def run(start_query, *table_names) -> Dataset:
        for batch_index, row_slice in enumerate(
            [slice(None, None, -2), slice(-2, None, -2), slice(None, None, 5)]
        ):
            for name in table_names:
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    pq.read_table(f"{odd_study}/{name}.parquet")[row_slice],
                    tmp_path / name / f"{batch_index}.parquet",
                )
            args = [
                *(
                    runner.arrivals(spark, f"{tmp_path}/{name}", name)
                    for name in table_names
                ),
                f"{tmp_path}/store",
            ]
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost after"
                ):
                    patch.setattr(runner, "DatasetWriter", FailAfterPublishWriter)
                    process_and_stop(start_query(*args))
            else:
                process_and_stop(start_query(*args))
        return Dataset.open(spark, f"{tmp_path}/store")

    return run


def run_with_restarts(spark, base_dir, start_query, *batches):
    """Restart the query for each batch of count rows. Return the output dataset and the per-block state."""
    for batch_index, rows in enumerate(batches):
        write_table(base_dir / "inbox" / f"{batch_index}.parquet", "rna_counts", rows)
        query = start_query(
            runner.arrivals(spark, f"{base_dir}/inbox", "rna_counts"),
            f"{base_dir}/store",
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    state_df = (
        spark.read.format("statestore")
        .load(f"{base_dir}/store/checkpoint")
        .select("value.groupState.*")
    )
    return Dataset.open(spark, f"{base_dir}/store"), state_df.collect()


def test_ingestion_is_exactly_once_and_supports_per_file_reads(replay, odd_study):
    dataset = replay(counts.ingest_counts, "rna_counts")
    expected = run_sql(
        f"SELECT DISTINCT cell_id, gene, raw_count AS counts FROM rna_counts WHERE {VALID_COUNT_FILTER}",
        odd_study,
    )
    assert_same_rows(
        entries(dataset[counts.FRAGMENTS_TABLE], "counts").toArrow(), expected
    )
    assert [
        row.cell_id
        for row in dataset.of_files(counts.FRAGMENTS_TABLE, ["stray"]).collect()
    ] == [999_000]
    assert counts.summarize_ingestion_by_file(dataset).where(
        "source_file = 'stray'"
    ).collect() == [("stray", 1, 4.0, 1, 1)]
    assert {row.verdict for row in dataset["quarantine/counts"].collect()} == {
        "missing",
        "nan",
        "infinite",
        "negative",
    }


def test_micro_batch_updates_only_its_keys_without_reading_stored_matrix(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    query = counts.ingest_counts(
        runner.arrivals(spark, f"{tmp_path}/inbox", "rna_counts"), f"{tmp_path}/store"
    )
    try:
        for batch_index in range(20):
            write_table(
                tmp_path / "next",
                "rna_counts",
                [(1, "f", f"g{batch_index}", 1.0), (1, "f", "g0", 1.0)],
            )
            (tmp_path / "next").rename(tmp_path / "inbox" / f"{batch_index}.parquet")
            while (
                sum(progress.numInputRows > 0 for progress in query.recentProgress)
                <= batch_index
            ):
                query.processAllAvailable()
            # Corrupt the stored fragments so that reading them would fail the query.
            for fragment in tmp_path.glob("store/v*/rna/**/*.parquet"):
                fragment.write_bytes(b"damaged")
    finally:
        query.stop()
    batch_progress = [
        progress for progress in query.recentProgress if progress.numInputRows
    ]
    state_metrics = [progress.stateOperators[0] for progress in batch_progress]
    assert [
        (metrics.numRowsUpdated, metrics.numRowsTotal) for metrics in state_metrics
    ] == [(1, 1)] * 20
    assert [progress.numInputRows for progress in batch_progress] == [2] * 20


def test_ingestion_uses_under_one_state_byte_per_entry_and_preserves_edge_case_keys(
    spark, tmp_path
):
    cell_ids = [-(2**63), *range(-128, 128), 2**63 - 1, None]
    genes = [None, "", *(f"g{gene}" for gene in range(200))]
    rows = [(cell_id, "f", gene, 2.0) for cell_id in cell_ids for gene in genes]
    # With a single partition, null and extreme IDs share a pandas column, which must not lose precision.
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    dataset, state_rows = run_with_restarts(
        single_partition_spark, tmp_path, counts.ingest_counts, rows[::3] * 2, rows
    )
    assert len(state_rows) == 5 and sum(
        len(field) for block in state_rows for field in block
    ) < len(rows)
    ingested_rows = entries(
        dataset[counts.FRAGMENTS_TABLE], "counts", keep=["cell_id", "source_file"]
    ).collect()
    assert Counter(map(tuple, ingested_rows)) == Counter(rows)


def test_gene_statistics_include_implicit_zeros_for_all_known_cells(
    replay, tables, odd_study
):
    dataset = replay(
        lambda df, output_path: counts.track_gene_statistics(
            df, tables["cells"], output_path
        ),
        "rna_counts",
    )
    gene_stats = dataset["genes"].toPandas().set_index("gene")
    dense_counts = brute_force.load_dense_counts(odd_study)
    assert gene_stats.n_cells.to_dict() == (dense_counts > 0).sum().to_dict()
    assert gene_stats.mean_counts.to_dict() == pytest.approx(
        dense_counts.mean().to_dict()
    )
    assert gene_stats.var_counts.to_dict() == pytest.approx(
        dense_counts.var().to_dict()
    )


def test_streaming_cell_qc_matches_batch_metrics(replay, odd_study):
    cell_qc_df = replay(counts.track_cell_quality, "rna_counts")["cell_qc"].where(
        "cell_id != 999000"
    )
    sql = f"""SELECT {", ".join(cell_qc_df.columns)} FROM ({QC_CELL_METRICS_SQL}) JOIN ({QC_MANUAL_FILTER_SQL})
              USING (cell_id) WHERE total_counts > 0"""
    assert_same_rows(cell_qc_df.toArrow(), run_sql(sql, odd_study))


def test_cells_are_paired_after_both_modalities_arrive(replay, odd_study):
    paired_df = replay(counts.pair_modalities, "rna_counts", "protein_counts")[
        "paired_cells"
    ]
    totals_sql = f"(SELECT cell_id, count(*), sum(raw_count) FROM (SELECT DISTINCT * FROM {{}} WHERE {VALID_COUNT_FILTER}) GROUP BY 1)"
    sql = f"""FROM {totals_sql.format("rna_counts")} rna(cell_id, n_genes, rna_total)
              JOIN {totals_sql.format("protein_counts")} prot(cell_id, n_proteins, prot_total) USING (cell_id)"""
    assert_same_rows(paired_df.toArrow(), run_sql(sql, odd_study))


def test_cell_qc_uses_under_one_state_byte_per_entry_and_deduplicates_across_restarts(
    spark, tmp_path
):
    cell_ids = [-(2**63), *range(-128, 128), 2**63 - 1]
    rows = [
        (cell_id, "f", f"g{gene}", 2.0) for cell_id in cell_ids for gene in range(400)
    ]
    late_rows = [*rows[::7], (-1, "f", "MT-late", 200.0)]
    dataset, state_rows = run_with_restarts(
        spark, tmp_path, counts.track_cell_quality, rows, late_rows
    )
    assert len(state_rows) == 4 and sum(
        len(field) for block in state_rows for field in block
    ) < len(rows)
    metrics_by_cell = {
        row.cell_id: tuple(row[1:4]) for row in dataset["cell_qc"].collect()
    }
    assert metrics_by_cell == dict.fromkeys(cell_ids, (400, 800.0, 0.0)) | {
        -1: (401, 1000.0, 20.0)
    }
    assert spark.read.parquet(dataset.folders("cell_qc")[-1]).count() == 1


def test_cell_lookup_reads_only_matching_buckets(spark, table, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1000)
    cell_buckets = buckets.CellBuckets(
        spark.range(20_000).select(F.expr("id DIV 2 AS cell_id"))
    )
    keys_df = table("cell_id long", (0,), (9_999,))
    assert sorted(row.cell_id for row in cell_buckets.rows_of(keys_df).collect()) == [
        0,
        0,
        9_999,
        9_999,
    ]
    assert cell_buckets.around(keys_df).count() < 4000
    assert cell_buckets.rows_of(table("cell_id long")).count() == 0


def test_late_rows_update_their_hourly_window(replay, odd_study):
    dataset = replay(
        lambda df, output_path: cells.monitor_arrivals(
            df.dropDuplicates(["cell_id"]), output_path
        ),
        "cells",
    )
    hourly_df = dataset["arrivals"].selectExpr(
        "source_file", "unix_seconds(hour_start) DIV 3600 AS hour", "n_cells", "n_valid"
    )
    sql = f"""SELECT source_file, epoch_ms(called_at) // 3600000 AS hour, count(*) AS n_cells,
              count(*) FILTER ({VALID_SAMPLE_SQL}) AS n_valid FROM cells GROUP BY ALL"""
    assert_same_rows(hourly_df.toArrow(), run_sql(sql, odd_study))


def test_sample_tag_upsert_ignores_stale_updates(replay, tables, odd_study):
    dataset = replay(
        lambda df, output_path: cells.track_sample_tags(
            df, tables["cells"], output_path
        ),
        "tag_updates",
    )
    expected = run_sql(UPSERT_SAMPLE_TAGS_SQL, odd_study)
    assert_same_rows(dataset["cells"].select(expected.column_names).toArrow(), expected)


def test_streaming_annotations_match_batch_labels(replay, tables, odd_study):
    def start_query(stream_df, output_path):
        deduplicated_df = stream_df.dropDuplicates(["cell_id"])
        return cells.annotate_arrivals(
            deduplicated_df,
            tables.counts("rna"),
            load_models_for_measured_genes(tables),
            output_path,
        )

    sql = f"""FROM ({CELLTYPE_PREDICT_SQL}) WHERE cell_id IN (SELECT cell_id FROM cells WHERE {VALID_SAMPLE_SQL})
              AND cell_id IN (SELECT cell_id FROM ({QC_CELL_METRICS_SQL}) WHERE n_genes_by_counts >= 200)"""
    assert_same_rows(
        replay(start_query, "cells")["annotations"].drop("source_file").toArrow(),
        run_sql(sql, odd_study),
    )

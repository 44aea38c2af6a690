"""Test that bucketed matrices are not shuffled when joined with cell tables of any size."""

from pathlib import Path

import pandas as pd
import pytest
from cytolake.operators.markers import compute_cluster_statistics
from cytolake.operators.matrix import entries
from cytolake.queries.normalization import PREPROCESS_LAYERS_SQL, preprocess_layers
from cytolake.runtime import materialize
from cytolake.sources.bucketing import choose_bucket_count
from cytolake.sources.dataset import Dataset, DatasetWriter
from cytolake.sources.tables import StudyTables
from tests.plans import parse_exchanges, capture_plan


@pytest.fixture
def matrix(spark):
    df = spark.range(-50, 250, numPartitions=5)
    return df.selectExpr(
        "id AS cell_id", "string(id % 2) AS source_file", "array('g') AS genes"
    )


def test_join_does_not_shuffle_or_sort_matrix(spark, matrix, tmp_path, no_broadcasts):
    dataset_dir = tmp_path / "an [odd] ${name}'s 100%"
    with DatasetWriter(spark, str(dataset_dir), n_buckets=3) as dataset:
        dataset.put_matrix("rna/matrix", matrix)
    ids_per_file = [
        pd.read_parquet(path).cell_id for path in Path(dataset_dir).rglob("*.parquet")
    ]
    assert len(ids_per_file) == 3 and all(
        ids.is_monotonic_increasing for ids in ids_per_file
    )

    reopened = Dataset.open(spark, str(dataset_dir))
    joined_df = reopened["rna/matrix"].join(
        spark.range(0, 1000, 2).toDF("cell_id"), "cell_id"
    )
    assert [
        exchange.columns for exchange in parse_exchanges(capture_plan(joined_df))
    ] == [["cell_id"]]
    assert capture_plan(joined_df).count(") Sort\n") == 1
    assert sorted(row.cell_id for row in joined_df.collect()) == list(range(0, 250, 2))
    assert (reopened.n_buckets, spark.catalog.listTables()) == (3, [])


def test_file_partitioned_matrix_is_bucketed_once_and_empty_matrix_is_readable(
    spark, matrix, tmp_path, no_broadcasts
):
    with DatasetWriter(spark, str(tmp_path)) as dataset:
        dataset.put_matrix("rna/matrix", matrix)
        dataset.replace_files(
            "rna/matrix", matrix.where("source_file = '1' AND cell_id > 100"), ["1"]
        )
        assert (
            dataset.put_matrix("prot/matrix", matrix.limit(0))
            .join(matrix, "cell_id")
            .count()
            == 0
        )
    joined_df = dataset.bucketed("rna/matrix").join(
        spark.range(1000).toDF("cell_id"), "cell_id"
    )
    assert [
        exchange.columns for exchange in parse_exchanges(capture_plan(joined_df))
    ] == [["cell_id"]]
    assert joined_df.count() == 200


def test_restart_overwrites_uncommitted_buckets(spark, matrix, tmp_path):
    DatasetWriter(spark, str(tmp_path), n_buckets=4).__enter__().put_matrix(
        "rna/matrix", matrix
    )
    with DatasetWriter(spark, str(tmp_path), n_buckets=2) as restarted_writer:
        assert (
            restarted_writer.put_matrix(
                "rna/matrix", matrix.where("cell_id < 0")
            ).count()
            == 50
        )


def test_bucket_count_scales_with_cells_and_prefers_shuffle_partition_count(spark):
    assert [
        choose_bucket_count(spark, n_cells) for n_cells in (0, 150_000, 10**6, 10**10)
    ] == [4, 4, 40, 400_000]


def test_filtered_layers_derive_bucket_count_from_cell_count(
    spark, odd_study, tmp_path, monkeypatch
):
    n_cells = StudyTables(spark, odd_study)["cells"].count()
    monkeypatch.setattr("cytolake.sources.bucketing.CELLS_PER_BUCKET", n_cells / 9.5)
    preprocess_layers(spark, odd_study, f"{tmp_path}/filtered")
    assert Dataset.open(spark, f"{tmp_path}/filtered").n_buckets == 10

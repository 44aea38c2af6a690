import shutil
from datetime import timedelta

import pytest

from cytolake.plans.merge import store_inputs
from cytolake.plans.updates import (
    TAG_QUARANTINE_TABLE,
    apply_delivery,
    apply_tag_updates,
    summarize_deliveries,
)
from cytolake.sources import dataset as storage
from cytolake.sources.csv_exports import DOUBLET_QC_COLUMNS, select_doublet_qc_columns
from cytolake.sources.dataset import Dataset, DatasetWriter
from cytolake.sources.inputs import COUNT_SCHEMA, RawInputs
from cytolake.sources.tables import SCHEMAS
from tests.made_up import START_TIME

CELLS_SCHEMA = "cell_id bigint, source_file string, barcode string"
FILES_SCHEMA = "source_file string, input_no int"


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "a [odd] name")


def test_only_committed_write_replaces_dataset(spark, store):
    with pytest.raises(FileNotFoundError, match="No finished dataset"):
        Dataset.open(spark, store)
    with DatasetWriter(spark, store) as first_writer:
        first_writer.put("cells", spark.range(3))
        first_writer.put("extra", spark.range(1))
    with pytest.raises(InterruptedError), DatasetWriter(spark, store) as failed_writer:
        failed_writer.put("cells", spark.range(9))
        raise InterruptedError
    assert Dataset.open(spark, store)["cells"].count() == 3
    with DatasetWriter(spark, store) as second_writer:
        second_writer.put("cells", spark.range(5))
    assert (
        Dataset.open(spark, store).names,
        Dataset.open(spark, store)["cells"].count(),
    ) == (["cells"], 5)


def test_uncommitted_files_from_failed_or_killed_writes_are_cleaned_up(spark, tmp_path):
    def list_parquet_files():
        return set(tmp_path.rglob("*.parquet"))

    with DatasetWriter(spark, str(tmp_path)) as first_writer:
        first_writer.put("cells", spark.range(3))
    committed_files = list_parquet_files()
    for _ in range(2):
        with pytest.raises(InterruptedError), DatasetWriter(
            spark, str(tmp_path)
        ) as failed_writer:
            failed_writer.put("cells", spark.range(9))
            raise InterruptedError
        assert list_parquet_files() == committed_files

    DatasetWriter(spark, str(tmp_path)).__enter__().put("cells", spark.range(9))
    orphan_files = list_parquet_files() - committed_files
    with DatasetWriter(spark, str(tmp_path)) as restarted_writer:
        restarted_writer.put("cells", spark.range(5))
    assert (
        orphan_files
        and not orphan_files & list_parquet_files()
        and committed_files < list_parquet_files()
    )
    assert (
        first_writer["cells"].count(),
        Dataset.open(spark, str(tmp_path))["cells"].count(),
    ) == (3, 5)


def test_concurrent_writer_supersedes_earlier_writer(spark, store):
    with pytest.raises(storage.WriterSupersededError), DatasetWriter(
        spark, store
    ) as earlier_writer:
        earlier_writer.put("cells", spark.range(9))
        with DatasetWriter(spark, store) as later_writer:
            later_writer.put("cells", spark.range(5))
        earlier_writer.put("cells", spark.range(7))
    assert Dataset.open(spark, store)["cells"].count() == 5


def test_shared_tables_are_not_copied_and_use_relative_paths(spark, tmp_path):
    with DatasetWriter(spark, f"{tmp_path}/run/first") as first_writer:
        first_writer.put("matrix", spark.range(4))
    with DatasetWriter(spark, f"{tmp_path}/run/second") as second_writer:
        second_writer.share(first_writer)
    assert second_writer.folders("matrix") == first_writer.folders("matrix")
    shutil.copytree(tmp_path / "run", tmp_path / "copy")
    copied = Dataset.open(spark, f"{tmp_path}/copy/second")
    assert "/copy/first/" in copied.folders("matrix")[0]
    assert copied["matrix"].count() == 4


def test_upserts_keep_one_current_row_per_key_and_are_compacted(
    spark, table, store, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_CHANGE_SETS", 2)
    expected = {}
    for i in range(6):
        expected |= {i % 4: i, 9: -i}
        with DatasetWriter(spark, store, amend=True) as dataset:
            dataset.upsert(
                "rows", table("key int, value int", (i % 4, i), (9, -i)), ["key"]
            )
        assert sorted(dataset["rows"].collect()) == sorted(expected.items())
        assert len(dataset.folders("rows")) <= 2


def test_csv_export_preserves_special_characters_and_skips_missing_columns(
    spark, table, store
):
    names = [' a, "b" ', "検体\nzwei", "back\\slash", "", None]
    cells_df = table(
        "cell_id bigint, sample_name string, private int",
        *[(i, name, 0) for i, name in enumerate(names)],
    )
    with DatasetWriter(spark, store) as dataset:
        dataset.put_csv("qc.csv", select_doublet_qc_columns(cells_df))
    exported_df = dataset.csv("qc.csv", DOUBLET_QC_COLUMNS)
    assert sorted(exported_df.collect()) == [
        (i, name or None) for i, name in enumerate(names)
    ]


def test_redelivery_replaces_only_its_files_and_is_idempotent(table, store):
    cells_df = table(CELLS_SCHEMA, (1, "a/ü", "x"), (2, "b", "x"), (3, "c", "x"))
    counts_df = table(
        COUNT_SCHEMA,
        (1, "g", 1.0),
        (2, "g", 2.0),
        (3, "g", 3.0),
        (4, "g", 4.0),
        (4, "h", 1.0),
    )
    initial = apply_delivery(
        store,
        1,
        table(FILES_SCHEMA, ("a/ü", 1), ("b", 2), ("c", 3)),
        cells_df,
        counts_df,
    )

    redelivery = (
        table(FILES_SCHEMA, ("b", 2), ("c", 3)),
        table(CELLS_SCHEMA, (4, "b", "y")),
        counts_df,
    )
    updated = apply_delivery(store, 2, *redelivery)
    assert sorted(summarize_deliveries(updated).collect()) == [
        ("a/ü", 1, "sample_1", 1, 1, 1.0),
        ("b", 2, "sample_2", 1, 2, 5.0),
        ("c", 2, "sample_3", 0, 0, 0.0),
    ]
    assert sorted(row.cell_key for row in updated["cells"].collect()) == [
        "sample1_x",
        "sample2_y",
    ]
    assert (
        updated.folders("rna/matrix", ["a/ü"])
        == initial.folders("rna/matrix", ["a/ü"])
        != []
    )
    assert apply_delivery(store, 2, *redelivery).version == updated.version


def test_delivery_updates_bulk_loaded_dataset(table, store):
    cells_df = table(
        f"{CELLS_SCHEMA}, input_no int", (1, "a", "x", 1), (2, "b", "x", 2)
    )
    store_inputs(
        RawInputs(cells_df, {"rna": table(COUNT_SCHEMA, (1, "g", 1.0), (2, "g", 2.0))}),
        store,
    )
    delivery = (
        table(FILES_SCHEMA, ("b", 2)),
        table(CELLS_SCHEMA, (3, "b", "y")),
        table(COUNT_SCHEMA, (3, "h", 5.0)),
    )
    updated = apply_delivery(store, 2, *delivery)
    assert sorted(row.cell_id for row in updated["rna/matrix"].collect()) == [1, 3]
    assert dict(updated["rna/features"].select("gene", "total_counts").collect()) == {
        "g": 1.0,
        "h": 5.0,
    }


def test_out_of_order_updates_keep_latest_tag_and_quarantine_unknown_cells(
    spark, table, store
):
    with DatasetWriter(spark, store) as dataset:
        dataset.put(
            "cells",
            table(
                "cell_id bigint, sample_name string",
                (1, "s1"),
                (2, "Multiplet"),
                (3, "s3"),
            ),
        )
    next_day = START_TIME + timedelta(days=1)
    newer_df = table(
        SCHEMAS["tag_updates"],
        (5, 1, "multiplet", next_day),
        (6, 2, None, next_day),
        (7, 99, "s1", next_day),
    )
    older_df = table(
        SCHEMAS["tag_updates"], (9, 1, "s9", START_TIME), (4, 2, "s4", next_day)
    )
    for updates_df in (newer_df, older_df, newer_df):
        dataset = apply_tag_updates(store, updates_df)
        actual = (
            dataset["cells"]
            .select("cell_id", "sample_name", "update_id", "valid_sample")
            .collect()
        )
        assert sorted(actual) == [
            (1, "multiplet", 5, False),
            (2, None, 6, True),
            (3, "s3", None, True),
        ]
        assert [row.cell_id for row in dataset[TAG_QUARANTINE_TABLE].collect()] == [99]

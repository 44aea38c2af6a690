import gzip

import pandas as pd
import pytest

from cytolake.operators.matrix import entries
from cytolake.plans.merge import load_matrix_market, merge_inputs
from cytolake.queries.inputs import validate_count_rows
from cytolake.sources.inputs import COUNT_SCHEMA, STORED_SCHEMAS
from cytolake.sources.matrix_market import read_lines


@pytest.fixture
def stored_input(table, tmp_path):
    def write_input(name, **tables):
        for table_name, rows in tables.items():
            schema = STORED_SCHEMAS.get(table_name, COUNT_SCHEMA)
            table(schema, *rows).write.parquet(f"{tmp_path}/{name}.counts/{table_name}")
        return f"{tmp_path}/{name}.counts"

    return write_input


@pytest.fixture
def text_folder(tmp_path):
    """Write a synthetic Matrix Market input with a duplicate symbol, a duplicate coordinate and two invalid lines."""
    folder = tmp_path / "site 1" / "panel+[é]"
    folder.mkdir(parents=True)
    matrix = b"%%Matrix\n3 3 6\n1 1 2\n1 1 1\n2 2 5e-1\n3 1 9\n1 x 1\n1 4 1\n"
    (folder / "matrix.mtx.gz").write_bytes(gzip.compress(matrix))
    (folder / "features.tsv").write_text(
        "c1\tg\tGene Expression\r\nc2\tg\tGene Expression\r\nc3\tp\tAntibody Capture"
    )
    (folder / "barcodes.tsv").write_text("007\nAC\nempty\n")
    return str(folder)


def collect_keyed_entries(dataset, modality="rna"):
    entries_df = entries(dataset[f"{modality}/matrix"], "counts").join(
        dataset["cells"], "cell_id"
    )
    return sorted(entries_df.select("cell_key", "gene", "counts").collect())


def test_merging_mixed_formats_unions_genes_and_assigns_unique_cell_keys(
    spark, stored_input, text_folder, tmp_path
):
    lane_path = stored_input(
        "lane %2F ü.v2",
        cells=[(2, "AC", "s"), (1, "AC", None)],
        rna=[(1, "g", 4.0), (2, "h", 1.0)],
    )
    merged = merge_inputs(
        spark, [lane_path, f"{text_folder}/matrix.mtx.gz"], f"{tmp_path}/merged"
    )
    assert sorted(
        merged["cells"].select("cell_key", "batch", "source_file").collect()
    ) == [
        ("sample1_AC", "sample_1", "lane / ü.v2"),
        ("sample1_AC-1", "sample_1", "lane / ü.v2"),
        *[
            (f"sample2_{barcode}", "sample_2", "panel+[é]")
            for barcode in ("007", "AC", "empty")
        ],
    ]
    assert collect_keyed_entries(merged) == [
        ("sample1_AC", "g", 4.0),
        ("sample1_AC-1", "h", 1.0),
        ("sample2_007", "g", 3.0),
        ("sample2_AC", "g-1", 0.5),
    ]
    assert merged["rna/features"].where("gene = 'g'").select(
        "n_inputs", "mean_counts"
    ).first() == (2, 7 / 5)
    assert merged["rna/features"].where("NOT listed").count() == 0


def test_single_input_has_no_key_prefix_or_batch(spark, stored_input, tmp_path):
    merged = merge_inputs(
        spark, [stored_input("only", cells=[(1, "AC", "s")])], f"{tmp_path}/merged"
    )
    assert merged["cells"].select("cell_key", "batch").collect() == [("AC", None)]


def test_multimodal_merge_keeps_shared_cells_and_counts_dropped_cells(
    spark, stored_input, tmp_path
):
    cells = [(1, "A", None), (2, "A", None), (3, "B", None)]
    multimodal_path = stored_input(
        "both",
        cells=cells,
        rna=[(1, "g", 1.0)],
        prot=[(2, "p", 3.0), (3, "p", None), (8, "p", 1.0)],
    )
    input_paths = [
        multimodal_path,
        stored_input("rna only", cells=[(4, "A", None)], rna=[(4, "g", 1.0)]),
    ]
    merged = merge_inputs(spark, input_paths, f"{tmp_path}/merged")
    assert merged.notes == {"n_cells": 2, "n_cells_not_shared": 2}
    assert (collect_keyed_entries(merged), collect_keyed_entries(merged, "prot")) == (
        [],
        [("sample1_A-1", "p", 3.0)],
    )

    rna_only = merge_inputs(spark, input_paths, f"{tmp_path}/merged", ["rna"])
    assert (rna_only.modalities, rna_only.notes) == (["rna"], {"n_cells": 4})


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_merge_preserves_input_columns_and_modalities(
    spark, table, stored_input, tmp_path, id_type
):
    first_path = stored_input("a", rna=[(1, "g", 1.0)], atac=[(1, "peak", 3.0)])
    table(
        f"cell_id {id_type}, barcode string, `donor.id` string", (1, "A", "d7")
    ).write.parquet(f"{first_path}/cells")
    second_path = stored_input(
        "b", cells=[(1, "A", "s")], rna=[(1, "g", 2.0)], atac=[(1, "peak", 4.0)]
    )
    merged = merge_inputs(spark, [first_path, second_path], f"{tmp_path}/merged")
    cells_df = merged["cells"].select(
        "cell_key", "input_cell_id", "`donor.id`", "sample_name"
    )
    assert sorted(cells_df.collect()) == [
        ("sample1_A", 1, "d7", None),
        ("sample2_A", 1, None, "s"),
    ]
    assert merged.modalities == ["rna", "atac"]
    assert collect_keyed_entries(merged) == [
        ("sample1_A", "g", 1.0),
        ("sample2_A", "g", 2.0),
    ]
    assert collect_keyed_entries(merged, "atac") == [
        ("sample1_A", "peak", 3.0),
        ("sample2_A", "peak", 4.0),
    ]


def test_merge_rejects_invalid_inputs(spark, stored_input, tmp_path):
    output_path = f"{tmp_path}/merged"
    cells_only_path = stored_input("a", cells=[(1, "A", None)])
    duplicate_ids_path = stored_input("b", cells=[(1, "A", None), (1, "B", None)])
    with pytest.raises(ValueError, match="Unsupported input format"):
        merge_inputs(spark, [cells_only_path, "export.zip"], output_path)
    with pytest.raises(FileNotFoundError, match="missing.counts"):
        merge_inputs(spark, [f"{tmp_path}/missing.counts"], output_path)
    with pytest.raises(ValueError, match="more than once"):
        merge_inputs(spark, [cells_only_path, duplicate_ids_path], output_path)
    with pytest.raises(ValueError, match="No input holds"):
        merge_inputs(spark, [cells_only_path], output_path, ["rna", "prot"])


def test_invalid_lines_are_quarantined_with_folder_and_line_number(
    spark, text_folder, tmp_path
):
    loaded = load_matrix_market(spark, [text_folder], f"{tmp_path}/loaded")
    assert sorted(loaded["quarantine/lines"].collect()) == [
        (text_folder, 7, "1 x 1", "malformed"),
        (text_folder, 8, "1 4 1", "unknown_cell"),
    ]
    assert sorted(loaded["rna/entries"].drop("folder").collect()) == [
        (1, 1, "g", 3.0),
        (2, 2, "g-1", 0.5),
    ]
    assert loaded["cells"].count() == loaded["rna/matrix"].count() == 3


def test_line_numbers_are_preserved_across_splits_and_part_files(spark, tmp_path):
    (tmp_path / "barcodes.tsv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    (tmp_path / "matrix.mtx").mkdir()
    for part in range(3):
        (tmp_path / "matrix.mtx" / f"part-{part}").write_text(
            "".join(f"{500 * part + offset}\n" for offset in range(1, 501))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    lines_df = read_lines(session, [str(tmp_path)])
    assert lines_df.selectExpr("count(*)", "count_if(line_no = line_text)").first() == (
        4500,
        4500,
    )


def test_validation_routes_every_row_to_clean_or_quarantine(spark, odd_study, tmp_path):
    validate_count_rows(spark, odd_study, f"{tmp_path}/checked")
    clean, quarantine = (
        pd.read_parquet(f"{tmp_path}/checked/kind={kind}")
        for kind in ("clean", "quarantine")
    )
    assert set(clean.verdict) == {"ok"}
    assert len(set(quarantine.verdict) - {"ok"}) == 8
    n_input_rows = sum(
        len(pd.read_parquet(f"{odd_study}/{name}_counts.parquet"))
        for name in ("rna", "protein")
    )
    assert len(clean) + quarantine.n_rows.sum() == n_input_rows

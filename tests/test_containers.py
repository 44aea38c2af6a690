"""Test the container reader on synthetic data, using in-memory fakes and, if h5py is installed, real HDF5 files."""

import contextlib
import functools
import sys

import numpy as np
import pytest

from cytolake.operators.matrix import entries
from cytolake.plans.merge import merge_inputs
from cytolake.sources import containers

RNA = np.array([[1, 0, 2], [0, 0, 0], [0, 3, 0], [4, 5, 6]], np.float32)
RNA_ENTRIES = [
    ("A", "g", 1),
    ("A", "g-1", 2),
    ("A-1", "é", 3),
    ("D", "g", 4),
    ("D", "g-1", 6),
    ("D", "é", 5),
]


def to_bytes_array(*values):
    return np.array([value.encode() for value in values])


def make_sparse_group(dense, encoding):
    major_slices = dense if encoding == "csr_matrix" else dense.T
    return {
        "@": {"encoding-type": encoding, "shape": dense.shape},
        "data": major_slices[major_slices != 0],
        "indices": np.nonzero(major_slices)[1].astype(np.int32),
        "indptr": np.concatenate(
            [[0], np.cumsum(np.count_nonzero(major_slices, axis=1))]
        ),
    }


def make_assay(matrix, barcodes, genes, **cell_columns):
    """Build an AnnData-style assay as nested dicts, with each group's attributes under the ``@`` key."""
    obs = {
        "@": {"_index": "barcode"},
        "barcode": to_bytes_array(*barcodes),
        **cell_columns,
    }
    return {
        "X": matrix,
        "obs": obs,
        "var": {"@": {"_index": "_index"}, "_index": to_bytes_array(*genes)},
    }


@pytest.fixture(params=["in memory", "hdf5"])
def container(request, tmp_path, monkeypatch):
    monkeypatch.setattr(containers, "NAMES_PER_SLICE", 3)
    monkeypatch.setattr(containers, "VALUES_PER_SLICE", 4)

    class Group(dict):
        def __init__(self, content):
            self.attrs = content.get("@", {})
            self.update(
                {
                    key: Group(v) if isinstance(v, dict) else v
                    for key, v in content.items()
                    if key != "@"
                }
            )

        def __getitem__(self, path):
            return functools.reduce(dict.get, filter(None, path.split("/")), self)

    def write_group(group, content):
        group.attrs.update(content.get("@", {}))
        for key in content.keys() - {"@"}:
            if isinstance(content[key], dict):
                write_group(group.create_group(key), content[key])
            else:
                group[key] = content[key]

    def make_container(name, content):
        if request.param == "hdf5":
            with pytest.importorskip("h5py").File(tmp_path / name, "w") as file:
                write_group(file, content)
        else:
            monkeypatch.setattr(
                containers, "_open", lambda uri: contextlib.nullcontext(Group(content))
            )
        return str(tmp_path / name)

    return make_container


def collect_keyed_entries(dataset, modality):
    entries_df = entries(dataset[f"{modality}/matrix"], "counts").join(
        dataset["cells"], "cell_id"
    )
    return sorted(entries_df.select("cell_key", "gene", "counts").collect())


@pytest.mark.parametrize("encoding", ["dense", "csr_matrix", "csc_matrix"])
def test_single_matrix_is_read_in_slices(spark, container, tmp_path, encoding):
    tags = {
        "categories": to_bytes_array("s1", "Multiplet"),
        "codes": np.array([1, -1, 0, 0], np.int8),
    }
    content = make_assay(
        RNA if encoding == "dense" else make_sparse_group(RNA, encoding),
        "ABAD",
        "gég",
        Sample_Name=tags,
    )
    merged = merge_inputs(
        spark, [container("lane 1.H5AD", content)], f"{tmp_path}/merged"
    )
    assert collect_keyed_entries(merged, "rna") == RNA_ENTRIES
    sample_names = dict(
        merged["cells"]
        .filter("source_file = 'lane 1'")
        .select("cell_key", "sample_name")
        .collect()
    )
    assert sample_names == {"A": "Multiplet", "B": None, "A-1": "s1", "D": "s1"}


def test_modalities_are_matched_by_barcode(spark, container, tmp_path):
    proteins = make_assay(np.array([[7], [8], [9], [10]]), "DXAA", "p")
    content = {
        "mod": {"RNA": make_assay(RNA, "ABAD", "gég"), "ADT": proteins, "peaks": {}}
    }
    merged = merge_inputs(
        spark, [container("lane.h5mu", content)], f"{tmp_path}/merged"
    )
    assert collect_keyed_entries(merged, "rna") == RNA_ENTRIES
    assert collect_keyed_entries(merged, "prot") == [
        ("A", "p", 9),
        ("A-1", "p", 10),
        ("D", "p", 7),
    ]
    with pytest.raises(ValueError, match="no RNA modality"):
        merge_inputs(
            spark,
            [container("tags.h5mu", {"mod": {"ADT": proteins}})],
            f"{tmp_path}/merged",
        )


def test_missing_h5py_raises_descriptive_import_error(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(sys.modules, "h5py", None)
    with pytest.raises(ImportError, match="needs the package h5py"):
        merge_inputs(spark, ["lane.h5ad"], f"{tmp_path}/merged")

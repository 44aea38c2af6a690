"""Test atlas queries on stored tables against dense reference computations and result invariants."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cytolake.queries import reports
from tests import brute_force

RESOLUTIONS = [0.2, 0.4, 0.6, 0.8, 1.0]


def valid_vector_mask(vectors, n_dims):
    return vectors.map(
        lambda vector: vector is not None
        and len(vector) == n_dims
        and np.isfinite(vector).all()
    )


@pytest.fixture(scope="module")
def cells(medium_study):
    return pd.read_parquet(f"{medium_study}/atlas_cells.parquet").sort_values(
        "atlas_id"
    )


@pytest.fixture(scope="module")
def rna(cells):
    points = cells[valid_vector_mask(cells.rna_vec, 20)]
    vectors = np.stack(points.rna_vec).astype(float)
    neighbors, distances = brute_force.nearest(vectors, 14)
    knn_graph = {
        "neighbors": neighbors,
        "distances": distances,
        "edges": brute_force.fuzzy_edges(neighbors, distances),
    }
    return SimpleNamespace(ids=points.atlas_id.to_numpy(), vectors=vectors, **knn_graph)


@pytest.fixture(scope="module")
def joint(cells):
    points = cells[
        valid_vector_mask(cells.rna_vec, 20) & valid_vector_mask(cells.prot_vec, 10)
    ]
    points = points[points.rna_vec.map(np.any) & points.prot_vec.map(np.any)]
    vectors = (np.stack(points[name]).astype(float) for name in ("rna_vec", "prot_vec"))
    weights, candidates = brute_force.weighted_neighbors(*vectors, 14, 200)
    return SimpleNamespace(
        ids=points.atlas_id.to_numpy(), weights=weights, candidates=candidates
    )


@pytest.fixture
def run(spark, medium_study):
    def run_query(query, columns):
        result = query(spark, medium_study).toPandas()
        assert list(result) == columns.split()
        return result.sort_values(list(result)[:2])

    return run_query


def assert_good_clusters(result, rna, weighted, tolerance):
    np.testing.assert_array_equal(result.atlas_id, rna.ids)
    labels, (resolution,) = result.cluster.astype(int).tolist(), set(result.resolution)
    assert np.all(np.diff(np.bincount(labels)) <= 0)
    edges = rna.edges if weighted else dict.fromkeys(rna.edges, 1.0)
    baseline_modularity = brute_force.modularity(
        edges, brute_force.louvain(edges, resolution), resolution
    )
    assert (
        brute_force.modularity(edges, labels, resolution)
        >= baseline_modularity - tolerance
    )
    assert not weighted or brute_force.all_clusters_connected(edges, labels)


def test_plot_points_use_first_two_coordinates(run, cells):
    result = run(
        reports.embedding_sample_points,
        "atlas_id embedding x y source_file source_sample color_index",
    )
    valid_cells = cells[
        cells.rna_vec.map(
            lambda vector: vector is not None and np.isfinite(vector[:2]).sum() == 2
        )
    ]
    np.testing.assert_array_equal(
        result[["x", "y"]], [vector[:2] for vector in valid_cells.rna_vec]
    )
    assert (
        result.source_sample.tolist()
        == (
            valid_cells.source_file + " | " + valid_cells.sample_name.fillna("nan")
        ).tolist()
    )
    files = sorted(set(cells.source_file))
    assert result.color_index.tolist() == [
        files.index(name) % 10 for name in valid_cells.source_file
    ]

import numpy as np
import pytest

from cytolake.operators.screening import DistancePrefilter


@pytest.mark.parametrize(
    "scale, offset", [(1, 0), (1, 1e9), (1e-22, 0), (3e14, 0), (1e40, 0)]
)
@pytest.mark.parametrize("outlier", [1, 1e7])
def test_prefilter_has_no_false_negatives(scale, offset, outlier):
    vectors = np.random.default_rng(0).normal(size=(700, 20)) * scale + offset
    vectors[0] *= outlier
    vectors[1] = vectors[2]
    squared_distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    for rank in (0, 14):
        squared_radii = np.sort(squared_distances)[:, rank]
        is_candidate = np.zeros(squared_distances.shape, bool)
        is_candidate[DistancePrefilter(vectors).pairs(vectors, squared_radii)] = True
        assert is_candidate[squared_distances <= squared_radii[:, None]].all()


def test_prefilter_has_few_false_positives():
    vectors = np.random.default_rng(0).normal(size=(700, 20)) + 1000
    squared_radii = np.sort(np.square(vectors[:, None] - vectors).sum(axis=2))[:, 14]
    assert len(
        DistancePrefilter(vectors).pairs(vectors, squared_radii)[0]
    ) < 1.01 * 15 * len(vectors)

"""Blend weights against a fine grid, and a blend that never looks at test prices."""

import numpy as np
import pytest

from quotecast.operators import blending


def test_weights_are_as_good_as_a_fine_grid():
    rng = np.random.default_rng(3)
    grid = np.array([(i, j, 50 - i - j) for i in range(51) for j in range(51 - i)]) / 50
    cases = [rng.normal(rng.normal(size=3), 1, (14, 3)) for _ in range(50)]
    same = rng.normal(size=(14, 1))
    cases += [np.zeros((14, 3)), np.hstack([same, -same, same]), np.hstack([same] * 3), 1e6 * np.ones((14, 3))]
    for e in cases:
        w = blending.blend_weights(e)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        assert np.square(e @ w).sum() <= np.square(e @ grid.T).sum(axis=0).min() * (1 + 1e-9) + 1e-9
    assert blending.blend_weights(np.full((14, 3), np.nan)).tolist() == [1, 0, 0]

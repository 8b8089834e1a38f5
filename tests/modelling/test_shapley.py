"""Tests for counting leaf patterns (bitmasks of failed conditions on a leaf's path) on synthetic data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortloom.learning import shapley


@pytest.mark.parametrize("depth", [0, 2, 8, 9, 20])
def test_counts_leaf_patterns_and_sorts_only_for_long_paths(depth, monkeypatch):
    inputs = np.random.default_rng(depth).integers(-2, 3, (600, 20)).astype(float)
    leaf = shapley.Leaf(
        1.0, np.arange(depth)[::-1], np.full(depth, -2.0), np.full(depth, 1.0)
    )
    expected = Counter(
        sum(
            (not -2 < row[feature] <= 1) << bit
            for bit, feature in enumerate(leaf.features)
        )
        for row in inputs
    )
    if depth < 20:
        monkeypatch.setattr(
            np,
            "unique",
            lambda *_, **__: pytest.fail("the patients were sorted for a leaf"),
        )
    (pattern_counts,) = shapley._count_leaf_patterns(
        [leaf], iter([pd.DataFrame({"inputs": list(inputs)})])
    )
    assert list(zip(pattern_counts["pattern"], pattern_counts["n"])) == sorted(
        expected.items()
    )

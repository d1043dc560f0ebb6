import numpy as np
import pytest

from clientele.learning import histograms
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from clientele.learning.tally import HistogramAccumulator
from tests.test_binned_boosting import predict_probabilities, customers


@pytest.mark.parametrize("groups", [1, 3, 300])
@pytest.mark.parametrize(
    "sizes", [[9, 1, 32, 3, 32, 4], [16, 16], [256, 1], [255, 2], [700, 5]]
)
def test_bundled_histograms_match_per_column_sums(sizes, groups):
    rng, num_rows = np.random.default_rng(0), 5000
    columns = np.array([rng.integers(0, num_bins, num_rows) for num_bins in sizes])
    group_ids = rng.integers(0, groups, num_rows)
    weights = rng.normal(size=num_rows)
    bin_codes = columns.astype(np.min_scalar_type(max(sizes) - 1))
    accumulator = HistogramAccumulator(sizes, groups, rows=10**6)
    for block in (slice(0, 70), slice(70, 70), slice(70, num_rows)):
        accumulator.add(group_ids[block], bin_codes[:, block], weights[block])
    expected = [
        np.bincount(group_ids * num_bins + column, weights, groups * num_bins).reshape(
            groups, num_bins
        )
        for num_bins, column in zip(sizes, columns)
    ]
    np.testing.assert_allclose(accumulator.sums(0), np.hstack(expected), atol=1e-9)


def test_shallow_tree_updates_margins_without_per_row_traversal(spark, monkeypatch):
    monkeypatch.setattr(histograms, "LEAST_ROWS", 1)
    holdout = Holdout(customers(spark, 3000))
    booster = build_boosted_classifier(max_depth=3, trees=3)
    with monkeypatch.context() as patch:
        patch.setattr(histograms, "_reached", None)
        actual = predict_probabilities(holdout.fit(booster), holdout.rows)
    monkeypatch.setattr(histograms, "MASKS_PER_LEVEL", 0)
    np.testing.assert_array_equal(
        actual, predict_probabilities(holdout.fit(booster), holdout.rows)
    )

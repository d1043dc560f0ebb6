import numpy as np
import pytest

from clientele.learning import histograms


def test_mask_routing_selects_same_rows_as_tree_traversal(monkeypatch):
    bin_codes = np.random.default_rng(0).integers(0, 6, (500, 3), np.uint8)
    split_codes, split_spans = np.array(
        [[3, 2, 0, 0, 1, 0, 0], [3, 1, 0, 0, 5, 0, 0]], np.uint8
    )
    routes = (
        3,
        np.array([0, 1, 0, 0, 2, 0, 0]),
        split_codes,
        split_spans,
        np.array([1, 3, 2, 3, 5, 5, 6]),
    )
    leaf_ids = np.select(
        [bin_codes[:, 0] >= 3, bin_codes[:, 1] != 2, bin_codes[:, 2] < 1], [2, 3, 5], 6
    )
    expected = [
        (row, [6, 2].index(leaf_id))
        for row, leaf_id in enumerate(leaf_ids)
        if leaf_id in (6, 2)
    ]

    with monkeypatch.context() as patch:
        patch.setattr(
            histograms, "_reached", lambda *_: pytest.fail("walked a small tree")
        )
        assert (
            sorted(
                zip(*histograms._select_leaf_rows(np.array([6, 2]), routes, bin_codes))
            )
            == expected
        )
    monkeypatch.setattr(histograms, "MASKS_PER_LEVEL", 0)
    assert (
        sorted(zip(*histograms._select_leaf_rows(np.array([6, 2]), routes, bin_codes)))
        == expected
    )

"""Tests for probability calibration and feature drift between training and scoring data."""

import math
from collections import defaultdict

import numpy as np
import pytest

from clientele.learning.drift import compute_population_stability
from clientele.learning.model import ChurnModel
from clientele.plans.churn_data import read_customers
from clientele.plans.churn_reliability import churn_recalibration_run
from clientele.plans.churn_reliability_sql import CALIBRATION_SPLIT
from clientele.runtime import create_literal_df
from clientele.schemas import DOUBLE, STRING, struct
from clientele.sources.tables import Table
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir


def pool_adjacent_violators(
    points: list[tuple[float, int]],
) -> tuple[list[float], list[float]]:
    """Return the distinct raw probabilities and the isotonic regression fit to their labels."""
    labels_by_score, pools = defaultdict(list), []
    for raw_score, label in sorted(points):
        labels_by_score[raw_score].append(label)
    for labels in labels_by_score.values():
        pools.append(np.array([sum(labels), len(labels), 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return list(labels_by_score), [
        num_churned / num_rows
        for num_churned, num_rows, num_scores in pools
        for _ in range(num_scores)
    ]


def test_calibrator_is_fitted_on_calibration_split_only(spark, output):
    sample_dir = get_sample_data_dir("sf0.01")
    scored_df = churn_recalibration_run(spark, sample_dir, output=output)
    assert_matches_sql(
        scored_df.select("customer_id", "split", "label"), CALIBRATION_SPLIT, sample_dir
    )
    rows = scored_df.collect()
    calibration_points = [
        (row.raw_probability, row.label) for row in rows if row.split == "calibration"
    ]
    expected = np.interp(
        [row.raw_probability for row in rows],
        *pool_adjacent_violators(calibration_points),
    )
    np.testing.assert_allclose([row.probability for row in rows], expected, atol=1e-9)

    test_rows = [row for row in rows if row.split == "test"]
    residual_by_bin = defaultdict(float)
    for row in test_rows:
        residual_by_bin[min(int(10 * row.probability), 9)] += (
            row.probability - row.label
        )
    bands_df = Table(spark, f"{output}/calibration_bands").read()
    gap_by_stage = dict(bands_df.select("stage", "gap").distinct().collect())
    assert gap_by_stage["after"] == pytest.approx(
        sum(map(abs, residual_by_bin.values())) / len(test_rows)
    )
    assert (
        gap_by_stage["after"] <= 0.05
        and gap_by_stage["before"] != gap_by_stage["after"]
    )
    num_errors = sum((row.probability > 0.5) != row.label for row in test_rows)
    assert num_errors <= 0.5 * sum(row.label for row in test_rows)

    rescored_df = ChurnModel.load(spark, f"{output}/model").score(
        read_customers(spark, sample_dir)
    )
    assert_same_rows(
        rescored_df.filter("NOT refused")
        .select("customer_id", "probability", "prediction")
        .collect(),
        [
            (row.customer_id, row.probability, int(row.probability > 0.5))
            for row in rows
        ],
    )


def test_population_stability_matches_hand_computed_values(spark):
    schema = struct(kind=STRING, x=DOUBLE)
    train_df = create_literal_df(spark, [("a", 1.0), ("b", 2.0)], schema)
    scoring_df = create_literal_df(spark, [("a", 1.0), ("b", math.inf)], schema)
    expected_psi = 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert_same_rows(
        compute_population_stability(train_df, scoring_df).collect(),
        [
            ("kind", "a", 1, 1, 0.0, False),
            ("kind", "b", 1, 1, 0.0, False),
            ("x", "0", 1, 1, expected_psi, True),
            ("x", "5", 1, 0, expected_psi, True),
            ("x", None, 0, 1, expected_psi, True),
        ],
    )
    no_baseline_rows = compute_population_stability(
        train_df.limit(0), scoring_df
    ).collect()
    assert len(no_baseline_rows) == 4 and {
        (row.psi, row.drifted) for row in no_baseline_rows
    } == {(None, None)}
    assert compute_population_stability(
        train_df.limit(0), scoring_df.limit(0)
    ).isEmpty()

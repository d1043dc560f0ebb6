import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientele.operators.quantiles import (
    compute_approximate_cuts,
    compute_quantile_cuts,
    compute_quantile_cuts_by_group,
)
from clientele.runtime import create_literal_df
from clientele.schemas import INT, MONEY, struct


def make_amounts(spark, cents):
    rows = [(None if c is None else Decimal(c).scaleb(-2),) for c in cents]
    return create_literal_df(spark, rows, struct(x=MONEY))


def compute_expected_percentile(cents, percentile) -> Fraction:
    values = sorted(Fraction(c, 100) for c in cents)
    rank, fraction = divmod(Fraction((len(values) - 1) * percentile, 100), 1)
    return values[rank] + (fraction and fraction * (values[rank + 1] - values[rank]))


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 10, 20, 30, 40, 50], "10 20 30 40"),
        ([1, 1, 1, 1, 1, 1, 2, 3, 5, 9], "1 1 1.4 3.4"),
        ([7], "7 7 7 7"),
    ],
)
def test_cuts_match_known_values(spark, values, expected):
    cuts = compute_quantile_cuts(
        make_amounts(spark, [100 * value for value in values]), ["x"]
    )["x"]
    assert cuts == (len(values), tuple(map(Decimal, expected.split())))


def test_all_null_column_has_null_cuts(spark):
    nulls_df = make_amounts(spark, [None, None])
    assert compute_quantile_cuts(nulls_df, ["x"])["x"] == (0, (None,) * 4)
    assert compute_approximate_cuts(nulls_df, ["x"], 0.01)["x"] == (0, (None,) * 4)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-(10**27), 10**27) | st.integers(-3, 3), min_size=1, max_size=60
    )
)
def test_cuts_match_sort_based_percentiles(spark, cents):
    percentiles = (0, 20, 37, 50, 100)
    cuts = compute_quantile_cuts(make_amounts(spark, cents), ["x"], percentiles)["x"]
    assert list(map(Fraction, cuts.points)) == [
        compute_expected_percentile(cents, p) for p in percentiles
    ]


def test_multi_pass_cuts_stay_exact_beyond_double_precision(spark):
    cents = [10**26 + n for n in range(500)] + [
        10**26 + 10**power for power in range(4, 23, 3)
    ]
    cuts = compute_quantile_cuts(make_amounts(spark, cents), ["x"])["x"]
    assert list(map(Fraction, cuts.points)) == [
        compute_expected_percentile(cents, p) for p in (20, 40, 60, 80)
    ]


def test_cuts_are_computed_per_group(spark):
    rows = [(group, group * value) for group in (1, 2, 3) for value in range(11)]
    cuts = compute_quantile_cuts_by_group(
        create_literal_df(spark, rows, struct(g=INT, x=INT)), "g", [1, 2, 9], ["x"]
    )
    assert {group: group_cuts["x"].points for group, group_cuts in cuts.items()} == {
        1: (2, 4, 6, 8),
        2: (4, 8, 12, 16),
        9: (None,) * 4,
    }


def test_approximate_cuts_stay_within_rank_error(spark):
    rng = random.Random(1)
    cents = [rng.choice([500, int(rng.lognormvariate(9, 2))]) for _ in range(60_000)]
    cuts = compute_approximate_cuts(
        make_amounts(spark, cents).repartition(40), ["x"], 0.001
    )["x"]
    assert cuts.count == len(cents) and list(cuts.points) == sorted(cuts.points)
    for quantile, cut in zip((0.2, 0.4, 0.6, 0.8), cuts.points):
        assert sum(c < cut * 100 for c in cents) <= (quantile + 0.001) * len(cents) + 1
        assert sum(c <= cut * 100 for c in cents) >= (quantile - 0.001) * len(cents) - 1


@pytest.mark.parametrize("count", [1, 9, 10, 1001])
def test_cuts_use_nearest_rank_without_interpolation(spark, count):
    cents = sorted(random.Random(count).choices(range(-500, 500), k=count))
    cuts = compute_quantile_cuts(
        make_amounts(spark, cents), ["x"], (0, 10, 50, 100), interpolate=False
    )["x"]
    expected_indices = 0, -(-count // 10) - 1, -(-count // 2) - 1, count - 1
    assert [100 * cut for cut in cuts.points] == [
        cents[index] for index in expected_indices
    ]

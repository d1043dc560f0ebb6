"""Unnormalized table count probabilities for a Pitman-Yor Chinese restaurant process.

The probability that ``c`` customers of a dish occupy ``t`` tables is proportional to
``S(c, t) * weight ** t``. The recurrence for the generalized Stirling numbers ``S`` is quadratic in
``c``. For large ``c``, the same values are extracted from their generating function by Cauchy's
integral formula, at a cost that depends only on the spread of ``t``. With discount ``d`` and
``g = 1 - (1 - z) ** d``, the probability of ``k + 1`` tables is proportional to the coefficient of
``z ** (c - 1)`` in

    (1 - z) ** (d - 1) * (weight * g / d) ** k / k!
"""

from collections.abc import Iterator

import numpy as np

# Terms below exp(-threshold) times the largest term are lost to rounding in the sums anyway.
_NEGLIGIBLE_THRESHOLD = 30
# Number of standard deviations at which a Gaussian falls below that cutoff.
_REACH = 8
_TABLE_BATCH_SIZE = 1024


def iter_log_stirling_rows(
    max_customers: int, discount: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``c`` from 2 to ``max_customers`` with the logs of ``S(c, 1)`` to ``S(c, c)``."""
    row = np.zeros(1)
    for count in range(2, max_customers + 1):
        existing_table_terms = row + np.log(count - 1 - discount * np.arange(1, count))
        row = np.logaddexp(
            np.append(existing_table_terms, -np.inf), np.append(-np.inf, row)
        )
        yield count, row


def integrate_table_odds(
    customer_counts: np.ndarray, table_weights: np.ndarray, discount: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each dish's lowest plausible table count and unnormalized probabilities from there."""
    degrees = customer_counts - 1.0
    for degree, weight, *saddle_stats in zip(
        degrees, table_weights, *_find_saddle_points(degrees, table_weights, discount)
    ):
        saddle_point, width, mean, stddev = saddle_stats
        nodes, steps = _build_contour(saddle_point, width, degree, discount)
        log_one_minus_z = np.log(-np.expm1(-nodes))
        table_factors = -weight / discount * np.expm1(discount * log_one_minus_z)
        log_base_terms = (
            degree * nodes + (discount - 1) * log_one_minus_z + np.log(steps)
        )
        log_bound = log_base_terms.real + np.abs(table_factors)
        is_significant = log_bound > log_bound.max() - _NEGLIGIBLE_THRESHOLD

        radius = _REACH * (stddev + 1)
        k_values = np.arange(
            int(max(mean - radius, 0)), int(min(mean + radius, degree)) + 1
        )
        log_terms = log_base_terms[is_significant] + k_values[0] * np.log(
            table_factors[is_significant]
        )
        yield k_values[0] + 1, _evaluate_integrals(
            np.exp(log_terms - log_terms.real.max()),
            table_factors[is_significant],
            k_values,
        )


def _evaluate_integrals(
    terms: np.ndarray, table_factors: np.ndarray, k_values: np.ndarray
) -> np.ndarray:
    """Evaluate the integral for each ``k`` from each node's initial term and per-table factor."""
    sums = [terms.imag.sum(keepdims=True)]
    for start in range(1, len(k_values), _TABLE_BATCH_SIZE):
        factors = np.multiply.outer(
            1 / k_values[start : start + _TABLE_BATCH_SIZE], table_factors
        )
        factors[0] *= terms
        terms = np.cumprod(factors, axis=0, out=factors)[-1]
        sums.append(factors.imag.sum(axis=1))
    return np.maximum(np.concatenate(sums), 0)


def _find_saddle_points(
    degrees: np.ndarray, table_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, ...]:
    """Return the saddle point in ``-log z``, the peak width, and the mean and stddev of ``k``."""
    low = np.full(len(table_weights), -700.0)
    high = np.full(len(table_weights), 700.0)
    for _ in range(60):
        logit = (low + high) / 2
        log_one_minus_z = -np.logaddexp(0, logit)
        is_too_low = logit + np.log1p(
            table_weights * np.exp(discount * log_one_minus_z)
        ) < np.log(degrees)
        low = np.where(is_too_low, logit, low)
        high = np.where(is_too_low, high, logit)
    ratio = np.exp(logit)
    remainder = degrees - ratio
    curvature = remainder * (1 + (1 - discount) * ratio) + ratio * (1 + ratio)
    mean = -table_weights / discount * np.expm1(discount * log_one_minus_z)
    variance = np.maximum(mean - remainder**2 / curvature, 0)
    return np.logaddexp(0, -logit), curvature**-0.5, mean, np.sqrt(variance)


def _build_contour(
    saddle_point: float, width: float, degree: float, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return trapezoidal rule nodes in ``-log z`` and steps for half a contour around the origin.

    A circle is always valid, but needs many nodes close to ``z = 1``. There a hyperbola is used
    instead, which bends outward so that the power of ``z`` makes the integrand decay quickly.
    """
    slope = np.pi / 4 * min(0.5, 1 / discount - 1)
    if saddle_point > 0.05 or degree * slope < _NEGLIGIBLE_THRESHOLD:
        num_nodes = int(_REACH / width + _NEGLIGIBLE_THRESHOLD / saddle_point) // 2 + 1
        return saddle_point + 1j * np.pi * (
            np.arange(num_nodes) + 0.5
        ) / num_nodes, np.full(num_nodes, 1j)
    grid = np.arange(
        slope / 8,
        np.arcsinh(min(1 / width, 2 * _NEGLIGIBLE_THRESHOLD / slope)),
        slope / 4,
    )
    sinh, cosh = np.sinh(grid), np.cosh(grid)
    return (
        saddle_point + width * (1j * sinh - slope * (cosh - 1)),
        1j * cosh - slope * sinh,
    )

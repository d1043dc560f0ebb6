"""Gibbs sampling for Pitman-Yor Chinese restaurant processes (Teh, 2006; Buntine and Hutter, 2012).

Predictions depend on a seating arrangement only through each dish's table count, so that count is
sampled with the table sizes marginalized out. For a dish with ``c`` customers and new-table weight
``w``, the probability of ``t`` tables is proportional to ``S(c, t) * w ** t``, where ``S`` are the
generalized Stirling numbers for the discount.

Each draw is determined by its own 64-bit RNG key, so results do not depend on task assignment.
"""

import numpy as np

from clientele.llm.stirling import integrate_table_odds, iter_log_stirling_rows

# Use the Stirling recurrence up to this count and integration above it. Both give the same odds.
TABULATED_CUSTOMERS = 512
_DRAWS_PER_BATCH = 2**20


def derive_keys(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Derive RNG keys with SplitMix64, independent of the input keys and across salts."""
    keys = keys.astype(np.uint64)
    for salt in salts:
        keys = (
            keys * np.uint64(0x9E3779B97F4A7C15)
            + np.asarray(salt).astype(np.uint64)
            + 1
        )
        keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
        keys ^= keys >> 31
    return keys


def sample_new_table_weights(
    tables: np.ndarray, discount: float, strength: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each restaurant's new-table weight, with mean ``strength + discount * tables``.

    Given this auxiliary variable, a restaurant's dishes are conditionally independent, so their
    table counts can be sampled on different executors.
    """
    return discount * _sample_gamma(strength / discount + tables, keys)


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count given its customer count and new-table weight."""
    tables = np.minimum(customers, 1)
    uniforms = _sample_uniform(keys)
    large_idx = np.flatnonzero(customers > TABULATED_CUSTOMERS)
    for dish, (min_tables, odds) in zip(
        large_idx,
        integrate_table_odds(customers[large_idx], weights[large_idx], discount),
    ):
        cumulative_odds = odds.cumsum()
        tables[dish] = min_tables + np.searchsorted(
            cumulative_odds, uniforms[dish] * cumulative_odds[-1]
        )

    small_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED_CUSTOMERS))
    small_idx = small_idx[np.argsort(customers[small_idx], kind="stable")]
    offsets = np.searchsorted(customers[small_idx], np.arange(TABULATED_CUSTOMERS + 2))
    for count, log_stirling in iter_log_stirling_rows(
        customers[small_idx].max(initial=1), discount
    ):
        batch_size = _DRAWS_PER_BATCH // count
        for start in range(offsets[count], offsets[count + 1], batch_size):
            dishes = small_idx[start : min(start + batch_size, offsets[count + 1])]
            odds = log_stirling[:, None] + np.outer(
                np.arange(count), np.log(weights[dishes])
            )
            cumulative_odds = np.exp(odds - odds.max(axis=0)).cumsum(axis=0)
            tables[dishes] = 1 + (
                cumulative_odds < uniforms[dishes] * cumulative_odds[-1]
            ).sum(axis=0)
    return tables


def predictive_probability(
    customers,
    tables,
    total_customers,
    total_tables,
    parent_prob,
    discount: float,
    strength: float,
):
    """Return a dish's predictive probability, interpolated with its probability in the parent."""
    backoff_mass = (strength + discount * total_tables) * parent_prob
    return (customers - discount * tables + backoff_mass) / (strength + total_customers)


def _sample_uniform(keys: np.ndarray, turn: int = 0) -> np.ndarray:
    return ((derive_keys(keys, turn) >> 12) + 0.5) / 2**52


def _sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rejection-sample Gamma(shape + 1), then scale to Gamma(shape) (Marsaglia and Tsang, 2000)."""
    samples, pending, counter = np.empty(len(keys)), np.arange(len(keys)), 1
    while len(pending):
        u_radius, u_angle, u_accept = (
            _sample_uniform(keys[pending], counter + step) for step in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(np.pi * u_angle)
        shifted_shape = shapes[pending] + 2 / 3
        factor = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-30) ** 3
        samples[pending] = shifted_shape * factor
        is_accepted = np.log(u_accept) < normal**2 / 2 + shifted_shape * (
            1 - factor + np.log(factor)
        )
        pending, counter = pending[~is_accepted], counter + 3
    return samples * _sample_uniform(keys) ** (1 / shapes)

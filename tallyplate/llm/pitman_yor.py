"""Chinese restaurant process sampling for a hierarchical Pitman-Yor n-gram model (Teh, 2006).

Each context is a restaurant, each token following it a customer, and each word type a dish.
Every table adds one customer to the parent restaurant, whose context is one word shorter.
Predictions depend only on the number of tables per dish, so a seating stores only those counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyplate.llm import arrays
from tallyplate.llm.stirling import log_stirling, stirling_table

# Up to this many customers, enumerating the table count distribution is the faster exact sampler.
_MAX_ENUMERATED_CUSTOMERS = 128

# Minimum decay rate of an envelope segment. Non-decreasing segments are raised and given this rate.
_MIN_RATE = 1e-12


class Prior(NamedTuple):
    """Pitman-Yor parameters shared by all contexts of the same length."""

    discount: float
    strength: float

    def predict(
        self,
        dish_counts: np.ndarray,
        restaurant_counts: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each dish's probability from dish and restaurant (customer, table) counts."""
        discounted_counts = dish_counts[0] - self.discount * dish_counts[1]
        backoff_weights = self.strength + self.discount * restaurant_counts[1]
        return (discounted_counts + backoff_weights * parent_probs) / (
            self.strength + restaurant_counts[0]
        )

    def new_table_weights(
        self, tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, given which its dishes are independent."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors, ordered from the empty context to the longest, and Markov chain settings.

    The number of priors is the n-gram order. Each of the `cycles` runs `burn_in` Gibbs sweeps,
    then keeps the seatings from `samples` further sweeps. The last cycle's samples are averaged.
    """

    priors: tuple[Prior, ...] = (Prior(0.7, 100.0), Prior(0.85, 20.0))
    cycles: int = 1
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if len(self.priors) < 2 or self.cycles < 1 or self.samples < 1:
            raise ValueError(
                "a sampler needs two priors, a cycle and a sample at least"
            )
        if not all(
            0 < discount < 1 and strength > 0 for discount, strength in self.priors
        ):
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, reseating all of its customers jointly.

    With new-table weight w, the probability of t tables for c customers is proportional to
    w ** t times the generalised Stirling number S(c, t), which sums over all such seatings.
    """
    tables = np.minimum(customers, 1)
    multi_customer = np.flatnonzero(customers > 1)
    for count, members in arrays.group_indices(
        np.minimum(customers[multi_customer], _MAX_ENUMERATED_CUSTOMERS + 1)
    ):
        dishes = multi_customer[members]
        if count > _MAX_ENUMERATED_CUSTOMERS:
            tables[dishes] = _rejection_sample_table_counts(
                customers[dishes], weights[dishes], discount, rng
            )
            continue
        log_probs = np.outer(np.arange(count), np.log(weights[dishes]))
        log_probs += stirling_table(discount)[count, 1 : count + 1, None]
        cdf = np.cumsum(np.exp(log_probs - log_probs.max(axis=0)), axis=0)
        tables[dishes] = 1 + (cdf < cdf[-1] * rng.random(len(dishes))).sum(axis=0)
    return tables


def sample_table_counts_shared_weight(
    customers: np.ndarray, weight: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Like `sample_table_counts` for a single weight, reusing one CDF per customer count."""
    indices = np.arange(_MAX_ENUMERATED_CUSTOMERS)
    log_probs = stirling_table(discount)[
        np.ix_(indices + 1, indices + 1)
    ] + indices * np.log(weight)
    cdf = np.cumsum(np.exp(log_probs - log_probs.max(axis=1, keepdims=True)), axis=1)
    # Offset each CDF by its row index so that a single binary search covers all customer counts.
    offset_cdfs = (cdf / cdf[:, -1:] + indices[:, None]).ravel()
    tables = np.minimum(customers, 1)
    is_large = customers > _MAX_ENUMERATED_CUSTOMERS
    enumerated = np.flatnonzero((customers > 1) & ~is_large)
    rows = customers[enumerated] - 1
    positions = np.searchsorted(offset_cdfs, rows + rng.random(len(rows)), side="right")
    tables[enumerated] = 1 + np.minimum(positions - rows * len(indices), rows)
    weights = np.full(np.count_nonzero(is_large), weight)
    tables[is_large] = _rejection_sample_table_counts(
        customers[is_large], weights, discount, rng
    )
    return tables


def _rejection_sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Rejection-sample table counts, at a cost that does not grow with the number of customers.

    The log probability is concave in the table count (Kurtz, 1972), so the secant through any two
    adjacent values is an upper bound on all others. One secant on each side of the mode gives an
    envelope of two geometric segments. A poor mode estimate affects speed, but not correctness.
    """

    def log_prob(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        dish_customers = np.broadcast_to(customers[dishes], tables.shape)
        return log_stirling(dish_customers, tables, discount) + tables * np.log(
            weights[dishes]
        )

    mode_estimate = _estimate_table_counts(customers, weights, discount)
    half_width = np.sqrt(mode_estimate * np.abs(1 - mode_estimate / customers)) + 0.5
    anchors, anchor_log_probs, slopes = np.empty((3, 2, len(customers)))
    unbracketed = np.arange(len(customers))
    direction = np.array([[-1], [1]])
    while len(unbracketed):
        limits = np.stack([np.ones_like(unbracketed), customers[unbracketed] - 1])
        points = np.clip(
            mode_estimate[unbracketed] + direction * half_width[unbracketed], *limits
        ).astype(np.int64)
        log_p, next_log_p = log_prob(unbracketed, np.stack([points, points + 1]))
        (
            anchors[:, unbracketed],
            anchor_log_probs[:, unbracketed],
            slopes[:, unbracketed],
        ) = (points, log_p, next_log_p - log_p)
        is_decaying = direction * (next_log_p - log_p) * half_width[unbracketed] < -0.25
        unbracketed = unbracketed[~(is_decaying | (points == limits)).all(axis=0)]
        half_width[unbracketed] *= 2

    # The segments extend from the secants' intersection down to 1 table and up to 1 per customer.
    gap = (
        anchor_log_probs[1]
        - slopes[1] * (anchors[1] - anchors[0])
        - anchor_log_probs[0]
    )
    intersection = anchors[0] + gap / np.maximum(slopes[0] - slopes[1], _MIN_RATE)
    boundary = np.floor(np.clip(intersection, *anchors))
    starts = np.stack([boundary, boundary + 1])
    sizes = np.stack([boundary, customers - boundary])
    log_peaks, rates = (
        anchor_log_probs + slopes * (starts - anchors),
        direction * slopes,
    )
    log_peaks += np.maximum(rates + _MIN_RATE, 0) * (sizes - 1)
    rates = np.minimum(rates, -_MIN_RATE)
    masses = (
        np.exp(log_peaks - log_peaks.max(axis=0))
        * np.expm1(rates * sizes)
        / np.expm1(rates)
    )

    tables, pending = np.zeros_like(customers), np.arange(len(customers))
    while len(pending):
        u_side, u_offset, u_accept = rng.random((3, len(pending)))
        side = (u_side * masses[:, pending].sum(axis=0) >= masses[0, pending]).astype(
            int
        )
        start, size, log_peak, rate = (
            param[side, pending] for param in (starts, sizes, log_peaks, rates)
        )
        offsets = np.minimum(
            np.log1p(u_offset * np.expm1(rate * size)) // rate, size - 1
        )
        tables[pending] = start + direction[side, 0] * offsets
        acceptance_prob = np.exp(
            log_prob(pending, tables[pending]) - log_peak - rate * offsets
        )
        pending = pending[u_accept >= acceptance_prob]
    return tables


def _estimate_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate table counts from the saddle point of the Stirling numbers' generating function."""
    point = np.full(len(customers), -256.0)
    step = 128.0
    while step > 1e-7:
        is_below_root = weights * -np.expm1(point) > customers * np.exp(
            (1 - discount) * point
        )
        point = point + np.where(is_below_root, step, -step)
        step = step / 2
    return np.clip(1 + weights / discount * -np.expm1(discount * point), 1, customers)

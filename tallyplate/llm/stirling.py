"""Generalised Stirling numbers S(c, t) for the Chinese restaurant process.

S(c, t) is the total weight of all seatings of c customers at t tables. Small values are tabulated
from the recurrence. That takes O(c * t) steps, so large values are instead extracted from the
generating function with Cauchy's integral formula: with g(z) = (1 - (1 - z)^d) / (d z),
S(c, t) (t - 1)! / (c - 1)! is the coefficient of z^(c - t) in g(z)^(t - 1) (1 - z)^(d - 1).
"""

import math
from functools import cache

import numpy as np

MAX_TABULATED_CUSTOMERS = 1024

# The trapezoidal rule converges geometrically here; these nodes reduce its error to rounding level.
_QUADRATURE_STEP = 0.09
_QUADRATURE_NODES = _QUADRATURE_STEP * (np.arange(56)[:, None] + 0.5)

# Tilt of the contour toward larger z, which damps oscillations in the integrand.
_CONTOUR_SLOPE = 0.6

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return log(S(c, t) / (c - 1)!) for 1 <= t <= c."""
    is_large = customers > MAX_TABULATED_CUSTOMERS
    log_values = stirling_table(discount)[customers * ~is_large, tables * ~is_large]
    if is_large.any():
        log_values[is_large] = log_stirling_by_contour(
            customers[is_large], tables[is_large], discount
        )
    return log_values


@cache
def stirling_table(discount: float) -> np.ndarray:
    """Tabulate `log_stirling` for all c and t up to `MAX_TABULATED_CUSTOMERS`."""
    table = np.full((MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    table[1, 1] = 0.0
    for c in range(1, MAX_TABULATED_CUSTOMERS):
        previous_row = table[c, : c + 1] - np.log(c)
        existing_table_terms = previous_row[1:] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 1 : c + 2] = np.logaddexp(
            np.append(existing_table_terms, -np.inf), previous_row
        )
    return table


def log_stirling_by_contour(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Integrate over s = -log z along a hyperbola through the saddle point to get `log_stirling`."""
    z_power = (customers - tables).astype(float)
    g_power = tables - 1.0

    def derivative(s: np.ndarray) -> np.ndarray:
        # Add two poles to those of the integrand to keep the saddle away from both ends of the axis.
        log_one_minus_z = _log1mexp(s)
        mean_table_size = (
            discount
            * np.exp((discount - 1) * log_one_minus_z - s)
            / -np.expm1(discount * log_one_minus_z)
        )
        return z_power + 2 - g_power * (mean_table_size - 1) - 3 / np.expm1(s)

    saddle = np.full(len(customers), math.exp(-15))
    factor = math.exp(9.5)
    for _ in range(12 + int(customers.max()).bit_length() // 2):
        saddle = saddle * np.where(derivative(saddle) < 0, factor, 1 / factor)
        factor = factor**0.5
    width = np.sqrt(
        0.02 * saddle / (derivative(1.01 * saddle) - derivative(0.99 * saddle))
    )

    # The arctangent keeps z within one revolution around the origin.
    sinh_term = width * np.sinh(_QUADRATURE_NODES)
    cosh_term = width * np.cosh(_QUADRATURE_NODES)
    s = saddle - _CONTOUR_SLOPE * (cosh_term - width) + 2j * np.arctan(sinh_term / 2)
    jacobian = -_CONTOUR_SLOPE * sinh_term + 1j * cosh_term / (1 + sinh_term**2 / 4)
    log_one_minus_z = _log1mexp(s)
    log_g = np.log(-np.expm1(discount * log_one_minus_z) / discount) + s
    log_integrand = z_power * s + g_power * log_g + (discount - 1) * log_one_minus_z
    log_peak = log_integrand[0].real
    integral = (
        (np.exp(log_integrand - log_peak) * jacobian).imag.sum(axis=0)
        * _QUADRATURE_STEP
        / math.pi
    )
    return log_peak + np.log(integral) - _log_gamma(tables)


def _log1mexp(s: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(-s)), avoiding catastrophic cancellation for both small and large s."""
    result = np.log(-np.expm1(-s))
    is_large = s.real > 1
    result[is_large] = -2 * np.arctanh(1 / (2 * np.exp(s[is_large]) - 1))
    return result

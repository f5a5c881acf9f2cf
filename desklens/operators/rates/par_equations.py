"""Vectorized par swap solvers, run within a task on curves that share the same pillar times.

A par swap maturing at pillar ``j`` has zero PV: ``1 - DF(T) = rate * sum(accrual * DF(t))``. The
unknowns are log discount factors. Arrays have one row per curve and one column per pillar. This
module is pickled by value for the executors, so it imports nothing from the rest of the library.
"""

import numpy as np

YEAR_DAYS = 360
PERIOD_DAYS = 180  # Quoted swaps pay semiannually.
MIN_LOG_DF = np.log(1e-12)

_MAX_STEPS = 100
_SETTLED = 1e-15
_TOLERANCE = 1e-12


def build_swap_leg(
    days: np.ndarray, maturity: float, quadratic: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a quoted swap's accrual fractions and its payment-by-pillar interpolation weights."""
    times = np.append(np.arange(PERIOD_DAYS, maturity, PERIOD_DAYS), maturity)
    accruals = np.diff(times, prepend=0) / YEAR_DAYS
    if len(days) == 1:
        return accruals, np.ones((len(times), 1))

    weights = np.zeros((len(times), len(days)))
    payment_indices = np.arange(len(times))
    start = np.maximum(np.searchsorted(days, times) - 1, 0)
    length = days[start + 1] - days[start]
    u = (times - days[start]) / length
    weights[payment_indices, start], weights[payment_indices, start + 1] = 1 - u, u
    if quadratic:
        right_blend = np.where(start + 2 < len(days), u, 0)
        for blend, outer, near, far in (
            (1 - right_blend, -1, 0, 1),
            (right_blend, 2, 1, 0),
        ):
            rows = payment_indices[(start > 0) & (blend > 0)]
            node = start[rows]
            gap_ratio = np.abs(days[node + outer] - days[node + near]) / length[rows]
            correction = (
                blend[rows] * u[rows] * (u[rows] - 1) / (gap_ratio * (gap_ratio + 1))
            )
            weights[rows, node + outer] += correction
            weights[rows, node + near] -= correction * (1 + gap_ratio)
            weights[rows, node + far] += correction * gap_ratio
    weights[times < days[0]] = np.nan
    return accruals, weights


def bootstrap(days: np.ndarray, rates: np.ndarray, quadratic: bool) -> np.ndarray:
    """Solve pillars sequentially, each on the curve truncated at that pillar. NaN marks a failure.

    For a non-negative rate the equation is convex in the unknown, so Newton's method starting from
    a discount factor of 1 converges to the largest root from above. If the derivative becomes
    non-positive first, there is no root. Reaching the iteration limit without converging is also a
    failure.
    """
    log_df = np.empty_like(rates)
    for pillar, maturity in enumerate(days):
        rate = rates[:, pillar]
        if maturity < PERIOD_DAYS:
            growth = 1 + rate * maturity / YEAR_DAYS
            log_df[:, pillar] = -np.log(np.where(growth > 0, growth, np.nan))
            continue
        accruals, weights = build_swap_leg(days[: pillar + 1], maturity, quadratic)
        coupons = (
            rate[:, None]
            * accruals
            * np.exp(log_df[:, :pillar] @ weights[:, :pillar].T)
        )
        pillar_weights = weights[:, pillar]
        guess = np.where(rate >= 0, 0.0, np.nan)
        for _ in range(_MAX_STEPS):
            coupon_pvs = coupons * np.exp(np.outer(guess, pillar_weights))
            slope = np.exp(guess) + coupon_pvs @ pillar_weights
            step = (np.expm1(guess) + coupon_pvs.sum(axis=1)) / np.where(
                slope > 0, slope, np.nan
            )
            guess = np.where(guess - step >= MIN_LOG_DF, guess - step, np.nan)
            if not (step > _TOLERANCE).any():
                break
        log_df[:, pillar] = np.where(step > _TOLERANCE, np.nan, guess)
    return log_df


def log_jacobian(
    days: np.ndarray, rates: np.ndarray, log_df: np.ndarray, quadratic: bool
) -> np.ndarray:
    """Compute the log discount factor Jacobian with respect to rates, by forward substitution."""
    jacobian = np.zeros((*rates.shape, len(days)))
    for pillar, maturity in enumerate(days):
        prefix = slice(pillar + 1)
        leg = build_swap_leg(days[prefix], maturity, quadratic)
        annuity, _, gradient = _evaluate_par_equation(
            leg, pillar, rates, log_df[:, prefix]
        )
        row = -np.einsum(
            "cm,cmk->ck", gradient[:, :pillar], jacobian[:, :pillar, prefix]
        )
        row[:, pillar] -= annuity
        jacobian[:, pillar, prefix] = row / gradient[:, [pillar]]
    return jacobian


def refit(
    days: np.ndarray, rates: np.ndarray, start: np.ndarray, quadratic: bool
) -> np.ndarray:
    """Solve all pillars jointly on the full curve, using damped Newton iteration from ``start``."""
    free = np.flatnonzero(days >= PERIOD_DAYS)
    if not len(free):
        return start
    legs = {pillar: build_swap_leg(days, days[pillar], quadratic) for pillar in free}
    log_df = start.copy()
    max_errors = np.full(len(start), np.inf)
    active = np.flatnonzero(np.isfinite(start).all(axis=1))
    for _ in range(_MAX_STEPS):
        equations = [
            _evaluate_par_equation(legs[p], p, rates[active], log_df[active])
            for p in free
        ]
        residuals = np.stack([residual for _, residual, _ in equations], axis=1)
        jacobian = np.stack([gradient[:, free] for _, _, gradient in equations], axis=1)
        max_errors[active] = np.abs(residuals).max(axis=1)
        update_mask = (max_errors[active] > 10 * _SETTLED) & np.isfinite(
            np.linalg.slogdet(jacobian).logabsdet
        )
        active = active[update_mask]
        if not len(active):
            break
        steps = np.linalg.solve(jacobian[update_mask], residuals[update_mask, :, None])[
            ..., 0
        ]
        log_df[np.ix_(active, free)] -= steps / np.maximum(
            np.abs(steps).max(axis=1)[:, None], 1
        )
    return np.where((max_errors <= _TOLERANCE)[:, None], log_df, np.nan)


def _evaluate_par_equation(
    leg: tuple, pillar: int, rates: np.ndarray, log_df: np.ndarray
) -> tuple:
    """Return a pillar's annuity, par equation residual and the residual's gradient in ``log_df``."""
    accruals, weights = leg
    discounted_accruals = accruals * np.exp(log_df @ weights.T)
    annuity = discounted_accruals.sum(axis=1)
    gradient = rates[:, [pillar]] * (discounted_accruals @ weights)
    gradient[:, pillar] += np.exp(log_df[:, pillar])
    return annuity, np.expm1(log_df[:, pillar]) + rates[:, pillar] * annuity, gradient

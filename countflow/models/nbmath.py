"""NumPy numerics for negative-binomial models: special functions, the log
likelihood and its derivatives, and a penalised Newton fitter.

The fitted values are the joint posterior mode (maximum of log likelihood plus
log prior densities) and the Laplace covariance, the inverse of the negative
Hessian at the mode (Tierney and Kadane, 1986).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable

import numpy as np

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 6


def lgamma(x):
    """log Gamma(x) for x > 0: recurrence to x + 6, then Stirling's series."""
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    shift = sum(np.log(x + k) for k in range(_SHIFT))
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680)))
    return (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + series - shift


def digamma(x):
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    inv = 1.0 / z
    inv2 = inv * inv
    series = np.log(z) - 0.5 * inv - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return series - sum(1.0 / (x + k) for k in range(_SHIFT))


def trigamma(x):
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 * (1.0 / 30 - inv2 * 5.0 / 66))))
    return series + sum(1.0 / (x + k) ** 2 for k in range(_SHIFT))


def beta_share(a: np.ndarray, b: np.ndarray, x: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function I_x(a, b), with ``rest`` = 1 - x.

    Its continued fraction is evaluated from the front, on the side of the mean where it
    converges fast; small results keep their relative precision there.
    """
    swap = x > (a + 1) / (a + b + 2)
    a, b, x, rest = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, rest, x), np.where(swap, x, rest)
    tiny = 1e-300
    nonzero = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    upper, lower = np.ones_like(x), 1 / nonzero(1 - (a + b) * x / (a + 1))
    value = lower.copy()
    for m in range(1, 100_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            lower, upper = 1 / nonzero(1 + term * lower), nonzero(1 + term / upper)
            value = value * lower * upper
        if np.all(np.abs(lower * upper - 1) < 1e-14):
            break
    front = np.exp(a * np.log(x) + b * np.log(rest) + lgamma(a + b) - lgamma(a) - lgamma(b)) / a
    return np.where(swap, 1 - front * value, front * value)


def nb_tails(y: np.ndarray, mu: np.ndarray, alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(Y <= y) and P(Y >= y) of a negative binomial with mean ``mu`` and variance mu + mu^2 / alpha."""
    none, more = alpha / (alpha + mu), mu / (alpha + mu)
    at_least = beta_share(np.maximum(y, 1.0), alpha, more, none)
    return beta_share(alpha, y + 1.0, none, more), np.where(y > 0, at_least, 1.0)


def nb_loglik(y, mu, alpha):
    """Log probability of counts ``y`` with mean ``mu`` and dispersion ``alpha``."""
    y = np.asarray(y, dtype=float)
    mu = np.asarray(mu, dtype=float)
    am = alpha + mu
    return (
        lgamma(y + alpha) - lgamma(alpha) - lgamma(y + 1.0)
        + alpha * np.log(alpha / am) + np.where(y > 0, y * np.log(np.where(mu > 0, mu, 1.0) / am), 0.0)
    )


@dataclass
class Terms:
    """Log likelihood and its derivatives in (theta, alpha) at one point."""

    loglik: float
    grad_theta: np.ndarray
    hess_theta: np.ndarray
    grad_alpha: float
    hess_alpha: float
    hess_cross: np.ndarray


def local_terms(X: np.ndarray, y: np.ndarray, w: np.ndarray) -> Callable[[np.ndarray, float], Terms]:
    """Derivatives over weighted rows held in memory (one group's distinct rows)."""

    def terms(theta: np.ndarray, alpha: float) -> Terms:
        eta = np.clip(X @ theta, -50.0, 50.0)
        mu = np.exp(eta)
        am = alpha + mu
        ll = w * (
            lgamma(y + alpha) - lgamma(alpha) - lgamma(y + 1.0)
            + alpha * np.log(alpha / am) + np.where(y > 0, y * (eta - np.log(am)), 0.0)
        )
        s = w * alpha * (y - mu) / am
        c = w * alpha * mu * (alpha + y) / am**2
        g_a = w * (digamma(y + alpha) - digamma(alpha) + np.log(alpha / am) + (mu - y) / am)
        h_a = w * (trigamma(y + alpha) - trigamma(alpha) + 1.0 / alpha - 1.0 / am - (mu - y) / am**2)
        h_x = w * (y - mu) * mu / am**2
        return Terms(
            loglik=float(ll.sum()),
            grad_theta=X.T @ s,
            hess_theta=-(X.T * c) @ X,
            grad_alpha=float(g_a.sum()),
            hess_alpha=float(h_a.sum()),
            hess_cross=X.T @ h_x,
        )

    return terms


def gaussian_prior(mean: np.ndarray, precision: np.ndarray):
    """Log density (up to a constant) of a normal prior, with derivatives."""

    def prior(theta: np.ndarray):
        d = theta - mean
        return -0.5 * float(d @ precision @ d), -(precision @ d), -precision

    return prior


@dataclass
class Fit:
    theta: np.ndarray
    alpha: float
    cov: np.ndarray  # Laplace covariance over (theta..., alpha)
    logpost: float
    converged: bool
    iterations: int
    hessian: np.ndarray  # of the log likelihood and the prior of alpha alone, over (theta..., alpha)
    scales: dict = field(default_factory=dict)


def map_fit(
    terms: Callable[[np.ndarray, float], Terms],
    prior,
    theta0: np.ndarray,
    alpha0: float,
    alpha_rate: float,
    max_iter: int = 100,
    tol: float = 1e-8,
) -> Fit:
    """Joint posterior mode over theta and alpha > 0 with an Exponential(rate)
    prior on alpha, by damped Newton steps in (theta, log alpha)."""
    theta = np.array(theta0, dtype=float)
    log_a = math.log(alpha0)
    p = theta.size

    def evaluate(th, la):
        a = math.exp(la)
        t = terms(th, a)
        lp, pg, ph = prior(th)
        obj = t.loglik + lp - alpha_rate * a
        ga = t.grad_alpha - alpha_rate
        g = np.concatenate([t.grad_theta + pg, [a * ga]])
        H = np.zeros((p + 1, p + 1))
        H[:p, :p] = t.hess_theta + ph
        H[:p, p] = H[p, :p] = a * t.hess_cross
        H[p, p] = a * a * t.hess_alpha + a * ga
        return obj, g, H, t, ph

    obj, g, H, t, ph = evaluate(theta, log_a)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        # Where the objective is not concave, the absolute curvatures still lead upwards.
        curves, axes = np.linalg.eigh(-H)
        curves = np.maximum(np.abs(curves), 1e-10 * np.abs(curves).max())
        step = axes @ ((axes.T @ g) / curves)
        step *= min(1.0, 5.0 / max(float(np.max(np.abs(step))), 1e-300))
        scale = 1.0
        accepted = False
        for _ in range(40):
            cand_t = theta + scale * step[:p]
            cand_a = log_a + scale * step[p]
            cand = evaluate(cand_t, cand_a)
            # Sums over many rows differ in their last digits from one order to the next.
            if np.isfinite(cand[0]) and cand[0] >= obj - 1e-10 - 1e-11 * abs(obj):
                accepted = True
                break
            scale *= 0.5
        if not accepted:
            # No further ascent is possible in floating point: converged if the
            # gradient is negligible next to the objective.
            converged = float(np.max(np.abs(g))) < 1e-6 * max(1.0, abs(obj))
            break
        theta, log_a = cand_t, cand_a
        obj, g, H, t, ph = cand
        if float(np.max(np.abs(scale * step))) < tol:
            converged = True
            break
    alpha = math.exp(log_a)
    # Hessian in (theta, alpha) itself for the Laplace covariance.
    Ha = np.zeros((p + 1, p + 1))
    Ha[:p, :p] = t.hess_theta + ph
    Ha[:p, p] = Ha[p, :p] = t.hess_cross
    Ha[p, p] = t.hess_alpha
    try:
        cov = np.linalg.inv(-Ha)
    except np.linalg.LinAlgError:
        cov = np.full((p + 1, p + 1), np.nan)
    data_part = Ha.copy()
    data_part[:p, :p] -= ph
    return Fit(theta=theta, alpha=alpha, cov=cov, logpost=obj, converged=converged, iterations=it, hessian=data_part)


def pooled_scale_update(effects: np.ndarray, variances: np.ndarray, hn_scale: float) -> float:
    """EM update of a pooling scale sigma with a HalfNormal(hn_scale) prior.

    The scale is estimated on the log scale: the update maximises
    (1 - k) ln sigma - S / (2 sigma^2) - sigma^2 / (2 h^2) with S = sum(u^2 + Var u), giving
    sigma^2 = h^2 (sqrt((k - 1)^2 + 4 S / h^2) - (k - 1)) / 2. Sites with little data then
    keep the prior's scale, where the mode of sigma itself would drop to zero.
    """
    k = effects.size - 1
    S = float(np.sum(effects**2 + np.maximum(variances, 0.0)))
    h2 = hn_scale**2
    return math.sqrt(max(h2 * (math.sqrt(k * k + 4.0 * S / h2) - k) / 2.0, 1e-12))


def settled_scales(fit: Fit, prior_mean: np.ndarray, base_precision: np.ndarray, blocks: list, scales: dict) -> dict:
    """The pooling scales that EM reaches if the log likelihood is taken as quadratic around a fit.

    Neither the effects nor their variances need the data again: both follow from
    the fit's curvature under any scales.
    """
    p = len(prior_mean)
    point = np.append(fit.theta, fit.alpha)
    pull = np.append(precision_of(base_precision, blocks, scales) @ (fit.theta - prior_mean), 0.0)
    mean = np.append(prior_mean, fit.alpha)

    def updated(logs: np.ndarray) -> np.ndarray:
        precision = np.zeros((p + 1, p + 1))
        precision[:p, :p] = precision_of(base_precision, blocks, dict(zip(scales, np.exp(logs))))
        cov = np.linalg.inv(precision - fit.hessian)
        # The gradient of the likelihood equals the pull of the prior that the fit was made with.
        theta = point + cov @ (pull - precision @ (point - mean))
        return np.log([pooled_scale_update(theta[idx], np.diag(cov)[idx], h) for _, idx, h in blocks])

    logs = np.log(list(scales.values()))
    for _ in range(500):
        once = updated(logs)
        twice = updated(once)
        step, bend = once - logs, twice - 2 * once + logs
        if np.abs(twice - once).max() < 1e-9:
            return dict(zip(scales, np.exp(twice).tolist()))
        # EM slows down near small scales, so the search goes on along its last two steps (Varadhan and Roland, 2008).
        far = min(max(np.linalg.norm(step) / max(np.linalg.norm(bend), 1e-300), 1.0), 64.0)
        logs = updated(np.clip(logs + 2 * far * step + far**2 * bend, -10.0, 3.0))
    return dict(zip(scales, np.exp(logs).tolist()))


def precision_of(base: np.ndarray, blocks: list, scales: dict) -> np.ndarray:
    """The prior precision with each block's effects at its scale."""
    precision = base.copy()
    for name, idx, _ in blocks:
        precision[idx, idx] = 1.0 / scales[name] ** 2
    return precision


def fit_pooled(
    terms,
    prior_mean: np.ndarray,
    prior_sd: np.ndarray,
    blocks: list[tuple[str, list[int], float]],
    theta0: np.ndarray,
    alpha0: float,
    alpha_rate: float,
    rounds: int = 100,
    scale_tol: float = 1e-5,
) -> Fit:
    """Posterior mode with partially pooled effect blocks.

    Each block ``(name, indices, h)`` has effects ~ Normal(0, sigma) with
    sigma ~ HalfNormal(h). A joint maximum would drive the scales to zero, so they
    are set by EM, which is carried to its end on a quadratic likelihood between
    fits. The returned coefficients are the joint mode at the returned scales;
    ``converged`` says that both the last fit and the scales have settled.
    """
    prior_mean = np.asarray(prior_mean, dtype=float)
    base = np.diag(1.0 / np.asarray(prior_sd, dtype=float) ** 2)
    scales = {name: h for name, _, h in blocks}
    theta, alpha, settled, steps = np.array(theta0, dtype=float), alpha0, not blocks, 0
    for _ in range(rounds):
        fit = map_fit(terms, gaussian_prior(prior_mean, precision_of(base, blocks, scales)), theta, alpha, alpha_rate)
        theta, alpha, steps = fit.theta, fit.alpha, steps + fit.iterations
        fit.scales, fit.iterations = dict(scales), steps
        if settled or not np.all(np.isfinite(fit.cov)):
            break
        new = settled_scales(fit, prior_mean, base, blocks, scales)
        settled = max(abs(new[name] / scales[name] - 1) for name in new) < scale_tol
        scales = new
    fit.converged = fit.converged and settled
    return fit


def start_values(y: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """Log of the weighted mean count and a moment estimate of the dispersion."""
    total = float(w.sum())
    mean = max(float((w * y).sum()) / total, 1e-3)
    var = float((w * (y - mean) ** 2).sum()) / max(total - 1.0, 1.0)
    alpha = mean * mean / (var - mean) if var > mean * 1.01 else 10.0
    return math.log(mean), float(min(max(alpha, 0.05), 1e4))

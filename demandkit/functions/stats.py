"""Small numerical kernels run inside Spark tasks on one short weekly series.

These are per-group helpers for grouped or batched Python jobs: each call
sees one product's weekly series (at most a few hundred rows), never raw
lines.  NumPy only; no external statistics packages.
"""

from __future__ import annotations

import math

import numpy as np

# ---------------------------------------------------------------- distributions


def normal_two_sided_p(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    if not math.isfinite(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic with ``df`` degrees of freedom."""
    if not math.isfinite(t) or df <= 0:
        return float("nan")
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


# ---------------------------------------------------------------- least squares


def ols(X: np.ndarray, y: np.ndarray):
    """Minimum-norm least squares: coefficients, residuals, pseudo-inverse of X'X, rank."""
    xtx = X.T @ X
    xtx_pinv = np.linalg.pinv(xtx)
    beta = xtx_pinv @ (X.T @ y)
    resid = y - X @ beta
    rank = int(np.linalg.matrix_rank(X))
    return beta, resid, xtx_pinv, rank


def newey_west_cov(X: np.ndarray, resid: np.ndarray, xtx_pinv: np.ndarray, lags: int) -> np.ndarray:
    """HAC covariance with Bartlett weights and no small-sample correction.

    ``V = (X'X)^+ [G0 + sum_l (1 - l/(L+1)) (Gl + Gl')] (X'X)^+`` with
    ``Gl = sum_t u_t u_{t-l}'`` and ``u_t = x_t e_t``; rows must be in time order.
    """
    u = X * resid[:, None]
    s = u.T @ u
    for lag in range(1, lags + 1):
        if lag >= len(u):
            break
        w = 1.0 - lag / (lags + 1.0)
        g = u[lag:].T @ u[:-lag]
        s += w * (g + g.T)
    return xtx_pinv @ s @ xtx_pinv


def classical_cov(resid: np.ndarray, xtx_pinv: np.ndarray, rank: int) -> tuple[np.ndarray, int]:
    dof = len(resid) - rank
    sigma2 = float(resid @ resid) / dof if dof > 0 else float("nan")
    return sigma2 * xtx_pinv, dof


def r_squared(y: np.ndarray, resid: np.ndarray) -> float:
    centred = y - y.mean()
    sst = float(centred @ centred)
    if sst == 0.0:
        return float("nan")
    return 1.0 - float(resid @ resid) / sst


def ridge_fit(X: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge with a free, unpenalised intercept: solve on centred data."""
    xm = X.mean(axis=0)
    ym = y.mean()
    xc = X - xm
    beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(X.shape[1]), xc.T @ (y - ym))
    return float(ym - xm @ beta), beta


# ---------------------------------------------------------------- forecasting


def harmonic_features(trend: np.ndarray, w: np.ndarray, order: int = 2, period: float = 52.0) -> np.ndarray:
    cols = [trend / period]
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * w / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols)


def harmonic_ridge_forecast(y: np.ndarray, w: np.ndarray, horizon: int, alpha: float = 1.0, order: int = 2,
                            week_index: np.ndarray | None = None) -> np.ndarray:
    """Ridge of log1p(y) on a week-number trend and annual harmonics.

    The trend is fed the ISO week number as given, so in training it restarts
    each January while future weeks continue past 52 from the last one.  With
    ``week_index``, weeks counted without restarting, it keeps rising instead.
    """
    w = w.astype(float)
    t = w if week_index is None else week_index.astype(float)
    b0, beta = ridge_fit(harmonic_features(t - t[0], w, order), np.log1p(y), alpha)
    ahead = np.arange(1, horizon + 1, dtype=float)
    pred = b0 + harmonic_features(t[-1] + ahead - t[0], w[-1] + ahead, order) @ beta
    return np.maximum(0.0, np.expm1(pred))


# Smoothing grid for the damped-trend ETS fit.
ETS_ALPHAS = np.round(np.arange(0.05, 1.0, 0.05), 2)
ETS_BETAS = np.array([0.01, 0.05, 0.1, 0.2, 0.3, 0.5])
ETS_PHIS = np.array([0.8, 0.85, 0.9, 0.95, 0.98])


def ets_damped_forecast(y: np.ndarray, horizon: int, min_length: int = 6):
    """Holt's additive damped-trend smoothing, fitted deterministically.

    ``yhat_t = l + phi b``; ``l' = a y_t + (1-a) yhat_t``;
    ``b' = beta (l' - l) + (1-beta) phi b``; forecast ``l + b sum_{i<=h} phi^i``.
    The one-step errors are affine in the initial state (l0, b0), so for each
    point of a fixed (alpha, beta, phi) grid the initial state is solved by
    least squares (all grid points at once) and the grid point with the
    smallest squared error wins, the first one on ties.
    Returns (forecasts, used_fallback); a series that is too short or gives a
    non-finite fit falls back to the mean of the last four values.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    fallback = np.full(horizon, y[-4:].mean() if n else float("nan"))
    if n < min_length or not np.all(np.isfinite(y)):
        return fallback, True
    a, b, p = np.meshgrid(ETS_ALPHAS, ETS_BETAS, ETS_PHIS, indexing="ij")
    a, b, p = a.ravel(), b.ravel(), p.ravel()
    g = a.size
    # State as affine maps of (l0, b0): value = c + cl*l0 + cb*b0, run for all grid points.
    lc, ll, lb = np.zeros(g), np.ones(g), np.zeros(g)
    bc, bl, bb = np.zeros(g), np.zeros(g), np.ones(g)
    ec = np.empty((n, g))
    el = np.empty((n, g))
    eb = np.empty((n, g))
    for t in range(n):
        fc, fl, fb = lc + p * bc, ll + p * bl, lb + p * bb
        ec[t], el[t], eb[t] = y[t] - fc, -fl, -fb
        nlc = a * y[t] + (1 - a) * fc
        nll = (1 - a) * fl
        nlb = (1 - a) * fb
        bc = b * (nlc - lc) + (1 - b) * p * bc
        bl = b * (nll - ll) + (1 - b) * p * bl
        bb = b * (nlb - lb) + (1 - b) * p * bb
        lc, ll, lb = nlc, nll, nlb
    # Least squares for (l0, b0) at every grid point at once: errors are
    # ec + el*l0 + eb*b0, so the normal equations are 2 x 2 per grid point.
    sll, slb, sbb = (el * el).sum(0), (el * eb).sum(0), (eb * eb).sum(0)
    slc, sbc = (el * ec).sum(0), (eb * ec).sum(0)
    det = sll * sbb - slb * slb
    scale = np.maximum(sll * sbb, 1e-300)
    regular = np.isfinite(det) & (np.abs(det) > 1e-10 * scale)
    safe = np.where(regular, det, 1.0)
    l0s = np.where(regular, (-slc * sbb + sbc * slb) / safe, 0.0)
    b0s = np.where(regular, (-sbc * sll + slc * slb) / safe, 0.0)
    for j in np.flatnonzero(~regular):
        # Singular systems take the minimum-norm solution.
        A = np.column_stack([el[:, j], eb[:, j]])
        theta, *_ = np.linalg.lstsq(A, -ec[:, j], rcond=None)
        l0s[j], b0s[j] = theta
    resid = ec + el * l0s + eb * b0s
    sse = (resid * resid).sum(0)
    sse = np.where(np.isfinite(sse), sse, np.inf)
    if not np.isfinite(sse).any():
        return fallback, True
    j = int(np.argmin(sse))
    l0, b0 = l0s[j], b0s[j]
    level = lc[j] + ll[j] * l0 + lb[j] * b0
    trend = bc[j] + bl[j] * l0 + bb[j] * b0
    steps = np.cumsum(p[j] ** np.arange(1, horizon + 1))
    out = level + trend * steps
    if not np.all(np.isfinite(out)):
        return fallback, True
    return out, False

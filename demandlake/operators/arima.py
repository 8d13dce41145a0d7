"""Non-seasonal ARIMA per series: differencing by KPSS, stepwise order search
by AIC (Hyndman and Khandakar 2008) and conditional-mean forecasts.

Estimation is conditional sum of squares (CSS): Hannan-Rissanen regressions
give starting values and Gauss-Newton steps refine them; the AIC uses the
Gaussian likelihood of the CSS residuals. Fits whose AR or MA roots lie near
or inside the unit circle are rejected, which enforces stationarity and
invertibility. These functions run inside one grouped Spark task per series;
the series length is bounded by the calendar.
"""

from __future__ import annotations

import math

import numpy as np

KPSS_CRIT_5 = 0.463  # level-stationarity KPSS critical value at 5%
MAX_P = 5
MAX_Q = 5
MAX_D = 2
MAX_STEPS = 100
ROOT_MARGIN = 1.001


def is_constant(x: np.ndarray) -> bool:
    return len(x) == 0 or bool(np.all(x == x[0]))


def kpss_level_stat(x: np.ndarray) -> float:
    """KPSS statistic for level stationarity with Bartlett long-run variance
    and ``floor(4 (n/100)^0.25)`` lags."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4.0 * (n / 100.0) ** 0.25))
    lrv = float(e @ e) / n
    for lag in range(1, min(lags, n - 1) + 1):
        w = 1.0 - lag / (lags + 1.0)
        lrv += 2.0 * w * float(e[lag:] @ e[:-lag]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_d(x: np.ndarray, max_d: int = MAX_D) -> int:
    """Difference while a level KPSS test rejects at 5%, at most ``max_d`` times."""
    if is_constant(x):
        return 0
    d = 0
    while d < max_d and len(x) > 3 and kpss_level_stat(x) > KPSS_CRIT_5:
        x = np.diff(x)
        d += 1
        if is_constant(x):
            break
    return d


def _residuals(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, mu: float) -> np.ndarray:
    """CSS residuals, conditioning on the first ``p`` observations and zero
    pre-sample shocks."""
    p, q = len(phi), len(theta)
    z = w - mu
    n = len(z)
    u = z.copy()
    for i in range(1, p + 1):
        u[i:] -= phi[i - 1] * z[:-i]
    e = np.zeros(n)
    th = [float(t) for t in theta]
    uu = u.tolist()
    ee = [0.0] * n
    for t in range(p, n):
        acc = uu[t]
        for j in range(1, q + 1):
            if t - j >= p:
                acc -= th[j - 1] * ee[t - j]
        ee[t] = acc
    e[:] = ee
    return e[p:]


def _roots_ok(coef: np.ndarray, sign: float) -> bool:
    """True when all roots of 1 + sign*c1 z + ... lie outside the unit circle."""
    if len(coef) == 0 or not np.any(coef):
        return True
    poly = np.r_[1.0, sign * np.asarray(coef)]
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > ROOT_MARGIN))


def _hannan_rissanen(w: np.ndarray, p: int, q: int, const: bool) -> np.ndarray | None:
    n = len(w)
    params = []
    if q > 0:
        m = max(p + q, min(int(10 * math.log10(max(n, 2))), n // 3))
        if n - m <= m + 2:
            return None
        x = np.column_stack([w[m - i:n - i] for i in range(1, m + 1)] + [np.ones(n - m)])
        beta, *_ = np.linalg.lstsq(x, w[m:], rcond=None)
        ehat = np.zeros(n)
        ehat[m:] = w[m:] - x @ beta
        start = m + q
    else:
        ehat = np.zeros(n)
        start = p
    if n - start <= p + q + int(const) + 1:
        return None
    cols = [w[start - i:n - i] for i in range(1, p + 1)]
    cols += [ehat[start - j:n - j] for j in range(1, q + 1)]
    if const:
        cols.append(np.ones(n - start))
    if not cols:
        return np.zeros(0)
    x = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(x, w[start:], rcond=None)
    if const:
        ar_sum = float(np.sum(beta[:p])) if p else 0.0
        mu = beta[-1] / (1.0 - ar_sum) if abs(1.0 - ar_sum) > 1e-8 else float(np.mean(w))
        beta = np.r_[beta[:-1], mu]
    params = beta
    return np.asarray(params, dtype=float)


def _unpack(params: np.ndarray, p: int, q: int, const: bool, mean: float
            ) -> tuple[np.ndarray, np.ndarray, float]:
    phi = params[:p]
    theta = params[p:p + q]
    mu = float(params[p + q]) if const else 0.0
    return phi, theta, mu


def fit_arma(w: np.ndarray, p: int, q: int, const: bool) -> dict | None:
    """CSS fit of ARMA(p, q) with optional mean to a (differenced) series.

    Returns parameters, residual variance and AIC, or None when the fit fails
    or is not stationary and invertible. ``settled`` is false if the estimate
    was still improving when the search ended.
    """
    n = len(w)
    k = p + q + int(const)
    if n - p <= k + 1:
        return None
    start = _hannan_rissanen(w, p, q, const)
    if start is None:
        return None
    if not (_roots_ok(start[:p], -1.0) and _roots_ok(start[p:p + q], 1.0)):
        start = np.r_[np.zeros(p + q), start[p + q:]] if const else np.zeros(p + q)
    params = start.copy()

    def sse(par: np.ndarray) -> tuple[float, np.ndarray]:
        phi, theta, mu = _unpack(par, p, q, const, 0.0)
        e = _residuals(w, phi, theta, mu)
        return float(e @ e), e

    cur, e = sse(params)
    settled = True
    if k > 0:
        lam = 1e-3
        for _ in range(200):
            jac = np.empty((len(e), k))
            for i in range(k):
                h = 1e-6 * max(1.0, abs(params[i]))
                step = params.copy()
                step[i] += h
                jac[:, i] = (sse(step)[1] - e) / h
            g = jac.T @ e
            hess = jac.T @ jac
            improved = False
            for _ in range(8):
                try:
                    delta = np.linalg.solve(hess + lam * np.diag(np.diag(hess) + 1e-12), -g)
                except np.linalg.LinAlgError:
                    lam *= 10
                    continue
                cand = params + delta
                if not (_roots_ok(cand[:p], -1.0) and _roots_ok(cand[p:p + q], 1.0)):
                    lam *= 10
                    continue
                val, e_new = sse(cand)
                if val < cur:
                    rel = (cur - val) / max(cur, 1e-300)
                    params, cur, e = cand, val, e_new
                    lam = max(lam / 10, 1e-9)
                    improved = True
                    break
                lam *= 10
            if not improved or rel < 1e-8:
                break
        else:
            settled = False
    if not (_roots_ok(params[:p], -1.0) and _roots_ok(params[p:p + q], 1.0)):
        return None
    m = len(e)
    sigma2 = cur / m if m else 0.0
    if not np.isfinite(sigma2):
        return None
    if sigma2 <= 0:
        sigma2 = 1e-300
    # Scaled to all n observations so that orders with different conditioning
    # lengths compare on the same footing.
    loglik = -0.5 * n * (math.log(2 * math.pi * sigma2) + 1.0)
    aic = -2.0 * loglik + 2.0 * (k + 1)
    phi, theta, mu = _unpack(params, p, q, const, 0.0)
    return {"phi": phi, "theta": theta, "mu": mu, "sigma2": sigma2, "aic": aic,
            "resid": e, "p": p, "q": q, "const": const, "settled": settled}


def stepwise_order(y: np.ndarray, max_p: int = MAX_P, max_q: int = MAX_Q) -> dict:
    """Stepwise search of (p, d, q) and the intercept by AIC.

    Starts from (2,d,2), (0,d,0), (1,d,0), (0,d,1), then moves p and q by one
    (alone or together) or toggles the intercept while the AIC improves.
    """
    y = np.asarray(y, dtype=float)
    if is_constant(y):
        return {"p": 0, "d": 0, "q": 0, "const": False, "aic": None, "fits": 0}
    d = choose_d(y)
    w = np.diff(y, n=d) if d else y
    allow_const = d < 2
    cache: dict[tuple[int, int, bool], dict | None] = {}

    def aic(p: int, q: int, c: bool) -> float:
        key = (p, q, c)
        if key not in cache:
            cache[key] = fit_arma(w, p, q, c) if not is_constant(w) or (p == q == 0) else None
        fit = cache[key]
        return fit["aic"] if fit is not None else math.inf

    starts = [(2, 2), (0, 0), (1, 0), (0, 1)]
    best = None
    best_aic = math.inf
    for p, q in starts:
        if p > max_p or q > max_q:
            continue
        for c in ([True, False] if allow_const and (p, q) == (0, 0) else [allow_const]):
            a = aic(p, q, c)
            if a < best_aic:
                best, best_aic = (p, q, c), a
    if best is None:
        return {"p": 0, "d": d, "q": 0, "const": False, "aic": None, "fits": len(cache)}
    for _ in range(MAX_STEPS):
        p, q, c = best
        moves = [(p - 1, q, c), (p + 1, q, c), (p, q - 1, c), (p, q + 1, c),
                 (p - 1, q - 1, c), (p + 1, q + 1, c), (p - 1, q + 1, c), (p + 1, q - 1, c)]
        if allow_const:
            moves.append((p, q, not c))
        moved = False
        for mp, mq, mc in moves:
            if not (0 <= mp <= max_p and 0 <= mq <= max_q):
                continue
            a = aic(mp, mq, mc)
            if a < best_aic:
                best, best_aic = (mp, mq, mc), a
                moved = True
                break
        if not moved:
            break
    p, q, c = best
    return {"p": p, "d": d, "q": q, "const": c, "aic": best_aic, "fits": len(cache)}


def forecast(y: np.ndarray, p: int, d: int, q: int, intercept: bool, horizon: int
             ) -> np.ndarray | None:
    """Conditional-mean forecasts of a refitted ARIMA(p, d, q), or None when the fit fails."""
    return forecast_and_status(y, p, d, q, intercept, horizon)[0]


def forecast_and_status(y: np.ndarray, p: int, d: int, q: int, intercept: bool, horizon: int
                        ) -> tuple[np.ndarray | None, str]:
    """Refit ARIMA(p, d, q); its forecasts and ``ok``, ``error`` or ``sin converger`` (not settled).

    With ``intercept=False`` a stationary (d = 0) forecast decays to zero,
    as a refit without a trend term does.
    """
    y = np.asarray(y, dtype=float)
    if is_constant(y) and p == q == 0 and d == 0:
        level = float(y[0]) if intercept and len(y) else 0.0
        return np.full(horizon, level), "ok"
    w = np.diff(y, n=d) if d else y
    fit = fit_arma(w, p, q, intercept and d < 2)
    if fit is None:
        return None, "error"
    phi, theta, mu = fit["phi"], fit["theta"], fit["mu"]
    z = list(w - mu)
    e = [0.0] * (len(w) - len(fit["resid"])) + list(fit["resid"])
    for _ in range(horizon):
        val = sum(phi[i] * z[-1 - i] for i in range(p) if len(z) > i)
        val += sum(theta[j] * e[-1 - j] for j in range(q) if len(e) > j)
        z.append(val)
        e.append(0.0)
    fc = np.asarray(z[-horizon:]) + mu
    # Undo the differencing: integrate from the last observed values.
    for level in range(d, 0, -1):
        base = np.diff(y, n=level - 1) if level - 1 else y
        fc = base[-1] + np.cumsum(fc)
    return fc, "ok" if fit["settled"] else "sin converger"

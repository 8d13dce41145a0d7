"""Additive trend-and-seasonality model per series (Taylor and Letham 2018).

A piecewise-linear trend with changepoints spread over the first 80% of the
history, plus Fourier seasonalities in days since 1970-01-01: yearly (365.25
days, order 10) when two years of history exist, and any extra terms. The fit
is the MAP estimate under the usual priors: slope and offset Normal(0, 5),
slope changes Laplace(0, 0.05), Fourier weights Normal(0, 10) and noise
half-Normal(0, 0.5), on data scaled by its largest absolute value. The Laplace
prior is handled by iteratively reweighted ridge steps and the noise scale by
its closed-form update, alternating until both settle.
"""

from __future__ import annotations

import math

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0
NOISE_SCALE = 0.5
YEARLY = (365.25, 10)
SIGMA_FLOOR = 1e-3
EPOCH = np.datetime64("1970-01-01", "D")


def _days(dates: np.ndarray) -> np.ndarray:
    return (dates.astype("datetime64[D]") - EPOCH).astype(float)


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        ang = 2.0 * math.pi * n * days / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


class AdditiveFit:
    """Fitted parameters and the feature rules needed to predict new dates."""

    def __init__(self, ds: np.ndarray, y: np.ndarray,
                 extra_seasonalities: tuple[tuple[float, int], ...] = ((30.5, 5),)):
        ds = np.asarray(ds, dtype="datetime64[D]")
        y = np.asarray(y, dtype=float)
        self.t0 = _days(ds[:1])[0]
        span = _days(ds[-1:])[0] - self.t0
        self.span = span if span > 0 else 1.0
        self.scale = float(np.max(np.abs(y))) or 1.0
        n = len(y)
        hist = int(math.floor(n * CHANGEPOINT_RANGE))
        n_cp = min(N_CHANGEPOINTS, hist - 1) if hist > 1 else 0
        t = (_days(ds) - self.t0) / self.span
        if n_cp > 0:
            idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
            self.changepoints = t[idx]
        else:
            self.changepoints = np.zeros(0)
        self.seasonalities = list(extra_seasonalities)
        if span >= 730:
            self.seasonalities = [YEARLY] + self.seasonalities
        self._fit(ds, y / self.scale)

    def _features(self, ds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        days = _days(ds)
        t = (days - self.t0) / self.span
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        season = [fourier(days, p, o) for p, o in self.seasonalities]
        x = np.column_stack([t, np.ones_like(t), hinge] + season)
        return x, t

    def _fit(self, ds: np.ndarray, ys: np.ndarray) -> None:
        x, t = self._features(ds)
        n, k = x.shape
        n_cp = len(self.changepoints)
        cp = slice(2, 2 + n_cp)
        base_prec = np.zeros(k)
        base_prec[0] = base_prec[1] = 1.0 / TREND_SCALE ** 2
        base_prec[2 + n_cp:] = 1.0 / SEASONALITY_SCALE ** 2
        theta = np.zeros(k)
        if n > 1 and t[-1] > t[0]:
            theta[0] = (ys[-1] - ys[0]) / (t[-1] - t[0])
        theta[1] = ys[0] - theta[0] * t[0]
        sigma2 = max(float(np.var(ys)), SIGMA_FLOOR ** 2)
        delta_abs = np.full(n_cp, CHANGEPOINT_SCALE)
        xtx = x.T @ x
        xty = x.T @ ys
        for _ in range(2000):
            prec = base_prec.copy()
            prec[cp] = 1.0 / (CHANGEPOINT_SCALE * np.maximum(delta_abs, 1e-8))
            new = np.linalg.solve(xtx / sigma2 + np.diag(prec), xty / sigma2)
            rss = float(np.sum((ys - x @ new) ** 2))
            # Stationary point of n log(s) + rss / (2 s^2) + s^2 / (2 NOISE_SCALE^2) in s^2.
            a = 1.0 / NOISE_SCALE ** 2
            s2 = (-n + math.sqrt(n * n + 4.0 * a * rss)) / (2.0 * a)
            s2 = max(s2, SIGMA_FLOOR ** 2)
            # Settled once the fitted values, scaled to one, stand still.
            done = np.max(np.abs(x @ (new - theta))) < 1e-7
            theta, sigma2 = new, s2
            delta_abs = np.abs(theta[cp])
            if done:
                break
        self.settled = done
        self.theta = theta
        self.sigma = math.sqrt(sigma2)

    def predict(self, ds: np.ndarray) -> np.ndarray:
        x, _ = self._features(np.asarray(ds, dtype="datetime64[D]"))
        return (x @ self.theta) * self.scale

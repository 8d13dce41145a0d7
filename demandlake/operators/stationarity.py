"""Unit-root screening of every series in one grouped Spark job.

The augmented Dickey-Fuller regression (Said and Dickey 1984) with a constant,
lag order chosen by AIC, and MacKinnon's (1994, 2010) approximations for the
p-value and critical values. Each group is one monthly series, so its size is
bounded by the calendar length, whatever the data volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.shipping import ship_package

ADF_SCHEMA = ("producto string, estado string, lag int, n_obs bigint, adf_stat double, "
              "p_value double, crit_1 double, crit_5 double, crit_10 double")

CONSTANT_LABEL = "Error: La serie temporal es constante"

# MacKinnon (1994) p-value polynomials for the constant-only case:
# small-p coefficients below the switch point, large-p coefficients above it.
TAU_STAR = -1.61
TAU_MIN = -18.83
TAU_MAX = 2.74
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values b0 + b1/T + b2/T^2 + b3/T^3, constant only.
CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10 = (-2.56677, -1.5384, -2.809, 0.0)


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    if tau < TAU_MIN:
        return 0.0
    if tau > TAU_MAX:
        return 1.0
    coef = SMALL_P if tau <= TAU_STAR else LARGE_P
    return _norm_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def mackinnon_crit(coef: tuple[float, ...], nobs: int) -> float:
    return sum(c / nobs ** i for i, c in enumerate(coef))


def _design(y: np.ndarray, k: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows t = start..n-1 of Δy_t on [y_{t-1}, Δy_{t-1..t-k}, 1]."""
    dy = np.diff(y)  # dy[t-1] = y[t] - y[t-1]
    rows = np.arange(start, len(y))
    cols = [y[rows - 1]]
    for j in range(1, k + 1):
        cols.append(dy[rows - 1 - j])
    cols.append(np.ones(len(rows)))
    return np.column_stack(cols), dy[rows - 1]


def _ols(x: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, float, int]:
    """Coefficients, residual sum and rank; a residual that is only rounding counts as zero.

    Columns may depend on each other, as they do for products sold in a few
    months: the residual sum is well defined all the same.
    """
    beta, _, rank, _ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    ssr = float(resid @ resid)
    return beta, (ssr if ssr > 1e-20 * float(z @ z) else 0.0), int(rank)


def adf_test(y: np.ndarray, max_lag: int | None = None) -> dict:
    """ADF statistic, p-value and critical values for one ordered series."""
    n = len(y)
    kmax = math.ceil(12.0 * (n / 100.0) ** 0.25) if max_lag is None else max_lag
    kmax = min(kmax, n // 2 - 2)
    if kmax < 0:
        raise ValueError(f"serie demasiado corta: {n} puntos")
    # Lag choice on the rows usable at kmax, so every candidate sees the same sample.
    best_k, best_aic = 0, math.inf
    start = kmax + 1
    for k in range(kmax + 1):
        x, z = _design(y, k, start)
        m = len(z)
        if m <= x.shape[1]:
            continue
        _, ssr, _ = _ols(x, z)
        aic = m * math.log(ssr / m) + 2 * (k + 2) if ssr > 0 else -math.inf
        # Ties, exact fits among them, go to the smaller lag.
        if aic < best_aic:
            best_k, best_aic = k, aic
    x, z = _design(y, best_k, best_k + 1)
    nobs = len(z)
    dof = nobs - x.shape[1]
    if dof <= 0:
        raise ValueError("sin grados de libertad")
    beta, ssr, rank = _ols(x, z)
    if rank < x.shape[1] and np.linalg.matrix_rank(x[:, 1:]) == rank:
        raise ValueError("el nivel no se distingue de los rezagos")
    se = math.sqrt(ssr / dof * np.linalg.pinv(x.T @ x)[0, 0])
    if se == 0:
        raise ValueError("error estandar nulo")
    tau = float(beta[0] / se)
    return {
        "lag": best_k, "n_obs": nobs, "adf_stat": tau, "p_value": mackinnon_p(tau),
        "crit_1": mackinnon_crit(CRIT_1, nobs), "crit_5": mackinnon_crit(CRIT_5, nobs),
        "crit_10": mackinnon_crit(CRIT_10, nobs),
    }


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("periodo")
    y = pdf["unidades"].astype("float64").to_numpy()
    row = {"producto": pdf["producto"].iloc[0], "estado": "ok", "lag": None, "n_obs": None,
           "adf_stat": None, "p_value": None, "crit_1": None, "crit_5": None, "crit_10": None}
    if len(y) == 0 or np.nanmax(y) == np.nanmin(y):
        row["estado"] = "constante"
    else:
        try:
            row.update(adf_test(y))
        except (ValueError, np.linalg.LinAlgError, ZeroDivisionError, OverflowError) as exc:
            row["estado"] = "error"
            row["mensaje"] = str(exc)
    out = pd.DataFrame([row])
    return out[["producto", "estado", "lag", "n_obs", "adf_stat", "p_value",
                "crit_1", "crit_5", "crit_10"]].astype(
        {"lag": "Int32", "n_obs": "Int64", "adf_stat": "float64", "p_value": "float64",
         "crit_1": "float64", "crit_5": "float64", "crit_10": "float64"})


def adf_by_series(panel: DataFrame) -> DataFrame:
    """One ADF result row per product of a ``(producto, periodo, unidades)`` panel.

    A constant series gets ``estado = 'constante'`` and a failed regression
    ``'error'``, both with null numbers, instead of failing the job.
    """
    ship_package(panel.sparkSession)
    # The panel is small in bytes but each series costs a test, so its
    # partitions must not be merged.
    tasks = panel.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (panel.select("producto", "periodo", "unidades").repartition(int(tasks), "producto")
            .groupBy("producto").applyInPandas(_adf_group, ADF_SCHEMA))


def label_stationarity(adf: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Verdict per product: 'Si' when p < alpha, 'No' when not or when p is
    missing, and an 'Error: ...' label for constant or failed series."""
    p = F.col("p_value")
    label = (F.when(F.col("estado") == "constante", F.lit(CONSTANT_LABEL))
             .when(F.col("estado") == "error", F.lit("Error: la prueba ADF no pudo ajustarse"))
             .when(p.isNotNull() & ~F.isnan(p) & (p < alpha), F.lit("Si"))
             .otherwise(F.lit("No")))
    return adf.withColumn("estacionaria", label)


def drop_nonstationary(panel: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Remove the series labelled exactly 'No'; products without a verdict stay.

    The rejected list has one row per product, so the anti join is cheap and
    broadcast by the planner when small.
    """
    rejected = verdicts.where(F.col("estacionaria") == "No").select("producto").distinct()
    return panel.join(rejected, "producto", "left_anti")

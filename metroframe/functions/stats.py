"""Small numeric helpers used on already-aggregated statistics.

They run on the Spark driver over fixed-size matrices (a few features), never
over rows.
"""

from __future__ import annotations

import math

import numpy as np


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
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


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    if not math.isfinite(t):
        return 0.0 if not math.isnan(t) else float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def ols_from_moments(n: float, cov_xx: np.ndarray, cov_xy: np.ndarray, var_y: float):
    """OLS with intercept from population (co)variances of the features and target.

    Returns slopes, their standard errors, residual sum of squares and R squared.
    """
    k = cov_xx.shape[0]
    sxx = n * cov_xx
    sxy = n * cov_xy
    syy = n * var_y
    beta = np.linalg.solve(sxx, sxy)
    ssr = max(syy - float(beta @ sxy), 0.0)
    r2 = 1.0 - ssr / syy if syy > 0 else float("nan")
    dof = n - k - 1
    sigma2 = ssr / dof if dof > 0 else float("nan")
    se = np.sqrt(np.diag(np.linalg.inv(sxx)) * sigma2)
    return beta, se, ssr, r2


def fit_with_intercept(gram: np.ndarray) -> np.ndarray:
    """Least squares coefficients from the augmented Gram matrix.

    ``gram`` is the (k+2) x (k+2) matrix of sums of products of [1, x..., y];
    the result is [intercept, slopes...].  Every column is scaled to length one
    before solving, so the fit does not depend on the features' units.
    """
    a = gram[:-1, :-1]
    b = gram[:-1, -1]
    size = np.sqrt(np.diag(a))
    size[size == 0] = 1.0
    return np.linalg.lstsq(a / np.outer(size, size), b / size, rcond=None)[0] / size


def sse_from_gram(gram: np.ndarray, coef: np.ndarray) -> float:
    """Sum of squared residuals of predictions ``[1, x] @ coef`` from the Gram sums."""
    a = gram[:-1, :-1]
    b = gram[:-1, -1]
    return float(gram[-1, -1] - 2.0 * coef @ b + coef @ a @ coef)


def ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Least squares coefficients from the Gram matrix of [x..., y], drawn towards zero by ``penalty`` (a share)."""
    a, b = gram[:-1, :-1], gram[:-1, -1]
    size = np.sqrt(np.diag(a))
    size[size == 0] = 1.0
    return np.linalg.solve(a / np.outer(size, size) + penalty * np.eye(len(b)), b / size) / size

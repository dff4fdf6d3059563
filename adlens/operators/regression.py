"""Ordinary least squares from distributed moments.

One pass computes n, X'X, X'y and y'y: every partition reduces its rows with
NumPy to one array of k*k + k + 2 numbers, and a Spark aggregate sums those
arrays.  Their size depends on the number of features, not of rows.  The
small normal-equation system is then solved on the driver.
Constant and collinear columns are detected on that matrix and reported as
dropped instead of making the fit fail.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularized incomplete beta (modified Lentz)."""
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
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if not math.isfinite(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def _partition_moments(features: list[str], label: str):
    """Per-partition X'X, X'y, y'y and n with NumPy over Arrow batches."""
    def run(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in features])
            y = pdf[label].to_numpy(dtype=float)
            m = np.concatenate([(x.T @ x).ravel(), x.T @ y, [float(y @ y), float(len(y))]])
            acc = m if acc is None else acc + m
        if acc is not None:
            yield pd.DataFrame({"m": [acc.tolist()]})
    return run


def moments(df: DataFrame, label: str, features: Sequence[str]):
    """n, X'X, X'y and y'y of the design [1, features] over complete rows.

    Each partition reduces its rows to one small array with NumPy; the
    arrays (one per partition, k*k values each) are then summed by a Spark
    aggregate, so no row leaves its task.
    """
    features = list(features)
    cols = [label, *features]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    k = len(features) + 1
    parts = data.mapInPandas(_partition_moments(features, label), "m array<double>")
    total = parts.select(array_to_vector("m").alias("v")).select(Summarizer.sum(F.col("v")).alias("s")).first()
    if total is None or total["s"] is None:
        return 0, np.zeros((k, k)), np.zeros(k), 0.0
    v = total["s"].toArray()
    xtx = v[:k * k].reshape(k, k)
    xty = v[k * k:k * k + k]
    return int(round(v[-1])), xtx, xty, float(v[-2])


def independent_columns(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indexes of a maximal set of linearly independent design columns, kept
    in order: a column is dropped when its residual, after projecting on the
    columns kept so far, is (relatively) zero.  One elimination, in which every
    kept column is swept out of those after it."""
    keep: list[int] = []
    left = xtx.astype(float)
    for j, size in enumerate(np.diag(xtx)):
        if size > 0 and left[j, j] > tol * max(size, 1.0):
            keep.append(j)
            left = left - np.outer(left[:, j], left[j] / left[j, j])
    return keep


RESULT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("adj_r_squared", T.DoubleType())])


def fit_ols(spark: SparkSession, df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Least squares of ``label`` on an intercept and ``features`` over rows
    without NULLs: one row per term with coefficient, standard error, t,
    two-sided p, and the fit's n and R squared.  Constant or collinear
    terms get status 'dropped' and NULL statistics."""
    features = list(features)
    terms = ["intercept"] + features
    n, xtx, xty, yy = moments(df, label, features)
    keep = independent_columns(xtx) if n > 0 else []
    rows = []
    if keep and n > len(keep):
        a = xtx[np.ix_(keep, keep)]
        b = xty[keep]
        beta = np.linalg.solve(a, b)
        rss = yy - 2.0 * float(beta @ b) + float(beta @ a @ beta)
        rss = max(rss, 0.0)
        dof = n - len(keep)
        sigma2 = rss / dof
        cov = np.linalg.inv(a) * sigma2
        ybar = xty[0] / n
        tss = yy - n * ybar * ybar
        r2 = float(1.0 - rss / tss) if tss > 0 else None
        adj = float(1.0 - (1.0 - r2) * (n - 1) / dof) if r2 is not None else None
        est = {}
        for pos, j in enumerate(keep):
            se = math.sqrt(max(float(cov[pos, pos]), 0.0))
            t = float(beta[pos]) / se if se > 0 else float("inf")
            est[j] = (float(beta[pos]), se, t, float(t_two_sided_p(t, dof)))
        for j, name in enumerate(terms):
            if j in est:
                c, se, t, p = est[j]
                rows.append((name, c, se, t if math.isfinite(t) else None, p, "estimated", n, r2, adj))
            else:
                rows.append((name, None, None, None, None, "dropped", n, r2, adj))
    else:
        rows = [(name, None, None, None, None, "dropped", n, None, None) for name in terms]
    return spark.createDataFrame(rows, RESULT_SCHEMA)

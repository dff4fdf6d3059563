"""OLS against NumPy's least squares, with a collinear and a constant column."""

import numpy as np

from adlens.operators.regression import fit_ols, t_two_sided_p


def test_matches_numpy_and_drops_degenerate_terms(spark):
    rng = np.random.default_rng(7)
    n = 300
    a = rng.normal(size=n)
    b = rng.integers(0, 2, size=n).astype(float)
    y = 3.0 + 2.0 * a - 1.5 * b + rng.normal(scale=0.5, size=n)
    rows = [(float(y[i]), float(a[i]), float(b[i]), float(2 * a[i]), 1.0) for i in range(n)]
    rows.append((None, 1.0, 1.0, 2.0, 1.0))  # incomplete row, dropped
    df = spark.createDataFrame(rows, "y double, a double, b double, a2 double, c double").repartition(5)
    out = {r.term: r for r in fit_ols(spark, df, "y", ["a", "b", "a2", "c"]).collect()}
    x = np.column_stack([np.ones(n), a, b])
    coef, res, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert out["a2"].status == "dropped" and out["c"].status == "dropped"
    for name, c in zip(["intercept", "a", "b"], coef):
        assert abs(out[name].coefficient - c) < 1e-8
    resid = y - x @ coef
    sigma2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    assert abs(out["a"].std_error - se[1]) < 1e-8
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(out["a"].r_squared - r2) < 1e-9 and out["a"].n_obs == n


def test_t_p_values():
    assert abs(t_two_sided_p(1.96, 1e6) - 0.05) < 1e-3
    assert abs(t_two_sided_p(2.228, 10) - 0.05) < 1e-3
    assert t_two_sided_p(0.0, 5) == 1.0


def test_applicant_regression_matches_numpy_on_the_feature_table(spark, sf001):
    from adlens.plans import features

    out = {r.term: r for r in features.applicant_regression(spark, sf001).collect()}
    kept = [t for t, r in out.items() if r.status == "estimated"]
    cols = [t for t in kept if t != "intercept"]
    pdf = features.job_feature_table(spark, sf001).select("num_applicants", *cols).toPandas().dropna()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
    y = pdf["num_applicants"].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert out["intercept"].n_obs == len(pdf)
    for name, c in zip(["intercept"] + cols, coef):
        assert abs(out[name].coefficient - c) < 1e-6 * max(1.0, abs(c)), name

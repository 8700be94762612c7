"""Model jobs of the panel checked against dense, brute-force fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.plans import panel as p


def dense_reml(y, X, subj):
    """REML for y = X b + u_subject + e by direct optimisation over the
    variance ratio with full covariance matrices (small data only)."""
    n, k = X.shape
    ids = np.unique(subj)
    Z = (subj[:, None] == ids[None, :]).astype(float)

    def crit(lam):
        V = np.eye(n) + lam * Z @ Z.T
        Vi = np.linalg.inv(V)
        A = X.T @ Vi @ X
        b = np.linalg.solve(A, X.T @ Vi @ y)
        r = y - X @ b
        rss = r @ Vi @ r
        return (n - k) * math.log(rss) + np.linalg.slogdet(V)[1] + np.linalg.slogdet(A)[1], b, rss, A

    grid = np.exp(np.linspace(-12, 8, 2001))
    vals = [crit(l)[0] for l in grid]
    lam = grid[int(np.argmin(vals))]
    lo, hi = math.log(lam) - 0.02, math.log(lam) + 0.02
    for _ in range(200):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if crit(math.exp(m1))[0] < crit(math.exp(m2))[0]:
            hi = m2
        else:
            lo = m1
    lam = math.exp((lo + hi) / 2)
    if crit(0.0)[0] <= crit(lam)[0]:
        lam = 0.0
    _, b, rss, A = crit(lam)
    s2 = rss / (n - k)
    return b, s2 * np.linalg.inv(A), math.sqrt(s2 * lam), math.sqrt(s2)


@pytest.fixture(scope="module")
def panel_rows(spark, sf01):
    return p.panel_build(spark, sf01).where(F.col("test") == "cmj").collect()


def test_mixed_model_matches_dense_reml(spark, sf01, panel_rows):
    rows = [r for r in panel_rows if r["group"] is not None]
    rounds = sorted({r["time"] for r in rows})
    groups = sorted({r["group"] for r in rows})
    cells = [(t, g) for t in rounds for g in groups if any(r["time"] == t and r["group"] == g for r in rows)]
    X = np.array([[1.0 if (r["time"], r["group"]) == c else 0.0 for c in cells] for r in rows])
    y = np.array([r["value"] for r in rows])
    subj = np.array([r["id"] for r in rows])
    b, cov, s_id, s_res = dense_reml(y, X, subj)
    mu = dict(zip(cells, b))
    got = {r["term"]: r for r in p.panel_mixed_model(spark, sf01).where(F.col("test") == "cmj").collect()}
    assert got["intercept"]["estimate"] == pytest.approx(mu[("round1", "control")], rel=1e-6)
    assert got["time=round3"]["estimate"] == pytest.approx(
        mu[("round3", "control")] - mu[("round1", "control")], rel=1e-6, abs=1e-8)
    assert got["intercept"]["sigma_resid"] == pytest.approx(s_res, rel=1e-4)
    assert got["intercept"]["sigma_id"] == pytest.approx(s_id, rel=1e-3, abs=1e-6)
    i0 = cells.index(("round1", "control"))
    assert got["intercept"]["std_error"] == pytest.approx(math.sqrt(cov[i0, i0]), rel=1e-3)
    assert got["intercept"]["n_obs"] == len(rows)


def test_references_restate_one_fit(spark, sf01):
    cmj = F.col("test") == "cmj"
    rows = p.panel_mixed_model_references(spark, sf01).where(cmj).collect()
    by = {(r["time_ref"], r["group_ref"], r["term"]): r for r in rows}
    assert len(by) == len(rows)
    mean = {(t, g): by[t, g, "intercept"]["estimate"] for t, g, term in by if term == "intercept"}
    groups = {g for _, g in mean}
    assert {t for t, _ in mean} == {"round1", "round2"} and len(groups) > 1
    for g in groups:
        assert by["round1", g, "time=round2"]["estimate"] == pytest.approx(mean["round2", g] - mean["round1", g])
        assert by["round2", g, "time=round1"]["std_error"] == pytest.approx(by["round1", g, "time=round2"]["std_error"])
        for other in groups - {g}:
            both = by["round2", g, f"time=round1:group={other}"]
            assert both["estimate"] == pytest.approx(
                mean["round1", other] - mean["round1", g] - mean["round2", other] + mean["round2", g], abs=1e-9)
            assert both["t_value"] == pytest.approx(both["estimate"] / both["std_error"])
    model = {r["term"]: r for r in p.panel_mixed_model(spark, sf01).where(cmj).collect()}
    seen = {term: r for (t, g, term), r in by.items() if (t, g) == ("round1", "control")}
    assert seen.keys() == model.keys()
    for term, r in seen.items():
        for c in ("estimate", "std_error", "conf_low", "conf_high"):
            assert r[c] == pytest.approx(model[term][c], rel=1e-12)


def test_contrasts_are_cell_differences(spark, sf01):
    m = {(r["term"]): r for r in p.panel_mixed_model(spark, sf01).where(F.col("test") == "cmj").collect()}
    c = {(r["group"], r["contrast"]): r
         for r in p.panel_time_contrasts(spark, sf01).where(F.col("test") == "cmj").collect()}
    est = c[("control", "round3 - round1")]["estimate"]
    assert est == pytest.approx(m["time=round3"]["estimate"], rel=1e-9)
    for r in c.values():
        assert r["p_adj"] >= r["p_value"] - 1e-12


def test_mean_ci_uses_t_quantile(spark, sf01):
    for r in p.panel_mean_ci(spark, sf01).collect():
        if r["n"] >= 2:
            half = dist.t_quantile(0.975, r["n"] - 1) * r["sd"] / math.sqrt(r["n"])
            assert r["ci_high"] - r["mean"] == pytest.approx(half, rel=1e-9)
        else:
            assert r["sd"] is None and r["ci_low"] is None


def test_interaction_regression_matches_lstsq(spark, sf01):
    fl = p.panel_first_last_change(spark, sf01).where(F.col("test") == "cmj").collect()
    fl = [r for r in fl if r["sex"] is not None]
    ref = min(r["sex"] for r in fl)
    X = np.array([[1.0, r["baseline"], float(r["sex"] != ref), r["baseline"] * float(r["sex"] != ref)]
                  for r in fl])
    y = np.array([r["change"] for r in fl])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    rss = float(np.sum((y - X @ beta) ** 2))
    tss = float(np.sum((y - y.mean()) ** 2))
    got = p.change_interaction_regression(spark, sf01).where(F.col("test") == "cmj").first()
    assert got["n"] == len(fl)
    assert got["slope_interaction"] == pytest.approx(beta[3], rel=1e-6)
    assert got["r_squared"] == pytest.approx(1 - rss / tss, rel=1e-6)


def test_wide_changes_has_three_columns_per_test(spark, sf01):
    w = p.panel_wide_changes(spark, sf01)
    assert w.columns[:3] == ["id", "group", "sex"]
    assert len(w.columns) == 3 + 3 * len(p.TESTS)
    assert w.count() == p.panel_first_last_change(spark, sf01).select("id").distinct().count()


def test_regression_grid_rows(spark, sf01):
    g = p.panel_regression_grid(spark, sf01)
    one = g.where((F.col("test") == "cmj") & (F.col("subset") == "all")
                  & (F.col("formula") == "change ~ baseline")).collect()
    assert sorted(r["term"] for r in one) == ["baseline", "intercept"]

import decimal
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tidewater.functions import dist
from tidewater.plans import trial as tr

CASES = [
    (tr.trial_long_form, tr.TRIAL_LONG_FORM_SQL),
    (tr.completeness_table, tr.COMPLETENESS_TABLE_SQL),
    (tr.complete_case_counts, tr.COMPLETE_CASE_COUNTS_SQL),
    (tr.percent_improved, tr.PERCENT_IMPROVED_SQL),
    (tr.waterfall_rank, tr.WATERFALL_RANK_SQL),
    (tr.trial_group_description, tr.TRIAL_GROUP_DESCRIPTION_SQL),
    (tr.effect_size_ci_approx, tr.EFFECT_SIZE_CI_APPROX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.fixture(scope="module")
def scores(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return base, [r.asDict() for r in spark.read.parquet(f"{base}/trial_scores.parquet").collect()]


def _ols(X, y):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    n, k = X.shape
    rss = float(np.sum((y - X @ beta) ** 2))
    cov = rss / (n - k) * np.linalg.inv(X.T @ X)
    return beta, np.sqrt(np.diag(cov)), n - k


def test_ancova_and_effects_match_brute_force(spark, scores):
    base, rows = scores
    got = {r["variable"]: r for r in tr.trial_effects_report(spark, base).collect()}
    pvals = {}
    for v in tr.OUTCOMES:
        use = [r for r in rows if r["group"] in ("high_intensity", "usual_care")
               and r[f"{v}_pre"] is not None and r[f"{v}_post"] is not None]
        X = np.array([[1.0, float(r["group"] == "high_intensity"), r[f"{v}_pre"]] for r in use])
        y = np.array([r[f"{v}_post"] for r in use])
        beta, se, dfr = _ols(X, y)
        g = got[v]
        assert g["n"] == len(use)
        assert g["estimate"] == pytest.approx(beta[1], rel=1e-6, abs=1e-9)
        assert g["std_error"] == pytest.approx(se[1], rel=1e-6)
        t = beta[1] / se[1]
        assert g["p_value"] == pytest.approx(dist.t_two_sided(t, dfr), rel=1e-6, abs=1e-12)
        sd = float(np.std([r[f"delta_{v}"] for r in use], ddof=1))
        assert g["d"] == pytest.approx(beta[1] / sd, rel=1e-6)
        pvals[v] = g["p_value"]
    # Benjamini-Hochberg by its step-up definition within each domain
    for dom, names in tr.DOMAINS.items():
        ps = sorted((pvals[v], v) for v in names)
        m = len(ps)
        for i, (p, v) in enumerate(ps):
            expect = min(min(1.0, ps[j][0] * m / (j + 1)) for j in range(i, m))
            assert got[v]["p_bh"] == pytest.approx(expect, rel=1e-9)
            assert got[v]["p_bh"] >= got[v]["p_value"] - 1e-15


def test_change_models_match_lstsq(spark, scores):
    base, rows = scores
    got = {(r["variable"], r["model"]): r for r in tr.change_score_models(spark, base).collect()}
    for v in ("vo2peak", "crp", "grip"):
        for model, cov in (("unadjusted", None), ("age", "age_pre"), ("baseline_vo2", "vo2peak_pre")):
            use = [r for r in rows if r["group"] in ("high_intensity", "moderate") and r[f"delta_{v}"] is not None
                   and (cov is None or r[cov] is not None)]
            X = np.array([[1.0, float(r["group"] == "high_intensity")] + ([r[cov]] if cov else []) for r in use])
            y = np.array([r[f"delta_{v}"] for r in use])
            beta, se, dfr = _ols(X, y)
            g = got[(v, model)]
            assert g["n"] == len(use) and g["df"] == dfr
            assert g["estimate"] == pytest.approx(beta[1], rel=1e-6, abs=1e-9)
            assert g["std_error"] == pytest.approx(se[1], rel=1e-6)
            tq = dist.t_quantile(0.975, dfr)
            assert g["conf_high"] == pytest.approx(beta[1] + tq * se[1], rel=1e-6, abs=1e-9)


def test_welch_matches_definition(spark, scores):
    base, rows = scores
    got = {(r["variable"], r["group"]): r for r in tr.welch_t_by_completeness(spark, base).collect()}
    for (v, g), r in got.items():
        a = [x[f"{v}_pre"] for x in rows if x["group"] == g and x[f"{v}_pre"] is not None and x[f"{v}_post"] is not None]
        b = [x[f"{v}_pre"] for x in rows if x["group"] == g and x[f"{v}_pre"] is not None and x[f"{v}_post"] is None]
        assert (r["n_complete"], r["n_incomplete"]) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
            t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
            assert r["t"] == pytest.approx(t, rel=1e-6)
            df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
            assert r["df"] == pytest.approx(df, rel=1e-6)
        else:
            assert r["t"] is None and r["p_value"] is None


def test_baseline_anova(spark, scores):
    base, rows = scores
    got = {r["variable"]: r for r in tr.baseline_table(spark, base).collect()}
    for v in ("age_pre", "vo2peak_pre", "crp_pre"):
        groups = [[r[v] for r in rows if r["group"] == g and r[v] is not None] for g in tr.GROUPS]
        allv = [x for g in groups for x in g]
        gm = np.mean(allv)
        ssb = sum(len(g) * (np.mean(g) - gm) ** 2 for g in groups)
        ssw = sum(np.sum((np.array(g) - np.mean(g)) ** 2) for g in groups)
        f = (ssb / 2) / (ssw / (len(allv) - 3))
        assert got[v]["p_anova"] == pytest.approx(dist.f_sf(f, 2, len(allv) - 3), rel=1e-6)
        m, s = np.mean(groups[0]), np.std(groups[0], ddof=1)
        assert got[v]["usual_care"] == f"{round(m, 1):.1f} +/- {round(s, 1):.1f}"


def test_qq_table(spark, scores):
    base, _ = scores
    qq = tr.ancova_qq_residuals(spark, base).where(F.col("variable") == "sbp").orderBy("i").collect()
    n = len(qq)
    a = 0.375 if n <= 10 else 0.5
    assert [r["i"] for r in qq] == list(range(1, n + 1))
    assert qq[0]["theoretical"] == pytest.approx(dist.normal_quantile((1 - a) / (n + 1 - 2 * a)), rel=1e-9)
    assert abs(sum(r["residual"] for r in qq)) < 1e-6 * max(1.0, max(abs(r["residual"]) for r in qq)) * n


def test_correlation_tests(spark, scores):
    base, rows = scores
    got = {(r["variable"], r["group"]): r for r in tr.change_correlation_tests(spark, base).collect()}
    pairs = [(r["delta_vo2peak"], r["delta_sbp"]) for r in rows
             if r["group"] == "moderate" and r["delta_vo2peak"] is not None and r["delta_sbp"] is not None]
    x, y = np.array(pairs).T
    r = np.corrcoef(x, y)[0, 1]
    g = got[("sbp", "moderate")]
    assert g["n"] == len(pairs) and g["r"] == pytest.approx(r, rel=1e-9)
    t = r * math.sqrt((len(pairs) - 2) / (1 - r * r))
    assert g["p_value"] == pytest.approx(dist.t_two_sided(t, len(pairs) - 2), rel=1e-6)


def test_missing_summary_sorted(spark, sf01):
    rows = tr.missing_summary(spark, sf01).collect()
    keys = [(-r["n_missing"], r["column_name"]) for r in rows]
    assert keys == sorted(keys) and all(r["n_missing"] > 0 for r in rows)


def test_result_export_writes_each_table(spark, sf01):
    out = tr.result_export(spark, sf01).collect()
    assert {r["table_name"] for r in out} == set(tr.STUDY_RESULTS)
    for r in out:
        assert spark.read.parquet(r["path"]).count() == r["n_rows"]


def test_trial_mean_ci(spark, sf01):
    got = tr.trial_mean_ci(spark, sf01)
    assert_matches_sql(got.select("variable", "group", "timepoint", "n", "mean", "sd"),
                       tr.TRIAL_MEAN_CI_MOMENTS_SQL, sf01)
    for r in got.collect():
        if r["n"] >= 2:
            half = dist.t_quantile(0.975, r["n"] - 1) * r["sd"] / math.sqrt(r["n"])
            assert r["ci_high"] - r["mean"] == pytest.approx(half, rel=1e-6)
            one = [decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.1"), decimal.ROUND_HALF_EVEN)
                   for x in (r["mean"], r["sd"])]
            assert r["mean_sd_label"] == f"{one[0]} +/- {one[1]}"
        else:
            assert r["ci_low"] is None and r["sd"] is None


def test_domain_missing_bias_matches_brute_force(spark, scores):
    base, rows = scores
    got = {(r["domain"], r["group"], r["status"]): r for r in tr.domain_missing_bias(spark, base).collect()}
    assert any(k[2] == "missing" for k in got)

    def moments(xs):
        xs = [x for x in xs if x is not None]
        n = len(xs)
        m = sum(xs) / n if n else None
        v = sum((x - m) ** 2 for x in xs) / (n - 1) if n >= 2 else None
        return n, m, v

    def label(m, v):
        if m is None or v is None:
            return None
        one = [decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.1"), decimal.ROUND_HALF_EVEN)
               for x in (m, math.sqrt(v))]
        return f"{one[0]} +/- {one[1]}"

    for dom, names in tr.DOMAINS.items():
        for g in {r["group"] for r in rows}:
            cells = {}
            for status in ("complete", "missing"):
                sel = [r for r in rows if r["group"] == g and (
                    any(r[f"{v}_pre"] is not None and r[f"{v}_post"] is not None for v in names)
                    == (status == "complete"))]
                if sel:
                    cells[status] = {c: moments([r[k] for r in sel]) for c, k in (("vo2", "vo2peak_pre"),
                                                                                   ("age", "age_pre"))}
                    r = got[(dom, g, status)]
                    assert r["n"] == len(sel)
                    assert r["vo2peak_mean_sd"] == label(*cells[status]["vo2"][1:])
                    assert r["age_mean_sd"] == label(*cells[status]["age"][1:])
            for c, col in (("vo2", "p_vo2"), ("age", "p_age")):
                expect = None
                if len(cells) == 2:
                    (n1, m1, v1), (n2, m2, v2) = cells["complete"][c], cells["missing"][c]
                    if n1 >= 2 and n2 >= 2 and (v1 > 0 or v2 > 0):
                        a, b = v1 / n1, v2 / n2
                        df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
                        expect = dist.t_two_sided((m1 - m2) / math.sqrt(a + b), df)
                for status in cells:
                    if expect is None:
                        assert got[(dom, g, status)][col] is None
                    else:
                        assert got[(dom, g, status)][col] == pytest.approx(expect, rel=1e-9)

"""Pre/post trial analysis: completeness, descriptives, group tests, ANCOVA
and change-score models with false-discovery correction and effect sizes.

The wide table (one row per participant, <v>_pre, <v>_post, delta_<v> for
each outcome) is turned once into a long form (id, group, variable, pre,
post, delta) by a narrow explode; every per-outcome computation is then a
single grouped aggregate over all outcomes, and models reduce to summed
cross products per (variable, model).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.functions.columns import correlation, effect_magnitude, mean_sd_text
from tidewater.operators import regression as reg
from tidewater.operators.adjust import bh_adjust
from tidewater.operators.ranking import global_rank
from tidewater.operators.reshape import prefixed_long
from tidewater.plans import panel
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

OUTCOMES = ["vo2peak", "hr_rest", "sbp", "dbp", "fmd", "pwv", "ldl", "hdl", "crp", "glucose", "insulin",
            "fat_mass", "lean_mass", "grip", "sit_to_stand", "walk6"]
GROUPS = ["usual_care", "moderate", "high_intensity"]
# Outcome domains used for false-discovery correction.
DOMAINS = {
    "fitness": ["vo2peak", "grip", "sit_to_stand", "walk6"],
    "vascular": ["hr_rest", "sbp", "dbp", "fmd", "pwv"],
    "metabolic": ["ldl", "hdl", "crp", "glucose", "insulin"],
    "body": ["fat_mass", "lean_mass"],
}
PARTS = {"pre": "{v}_pre", "post": "{v}_post", "delta": "delta_{v}"}


def domain_of(variable: Column) -> Column:
    expr = None
    for dom, names in DOMAINS.items():
        cond = variable.isin(names)
        expr = F.when(cond, dom) if expr is None else expr.when(cond, dom)
    return expr


def trial_long(scores: DataFrame) -> DataFrame:
    """(id, group, age_pre, vo2peak_pre, variable, pre, post, delta)."""
    s = scores.withColumn("_vo2_base", F.col("vo2peak_pre").cast("double"))
    return prefixed_long(s, ["id", "group", "age_pre", "_vo2_base"], OUTCOMES, PARTS)


def _trial(spark: SparkSession, base: str) -> DataFrame:
    return trial_long(read_table(spark, base, "trial_scores"))


def _sql_long(cols: str = "pre, post, delta") -> str:
    parts = []
    for v in OUTCOMES:
        parts.append(f"SELECT id, \"group\", age_pre, vo2peak_pre AS vo2_base, '{v}' AS variable, "
                     f"{v}_pre AS pre, {v}_post AS post, delta_{v} AS delta FROM trial_scores")
    return "WITH t AS (" + " UNION ALL ".join(parts) + ")\n"

# -------------------------------------------------------------- reshaping


def trial_long_form(spark: SparkSession, base: str) -> DataFrame:
    """The wide trial table as one row per participant, outcome and time point."""
    t = _trial(spark, base)
    pts = F.array(F.struct(F.lit("pre").alias("timepoint"), F.col("pre").alias("value")),
                  F.struct(F.lit("post").alias("timepoint"), F.col("post").alias("value")))
    return (t.select("id", "group", "variable", F.inline(pts)).where(F.col("value").isNotNull()))


TRIAL_LONG_FORM_SQL = _sql_long() + """
SELECT id, "group", variable, 'pre' AS timepoint, pre AS value FROM t WHERE pre IS NOT NULL
UNION ALL SELECT id, "group", variable, 'post', post FROM t WHERE post IS NOT NULL
"""


def trial_mean_ci(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome, group and time point (pre, post): n of present values,
    mean, SD, standard error and t-based 95% interval of the mean, with a
    'mean +/- SD' label to one decimal."""
    long = trial_long_form(spark, base)
    g = long.groupBy("variable", "group", "timepoint").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_s"))
    g = g.withColumn("sd", F.when(F.col("n") >= 2, F.col("_s"))).drop("_s")
    g = g.withColumn("se", F.col("sd") / F.sqrt("n"))
    g = g.withColumn("_half", dist.t_crit(0.975, F.when(F.col("n") >= 2, F.col("n") - 1)) * F.col("se"))
    return g.select("variable", "group", "timepoint", "n", "mean", "sd", "se",
                    (F.col("mean") - F.col("_half")).alias("ci_low"),
                    (F.col("mean") + F.col("_half")).alias("ci_high"),
                    mean_sd_text("mean", "sd").alias("mean_sd_label"))


TRIAL_MEAN_CI_MOMENTS_SQL = "WITH l AS (" + TRIAL_LONG_FORM_SQL + """)
SELECT variable, "group", timepoint, COUNT(*) AS n, AVG(value) AS mean,
       CASE WHEN COUNT(*) >= 2 THEN stddev_samp(value) END AS sd
FROM l GROUP BY 1, 2, 3
"""

# ----------------------------------------------------------- completeness


def completeness_table(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome and group: participants with pre, post and both measurements."""
    t = _trial(spark, base)
    both = F.col("pre").isNotNull() & F.col("post").isNotNull()
    g = t.groupBy("variable", "group").agg(
        F.count(F.lit(1)).alias("n_total"), F.count("pre").alias("n_pre"), F.count("post").alias("n_post"),
        F.count_if(both).alias("n_complete"))
    return g.select("variable", "group", "n_total", "n_pre", "n_post", "n_complete",
                    (F.col("n_total") - F.col("n_complete")).alias("n_missing"),
                    F.bround(100.0 * F.col("n_complete") / F.col("n_total"), 1).alias("pct_complete"))


COMPLETENESS_TABLE_SQL = _sql_long() + """
SELECT variable, "group", COUNT(*) AS n_total, COUNT(pre) AS n_pre, COUNT(post) AS n_post,
       COUNT(CASE WHEN pre IS NOT NULL AND post IS NOT NULL THEN 1 END) AS n_complete,
       COUNT(*) - COUNT(CASE WHEN pre IS NOT NULL AND post IS NOT NULL THEN 1 END) AS n_missing,
       round_even(100.0 * COUNT(CASE WHEN pre IS NOT NULL AND post IS NOT NULL THEN 1 END) / COUNT(*), 1)
         AS pct_complete
FROM t GROUP BY 1, 2
"""


def missing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Variables with missing values, most missing first."""
    s = read_table(spark, base, "trial_scores")
    cols = [c for c in s.columns if c != "id"]
    counts = s.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0).orderBy(F.col("n_missing").desc(), "column_name")


def complete_case_counts(spark: SparkSession, base: str) -> DataFrame:
    """Complete-case n per outcome, one column per group."""
    t = _trial(spark, base).where(F.col("pre").isNotNull() & F.col("post").isNotNull())
    per = t.groupBy("variable").pivot("group", GROUPS).agg(F.count(F.lit(1)))
    allv = spark.createDataFrame([(v,) for v in OUTCOMES], "variable string")
    out = allv.join(per, "variable", "left")
    return out.select("variable", *[F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias(g) for g in GROUPS])


COMPLETE_CASE_COUNTS_SQL = _sql_long() + "SELECT variable, " + ", ".join(
    f"COUNT(CASE WHEN \"group\" = '{g}' AND pre IS NOT NULL AND post IS NOT NULL THEN 1 END) AS {g}"
    for g in GROUPS) + " FROM t GROUP BY variable"

# ------------------------------------------------------- baseline summaries


def _text(mean, sd, n) -> Column:
    return F.when(n >= 2, mean_sd_text(mean, sd))


def baseline_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean +/- SD text per group for age and every baseline measure, with a
    one-way ANOVA p across the groups."""
    s = read_table(spark, base, "trial_scores")
    names = ["age_pre"] + [f"{v}_pre" for v in OUTCOMES]
    long = (s.select("group", *[F.col(c).cast("double") for c in names])
            .unpivot(["group"], names, "variable", "x").where(F.col("x").isNotNull()))
    cell = long.groupBy("variable", "group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_samp("x").alias("sd"),
        F.sum(F.col("x") * F.col("x")).alias("ss"))
    cell = cell.where(F.col("group").isin(GROUPS))
    text = cell.groupBy("variable").pivot("group", GROUPS).agg(F.first(_text(F.col("m"), F.col("sd"), F.col("n"))))
    # one-way ANOVA from the cell moments
    a = cell.groupBy("variable").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"), F.sum(F.col("n") * F.col("m")).alias("tot"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("bm"), F.sum("ss").alias("ss"))
    ssb = F.col("bm") - F.col("tot") * F.col("tot") / F.col("N")
    ssw = F.col("ss") - F.col("bm")
    a = a.select("variable", "k", "N", ssb.alias("ssb"), ssw.alias("ssw"))
    f = F.try_divide(F.col("ssb") * (F.col("N") - F.col("k")), F.col("ssw") * (F.col("k") - 1))
    ok = (F.col("k") == len(GROUPS)) & (F.col("ssw") > 1e-12 * (F.col("ssb") + F.col("ssw"))) & (F.col("N") > F.col("k"))
    a = a.select("variable", F.when(ok, dist.f_p_upper(f, F.col("k") - 1, F.col("N") - F.col("k"))).alias("p_anova"))
    allv = spark.createDataFrame([(v,) for v in names], "variable string")
    return (allv.join(text, "variable", "left").join(a, "variable", "left")
            .select("variable", *GROUPS, "p_anova"))


def percent_improved(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome and group, the percentage of participants whose change score is positive."""
    t = _trial(spark, base).where(F.col("delta").isNotNull())
    g = t.groupBy("variable", "group").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(F.col("delta") > 0).alias("_up"))
    return g.select("variable", "group", "n", F.bround(100.0 * F.col("_up") / F.col("n"), 1).alias("pct_improved"))


PERCENT_IMPROVED_SQL = _sql_long() + """
SELECT variable, "group", COUNT(*) AS n, round_even(100.0 * COUNT(CASE WHEN delta > 0 THEN 1 END) / COUNT(*), 1)
  AS pct_improved FROM t WHERE delta IS NOT NULL GROUP BY 1, 2
"""


def waterfall_rank(spark: SparkSession, base: str) -> DataFrame:
    """Participants ranked by change score within each outcome, largest first."""
    t = _trial(spark, base).where(F.col("delta").isNotNull()).select("variable", "id", "group", "delta")
    ranked = global_rank(t, [F.col("delta").desc(), F.col("id").asc()], ["variable"])
    return ranked.select("variable", "id", "group", "delta", F.col("rank").cast("int").alias("rank"))


WATERFALL_RANK_SQL = _sql_long() + """
SELECT variable, id, "group", delta,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY delta DESC, id) AS INTEGER) AS rank
FROM t WHERE delta IS NOT NULL
"""


def trial_group_description(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome and group: n and mean of pre, post and change, and SD of change."""
    t = _trial(spark, base).where(F.col("pre").isNotNull() & F.col("post").isNotNull())
    g = t.groupBy("variable", "group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pre").alias("mean_pre"), F.avg("post").alias("mean_post"),
        F.avg("delta").alias("mean_delta"), F.stddev_samp("delta").alias("_sd"), F.count("delta").alias("_nd"))
    return g.select("variable", "group", "n", "mean_pre", "mean_post", "mean_delta",
                    F.when(F.col("_nd") >= 2, F.col("_sd")).alias("sd_delta"))


TRIAL_GROUP_DESCRIPTION_SQL = _sql_long() + """
SELECT variable, "group", COUNT(*) AS n, AVG(pre) AS mean_pre, AVG(post) AS mean_post, AVG(delta) AS mean_delta,
       CASE WHEN COUNT(delta) >= 2 THEN stddev_samp(delta) END AS sd_delta
FROM t WHERE pre IS NOT NULL AND post IS NOT NULL GROUP BY 1, 2
"""

# ------------------------------------------------------------ group tests


def _status(t: DataFrame) -> DataFrame:
    return (t.where(F.col("pre").isNotNull())
            .withColumn("status", F.when(F.col("post").isNotNull(), "complete").otherwise("incomplete")))


def welch_t_by_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Baseline of completers versus dropouts per outcome and group."""
    t = _status(_trial(spark, base))
    comp = F.col("status") == "complete"
    g = t.groupBy("variable", "group").agg(
        F.count_if(comp).alias("n_complete"), F.count_if(~comp).alias("n_incomplete"),
        F.avg(F.when(comp, F.col("pre"))).alias("mean_complete"),
        F.avg(F.when(~comp, F.col("pre"))).alias("mean_incomplete"),
        F.var_samp(F.when(comp, F.col("pre"))).alias("v1"), F.var_samp(F.when(~comp, F.col("pre"))).alias("v2"))
    a = F.col("v1") / F.col("n_complete")
    b = F.col("v2") / F.col("n_incomplete")
    ok = (F.col("n_complete") >= 2) & (F.col("n_incomplete") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    tstat = F.when(ok, (F.col("mean_complete") - F.col("mean_incomplete")) / F.sqrt(a + b))
    dfw = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n_complete") - 1) + b * b / (F.col("n_incomplete") - 1)))
    g = g.select("variable", "group", "n_complete", "n_incomplete", "mean_complete", "mean_incomplete",
                 tstat.alias("t"), dfw.alias("df"))
    return g.withColumn("p_value", dist.t_p_two_sided("t", "df"))


def missing_bias_check(spark: SparkSession, base: str) -> DataFrame:
    """Baseline mean +/- SD of each outcome by completeness and group, as report text."""
    t = _status(_trial(spark, base))
    g = t.groupBy("variable", "group", "status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pre").alias("m"), F.stddev_samp("pre").alias("s"))
    return g.select("variable", "group", "status", "n", _text(F.col("m"), F.col("s"), F.col("n")).alias("summary"))


def domain_missing_bias(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome domain and group: are participants with both a pre and a
    post value of at least one outcome of the domain ('complete') different
    at baseline from those without ('missing')?  n and 'mean +/- SD' of
    baseline VO2peak and age per status, and Welch p-values of both
    comparisons (the same on both status rows of a domain and group).

    The indicator is a row-wise test over the domain's columns, so the
    wide table is read once and never reshaped to one row per outcome."""
    s = read_table(spark, base, "trial_scores")

    def any_complete(names: list[str]) -> Column:
        both = [F.col(f"{v}_pre").isNotNull() & F.col(f"{v}_post").isNotNull() for v in names]
        out = both[0]
        for b in both[1:]:
            out = out | b
        return out

    flags = [F.struct(F.lit(dom).alias("domain"), any_complete(names).alias("has"))
             for dom, names in DOMAINS.items()]
    t = s.select("id", "group", F.col("vo2peak_pre").cast("double").alias("vo2"),
                 F.col("age_pre").cast("double").alias("age"), F.inline(F.array(*flags)))
    t = t.withColumn("status", F.when(F.col("has"), "complete").otherwise("missing"))
    moments = [agg(c).alias(f"{c}_{name}") for c in ("vo2", "age")
               for agg, name in ((F.count, "n"), (F.avg, "m"), (F.var_samp, "v"))]
    g = t.groupBy("domain", "group", "status").agg(F.count(F.lit(1)).alias("n"), *moments)
    w = Window.partitionBy("domain", "group")  # at most two rows per window

    def welch_p(c: str) -> Column:
        comp, miss = F.col("status") == "complete", F.col("status") == "missing"

        def pick(stat: str, cond: Column) -> Column:
            return F.max(F.when(cond, F.col(f"{c}_{stat}"))).over(w)

        n1, n2 = pick("n", comp), pick("n", miss)
        v1, v2 = pick("v", comp), pick("v", miss)
        a, b = v1 / n1, v2 / n2
        ok = (n1 >= 2) & (n2 >= 2) & ((v1 > 0) | (v2 > 0))
        t_stat = F.when(ok, (pick("m", comp) - pick("m", miss)) / F.sqrt(a + b))
        dfw = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
        return dist.t_p_two_sided(t_stat, dfw)

    g = g.select("*", welch_p("vo2").alias("p_vo2"), welch_p("age").alias("p_age"))
    return g.select("domain", "group", "status", "n",
                    mean_sd_text("vo2_m", F.sqrt("vo2_v")).alias("vo2peak_mean_sd"),
                    mean_sd_text("age_m", F.sqrt("age_v")).alias("age_mean_sd"), "p_vo2", "p_age")


def change_correlation_tests(spark: SparkSession, base: str) -> DataFrame:
    """Per group, correlation of the VO2peak change with each other change."""
    s = read_table(spark, base, "trial_scores")
    others = [v for v in OUTCOMES if v != "vo2peak"]
    s = s.withColumn("dv", F.col("delta_vo2peak").cast("double"))
    t = prefixed_long(s, ["id", "group", "dv"], others, PARTS).where(F.col("delta").isNotNull() & F.col("dv").isNotNull())
    g = t.groupBy("variable", "group").agg(F.count(F.lit(1)).alias("n"), correlation("dv", "delta").alias("_r"),
                                           F.stddev_samp("dv").alias("_s1"), F.stddev_samp("delta").alias("_s2"))
    ok = (F.col("n") >= 3) & (F.col("_s1") > 0) & (F.col("_s2") > 0)
    r = F.when(ok, F.col("_r"))
    g = g.select("variable", "group", "n", r.alias("r"))
    tt = F.when(F.abs(F.col("r")) < 1, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    g = g.withColumn("t", tt)
    return g.withColumn("p_value", dist.t_p_two_sided("t", F.col("n") - 2))

# ------------------------------------------------------------------ models


def _treated(t: DataFrame, treated: str, control: str) -> DataFrame:
    return (t.where(F.col("group").isin(treated, control))
            .withColumn("treated", (F.col("group") == treated).cast("double")))


def ancova_rows(spark: SparkSession, base: str) -> DataFrame:
    t = _treated(_trial(spark, base), "high_intensity", "usual_care")
    return t.where(F.col("pre").isNotNull() & F.col("post").isNotNull())


def _ancova_xs() -> dict[str, Column]:
    return {"intercept": F.lit(1.0), "treated": F.col("treated"), "pre": F.col("pre")}


def ancova_fit(rows: DataFrame) -> DataFrame:
    return reg.ols(rows, ["variable"], F.col("post"), _ancova_xs())


def trial_effects_report(spark: SparkSession, base: str) -> DataFrame:
    """ANCOVA post ~ treated + pre per outcome (high intensity vs usual
    care), BH-adjusted within domain, with Cohen's d on the SD of change."""
    rows = ancova_rows(spark, base)
    fit = ancova_fit(rows)
    eff = reg.term_rows(fit, ["variable"], "treated")
    ok = F.col("n") >= 4
    eff = eff.select("variable", "n",
                     *[F.when(ok, F.col(c)).alias(c) for c in ("estimate", "std_error", "p_value",
                                                               "conf_low", "conf_high")],
                     F.when(ok, F.col("df_resid")).alias("df"))
    sd = rows.groupBy("variable").agg(F.stddev_samp("delta").alias("sd_delta"))
    out = eff.join(sd, "variable", "left").withColumn("domain", domain_of(F.col("variable")))
    out = bh_adjust(out, ["domain"], "p_value", "p_bh", tie=["variable"])
    good = F.col("sd_delta") > 0
    out = out.select(
        "variable", "domain", "n", "estimate", "std_error", "df", "p_value", "conf_low", "conf_high", "p_bh",
        "sd_delta", F.when(good, F.col("estimate") / F.col("sd_delta")).alias("d"),
        F.when(good, F.col("conf_low") / F.col("sd_delta")).alias("d_low"),
        F.when(good, F.col("conf_high") / F.col("sd_delta")).alias("d_high"))
    return out.withColumn("magnitude", effect_magnitude(F.col("d")))


def ancova_qq_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Normal QQ table of the ANCOVA residuals per outcome."""
    rows = ancova_rows(spark, base)
    fit = ancova_fit(rows).select("variable", "beta", "n")
    j = rows.join(F.broadcast(fit), "variable")  # one fit row per outcome
    j = j.select("variable", "id", (F.col("post") - reg.fitted_value(_ancova_xs())).alias("residual"), "n",
                 F.col("beta")[0].isNotNull().alias("_ok"))
    j = j.where("_ok").drop("_ok")
    j = global_rank(j, [F.col("residual").asc(), F.col("id").asc()], ["variable"], rank_col="i")
    j = j.withColumn("i", F.col("i").cast("int"))
    a = F.when(F.col("n") <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    prob = (F.col("i") - a) / (F.col("n") + 1 - 2 * a)
    return j.select("variable", "id", "residual", "i", dist.normal_q(prob).alias("theoretical"))


CHANGE_MODELS = {"unadjusted": None, "age": "age_pre", "baseline_vo2": "_vo2_base"}


def change_score_models(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome the high-intensity vs moderate difference in change:
    unadjusted, adjusted for age, adjusted for baseline VO2peak.  The three
    designs share one aggregate: each row is repeated once per model with
    its covariate (0 for the unadjusted model, a column the solver drops)."""
    t = _treated(_trial(spark, base), "high_intensity", "moderate").where(F.col("delta").isNotNull())
    models = F.array(*[F.struct(F.lit(m).alias("model"),
                                (F.col(c).cast("double") if c else F.lit(0.0)).alias("cov"))
                       for m, c in CHANGE_MODELS.items()])
    t = t.select("variable", "treated", "delta", F.inline(models))
    fit = reg.ols(t, ["variable", "model"], F.col("delta"),
                  {"intercept": F.lit(1.0), "treated": F.col("treated"), "cov": F.col("cov")})
    eff = reg.term_rows(fit, ["variable", "model"], "treated")
    ok = F.col("df_resid") >= 1
    return eff.select("variable", "model", "n",
                      *[F.when(ok, F.col(c)).alias(c) for c in ("estimate", "std_error")],
                      F.when(ok, F.col("df_resid")).alias("df"),
                      *[F.when(ok, F.col(c)).alias(c) for c in ("p_value", "conf_low", "conf_high")])


def bh_adjust_results(results: DataFrame) -> DataFrame:
    out = results.withColumn("domain", domain_of(F.col("variable")))
    out = bh_adjust(out, ["domain", "model"], "p_value", "p_bh", tie=["variable"])
    return out.select("variable", "model", "p_value", "p_bh")


def bh_adjust_change_models(spark: SparkSession, base: str) -> DataFrame:
    """BH-adjusted p of the change-score models within (domain, model)."""
    return bh_adjust_results(change_score_models(spark, base))


def effect_size_ci_approx(spark: SparkSession, base: str) -> DataFrame:
    """Cohen's d of the change score per outcome with its approximate 95% interval from group sizes."""
    t = _treated(_trial(spark, base), "high_intensity", "moderate").where(F.col("delta").isNotNull())
    one = F.col("treated") == 1
    g = t.groupBy("variable").agg(
        F.count_if(one).alias("n1"), F.count_if(~one).alias("n2"),
        F.avg(F.when(one, F.col("delta"))).alias("m1"), F.avg(F.when(~one, F.col("delta"))).alias("m2"),
        F.stddev_samp("delta").alias("sd"))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("sd") > 0)
    d = F.when(ok, (F.col("m1") - F.col("m2")) / F.col("sd"))
    g = g.select("variable", "n1", "n2", d.alias("d"))
    half = 1.96 * F.sqrt(F.try_divide(F.lit(1), "n1") + F.try_divide(F.lit(1), "n2") + F.col("d") * F.col("d") / (2 * (F.col("n1") + F.col("n2"))))
    return g.select("variable", "n1", "n2", "d", (F.col("d") - half).alias("d_low"), (F.col("d") + half).alias("d_high"))


EFFECT_SIZE_CI_APPROX_SQL = _sql_long() + """
, g AS (SELECT variable, COUNT(CASE WHEN "group" = 'high_intensity' THEN 1 END) AS n1,
               COUNT(CASE WHEN "group" = 'moderate' THEN 1 END) AS n2,
               AVG(CASE WHEN "group" = 'high_intensity' THEN delta END) AS m1,
               AVG(CASE WHEN "group" = 'moderate' THEN delta END) AS m2, stddev_samp(delta) AS sd
        FROM t WHERE delta IS NOT NULL AND "group" IN ('high_intensity', 'moderate') GROUP BY variable),
e AS (SELECT variable, n1, n2, CASE WHEN n1 > 0 AND n2 > 0 AND sd > 0 THEN (m1 - m2) / sd END AS d FROM g)
SELECT variable, n1, n2, d, d - 1.96 * sqrt(1.0 / n1 + 1.0 / n2 + d * d / (2 * (n1 + n2))) AS d_low,
       d + 1.96 * sqrt(1.0 / n1 + 1.0 / n2 + d * d / (2 * (n1 + n2))) AS d_high FROM e
"""

# ------------------------------------------------------------------ export

STUDY_RESULTS = {
    "trial_effects_report": trial_effects_report,
    "change_score_models": change_score_models,
    "completeness_table": completeness_table,
    "trial_group_description": trial_group_description,
    "baseline_table": baseline_table,
    "welch_t_by_completeness": welch_t_by_completeness,
    "change_correlation_tests": change_correlation_tests,
    "panel_descriptive_table": panel.panel_descriptive_table,
    "panel_mixed_model": panel.panel_mixed_model,
    "panel_time_contrasts": panel.panel_time_contrasts,
    "panel_regression_grid": panel.panel_regression_grid,
}


def export_results(spark: SparkSession, base: str, out: str, results=None) -> DataFrame:
    """Write each study result table as its own Parquet folder under
    ``out`` and return (table_name, path, n_rows) of what was written."""
    results = results or STUDY_RESULTS
    rows = []
    for name, job in results.items():
        path = f"{out.rstrip('/')}/{name}"
        job(spark, base).write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")


def result_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the result tables of both studies, the trial and the repeated
    tests, into a fresh folder of the session's
    work area."""
    return export_results(spark, base, work_dir(spark, "study_results"))

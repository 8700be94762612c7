"""Longitudinal test panel: wide sheet -> long panel -> changes, summaries
and models.

The sheet has one row per participant and round with one column per test.
The panel is long (id, round, test, value).  All per-test work is one
grouped pass over the long form instead of a loop over tests; models
reduce to summed statistics per test (``operators.regression``,
``operators.mixed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.functions.columns import recode, round_by_digits
from tidewater.operators import regression as reg
from tidewater.operators.mixed import two_factor_mixed
from tidewater.operators.dedup import all_columns_order, first_per_key
from tidewater.sources.tables import read_table

# Test columns of the sheet, in sheet order.
TESTS = ["sprint10", "sprint30", "cmj", "relabd", "reladd", "cod", "yyir", "totforce", "relforce",
         "relpwr", "totpwr", "meanhams", "meanadd", "meanabd", "relhams", "ir", "erot", "relir", "reler"]
CARRIED = ["site", "time", "sex", "group", "sport", "ageg", "phv"]
ROUNDS = ["round1", "round2", "round3"]
GROUPS = ["control", "strength", "plyo", "combined"]


def _long(sheet: DataFrame, offsets: DataFrame | None) -> DataFrame:
    base = sheet.select("id", F.col("FP2").alias("site"), "time", "sex", "group", "sport", "ageg",
                        F.col("phv").cast("double").alias("phv"), *TESTS)
    long = base.unpivot(["id", *CARRIED], TESTS, "test", "value")
    long = long.withColumn("value", F.col("value").cast("double"))
    if offsets is not None:
        off = offsets.select("site", "sport", "time", "test", F.col("offset").cast("double").alias("_off"))
        long = (long.join(F.broadcast(off), ["site", "sport", "time", "test"], "left")
                .withColumn("value", F.col("value") + F.coalesce("_off", F.lit(0.0))).drop("_off"))
    return long


def _marked(sheet: DataFrame, offsets: DataFrame | None) -> DataFrame:
    """Long rows with the reason each would be dropped (null = kept)."""
    long = _long(sheet, offsets)
    w_pair = Window.partitionBy("id", "test")
    w_key = Window.partitionBy("id", "test", "time").orderBy(
        F.col("value").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in CARRIED if c != "time"])
    present = long.where(F.col("value").isNotNull())
    marked = present.select(
        "*", F.size(F.collect_set("time").over(w_pair)).alias("_rounds"),
        F.row_number().over(w_key).alias("_rn"))
    reason = (F.when(F.col("_rn") > 1, "duplicate_key")
              .when(F.col("_rounds") < 2, "fewer_than_two_rounds"))
    return marked.withColumn("drop_reason", reason).drop("_rn", "_rounds")


def panel_of(sheet: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """The long panel: one value per (id, round, test), null values dropped,
    repeated keys reduced to the smallest value, pairs with fewer than two
    rounds removed.  ``offsets`` (site, sport, time, test, offset) are added
    to values first."""
    return (_marked(sheet, offsets).where(F.col("drop_reason").isNull())
            .select("id", *CARRIED, "test", "value")
            .select("id", "site", "time", "sex", "group", "sport", "ageg", "phv", "test", "value"))


def panel_drops(sheet: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Rows left out of the panel, counted by reason."""
    long = _long(sheet, offsets)
    nulls = long.where(F.col("value").isNull()).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("null_value").alias("reason"), "n_rows")
    rest = (_marked(sheet, offsets).where(F.col("drop_reason").isNotNull())
            .groupBy(F.col("drop_reason").alias("reason")).agg(F.count(F.lit(1)).alias("n_rows")))
    return nulls.unionByName(rest)


def write_panel(sheet: DataFrame, out: str, offsets: DataFrame | None = None) -> DataFrame:
    """Write the panel and the drop report; return the written panel."""
    panel_of(sheet, offsets).write.mode("overwrite").parquet(f"{out}/panel")
    panel_drops(sheet, offsets).write.mode("overwrite").parquet(f"{out}/panel_drops")
    return sheet.sparkSession.read.parquet(f"{out}/panel")


def panel_build(spark: SparkSession, base: str) -> DataFrame:
    """The long test panel of the wide sheet (see ``panel_of``)."""
    return panel_of(read_table(spark, base, "test_sheet"))


PANEL_SQL = """
WITH l AS (
  UNPIVOT (SELECT id, FP2 AS site, time, sex, "group", sport, ageg, CAST(phv AS DOUBLE) AS phv,
                  """ + ", ".join(TESTS) + """ FROM test_sheet)
  ON """ + ", ".join(TESTS) + """ INTO NAME test VALUE value),
d AS (SELECT *, row_number() OVER (PARTITION BY id, test, time ORDER BY value, site, sex, "group", sport, ageg, phv) AS rn
      FROM l WHERE value IS NOT NULL),
r AS (SELECT id, test, COUNT(DISTINCT time) AS nr FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT d.id, site, time, sex, "group", sport, ageg, phv, d.test, value
FROM d JOIN r ON d.id = r.id AND d.test = r.test WHERE rn = 1 AND nr >= 2
"""


def _over_panel(select: str) -> str:
    return "WITH panel AS (" + PANEL_SQL + ")\n" + select


def panel_descriptives(spark: SparkSession, base: str) -> DataFrame:
    """Mean, SD and n per test, group and round of the panel, rounded half to even to 2 places."""
    p = panel_build(spark, base)
    g = p.groupBy("test", "group", "time").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                                F.stddev_samp("value").alias("s"))
    return g.select("test", "group", "time", "n", F.bround("m", 2).alias("mean"),
                    F.bround(F.when(F.col("n") > 1, F.col("s")), 2).alias("sd"))


PANEL_DESCRIPTIVES_SQL = _over_panel("""
SELECT test, "group", time, COUNT(*) AS n, round_even(AVG(value), 2) AS mean,
       round_even(CASE WHEN COUNT(*) > 1 THEN stddev_samp(value) END, 2) AS sd
FROM panel GROUP BY 1, 2, 3
""")


def panel_descriptive_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean, SD and n per test, group and round of the panel, rounded half
    to even and ordered by test (sheet order), group and round for the report.
    A test has the decimal places that show three digits of its largest mean,
    and no more than the two that are recorded."""
    p = panel_build(spark, base)
    g = p.groupBy("test", "group", "time").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                                F.stddev_samp("value").alias("s"))
    largest = F.max(F.abs("m")).over(Window.partitionBy("test"))  # a few rows per test
    g = g.withColumn("digits", F.when(largest >= 100, 0).when(largest >= 10, 1).otherwise(2))
    choices = (0, 1, 2)
    out = g.select("test", "group", "time", "n", round_by_digits("m", "digits", choices).alias("mean"),
                   round_by_digits(F.when(F.col("n") > 1, F.col("s")), "digits", choices).alias("sd"),
                   F.col("digits").cast("int").alias("digits"))
    test_rank = recode("test", {t: i for i, t in enumerate(TESTS)})
    group_rank = recode("group", {gr: i for i, gr in enumerate(GROUPS)}, default=len(GROUPS))
    return out.orderBy(test_rank.asc_nulls_last(), "test", group_rank, "group", "time")


def _round_no(c: str = "time") -> Column:
    return F.regexp_extract(F.col(c), r"^round(\d+)$", 1).cast("int")


def panel_round_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change from the previous round, only where that round is adjacent."""
    p = panel_build(spark, base).withColumn("k", _round_no())
    w = Window.partitionBy("id", "test").orderBy("k")
    prev_v, prev_k = F.lag("value").over(w), F.lag("k").over(w)
    j = p.select("id", "test", "time", "value", "k", prev_v.alias("pv"), prev_k.alias("pk"))
    j = j.where(F.col("pk") == F.col("k") - 1)
    change = F.col("value") - F.col("pv")
    return j.select("id", "test", "time", "value", change.alias("change"),
                    F.when(F.col("pv") != 0, 100.0 * change / F.col("pv")).alias("pct_change"))


PANEL_ROUND_CHANGES_SQL = _over_panel("""
, k AS (SELECT *, CAST(regexp_extract(time, '^round(\\d+)$', 1) AS INTEGER) AS k FROM panel)
SELECT a.id, a.test, a.time, a.value, a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS pct_change
FROM k a JOIN k b ON a.id = b.id AND a.test = b.test AND b.k = a.k - 1
""")


def first_last_of(panel: DataFrame, first: str = "round1", last: str = "round3") -> DataFrame:
    g = panel.groupBy("id", "test").agg(
        F.max(F.when(F.col("time") == first, F.col("value"))).alias("baseline"),
        F.max(F.when(F.col("time") == last, F.col("value"))).alias("final"),
        F.max(F.when(F.col("time") == first, F.col("group"))).alias("group"),
        F.max(F.when(F.col("time") == first, F.col("sex"))).alias("sex"),
        F.count_if(F.col("time") == first).alias("_f"), F.count_if(F.col("time") == last).alias("_l"))
    g = g.where((F.col("_f") > 0) & (F.col("_l") > 0))
    change = F.col("final") - F.col("baseline")
    return g.select("id", "test", "group", "sex", "baseline", "final", change.alias("change"),
                    F.when(F.col("baseline") != 0, 100.0 * change / F.col("baseline")).alias("pct_change"))


def panel_first_last_change(spark: SparkSession, base: str) -> DataFrame:
    """Change from round 1 to round 3 per participant and test, absolute and percent."""
    return first_last_of(panel_build(spark, base))


PANEL_FIRST_LAST_CHANGE_SQL = _over_panel("""
SELECT a.id, a.test, a."group", a.sex, a.value AS baseline, b.value AS final, b.value - a.value AS change,
       CASE WHEN a.value <> 0 THEN 100.0 * (b.value - a.value) / a.value END AS pct_change
FROM panel a JOIN panel b ON a.id = b.id AND a.test = b.test AND a.time = 'round1' AND b.time = 'round3'
""")


def baseline_attached_of(panel: DataFrame, baseline_round: str = "round1") -> DataFrame:
    """Every panel row with the participant's value of the same test in
    ``baseline_round`` (null when that round is missing), the change from
    it, and the participant's maturity offset (phv) of that round.

    Both lookups are windows over (id, test), the partitioning the panel
    build already has, so they add no shuffle."""
    pair = Window.partitionBy("id", "test")
    base_row = F.col("time") == baseline_round
    out = panel.select(
        "*", F.max(F.when(base_row, F.col("value"))).over(pair).alias("baseline_value"),
        F.max(F.when(base_row, F.col("phv"))).over(pair).alias("phv_base"))
    change = F.col("value") - F.col("baseline_value")
    return out.select(
        "id", "test", "time", "site", "sex", "group", "ageg", "value", "baseline_value",
        change.alias("change_from_baseline"),
        F.when(F.col("baseline_value") != 0, 100.0 * change / F.col("baseline_value")).alias("pct_from_baseline"),
        "phv_base")


def panel_baseline_attached(spark: SparkSession, base: str) -> DataFrame:
    """Every panel row with its round-1 value and the change from it (see ``baseline_attached_of``)."""
    return baseline_attached_of(panel_build(spark, base))


PANEL_BASELINE_ATTACHED_SQL = _over_panel("""
SELECT p.id, p.test, p.time, p.site, p.sex, p."group", p.ageg, p.value, b.value AS baseline_value,
       p.value - b.value AS change_from_baseline,
       CASE WHEN b.value <> 0 THEN 100.0 * (p.value - b.value) / b.value END AS pct_from_baseline,
       b.phv AS phv_base
FROM panel p LEFT JOIN panel b ON b.id = p.id AND b.test = p.test AND b.time = 'round1'
""")


def participant_maturity(spark: SparkSession, base: str) -> DataFrame:
    """Per participant and round: age, years from peak height velocity
    (phv) and the age at peak height velocity (age - phv).  Repeated sheet
    rows of a round keep one row: the smallest age, then phv."""
    sheet = read_table(spark, base, "test_sheet").select(
        "id", "time", "sex", "group", F.col("age").cast("double").alias("age"),
        F.col("phv").cast("double").alias("phv"))
    one = first_per_key(sheet, ["id", "time"], all_columns_order(sheet, exclude=("id", "time", "sex", "group"))
                        + [F.col("sex").asc_nulls_last(), F.col("group").asc_nulls_last()])
    return one.select("id", "time", "sex", "group", "age", "phv", (F.col("age") - F.col("phv")).alias("aphv"))


PARTICIPANT_MATURITY_SQL = """
SELECT id, time, sex, "group", age, phv, age - phv AS aphv FROM (
  SELECT id, time, sex, "group", CAST(age AS DOUBLE) AS age, CAST(phv AS DOUBLE) AS phv,
         row_number() OVER (PARTITION BY id, time ORDER BY CAST(age AS DOUBLE) NULLS LAST,
                            CAST(phv AS DOUBLE) NULLS LAST, sex NULLS LAST, "group" NULLS LAST) AS rn
  FROM test_sheet) t
WHERE rn = 1
"""


def panel_mean_ci(spark: SparkSession, base: str) -> DataFrame:
    """Mean with a t-based 95% confidence interval per test, group and round."""
    p = panel_build(spark, base)
    g = p.groupBy("test", "group", "time").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                                F.stddev_samp("value").alias("_s"))
    sd = F.when(F.col("n") >= 2, F.col("_s"))
    g = g.select("test", "group", "time", "n", "mean", sd.alias("sd"))
    g = g.withColumn("se", F.col("sd") / F.sqrt("n"))
    tq = dist.t_crit(0.975, F.when(F.col("n") >= 2, F.col("n") - 1))
    g = g.withColumn("_tq", tq)
    return g.select("test", "group", "time", "n", "mean", "sd", "se",
                    (F.col("mean") - F.col("_tq") * F.col("se")).alias("ci_low"),
                    (F.col("mean") + F.col("_tq") * F.col("se")).alias("ci_high"))


def _levels(df: DataFrame, c: str) -> list[str]:
    # the distinct levels of a factor: a handful of values
    return sorted(r[0] for r in df.select(c).distinct().collect() if r[0] is not None)


def _mixed_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, list[str], list[str]]:
    """Panel rows with a group, and the rounds and groups that occur."""
    p = panel_build(spark, base).where(F.col("group").isNotNull())
    return p, _levels(p, "time"), _levels(p, "group")


def panel_mixed_model(spark: SparkSession, base: str) -> DataFrame:
    """Per test: value ~ round * group + (1 | id), REML, Wald limits."""
    p, rounds, groups = _mixed_inputs(spark, base)
    reference = ("round1" if "round1" in rounds or not rounds else rounds[0],
                 "control" if "control" in groups or not groups else groups[0])
    m = two_factor_mixed(p, "test", "id", "time", "group", "value", rounds, groups, [reference])
    return m.select(F.col("fit_group").alias("test"), "term", "estimate", "std_error",
                    (F.col("estimate") - 1.959964 * F.col("std_error")).alias("conf_low"),
                    (F.col("estimate") + 1.959964 * F.col("std_error")).alias("conf_high"),
                    "n_obs", "n_ids", "sigma_id", "sigma_resid")


def panel_mixed_model_references(spark: SparkSession, base: str,
                                 time_refs: Sequence[str] = ("round1", "round2")) -> DataFrame:
    """The effects of the mixed model seen from each of ``time_refs`` and from
    every group: how a group develops, and how groups differ at that round.

    Every reference restates one fit per test.  Terms that need a round and
    group without data are absent."""
    p, rounds, groups = _mixed_inputs(spark, base)
    m = two_factor_mixed(p, "test", "id", "time", "group", "value", rounds, groups,
                         [(t, g) for t in time_refs for g in groups])
    return m.select(F.col("fit_group").alias("test"), F.col("ref_a").alias("time_ref"), F.col("ref_b").alias("group_ref"),
                    "term", "estimate", "std_error", F.try_divide("estimate", "std_error").alias("t_value"),
                    (F.col("estimate") - 1.959964 * F.col("std_error")).alias("conf_low"),
                    (F.col("estimate") + 1.959964 * F.col("std_error")).alias("conf_high"))


def panel_time_contrasts(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise round contrasts of the fitted cell means within each group,
    Tukey-adjusted within the group."""
    p, rounds, groups = _mixed_inputs(spark, base)
    m = two_factor_mixed(p, "test", "id", "time", "group", "value", rounds, groups, contrasts=True)
    return m.select(F.col("fit_group").alias("test"), F.col("level").alias("group"),
                    F.col("term").alias("contrast"), "estimate", "std_error", "df", "p_value", "p_adj")


def change_interaction_regression(spark: SparkSession, base: str) -> DataFrame:
    """Per test: change ~ baseline * sex (reference: alphabetically first sex)."""
    fl = panel_first_last_change(spark, base).where(F.col("sex").isNotNull())
    ref = fl.groupBy("test").agg(F.min("sex").alias("_ref"))
    fl = fl.join(F.broadcast(ref), "test")  # one row per test
    other = (F.col("sex") != F.col("_ref")).cast("double")
    xs = {"intercept": F.lit(1.0), "baseline": F.col("baseline"), "sex": other,
          "baseline:sex": F.col("baseline") * other}
    fit = reg.ols(fl, ["test"], F.col("change"), xs)
    ok = F.col("n") >= 5
    return fit.select(
        "test", "n", F.when(ok, F.col("r_squared")).alias("r_squared"),
        F.when(ok, F.col("f_stat")).alias("f_stat"), F.when(ok, F.lit(3)).alias("df1"),
        F.when(ok, (F.col("n") - 4).cast("int")).alias("df2"),
        F.when(ok, F.col("p_model")).alias("p_value"),
        F.when(ok, F.col("beta")[3]).alias("slope_interaction"))


# Model grid: formula name -> design terms over panel first-to-last rows.
GRID_FORMULAS = {
    "change ~ 1": ["intercept"],
    "change ~ baseline": ["intercept", "baseline"],
    "change ~ baseline + phv": ["intercept", "baseline", "phv"],
    "change ~ baseline + phv + baseline:phv": ["intercept", "baseline", "phv", "baseline:phv"],
}


def panel_regression_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every test's change score by each formula, for all participants and
    per sex: fit statistics and per-term estimates, one row per term.

    One aggregate per formula covers all tests and subsets at once."""
    p = panel_build(spark, base)
    fl = first_last_of(p)
    phv = p.where(F.col("time") == "round1").groupBy("id").agg(F.avg("phv").alias("phv"))
    fl = fl.join(phv, "id", "left")
    subsets = fl.withColumn("subset", F.explode(F.array(F.lit("all"), F.col("sex"))))
    subsets = subsets.where(F.col("subset").isNotNull())
    cols = {"intercept": F.lit(1.0), "baseline": F.col("baseline"), "phv": F.col("phv"),
            "baseline:phv": F.col("baseline") * F.col("phv")}
    out = None
    for name, terms in GRID_FORMULAS.items():
        fit = reg.ols(subsets, ["test", "subset"], F.col("change"), {t: cols[t] for t in terms})
        rows = fit.select(
            "test", "subset", F.lit(name).alias("formula"), "n", "r_squared",
            (F.col("n") * F.log(F.col("rss") / F.col("n")) + F.col("n") * (1 + F.log(F.lit(2 * 3.141592653589793)))
             + 2 * (F.col("k") + 1)).alias("aic"),
            "f_stat", "df1", "df2", "p_model",
            F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("beta").alias("estimate"),
                                  F.col("p_value").alias("p_term"))))
        out = rows if out is None else out.unionByName(rows)
    return out


def panel_wide_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per participant with baseline, absolute and percent change of
    every test (pivot over the known test list; no value scan needed)."""
    fl = panel_first_last_change(spark, base)
    g = fl.groupBy("id").pivot("test", TESTS).agg(
        F.first("baseline").alias("value"), F.first("change").alias("abs"), F.first("pct_change").alias("pct"))
    who = fl.groupBy("id").agg(F.min("group").alias("group"), F.min("sex").alias("sex"))
    g = g.join(who, "id")
    cols = [F.col(f"{t}_{m}").alias(f"{m}_{t}") for t in TESTS for m in ("value", "abs", "pct")]
    return g.select("id", "group", "sex", *cols)

"""The risk that recent orders get a low rating, learnt from earlier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import regression as reg
from tidewater.operators.ranking import global_rank
from tidewater.plans.commerce import order_fact_build
from tidewater.session import checkpointed

HELD_OUT_MONTHS = 6
SMALLEST = 1e-15


def risk_scores_of(fact: DataFrame, held_out_months: int = HELD_OUT_MONTHS) -> DataFrame:
    """Predicted probability of a low rating for the orders of the last months.

    The model (days of delay, their square and order value) is fitted on the
    orders of all earlier months, so no rating of a scored order has a part in
    its score.  Orders without value are left out.  ``p_low`` is null if the
    earlier orders give no estimate."""
    days = F.col("delay_days").cast("double")
    rows = checkpointed(fact.where("total_order_value is not null").select(
        "order_id", "order_month", "low_rating_flag", F.lit(1.0).alias("one"), days.alias("days"), (days * days).alias("days_squared"),
        F.col("total_order_value").cast("double").alias("value")))
    terms = ["one", "days", "days_squared", "value"]
    recent = F.col("order_month") > F.add_months(F.lit(rows.agg(F.max("order_month")).first()[0]), -held_out_months)
    fit = reg.logistic_fit(rows.where(~recent).dropna(subset=terms), "low_rating_flag", terms)
    score = F.lit(None)
    if fit["beta"] is not None:
        score = 1 / (1 + F.exp(-sum(F.col(t) * float(b) for t, b in zip(terms, fit["beta"]))))
    return rows.where(recent).select("order_id", "order_month", "low_rating_flag", score.cast("double").alias("p_low"))


def low_rating_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Risk of a low rating for every order of the last six months."""
    return risk_scores_of(order_fact_build(spark, base))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """One row: scored ``orders``, area under the ROC curve (``auc``, null with
    one class only) and ``log_loss``.

    The area is the share of pairs of a low-rated and another order in which
    the low-rated one has the higher score, equal scores counting half.  It
    follows from counts per score and the other orders below each score."""
    y, p = F.col("low_rating_flag"), F.col("p_low")
    loss = -(y * F.log(F.greatest(p, F.lit(SMALLEST))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(SMALLEST))))
    counts = scores.where("p_low is not null").groupBy("p_low").agg(
        F.sum(y).alias("low"), F.sum(1 - y).alias("other"), F.sum(loss).alias("loss"))
    ranked = global_rank(counts, [p.asc()], value="other")
    won = F.sum(F.col("low") * (F.col("running_other") - F.col("other") / 2))
    orders = F.sum(F.col("low") + F.col("other"))
    return ranked.agg(F.coalesce(orders, F.lit(0)).alias("orders"), F.try_divide(won, F.sum("low").cast("double") * F.sum("other")).alias("auc"),
                      (F.sum("loss") / orders).alias("log_loss"))


def risk_tenths(scores: DataFrame) -> DataFrame:
    """Predicted and observed rate of low ratings per tenth of the scored
    orders, lowest risk first."""
    scored = scores.where("p_low is not null")
    ranked = global_rank(scored, [F.col("p_low").asc(), F.col("order_id").asc()])
    size = scored.agg(F.count(F.lit(1)).alias("size"))
    tenth = (F.floor((F.col("rank") - 1) * 10 / F.col("size")) + 1).cast("int")
    return ranked.crossJoin(F.broadcast(size)).groupBy(tenth.alias("risk_tenth")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("p_low").alias("predicted_rate"), F.avg("low_rating_flag").alias("observed_rate"))


def low_rating_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """How well the risk scores work: predicted against observed rate per tenth
    of risk, with the area under the ROC curve and the log loss of all scored
    orders on every row."""
    scores = checkpointed(low_rating_risk_scores(spark, base))
    overall = ranking_quality(scores).select("auc", "log_loss")
    return risk_tenths(scores).crossJoin(F.broadcast(overall))

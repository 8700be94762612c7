"""What customers are worth: repeat purchases by cohort and value per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.commerce import ORDER_FACT_SQL, order_fact_build
from tidewater.sources.tables import read_table


def orders_of_people(fact: DataFrame, buyers: DataFrame) -> DataFrame:
    """Fact orders with the person behind their customer_id; orders without a
    buyer are left out."""
    people = buyers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    return fact.select("customer_id", "order_purchase_timestamp", "order_month", "total_order_value").join(people, "customer_id")


def cohort_value_of(orders: DataFrame) -> DataFrame:
    """Repurchase rate and value so far of each cohort (people by the month of
    their first order) in every month up to the last purchase of anyone.

    Orders are summed per person and month first, so that a person with very
    many orders is a few rows when their first month is looked up."""
    value = F.coalesce(F.sum("total_order_value"), F.lit(0)).cast("decimal(38,2)")
    months = orders.groupBy("customer_unique_id", "order_month").agg(value.alias("value"))
    first = F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    months = months.withColumn("cohort_month", first)
    month_no = F.months_between("order_month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("value").cast("decimal(38,2)").alias("revenue"),
        F.max("order_month").alias("month")).where("month_no is not null")
    # From here on one row per cohort and month at most, so that one task can
    # hold them all.  Windows read them once; a join of this table with parts of
    # itself would sum up the orders again for each part.
    so_far = Window.partitionBy("cohort_month").orderBy("month_no")
    last_no = F.months_between(F.max("month").over(Window.partitionBy()), "cohort_month").cast("int")
    spans = active.select(
        "*", F.first("active_customers").over(so_far).alias("customers"), F.sum("revenue").over(so_far).alias("value"),
        F.coalesce(F.lead("month_no").over(so_far) - 1, last_no).alias("until"))
    # A month with orders stands for the months without orders that follow it, too.
    rows = spans.withColumn("no", F.explode(F.sequence("month_no", "until")))
    here = F.col("no") == F.col("month_no")
    rows = rows.select("cohort_month", F.col("no").alias("month_no"), "customers",
                       F.when(here, F.col("active_customers")).otherwise(0).alias("active_customers"),
                       F.when(here, F.col("revenue")).otherwise(0).cast("decimal(38,2)").alias("revenue"), "value")
    return rows.select("cohort_month", "month_no", "customers", "active_customers",
                       (F.col("active_customers") / F.col("customers")).alias("repurchase_rate"), "revenue",
                       (F.col("value").cast("double") / F.col("customers")).alias("value_per_customer"))


def cohort_repurchase_value(spark: SparkSession, base: str) -> DataFrame:
    """Which share of each cohort buys again in each later month, and what the
    cohort has spent per person by then."""
    return cohort_value_of(orders_of_people(order_fact_build(spark, base), read_table(spark, base, "buyers")))


def lifetime_value_of(orders: DataFrame, latest: DataFrame, first_days: int = 365) -> DataFrame:
    """Value per person so far and in the first ``first_days`` days after their
    own first order.  ``latest`` is one row with the end of the observed time."""
    day = F.to_date("order_purchase_timestamp").alias("day")
    # One row per person and day, so that nobody's orders fill a task.
    days = orders.groupBy("customer_unique_id", day).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_order_value"), F.lit(0)).alias("value"),
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last"))
    age = F.date_diff("day", F.min("day").over(Window.partitionBy("customer_unique_id")))
    people = days.withColumn("age", age).groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"), F.min("first").alias("first_order"), F.max("last").alias("last_order"),
        F.sum("value").cast("decimal(38,2)").alias("lifetime_value"), F.max("age").alias("span"),
        F.sum(F.when(F.col("age") <= first_days, F.col("value"))).cast("decimal(38,2)").alias("first_year_value"))
    return people.crossJoin(F.broadcast(latest)).select(
        "customer_unique_id", "orders", "first_order", "last_order", "lifetime_value",
        (F.col("lifetime_value").cast("double") / F.col("orders")).alias("mean_order_value"),
        F.when(F.col("orders") > 1, F.col("span") / (F.col("orders") - 1)).alias("mean_gap_days"), "first_year_value",
        F.date_diff("latest", F.to_date("first_order")).alias("observed_days"))


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """What each person has spent, how often they order and what they spent in
    their first year; ``observed_days`` tells who was seen for less."""
    fact = order_fact_build(spark, base)
    latest = fact.agg(F.to_date(F.max("order_purchase_timestamp")).alias("latest"))
    return lifetime_value_of(orders_of_people(fact, read_table(spark, base, "buyers")), latest)


_PEOPLE_SQL = "WITH fact AS (" + ORDER_FACT_SQL + """),
o AS (SELECT f.*, b.customer_unique_id AS person, CAST(order_purchase_timestamp AS DATE) AS day
      FROM fact f JOIN (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM buyers GROUP BY 1) b USING (customer_id)),
p AS (SELECT person, min(order_month) AS cohort_month, min(day) AS first_day FROM o GROUP BY 1)
"""

COHORT_REPURCHASE_VALUE_SQL = _PEOPLE_SQL + """,
s AS (SELECT p.cohort_month, o.person, total_order_value AS value, CAST(date_diff('month', p.cohort_month, o.order_month) AS INTEGER) AS month_no
      FROM o JOIN p USING (person)),
c AS (SELECT cohort_month, count(*) AS customers, date_diff('month', cohort_month, (SELECT max(order_month) FROM o)) AS months FROM p GROUP BY 1),
g AS (SELECT cohort_month, customers, CAST(unnest(range(months + 1)) AS INTEGER) AS month_no FROM c)
SELECT g.cohort_month, g.month_no, g.customers, count(DISTINCT s.person) FILTER (WHERE s.month_no = g.month_no) AS active_customers,
       count(DISTINCT s.person) FILTER (WHERE s.month_no = g.month_no) / g.customers AS repurchase_rate,
       coalesce(sum(s.value) FILTER (WHERE s.month_no = g.month_no), 0) AS revenue,
       CAST(coalesce(sum(s.value), 0) AS DOUBLE) / g.customers AS value_per_customer
FROM g JOIN s ON s.cohort_month = g.cohort_month AND s.month_no <= g.month_no
GROUP BY g.cohort_month, g.month_no, g.customers
"""

CUSTOMER_LIFETIME_VALUE_SQL = _PEOPLE_SQL + """
SELECT person AS customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_order,
       max(order_purchase_timestamp) AS last_order, coalesce(sum(total_order_value), 0) AS lifetime_value,
       lifetime_value / count(*) AS mean_order_value,
       CASE WHEN count(*) > 1 THEN (max(day) - min(day)) / (count(*) - 1) END AS mean_gap_days,
       coalesce(sum(total_order_value) FILTER (WHERE day - first_day <= 365), 0) AS first_year_value,
       (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM fact) - min(day) AS observed_days
FROM o JOIN p USING (person) GROUP BY person
"""

"""What drives a change in the shop's figures: the sellers and regions behind
late deliveries, and the products, categories and sellers behind growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.commerce import ORDER_FACT_SQL, order_fact_build
from tidewater.sources.tables import read_table


def delay_hotspots_of(fact: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Late deliveries per main category, seller and state of the buyer, with
    the rate of the category and the part of its late orders that falls here.

    An order counts once for each of its sellers.  A null category or state is
    a group of its own."""
    # One row per order, dealt out as the join needs it.  The struct keeps a
    # missing seller_id, which a set of plain values would drop.
    sold = lines.groupBy("order_id").agg(F.collect_set(F.struct("seller_id")).alias("sellers"))
    states = buyers.groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    orders = fact.select("order_id", "customer_id", "main_category", "delay_flag")
    # States come first, while an order is still one row.
    rows = (orders.join(states, "customer_id", "left").select("order_id", "main_category", "delay_flag", "state")
            .join(sold, "order_id").select("main_category", "delay_flag", "state", F.inline("sellers")))
    spots = rows.groupBy("main_category", "seller_id", "state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delay_flag") == 1).alias("late_orders"))
    # Summed and joined rather than a window, so that a category with most of
    # the sellers is not one task.  There are only as many rows as categories.
    whole = spots.groupBy(F.col("main_category").alias("category")).agg(
        F.sum("orders").alias("all_orders"), F.sum("late_orders").alias("all_late"))
    return spots.join(F.broadcast(whole), F.col("main_category").eqNullSafe(F.col("category"))).select(
        "main_category", "seller_id", "state", "orders", "late_orders",
        (F.col("late_orders") / F.col("orders")).alias("delay_rate"),
        (F.col("all_late") / F.col("all_orders")).alias("category_delay_rate"),
        F.try_divide("late_orders", "all_late").alias("late_share"))


def delay_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Which sellers and delivery regions cause the late deliveries of each
    product category."""
    return delay_hotspots_of(order_fact_build(spark, base), read_table(spark, base, "order_lines"),
                             read_table(spark, base, "buyers"))


DELAY_HOTSPOTS_SQL = "WITH fact AS (" + ORDER_FACT_SQL + """),
spots AS (
  SELECT main_category, seller_id, customer_state AS state, COUNT(*) AS orders, SUM(delay_flag) AS late_orders
  FROM fact JOIN (SELECT DISTINCT order_id, seller_id FROM order_lines) s ON fact.order_id = s.order_id
       LEFT JOIN buyers b ON b.customer_id = fact.customer_id
  GROUP BY ALL)
SELECT main_category, seller_id, state, orders, CAST(late_orders AS BIGINT) AS late_orders,
       late_orders / orders AS delay_rate,
       SUM(late_orders) OVER c / SUM(orders) OVER c AS category_delay_rate,
       late_orders / NULLIF(SUM(late_orders) OVER c, 0) AS late_share
FROM spots WINDOW c AS (PARTITION BY main_category)
"""


def growth_drivers_of(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue of every product, category and seller against the year before,
    and the part it has in the whole change.

    ``level`` says what ``member`` is.  Years are listed if they and the year
    before have lines; members, if they have lines in either of the two."""
    names = categories.groupBy("product_category_name").agg(F.min("product_category_name_english").alias("english"))
    category = (products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
                .join(names, "product_category_name", "left")
                .select("product_id", F.coalesce("english", "product_category_name").alias("category")))
    sold = lines.select("order_id", "product_id", "seller_id", "price").join(
        orders.select("order_id", F.year("order_purchase_timestamp").alias("year")), "order_id")
    # One row per year, product and seller before categories are looked up and
    # rows are multiplied by the levels.
    money = "decimal(38,2)"
    sold = (sold.where("year is not null").groupBy("year", "product_id", "seller_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast(money).alias("revenue"))
            .join(category, "product_id", "left"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("member"))
                       for level, c in (("product", "product_id"), ("seller", "seller_id"), ("category", "category"))])
    # Each sum stands in its own year and, as the value before, in the next.
    turns = F.array(F.struct("year", "revenue", F.lit(0).cast(money).alias("prev_revenue")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast(money).alias("revenue"), F.col("revenue").alias("prev_revenue")))
    members = (sold.select("year", "revenue", F.inline(levels)).groupBy("year", "level", "member").agg(F.sum("revenue").cast(money).alias("revenue"))
               .select("level", "member", F.inline(turns)).groupBy("year", "level", "member")
               .agg(F.sum("revenue").cast(money).alias("revenue"), F.sum("prev_revenue").cast(money).alias("prev_revenue")))
    years = sold.groupBy("year").agg(F.sum("revenue").alias("total"))
    before = years.select((F.col("year") + 1).alias("year"), F.col("total").alias("before"))
    years = years.join(before, "year").select("year", (F.col("total") - F.col("before")).cast("double").alias("whole"))
    change = (F.col("revenue") - F.col("prev_revenue")).cast(money)
    return members.join(years, "year").select(
        "year", "level", "member", "revenue", "prev_revenue", change.alias("revenue_change"),
        F.try_divide(change.cast("double"), F.col("whole")).alias("change_share"))


def growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Which products, categories and sellers drove each year's change in
    revenue."""
    return growth_drivers_of(*(read_table(spark, base, t) for t in ("order_lines", "shop_orders", "catalog_products", "category_names")))


GROWTH_DRIVERS_SQL = """
WITH sold AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, price, l.product_id, seller_id,
         COALESCE(product_category_name_english, p.product_category_name) AS category
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
       LEFT JOIN catalog_products p ON p.product_id = l.product_id
       LEFT JOIN category_names c ON c.product_category_name = p.product_category_name),
m AS (
  SELECT year, 'product' AS level, product_id AS member, SUM(price) AS revenue FROM sold GROUP BY ALL
  UNION ALL SELECT year, 'seller', seller_id, SUM(price) FROM sold GROUP BY ALL
  UNION ALL SELECT year, 'category', category, SUM(price) FROM sold GROUP BY ALL),
keys AS (SELECT year, level, member FROM m UNION SELECT year + 1, level, member FROM m),
y AS (SELECT year, SUM(price) AS total FROM sold GROUP BY 1),
r AS (
  SELECT k.year, k.level, k.member, COALESCE(a.revenue, 0) AS revenue, COALESCE(b.revenue, 0) AS prev_revenue,
         y.total - z.total AS whole
  FROM keys k JOIN y ON y.year = k.year JOIN y z ON z.year = k.year - 1
       LEFT JOIN m a ON a.year = k.year AND a.level = k.level AND a.member IS NOT DISTINCT FROM k.member
       LEFT JOIN m b ON b.year = k.year - 1 AND b.level = k.level AND b.member IS NOT DISTINCT FROM k.member)
SELECT year, level, member, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prev_revenue AS DECIMAL(38,2)) AS prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(38,2)) AS revenue_change,
       CAST(revenue - prev_revenue AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) AS change_share
FROM r
"""

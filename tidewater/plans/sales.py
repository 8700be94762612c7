"""Sales reports over order lines: star view, seller revenue, top and bottom
products, slow movers, growth and concentration.

Aggregates run with map-side partial aggregation, so the seller that holds
a large share of all lines is reduced to one row per task before any
shuffle.  Top-k reports use ``orderBy().limit()`` (a per-task top-k merged
once) or ``row_number() <= k`` directly above the window (WindowGroupLimit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import exact_quantiles, global_rank
from tidewater.sources.tables import read_table, read_tables

# ---------------------------------------------------------------- star view


def sales_star_view_of(lines: DataFrame, orders: DataFrame, buyers: DataFrame,
                       products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per order line with its labels; lookups never drop a line."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    b = buyers.select("customer_id", "customer_city", "customer_state")
    p = products.select("product_id", "product_category_name")
    c = categories.select("product_category_name", "product_category_name_english")
    # Lookups meet each other first: the lines are shuffled by order and by
    # product only, never by buyer or category.
    j = (lines.join(o.join(b, "customer_id", "left"), "order_id", "left")
         .join(p.join(c, "product_category_name", "left"), "product_id", "left"))
    return j.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.coalesce("product_category_name_english", "product_category_name").alias("category"),
        F.concat(F.coalesce("customer_city", F.lit("")), F.lit(", "),
                 F.coalesce("customer_state", F.lit(""))).alias("buyer_location"),
        "price", "freight_value")


def sales_star_view(spark: SparkSession, base: str) -> DataFrame:
    """Star-schema sales view: one row per order line with product,
    category, seller and buyer-location labels."""
    t = read_tables(spark, base, ["order_lines", "shop_orders", "buyers", "catalog_products", "category_names"])
    return sales_star_view_of(t["order_lines"], t["shop_orders"], t["buyers"], t["catalog_products"],
                              t["category_names"])


SALES_STAR_VIEW_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       COALESCE(c.product_category_name_english, p.product_category_name) AS category,
       COALESCE(b.customer_city, '') || ', ' || COALESCE(b.customer_state, '') AS buyer_location,
       l.price, l.freight_value
FROM order_lines l LEFT JOIN shop_orders o ON l.order_id = o.order_id
     LEFT JOIN buyers b ON o.customer_id = b.customer_id
     LEFT JOIN catalog_products p ON l.product_id = p.product_id
     LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
"""

# ----------------------------------------------------------- seller revenue


def _lines_with_purchase(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "order_lines")
    orders = read_table(spark, base, "shop_orders").select("order_id", "order_purchase_timestamp")
    return lines.join(orders, "order_id")


def seller_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue per seller, purchase year and month."""
    j = _lines_with_purchase(spark, base)
    ts = F.col("order_purchase_timestamp")
    return j.groupBy("seller_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("revenue_with_freight"))


SELLER_MONTHLY_REVENUE_SQL = """
SELECT seller_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month, COUNT(*) AS n_lines,
       CAST(SUM(price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(price + freight_value) AS DECIMAL(38,2)) AS revenue_with_freight
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY 1, 2, 3
"""

# ------------------------------------------------------------ product ranks


def _product_revenue(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("_rev")))


def _ranked_products(lines: DataFrame, n: int, highest: bool) -> DataFrame:
    rev = F.col("_rev").desc() if highest else F.col("_rev").asc()
    top = _product_revenue(lines).orderBy(rev, F.col("product_id").asc()).limit(n)
    # n rows only: numbering them needs no partitioning
    w = Window.orderBy(rev, F.col("product_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "n_lines",
                      F.round("_rev", 0).cast("decimal(38,0)").alias("revenue"))


def top_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest line revenue, ranked."""
    return _ranked_products(read_table(spark, base, "order_lines"), n, True)


def bottom_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` sold products with the lowest line revenue, ranked from the lowest."""
    return _ranked_products(read_table(spark, base, "order_lines"), n, False)


def _ranked_products_sql(direction: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY rev {direction}, product_id) AS INTEGER) AS rank, product_id, n_lines,
       CAST(ROUND(rev, 0) AS DECIMAL(38,0)) AS revenue
FROM (SELECT product_id, COUNT(*) AS n_lines, SUM(price) AS rev FROM order_lines
      WHERE product_id IS NOT NULL GROUP BY product_id) t
ORDER BY rev {direction}, product_id LIMIT 10
"""


TOP_PRODUCTS_SQL = _ranked_products_sql("DESC")
BOTTOM_PRODUCTS_SQL = _ranked_products_sql("ASC")


def top_products_per_seller(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each seller's ``n`` best products by revenue."""
    lines = read_table(spark, base, "order_lines")
    rev = (lines.where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("seller_id", "product_id").agg(F.sum("price").alias("revenue")))
    w = Window.partitionBy("seller_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("seller_id", "rank", "product_id",
                         F.col("revenue").cast("decimal(38,2)").alias("revenue"))


TOP_PRODUCTS_PER_SELLER_SQL = """
SELECT seller_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM (
  SELECT seller_id, product_id, revenue,
         row_number() OVER (PARTITION BY seller_id ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT seller_id, product_id, SUM(price) AS revenue FROM order_lines
        WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) a) t
WHERE rank <= 3
"""

# -------------------------------------------------------------- slow movers


def slow_movers_of(stock: DataFrame, lines: DataFrame, revenue_p: float = 0.2,
                   stock_p: float = 0.5) -> DataFrame:
    """Stock rows with revenue under the revenue_p quantile and stock over
    the stock_p quantile (both exact, linear interpolation)."""
    rev = lines.groupBy("seller_id", "product_id").agg(F.sum("price").alias("_rev"))
    rows = (stock.join(rev, ["seller_id", "product_id"], "left")
            .select("seller_id", "product_id",
                    F.coalesce("_rev", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                    F.coalesce("quantity", F.lit(0)).alias("stock")))
    limits = exact_quantiles(rows, "revenue", [revenue_p], names=["p20_revenue"]).crossJoin(
        exact_quantiles(rows, "stock", [stock_p], names=["median_stock"]))
    return (rows.crossJoin(F.broadcast(limits))  # one row
            .where((F.col("revenue") < F.col("p20_revenue")) & (F.col("stock") > F.col("median_stock"))))


def slow_movers(spark: SparkSession, base: str) -> DataFrame:
    """Seller-product pairs with low sales but high stock (see ``slow_movers_of``)."""
    return slow_movers_of(read_table(spark, base, "seller_stock"), read_table(spark, base, "order_lines"))


SLOW_MOVERS_SQL = """
WITH r AS (SELECT s.seller_id, s.product_id, CAST(COALESCE(l.rev, 0) AS DECIMAL(38,2)) AS revenue,
                  COALESCE(s.quantity, 0) AS stock
           FROM seller_stock s LEFT JOIN (SELECT seller_id, product_id, SUM(price) AS rev
                                          FROM order_lines GROUP BY 1, 2) l
             ON s.seller_id = l.seller_id AND s.product_id = l.product_id),
t AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.2) AS p20_revenue,
             quantile_cont(CAST(stock AS DOUBLE), 0.5) AS median_stock FROM r)
SELECT seller_id, product_id, revenue, stock, p20_revenue, median_stock FROM r, t
WHERE revenue < p20_revenue AND stock > median_stock
"""

# ------------------------------------------------------- yearly comparisons


def yearly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per purchase year and its growth against the year before."""
    j = _lines_with_purchase(spark, base)
    y = j.groupBy(F.year("order_purchase_timestamp").alias("year")).agg(F.sum("price").alias("revenue"))
    prev = y.select((F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    out = y.join(prev, "year", "left")
    return out.select(
        "year", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("prev_revenue").cast("decimal(38,2)").alias("prev_revenue"),
        F.when(F.col("prev_revenue") != 0,
               100.0 * (F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0))
        .alias("growth_pct"))


YEARLY_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, SUM(price) AS revenue
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1)
SELECT a.year, CAST(a.revenue AS DECIMAL(38,2)) AS revenue, CAST(b.revenue AS DECIMAL(38,2)) AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN 100.0 * (CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1) END
         AS growth_pct
FROM y a LEFT JOIN y b ON b.year = a.year - 1
"""


def volume_price_split(spark: SparkSession, base: str) -> DataFrame:
    """Yearly revenue change = volume part + price part."""
    j = _lines_with_purchase(spark, base)
    y = j.groupBy(F.year("order_purchase_timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("_rev"))
    y = y.withColumn("avg_price", F.col("_rev").cast("double") / F.col("units"))
    prev = y.select((F.col("year") + 1).alias("year"), F.col("units").alias("pu"),
                    F.col("avg_price").alias("pp"))
    out = y.join(prev, "year")
    vol = (F.col("units") - F.col("pu")) * F.col("pp")
    price = (F.col("avg_price") - F.col("pp")) * F.col("units")
    return out.select("year", "units", "avg_price", vol.alias("volume_effect"),
                      price.alias("price_effect"), (vol + price).alias("revenue_change"))


VOLUME_PRICE_SPLIT_SQL = """
WITH y AS (SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, COUNT(*) AS units,
                  CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_price
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1)
SELECT a.year, a.units, a.avg_price, (a.units - b.units) * b.avg_price AS volume_effect,
       (a.avg_price - b.avg_price) * a.units AS price_effect,
       (a.units - b.units) * b.avg_price + (a.avg_price - b.avg_price) * a.units AS revenue_change
FROM y a JOIN y b ON b.year = a.year - 1
"""


def revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Revenue share and cumulative share per seller, largest first.

    Ranks and running sums come from a range-partitioned sort of the
    per-seller aggregate, so no single task holds all sellers."""
    lines = read_table(spark, base, "order_lines")
    s = (lines.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
         .agg(F.sum("price").alias("revenue")))
    total = s.agg(F.sum(F.col("revenue").cast("double")).alias("_total"))
    ranked = global_rank(s, [F.col("revenue").desc(), F.col("seller_id").asc()], value="revenue")
    ranked = ranked.crossJoin(F.broadcast(total))  # one row
    return ranked.select(F.col("rank").cast("int").alias("rank"), "seller_id",
                         F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                         F.try_divide(F.col("revenue").cast("double"), "_total").alias("share"),
                         F.try_divide(F.col("running_revenue").cast("double"), "_total").alias("cumulative_share"))


REVENUE_CONCENTRATION_SQL = """
WITH s AS (SELECT seller_id, SUM(price) AS revenue FROM order_lines WHERE seller_id IS NOT NULL GROUP BY 1),
t AS (SELECT seller_id, revenue, CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER () AS share,
             row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, seller_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, share,
       SUM(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM t
"""

# ----------------------------------------------------------- discount bands


def discount_band_margin_of(lines: DataFrame, band_width_pct: float = 1.0) -> DataFrame:
    """Margin by discount band, service level and region, with the break
    point: the lowest band whose margin over all service levels and regions
    is negative (null when none is).

    ``lines`` carries discount (fraction), revenue (net of discount), cost,
    mode and region per line.  Bands are right-open: band b holds discounts
    in [b, b + width) percent."""
    band = (F.floor(F.round(F.col("discount") * 100, 6) / band_width_pct) * band_width_pct).alias("discount_band_pct")
    g = lines.groupBy(band, "mode", "region").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    g = g.withColumn("margin", F.col("revenue") - F.col("cost")).withColumn(
        "margin_rate", F.when(F.col("revenue") != 0, F.col("margin") / F.col("revenue")))
    per_band = g.groupBy("discount_band_pct").agg((F.sum("revenue") - F.sum("cost")).alias("_m"))
    brk = per_band.where(F.col("_m") < 0).agg(F.min("discount_band_pct").alias("break_discount_pct"))
    return g.crossJoin(F.broadcast(brk))  # one row


def discount_band_margin(spark: SparkSession, base: str) -> DataFrame:
    """Margin of order lines by discount band, shipping mode and the buyer's
    state, from what each line cost the seller.  Lines without a recorded
    cost or discount are left out; spellings of a mode are one."""
    t = read_tables(spark, base, ["order_lines", "line_costs", "shop_orders", "buyers"])
    costs = t["line_costs"].where("unit_cost is not null and discount is not null").select(
        "order_id", "order_item_id", "discount", "unit_cost", F.lower(F.trim("ship_mode")).alias("mode"))
    state = (t["shop_orders"].select("order_id", "customer_id")
             .join(t["buyers"].select("customer_id", "customer_state"), "customer_id")
             .groupBy("order_id").agg(F.min("customer_state").alias("region")))
    lines = (t["order_lines"].select("order_id", "order_item_id", "price").join(costs, ["order_id", "order_item_id"])
             .join(state, "order_id", "left"))
    return discount_band_margin_of(lines.select("discount", F.col("price").alias("revenue"), F.col("unit_cost").alias("cost"),
                                                "mode", "region"))

# ---------------------------------------------------------- product margins


def product_margins_of(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Margin per product, and the discount off the list price at which it
    stops earning (negative: a loss even at list price).

    Lines without a known cost count in ``lines`` and ``revenue`` only.  List
    prices follow from what was paid and the discount taken off."""
    rows = lines.select("order_id", "order_item_id", "product_id", "price").join(
        costs.select("order_id", "order_item_id", "unit_cost", "discount"), ["order_id", "order_item_id"], "left")
    costed = F.col("unit_cost").isNotNull()
    listed = costed & (F.col("discount") >= 0) & (F.col("discount") < 1)
    list_price = F.col("price").cast("double") / (1 - F.col("discount").cast("double"))
    paid = F.sum(F.when(costed, F.col("price")))
    margin = F.sum(F.col("price") - F.col("unit_cost"))
    share = lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(38,2)").alias("revenue"), F.count("unit_cost").alias("costed_lines"),
        margin.cast("decimal(38,2)").alias("margin"), share(margin, paid).alias("margin_rate"),
        (1 - share(F.sum(F.when(listed, F.col("unit_cost"))), F.sum(F.when(listed, list_price)))).alias("break_even_discount"))


def product_margin_kpis(spark: SparkSession, base: str) -> DataFrame:
    """What each product earns, and how far its price may fall."""
    return product_margins_of(read_table(spark, base, "order_lines"), read_table(spark, base, "line_costs"))


PRODUCT_MARGIN_KPIS_SQL = """
WITH l AS (SELECT product_id, price, unit_cost, discount FROM order_lines LEFT JOIN line_costs USING (order_id, order_item_id)),
k AS (SELECT product_id, sum(unit_cost) AS cost, sum(CAST(price AS DOUBLE) / (1 - CAST(discount AS DOUBLE))) AS listed
      FROM l WHERE unit_cost IS NOT NULL AND discount >= 0 AND discount < 1 GROUP BY 1)
SELECT product_id, count(*) AS lines, sum(price) AS revenue, count(unit_cost) AS costed_lines, sum(price - unit_cost) AS margin,
       CAST(sum(price - unit_cost) AS DOUBLE) / nullif(CAST(sum(price) FILTER (WHERE unit_cost IS NOT NULL) AS DOUBLE), 0) AS margin_rate,
       1 - CAST(any_value(k.cost) AS DOUBLE) / nullif(any_value(k.listed), 0) AS break_even_discount
FROM l LEFT JOIN k USING (product_id) GROUP BY product_id
"""

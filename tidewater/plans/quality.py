"""Data-quality checks of the marketplace tables.

Each check returns a small DataFrame and can gate a pipeline.  Orphan
counts aggregate the child side per key first (map-side partial
aggregation), so the parent lookup shuffles one row per distinct key
rather than every child row; a hot key costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import MARKETPLACE_TABLES, read_table, read_tables

# ------------------------------------------------------------- orphan report


def parentless_keys(child_keys: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child_keys`` (distinct on ``key``) whose key has no parent
    row; null keys have none.

    Written as a left join to the distinct parent keys and a null test, not
    as an anti-join: Catalyst pushes an anti-join below the child's
    per-key aggregate, which would shuffle every child key instead of one
    row per key; an outer join stays above it."""
    parents = (parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
               .withColumn("_has_parent", F.lit(True)))
    return child_keys.join(parents, key, "left").where(F.col("_has_parent").isNull()).drop("_has_parent")


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Number of child rows whose key has no parent row (null keys count)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (parentless_keys(per_key, parent, key, parent_key)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("missing")))


def duplicate_value_count(df: DataFrame, key: str) -> DataFrame:
    """Number of key values that occur in more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .agg(F.count(F.lit(1)).alias("missing")))


def quality_report_of(t: dict[str, DataFrame]) -> DataFrame:
    orders, lines = t["shop_orders"], t["order_lines"]
    checks = [
        ("lines_without_order", orphan_count(lines, orders, "order_id")),
        ("lines_without_product", orphan_count(lines, t["catalog_products"], "product_id")),
        ("payments_without_order", orphan_count(t["order_payments"], orders, "order_id")),
        ("reviews_without_order", orphan_count(t["order_reviews"], orders, "order_id")),
        ("orders_without_buyer", orphan_count(orders, t["buyers"], "customer_id")),
        ("orders_without_lines", orphan_count(orders, lines, "order_id")),
        ("duplicate_review_ids", duplicate_value_count(t["order_reviews"], "review_id")),
        ("duplicate_order_ids", duplicate_value_count(orders, "order_id")),
        ("orders_null_delivered",
         orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
         .agg(F.count(F.lit(1)).alias("missing"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_type"), F.col("missing").cast("bigint").alias("missing"))
        out = row if out is None else out.unionByName(row)
    return out


QUALITY_INPUTS = ["shop_orders", "order_lines", "order_payments", "order_reviews", "buyers",
                  "catalog_products"]


def marketplace_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Referential, key and null defects of the marketplace tables as one report, usable as a gate."""
    return quality_report_of(read_tables(spark, base, QUALITY_INPUTS))


class QualityGateError(RuntimeError):
    pass


def enforce_limits(report: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Fail the run when a configured check exceeds its limit.

    The report has one row per check, so collecting it is bounded."""
    found = {r["check_type"]: r["missing"] for r in report.collect()}
    over = {k: found.get(k) for k, lim in limits.items() if (found.get(k) or 0) > lim}
    if over:
        raise QualityGateError(f"quality checks over their limits: {over}")
    return report


MARKETPLACE_QUALITY_REPORT_SQL = """
SELECT 'lines_without_order' AS check_type, COUNT(*) AS missing FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'lines_without_product', COUNT(*) FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'payments_without_order', COUNT(*) FROM order_payments x
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
UNION ALL SELECT 'reviews_without_order', COUNT(*) FROM order_reviews x
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
UNION ALL SELECT 'orders_without_buyer', COUNT(*) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL SELECT 'orders_without_lines', COUNT(*) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
UNION ALL SELECT 'duplicate_review_ids', COUNT(*) FROM
  (SELECT review_id FROM order_reviews GROUP BY review_id HAVING COUNT(*) > 1) d
UNION ALL SELECT 'duplicate_order_ids', COUNT(*) FROM
  (SELECT order_id FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1) d
UNION ALL SELECT 'orders_null_delivered', COUNT(*) FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
"""

# ------------------------------------------------------------ listings


def orders_without_lines_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (orders.select("order_id", "order_status", "order_purchase_timestamp")
            .join(lines.select("order_id").distinct(), "order_id", "left_anti"))  # deduped map-side


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders that have no order lines."""
    return orders_without_lines_of(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_lines"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, order_status, order_purchase_timestamp FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def orphan_lines_of(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product does not exist, with one flag per
    missing parent (a line may miss both).

    The missing keys are found first from the distinct keys of the lines
    (aggregated map-side, so a hot product or order is one row), and only
    they are joined back to the lines: the lines are scanned twice but the
    joins meet a key set that holds only the missing keys, which adaptive
    execution broadcasts when it is small."""
    def missing(key: str, parent: DataFrame, flag: str) -> DataFrame:
        keys = lines.where(F.col(key).isNotNull()).select(key).distinct()
        return parentless_keys(keys, parent, key).select(key, F.lit(True).alias(flag))

    no_order = missing("order_id", orders, "missing_order")
    no_product = missing("product_id", products, "missing_product")
    out = (lines.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
           .join(no_order, "order_id", "left").join(no_product, "product_id", "left")
           .where(F.col("missing_order") | F.col("missing_product")))
    return out.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                      F.coalesce("missing_order", F.lit(False)).alias("missing_order"),
                      F.coalesce("missing_product", F.lit(False)).alias("missing_product"))


def orphan_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose order or product is missing (see ``orphan_lines_of``)."""
    return orphan_lines_of(read_table(spark, base, "order_lines"), read_table(spark, base, "shop_orders"),
                           read_table(spark, base, "catalog_products"))


ORPHAN_LINES_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id) AS missing_product
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id)
"""


def duplicate_review_keys_of(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def duplicate_review_keys(spark: SparkSession, base: str) -> DataFrame:
    """Review ids that occur more than once, with their row counts."""
    return duplicate_review_keys_of(read_table(spark, base, "order_reviews"))


DUPLICATE_REVIEW_KEYS_SQL = """
SELECT review_id, COUNT(*) AS n_rows FROM order_reviews GROUP BY review_id HAVING COUNT(*) > 1
"""

GRAIN_KEYS = [("shop_orders", ["order_id"]), ("order_lines", ["order_id", "order_item_id"]),
              ("order_reviews", ["review_id"]), ("order_payments", ["order_id", "payment_sequential"])]


def grain_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows versus distinct non-null keys per table."""
    out = None
    for name, keys in GRAIN_KEYS:
        df = read_table(spark, base, name)
        row = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*keys).alias("n_keys"))
        row = row.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                         "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("excess"))
        out = row if out is None else out.unionByName(row)
    return out


GRAIN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{','.join(keys)}' AS key_columns, COUNT(*) AS n_rows, "
    f"COUNT(DISTINCT CASE WHEN {' AND '.join(k + ' IS NOT NULL' for k in keys)} "
    f"THEN ({', '.join(keys)}) END) AS n_keys, "
    f"COUNT(*) - COUNT(DISTINCT CASE WHEN {' AND '.join(k + ' IS NOT NULL' for k in keys)} "
    f"THEN ({', '.join(keys)}) END) AS excess FROM {name}"
    for name, keys in GRAIN_KEYS)


def line_fanout_top10(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n orders with the most lines (a top-k: Spark keeps n rows per
    task and merges them, no global sort)."""
    lines = read_table(spark, base, "order_lines")
    return (lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
            .orderBy(F.col("n_lines").desc(), F.col("order_id").asc_nulls_last()).limit(n))


LINE_FANOUT_TOP10_SQL = """
SELECT order_id, COUNT(*) AS n_lines FROM order_lines GROUP BY order_id
ORDER BY n_lines DESC, order_id ASC NULLS LAST LIMIT 10
"""


def null_counts_of(df: DataFrame) -> DataFrame:
    """Null count of every column in one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "n_null")


def null_counts_report(spark: SparkSession, base: str) -> DataFrame:
    """Nulls of every critical order column, counted in one pass."""
    return null_counts_of(read_table(spark, base, "shop_orders"))


NULL_COUNTS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS n_null FROM shop_orders"
    for c in ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
              "order_delivered_carrier_date", "order_delivered_customer_date",
              "order_estimated_delivery_date"])


def delivery_interval_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest purchase-to-delivery interval, to find impossible delivery times."""
    orders = read_table(spark, base, "shop_orders")
    secs = F.expr("timestampdiff(SECOND, order_purchase_timestamp, order_delivered_customer_date)")
    both = orders.where(F.col("order_purchase_timestamp").isNotNull()
                        & F.col("order_delivered_customer_date").isNotNull())
    return both.select(secs.alias("s")).agg(
        F.min("s").cast("bigint").alias("min_seconds"), F.max("s").cast("bigint").alias("max_seconds"),
        F.count_if(F.col("s") < 0).alias("n_negative"))


DELIVERY_INTERVAL_EXTREMES_SQL = """
SELECT MIN(s) AS min_seconds, MAX(s) AS max_seconds, COUNT(CASE WHEN s < 0 THEN 1 END) AS n_negative
FROM (SELECT date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS s
      FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL) t
"""


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact row count of every marketplace table, largest first."""
    out = None
    for name in MARKETPLACE_TABLES:
        row = read_table(spark, base, name).agg(F.count(F.lit(1)).alias("n_rows"))
        row = row.select(F.lit(name).alias("table_name"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out.orderBy(F.col("n_rows").desc(), "table_name")


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS n_rows FROM {n}" for n in MARKETPLACE_TABLES)

# Value rules of order lines: name -> condition (a null measure breaks none).
LINE_RULES = [
    ("price_not_positive", "price <= 0"),
    ("freight_negative", "freight_value < 0"),
    ("item_number_not_positive", "order_item_id <= 0"),
    ("null_key", "order_id IS NULL OR order_item_id IS NULL"),
]


def rule_violations_of(df: DataFrame, rules, keep: list[str]) -> DataFrame:
    """One row per (row, broken rule); a narrow map-side explode."""
    broken = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in rules]))
    return df.select(*keep, F.explode(broken).alias("rule"))


def line_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Order lines that break a value rule, with the rule broken."""
    return rule_violations_of(read_table(spark, base, "order_lines"), LINE_RULES, ["order_id", "order_item_id"])


LINE_RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT order_id, order_item_id, '{name}' AS rule FROM order_lines WHERE {cond}"
    for name, cond in LINE_RULES)

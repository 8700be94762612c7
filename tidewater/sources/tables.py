"""Catalog of the input tables and how to read them.

Tables live as one Parquet file or folder per name under a base folder.
Readers never read more columns than a job selects: Spark prunes the scan
to the projected columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

# Declared schemas of the marketplace tables (ids as text, money as
# decimal(10,2), times without zone).
MARKETPLACE_SCHEMAS: dict[str, T.StructType] = {
    "buyers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", TS),
        T.StructField("order_approved_at", TS),
        T.StructField("order_delivered_carrier_date", TS),
        T.StructField("order_delivered_customer_date", TS),
        T.StructField("order_estimated_delivery_date", TS),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", TS),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", MONEY),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", TS),
        T.StructField("review_answer_timestamp", TS),
    ]),
    "catalog_products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_lenght", T.IntegerType()),
        T.StructField("product_description_lenght", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
        T.StructField("product_length_cm", T.IntegerType()),
        T.StructField("product_height_cm", T.IntegerType()),
        T.StructField("product_width_cm", T.IntegerType()),
    ]),
    "category_names": T.StructType([
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]),
    "seller_stock": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

# The activity table after flattening and alignment.
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("moving_time", T.LongType()),
    T.StructField("elapsed_time", T.LongType()),
    T.StructField("average_watts", T.DoubleType()),
    T.StructField("fetched_at", TS),
])

MARKETPLACE_TABLES = list(MARKETPLACE_SCHEMAS)
ORDER_FACT_INPUTS = ["shop_orders", "order_lines", "order_payments", "order_reviews",
                     "buyers", "catalog_products", "category_names"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder; columns are pruned by later selects."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table of a folder; by default a batch takes
    all files that have arrived.  The path is a pattern that fits the table's name
    alone: Spark streams what a pattern finds whether the table is one file or
    a folder of files."""
    path = table_path(base, name)
    stream = spark.readStream.schema(schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def read_tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}

"""Readers for landed files: typed CSV, landed JSON pages, and the union
of page batches whose columns differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NULL") -> DataFrame:
    """CSV with a header row, quoted text and a literal for nulls, read with
    a declared schema (no inference pass).  A UTF-8 byte-order mark at the
    start of the file is dropped by the reader."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", null_value)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def read_pages_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Landed API pages as JSON lines (nested structs kept; flatten with
    ``plans.activity.flatten_pages``).  Pass ``schema`` in production to
    skip the inference pass over the files."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def union_pages(frames: list[DataFrame]) -> DataFrame:
    """Union page batches by column name; columns missing from a batch are
    null (a later schema alignment fixes types and order)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

"""Typed load of landed marketplace files with a quarantine.

Each table is read as landed, every column is cast to its declared type
with ``try_cast`` (a value that cannot take the type becomes null instead
of failing the job), and a row is rejected when its first column is null
or any non-null value failed its cast.  Good rows are written unchanged as
the typed table; rejected rows go to a quarantine table with the table
name, the reason and the raw row as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import work_dir
from tidewater.sources.tables import MARKETPLACE_SCHEMAS, read_table


def typed_with_reason(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns plus ``_reason`` (null for a good row)."""
    have = set(raw.columns)
    typed, checks = [], []
    for f in schema.fields:
        if f.name in have:
            src = F.col(f.name)
            cast = src.try_cast(f.dataType)
            checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad_{f.name}")))
        else:
            cast = F.lit(None).cast(f.dataType)
        typed.append(cast.alias(f.name))
    key = schema.fields[0].name
    reason = F.coalesce(F.when(F.col(key).isNull(), F.lit("null_key")) if key in have else F.lit("null_key"),
                        *checks) if checks else F.lit(None)
    raw_json = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
    return raw.select(*typed, reason.alias("_reason"), raw_json.alias("_raw"))


def load_table(raw: DataFrame, name: str, out: str) -> tuple[int, int, int]:
    """Write the typed table and its quarantine; return (read, written, rejected)."""
    spark = raw.sparkSession
    schema = MARKETPLACE_SCHEMAS[name]
    marked = typed_with_reason(raw, schema)
    marked.where(F.col("_reason").isNull()).select(*schema.fieldNames()).write.mode("overwrite").parquet(
        f"{out}/{name}")
    (marked.where(F.col("_reason").isNotNull())
     .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("raw_row"))
     .write.mode("overwrite").parquet(f"{out}/_quarantine/{name}"))
    # Every raw row lands in exactly one of the two outputs, so the counts
    # come from the written files (Parquet footers) and the raw input is
    # not scanned a third time.
    written = spark.read.parquet(f"{out}/{name}").count()
    rejected = spark.read.parquet(f"{out}/_quarantine/{name}").count()
    return written + rejected, written, rejected


def load_marketplace(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load all marketplace tables of ``base`` into ``out``; one report row per table."""
    rows = [(name, *load_table(read_table(spark, base, name), name, out)) for name in MARKETPLACE_SCHEMAS]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "rows_rejected bigint")


def load_marketplace_tables(spark: SparkSession, base: str) -> DataFrame:
    """Typed load of the eight marketplace tables with a quarantine of
    rejected rows, into a fresh folder of the session's work area; one
    report row per table."""
    return load_marketplace(spark, base, work_dir(spark, "marketplace_tables"))


LOAD_MARKETPLACE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows_read, COUNT({MARKETPLACE_SCHEMAS[n].fields[0].name}) AS rows_written, "
    f"COUNT(*) - COUNT({MARKETPLACE_SCHEMAS[n].fields[0].name}) AS rows_rejected FROM {n}"
    for n in MARKETPLACE_SCHEMAS)

"""Restart-safe writes to plain Parquet tables: insert-if-absent, atomic
replace (upsert) and idempotent appends.

Plain Parquet has no MERGE and no atomic multi-file append.  A table here
is a folder with ``data/part=<n>`` sub-folders and a ``_commits`` log; a
part becomes visible only after its data is fully written and a one-row
commit record (part number, kind) is appended to the log.  Readers take
the committed parts only, so a job that dies mid-write leaves nothing
visible, and a rerun of the same part number overwrites its own partial
folder.  ``replace`` commits a part that supersedes all earlier ones
(readers then read only that part): an atomic swap.  One writer per table
is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import first_per_key

COMMIT_SCHEMA = "part bigint, kind string, tag string"


def _commits(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits").collect()
    except Exception as err:  # a table that was never written has no log yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted((r["part"], r["kind"], r["tag"]) for r in rows)


def visible_parts(spark: SparkSession, root: str) -> list[int]:
    """Committed parts that readers see: those since the last replace."""
    parts = []
    for part, kind, _ in _commits(spark, root):
        if kind == "replace":
            parts = [part]
        else:
            parts.append(part)
    return parts


def committed_tags(spark: SparkSession, root: str) -> set[str]:
    return {tag for _, _, tag in _commits(spark, root) if tag is not None}


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The committed rows of a table, or None when nothing is committed."""
    parts = visible_parts(spark, root)
    if not parts:
        return None
    paths = [f"{root}/data/part={p}" for p in parts]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def _write_part(df: DataFrame, root: str, kind: str, tag: str | None) -> int:
    spark = df.sparkSession
    commits = _commits(spark, root)
    part = (max(p for p, _, _ in commits) + 1) if commits else 0
    df.write.mode("overwrite").parquet(f"{root}/data/part={part}")
    spark.createDataFrame([(part, kind, tag)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_commits")
    return part


def append(df: DataFrame, root: str, tag: str | None = None) -> bool:
    """Append ``df`` as one committed part.  With a ``tag`` (for example a
    stream batch id) the append happens at most once: a tag already
    committed is skipped.  Returns whether rows were committed."""
    if tag is not None and tag in committed_tags(df.sparkSession, root):
        return False
    _write_part(df, root, "append", tag)
    return True


def replace(df: DataFrame, root: str, tag: str | None = None) -> None:
    """Atomically replace the table's content with ``df``.  ``df`` may read
    the table itself: it is written to a new part before the swap."""
    _write_part(df, root, "replace", tag)


def insert_if_absent(batch: DataFrame, root: str, key: Sequence[str], order: Sequence[Column],
                     tag: str | None = None, earliest: Sequence[str] = ()) -> DataFrame:
    """Insert one row per key of ``batch`` (first under ``order``) for keys
    not yet in the table; existing keys keep their stored row.  With
    ``earliest``, the stored row gives way to one that arrives later but has
    smaller values of those columns, compared in order.  Rerunning
    the same batch inserts nothing new.  Returns the table's content."""
    spark = batch.sparkSession
    fresh = first_per_key(batch.where(F.col(key[0]).isNotNull()), list(key), list(order))
    current = read_table(spark, root)
    if current is not None:
        if earliest:
            stored = current.select(*key, F.struct(*earliest).alias("_stored"))
            if not fresh.join(stored, list(key)).where(F.struct(*earliest) < F.col("_stored")).isEmpty():
                replace(first_per_key(current.unionByName(fresh), list(key), list(order)), root, tag)
                return read_table(spark, root)
        fresh = fresh.join(current.select(*key), list(key), "left_anti")
    append(fresh, root, tag)
    return read_table(spark, root)


def upsert(batch: DataFrame, root: str, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under ``order`` among the stored rows and
    the batch, then swap the table atomically.  Returns the new content."""
    spark = batch.sparkSession
    current = read_table(spark, root, batch.schema)
    both = batch if current is None else current.unionByName(batch)
    replace(first_per_key(both, list(key), list(order)), root)
    return read_table(spark, root)

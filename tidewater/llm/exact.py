"""Exact duplicates by sorting whole contents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import SPACE, partitions, stored
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

# Runs of white space that are not already a single space.
SPACE_RUN = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"
HEAD_CHARS = 24


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def _plain(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), rf"[{SPACE}]+", " ")


def _runs(text_col: str, only_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the runs of equal neighbours of a sorted partition.

    Neighbours with equal digests are compared in full.  The last row of a
    batch is kept for the first comparison of the next.  The content of a
    partition's first and last run is returned as ``border``, the last one in
    a row of its own, since those runs may go on in other partitions."""

    def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, last = TaskContext.get().partitionId() << 40, None
        first_run = run
        for batch in batches:
            if not batch.num_rows:
                continue
            digest, texts = batch.column("digest"), pc.struct_field(batch.column("row"), text_col)
            same = np.zeros(len(digest), bool)
            alike = np.flatnonzero(pc.equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)) + 1
            same[alike] = pc.equal(_plain(texts.take(pa.array(alike))), _plain(texts.take(pa.array(alike - 1)))).to_numpy(zero_copy_only=False)
            same[0] = last is not None and digest[0] == last["digest"] and _plain(texts[:1])[0].as_py() == last["content"]
            number = run + np.cumsum(~same) - (last is None)
            border = pa.nulls(len(digest), pa.string())
            if last is None:
                border = pa.concat_arrays([_plain(texts[:1]), border[1:]])
            run, last = int(number[-1]), {"digest": digest[-1], "content": _plain(texts[-1:])[0].as_py()}
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(number), pa.array(~same), border],
                                             names=[*batch.schema.names, "run", "first", "border"])
            yield out.filter(pa.array(~same)) if only_first else out
        if last is not None and run != first_run:
            values = {"run": run, "first": False, "border": last["content"]}
            yield pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], f.type) for f in out.schema], schema=out.schema)

    return number_runs


def content_runs(df: DataFrame, id_col: str, text_col: str, only_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sort rows by normalised content and number the runs of equal ones.

    Rows are dealt by sampled splitters on (first characters, digest, id):
    equal contents are adjacent, and one that a large part of all rows share
    still spreads over many tasks.  Returns the rows (or the first of each run)
    with ``row`` (a struct of all columns), ``id``, ``digest``, ``run`` and
    ``first`` (of its run), and for each run that goes on one of an earlier
    task, found by comparing what lies at the borders of tasks in full, the
    ``earlier`` run that it belongs to."""
    spark = df.sparkSession
    ship_package(spark)
    content = normalised(F.col(f"`{text_col}`"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(id_col).cast("long").alias("id"),
                     F.sha2(content, 256).alias("digest"), F.substring(content, 1, HEAD_CHARS).alias("head"))
    rows = (rows.repartitionByRange(partitions(spark), "head", "digest", "id")
            .sortWithinPartitions("head", "digest", F.col("id").asc_nulls_last()).drop("head"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).add("run", "long").add("first", "boolean").add("border", "string")
    runs = stored(rows.mapInArrow(_runs(text_col, only_first), schema), "content-runs")
    # Two rows per task at most.
    borders = runs.where("border is not null").groupBy("border").agg(F.collect_set("run").alias("runs"))
    goes_on = borders.select(F.explode("runs").alias("run"), F.array_min("runs").alias("earlier")).where("run != earlier")
    return runs.where("row is not null").drop("border"), stored(goes_on, "split-runs")


def mark_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``keep_id`` (smallest id with an equal
    text), ``group_size``, ``kept`` and ``digest`` of the normalised text.

    Null texts equal empty ones.  Rows that repeat an id are copies of each
    other like any rows; all rows with the smallest id count as kept.  A null
    id is never kept before one that is set."""
    runs, goes_on = content_runs(df.select(id_col, text_col), id_col, text_col)
    rows = runs.drop("row").join(F.broadcast(goes_on), "run", "left").withColumn("run", F.coalesce("earlier", "run"))
    groups = stored(rows.groupBy("run").agg(F.count("*").alias("n"), F.min("id").alias("keep")).where("n > 1"), "copy-groups")
    joined = rows.join(groups, "run", "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep"))
    return joined.select("id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "digest")


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with one row left per distinct normalised text, that
    of the smallest id (exactly one, also where whole rows repeat)."""
    runs, goes_on = content_runs(df, id_col, text_col, only_first=True)
    return runs.join(F.broadcast(goes_on), "run", "left_anti").select("row.*")


def exact_copies_of(docs: DataFrame) -> DataFrame:
    """Documents with the same text but for white space: per document the one
    that stays, the size of its group and the digest of the compared text."""
    return mark_exact_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among the documents of a folder."""
    return exact_copies_of(read_table(spark, base, "documents"))

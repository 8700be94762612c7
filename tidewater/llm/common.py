"""What the corpus operators share: stored intermediate tables, text-bounded
batches for Python code in tasks, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# One white space character, as every operator here understands it.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read
    back: its lineage ends there, so a lost executor costs no recomputation."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_slices(array: pa.Array, max_bytes: int = 1_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of a string array holding about ``max_bytes`` of text
    (one long text can be more), so that work arrays stay small."""
    if not len(array):
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(array):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield array.slice(start, stop - start)
        start = stop


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``.  ``label`` maps every position
    to the smallest position of its group, before and after."""
    while a.size:
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        if a.size:
            np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
            while not np.array_equal(up := label[label], label):
                label = up
    return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected links.

    ``edges`` has two long columns, the linked ids.  Returns ``node`` and
    ``root``, the smallest id of its component, for every id that is linked
    to a smaller one.  Alternates two steps until nothing changes: link each
    node's larger neighbours to its smallest neighbour, then link its smaller
    neighbours there.  Both only need a minimum per node, so a node with many
    links is never gathered in one place."""
    u, v = edges.columns
    links = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct()
    links = stored(links, "links")
    while not _stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "links-least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links-large")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "links-least")
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _stars(links: DataFrame) -> bool:
    """Whether every node has either one link down or only links up."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg((F.sum("down") + F.max("up")).alias("n")).where("n > 1").isEmpty()

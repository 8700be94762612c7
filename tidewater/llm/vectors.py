"""Near duplicates among embeddings by passes over signs of random projections."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import components, partitions, stored
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

MIN_COSINE = 0.95
# Chance at most that all passes miss a pair that is just similar enough.
MISSED = 0.0001
# Vectors that share a code if they are evenly spread, and how many of one
# code are compared in one piece.
SHARED = 1024
PIECE = 4096
CELL = ("size", "turn", "code", "low", "high")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def passes_for(count: int, least: float) -> tuple[int, int]:
    """Signs a code has, and how many passes with new codes it takes until a
    pair with a cosine of ``least`` shares one but for a chance of ``MISSED``.
    Without signs all vectors are compared, in one pass."""
    signs = max(0, math.ceil(math.log2(max(1, count) / SHARED)))
    shared = (1 - math.acos(max(-1.0, min(1.0, least))) / math.pi) ** signs
    if shared == 1:
        return signs, 1
    passes = math.log(MISSED) / math.log1p(-shared) if shared > 1e-12 else math.inf
    return (signs, math.ceil(passes)) if passes < 2**signs else (0, 1)


def _linked(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and ``right`` with a cosine of ``least`` or more."""
    rough, others = left.astype(np.float32), right.astype(np.float32)
    for i in range(0, len(left), 128):
        for j in range(0, len(right), 1024):
            a, b = np.nonzero(rough[i:i + 128] @ others[j:j + 1024].T >= least - 1e-4)
            a, b = a + i, b + j
            true = np.einsum("ij,ij->i", left[a], right[b]) >= least
            yield a[true], b[true]


def near_pairs(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pairs of different vectors with a cosine of at least ``min_cosine``.

    ``vectors`` has ``rep``, ``copies`` and ``embedding``, finite and not zero.
    Each pass gives every vector the signs of some random projections as its
    code and compares all that share one, however many they are; those of a
    common code are compared in pieces by several tasks.  A pair is therefore
    missed once in ten thousand times at most, in dense clusters too.
    Returns ``a``, ``b`` and their numbers of copies, each pair once."""
    spark = vectors.sparkSession
    ship_package(spark)
    signs, passes = passes_for(vectors.count(), min_cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = pa.Table.from_batches([batch]).take(np.flatnonzero(lengths == length)).combine_chunks()
                planes = np.random.default_rng(int(length)).normal(size=(int(length), passes * signs))
                bits = (_matrix(rows["embedding"].combine_chunks()) @ planes > 0).reshape(len(rows), passes, signs)
                codes = (bits @ (1 << np.arange(signs, dtype=np.int64))).astype(np.int32)
                codes = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * passes, codes.ravel())
                yield from rows.append_column("codes", codes).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            keys = np.column_stack([rows[n].to_numpy() for n in CELL])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            # The last cell may go on in the next batch.
            for start, stop in zip(edges, edges[1:]):
                yield from links(rows.slice(start, stop - start))
            rest = rows.slice(edges[-1])
        if rest is not None:
            yield from links(rest)

    def links(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(cell) < 2:
            return
        cell = cell.combine_chunks()
        turn, low, high = (cell[n][0].as_py() for n in ("turn", "low", "high"))
        rep, copies, piece = (cell[n].to_numpy() for n in ("rep", "copies", "piece"))
        codes = cell["codes"].combine_chunks().flatten().to_numpy().reshape(len(cell), passes)
        data = _matrix(cell["embedding"].combine_chunks())
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        left, right = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
        for a, b in _linked(data[left], data[right], min_cosine):
            a, b = left[a], right[b]
            # Each pair counts in the first pass in which it shares a code.
            new = ~(codes[a, :turn] == codes[b, :turn]).any(1) & ((low != high) | (a < b))
            a, b = a[new], b[new]
            a, b = np.where(rep[a] < rep[b], a, b), np.where(rep[a] < rep[b], b, a)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rep[a], rep[b], copies[a], copies[b])], names=["a", "b", "a_copies", "b_copies"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = stored(vectors.select("rep", "copies", "embedding").mapInArrow(project, f"rep long, copies long, embedding {kind}, codes array<int>"), "vector-codes")
    codes = rows.select(F.size("embedding").alias("size"), F.posexplode("codes").alias("turn", "code"))
    common = codes.groupBy("size", "turn", "code").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces")).where("pieces > 1")
    # Only common codes are in the table, so Spark can send it to all tasks.
    cells = rows.select("*", F.size("embedding").alias("size"), F.posexplode("codes").alias("turn", "code")).join(
        F.broadcast(stored(common, "common-codes")), ["size", "turn", "code"], "left")
    pieces = F.coalesce("pieces", F.lit(1))
    cells = cells.withColumn("piece", F.pmod(F.xxhash64("rep"), pieces).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    cells = cells.select("rep", "copies", "embedding", "codes", "size", "turn", "code", "piece", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    cells = cells.repartition(partitions(spark), *CELL).sortWithinPartitions(*CELL)
    return cells.mapInArrow(compare, "a long, b long, a_copies long, b_copies long")


def near_vectors_of(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vec_id`` and ``embedding``: ``n_links`` (other vectors with
    a cosine of at least ``min_cosine``), ``component_id`` (smallest vec_id
    reachable over links, itself included) and ``kept``.

    Equal vectors are compared once and link with each other.  A vector that
    is null, zero, or has null or non-finite components links with nothing,
    and so do vectors of different length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", usable.alias("usable"))
    reps = stored(rows.where("usable and vec_id is not null").groupBy("embedding")
                  .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    pairs = stored(near_pairs(reps, min_cosine), "near-pairs")
    both = pairs.select("a", "b_copies").unionByName(pairs.select(F.col("b").alias("a"), F.col("a_copies").alias("b_copies")))
    degree = both.groupBy("a").agg(F.sum("b_copies").alias("others"))
    roots = components(pairs.select("a", "b"))
    found = reps.join(degree, reps["rep"] == degree["a"], "left").join(roots, F.col("rep") == F.col("node"), "left").select(
        F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("root", "rep").alias("root"))
    found = stored(found.where("links > 0"), "vector-groups")
    out = rows.join(found, F.col("usable") & F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("vector")), "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate embeddings of a folder, whatever their labels."""
    return near_vectors_of(read_table(spark, base, "embeddings"))

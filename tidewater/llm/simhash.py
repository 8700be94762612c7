"""Near duplicates by SimHash fingerprints and tables of pivot distances."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import components, merge_labels, partitions, stored, text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Rows of two numbers that are sent to all tasks at most, about 100 MB there.
MOST_SENT = 2_000_000
# Reference fingerprints; any fixed random ones do.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, np.uint64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    ends = list(accumulate(len(t) + 1 for t in tokens))
    joined = b" ".join(tokens)
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:], strict=False)]
    # Eight counters of one byte lie in each 64-bit lane, full after 255 rows.
    lanes = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
    full = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = full.view(np.uint8).reshape(len(full), 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(spark: SparkSession, text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of the ``words``-word shingles of each text, as a long."""
    ship_package(spark)

    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [fingerprint(t.as_py(), words) for part in text_slices(batch) for t in part]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(prints, "long")(text)


def _near(prints: np.ndarray, key: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels of the groups that links within equal keys form.

    Rows are sorted by key and distance to the first pivot.  Distances to a
    pivot differ by no more than the fingerprints do, so a row meets only
    rows up to ``max_bits`` further in that order; pairs that another pivot
    tells apart are discarded, and what is left is compared bit by bit."""
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    order = np.lexsort((table[0], key))
    prints, key, table = prints[order], key[order], table[:, order]
    label, here, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while here.size:
        step += 1
        here = here[here + step < len(prints)]
        there = here + step
        near = (key[here] == key[there]) & (table[0][there] - table[0][here] <= max_bits)
        here = here[near]
        a, b = here, here + step
        for distances in table[1:]:
            close = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[close], b[close]
        true = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        label = merge_labels(label, a[true], b[true])
    out = np.empty_like(label)
    out[order] = order[label]
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between near fingerprints, enough to connect every group.

    ``prints`` has distinct fingerprints ``fp`` with an id ``rep``.  Two that
    differ in at most ``max_bits`` bits agree in one of ``max_bits + 1``
    blocks of bits, so each block's values deal out the work and no pair is
    missed.  Each task returns one link per fingerprint and block at most."""
    ship_package(prints.sparkSession)
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    blocks = [F.shiftrightunsigned("fp", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)) * (max_bits + 1) + i
              for i, (a, b) in enumerate(zip(edges, edges[1:]))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        key, fp, rep = (np.concatenate([b.column(n).to_numpy() for b in batches]) for n in ("key", "fp", "rep"))
        label = _near(fp.view(np.uint64), key, max_bits)
        least = rep.copy()
        np.minimum.at(least, label, rep)
        root = least[label]
        linked = rep != root
        yield pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(root[linked])], names=["a", "b"])

    dealt = prints.select(F.explode(F.array(*blocks)).alias("key"), "fp", "rep")
    return dealt.repartition(partitions(prints.sparkSession), "key").mapInArrow(link, "a long, b long").distinct()


def near_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component``, the smallest id reachable by near fingerprints, to
    rows of ``id`` and ``fp``.  Equal fingerprints are compared once."""
    reps = stored(docs.groupBy("fp").agg(F.min("id").alias("rep")), "fingerprints")
    roots = components(near_links(reps.where("rep is not null"), max_bits))
    groups = reps.join(roots, F.col("rep") == F.col("node"), "left")
    groups = stored(groups.select("fp", F.coalesce("root", "rep").alias("component")), "fingerprint-groups")
    return docs.join(groups, "fp")


def near_copies_of(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id reachable over fingerprints that differ in at most
    ``max_bits`` bits, itself included.

    A text without words (null, empty, white space) has fingerprint zero and
    links like any other.  Repeated rows give repeated rows; a null doc_id is
    in the group of its fingerprint."""
    prints = docs.select(F.col("doc_id").cast("long").alias("id"), fingerprint_column(docs.sparkSession, F.col("text"), words).alias("fp"))
    found = near_groups(stored(prints, "simhash"), max_bits)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all columns, whose doc_id is the smallest of
    their group of near duplicates.  Rows that repeat the kept row's doc_id
    and text stay with it; a row without doc_id stays only if its whole group
    has none."""
    row = F.xxhash64("doc_id", "text")
    prints = docs.select(F.col("doc_id").cast("long").alias("id"), row.alias("row"),
                         fingerprint_column(docs.sparkSession, F.col("text"), words).alias("fp"))
    found = near_groups(stored(prints, "simhash"), max_bits)
    # Few rows go, so those are looked up: texts are shuffled only if even the
    # dropped rows are too many to send to all tasks.
    gone = stored(found.where(~F.col("id").eqNullSafe(F.col("component"))).select("id", "row"), "near-copies")
    if gone.count() <= MOST_SENT:
        gone = F.broadcast(gone)
    return docs.join(gone, (row == gone["row"]) & docs["doc_id"].eqNullSafe(gone["id"]), "left_anti")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents of a folder by SimHash."""
    return near_copies_of(read_table(spark, base, "documents"))

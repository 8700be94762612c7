"""Hard negatives of embeddings: rows of other labels that score a little below
a positive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.session import ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Share of the positive's score, in percent, between which negatives lie.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Rows and anchors of one matrix.
PACK_ROWS = 2048
PACK_ANCHORS = 256
PACK = "size int, ids binary, labels binary, vectors binary"
ANCHOR_PACK = ["number", "anchor_size", "anchor_ids", "anchor_labels", "anchor_vectors", "low", "high"]
FOUND = "anchor_id long, slot int, score long, id long"
LARGEST = np.iinfo(np.int64).max


def _packed(batches: list[pa.RecordBatch], most: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Matrices of whole numbers from rows with vectors of equal length."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    sizes = rows["vector"].combine_chunks().value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        part = rows.filter(pa.array(sizes == size)).sort_by("id").combine_chunks()
        for start in range(0, len(part), most):
            some = part.slice(start, most)
            vectors = some["vector"].combine_chunks().flatten().to_numpy().astype("<f8")
            with np.errstate(over="ignore"):
                vectors = np.nan_to_num(np.floor(vectors * scale))
            values = [*(some[c].to_numpy().astype("<i8").tobytes() for c in ("id", "label")), vectors.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([v]) for v in values)],
                                             names=["size", "ids", "labels", "vectors"])


def _row_packs(rows: DataFrame, scale: int) -> DataFrame:
    """Rows of ``id``, ``label`` and ``vector`` as packs of matrices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= PACK_ROWS:
                yield from _packed(held, PACK_ROWS, scale)
                held = []
        if held:
            yield from _packed(held, PACK_ROWS, scale)

    return rows.mapInArrow(pack, PACK)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact; beyond 64 bits they stay
    at the largest or smallest number of that size."""
    with np.errstate(over="ignore"):
        bound = left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in left], object).reshape(left.shape)
    exact = exact @ np.array([[int(x) for x in row] for row in right], object).reshape(right.shape).T
    return np.clip(exact, -LARGEST - 1, LARGEST).astype(np.int64)


class _Best:
    """The best ``k`` rows of each slot of each anchor, as they come by."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        # Of rows that score as low as ``low``, those up to this id still fit.
        self.id = np.full_like(low, LARGEST)
        self.rows = np.empty((4, 0), np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        found = [self.rows]
        for slot in range(self.low.shape[1]):
            low, high = self.low[:, slot, None], self.high[:, slot, None]
            fits = allowed & (scores >= low) & (scores <= high)
            fits &= (scores > low) | (ids <= self.id[:, slot, None])
            anchor, row = np.nonzero(fits)
            found.append(np.stack([anchor, np.full(len(anchor), slot), scores[anchor, row], ids[row]]))
        rows = np.concatenate(found, axis=1)
        # Best first; ~score falls as the score rises and can't overflow.
        rows = rows[:, np.lexsort((rows[3], ~rows[2], rows[1], rows[0]))]
        head = np.flatnonzero((np.diff(rows[0], prepend=-1) != 0) | (np.diff(rows[1], prepend=-1) != 0))
        rank = np.arange(rows.shape[1]) - np.repeat(head, np.diff(np.append(head, rows.shape[1])))
        self.rows = rows[:, rank < self.k]
        # What can't be among the best of a slot any more is not looked at.
        last = self.rows[:, rank[rank < self.k] == self.k - 1]
        self.low[last[0], last[1]], self.id[last[0], last[1]] = last[2], last[3]


def _best_rows(anchors: DataFrame, packs: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of every slot (``low`` to ``high``, both included) of
    each anchor, among rows of its own label or of others.

    Packs of anchors meet packs of rows in blocks.  Each task keeps its best
    rows of a slot only, and so does the final merge of all tasks' rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, _Best]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels, anchor_ids, anchor_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
                if pair["number"] not in held:
                    low, high = (np.frombuffer(pair[c], np.int64).reshape(len(anchor_ids), -1).copy() for c in ("low", "high"))
                    held[pair["number"]] = anchor_ids, _Best(low, high, k)
                if pair["size"] != pair["anchor_size"]:
                    continue
                vectors, anchor_vectors = (np.frombuffer(pair[c], "<f8").reshape(-1, pair["size"]) for c in ("vectors", "anchor_vectors"))
                scores = _products(anchor_vectors, vectors)
                allowed = (anchor_labels[:, None] == labels) == same_label
                held[pair["number"]][1].add(scores, allowed & (anchor_ids[:, None] != ids), ids)
        for anchor_ids, best in held.values():
            anchor, slot, score, row = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[anchor]), pa.array(slot, pa.int32()), pa.array(score), pa.array(row)],
                                             names=["anchor_id", "slot", "score", "id"])

    pairs = packs.crossJoin(anchors)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(search, FOUND).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _anchor_packs(anchors: DataFrame, scale: int) -> DataFrame:
    """Anchors (``id``, ``label``, ``vector`` and their slots' limits ``low``
    and ``high``) in packs, each with a number of its own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = {i: sides for i, *sides in zip(*(batch.column(c).to_pylist() for c in ("id", "low", "high")))}
            for part in _packed([batch], PACK_ANCHORS, scale):
                ids = np.frombuffer(part["ids"][0].as_py(), "<i8").tolist()
                sides = [pa.array([np.array([limits[i][side] for i in ids], "<i8").tobytes()]) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:1]), *part.columns, *sides], names=ANCHOR_PACK)

    kinds = ("long", "int", *["binary"] * 5)
    packs = anchors.select("id", "label", "vector", "low", "high").mapInArrow(pack, ", ".join(map(" ".join, zip(ANCHOR_PACK, kinds))))
    return stored(packs, "anchor-packs")


def _percent(score: Column, percent: int, add: int = 0) -> Column:
    """``percent`` of a score, rounded down (with ``add`` 99: up), computed
    without leaving 64 bits."""
    rest = F.pmod(score, F.lit(100))
    return F.floor((score - rest) / 100) * percent + F.floor((rest * percent + add) / 100)


def _slots(positives: DataFrame, count: int) -> DataFrame:
    """Divide the scores of each anchor at the upper limits of its positives.

    The windows of the positives overlap, the slots between two upper limits
    don't: each score lies in one at most.  Returns ``id`` and the limits of
    its ``count`` slots from the top; unused ones fit no score."""
    order = Window.partitionBy("anchor_id").orderBy(F.desc("most"))
    slots = positives.where("least <= most").groupBy("anchor_id", "most").agg(F.min("least").alias("least"))
    slots = slots.select("anchor_id", "most", F.greatest("least", F.lead("most").over(order) + 1).alias("least"))
    sides = F.reverse(F.array_sort(F.collect_list(F.struct("most", "least"))))
    spare = lambda value: F.array_repeat(F.lit(value).cast("long"), F.lit(count) - F.size("sides"))
    return slots.groupBy(F.col("anchor_id").alias("id")).agg(sides.alias("sides")).select(
        "id", F.concat("sides.least", spare(LARGEST)).alias("low"), F.concat("sides.most", spare(-LARGEST)).alias("high"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    that score between two shares of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    ``is_anchor`` is a condition on them.  Components are multiplied by
    ``scale`` and rounded down, so scores (inner products with the anchor) are
    whole numbers and equal on every machine.  Higher scores come first, then
    smaller ids.  An anchor's ``positives`` are the best other rows with its
    label.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part, nor do empty vectors.  Vectors of different length have no
    score with each other.  A repeated row is a candidate each time it occurs;
    an id that anchors repeat is one anchor, and its rows are no candidates of
    each other.  Anchors without positives, and positives without negatives
    in reach, return nothing."""
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    columns = F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")
    packs = _row_packs(usable.select(*columns), scale)
    anchors = usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = stored(anchors, "anchors")

    every = anchors.withColumn("low", F.array(F.lit(-LARGEST).cast("long"))).withColumn("high", F.array(F.lit(LARGEST).cast("long")))
    found = _best_rows(_anchor_packs(every, scale), packs, True, positives)
    found = stored(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place",
                                _percent(F.col("score"), least_percent, 99).alias("least"), _percent(F.col("score"), most_percent).alias("most")), "positives")

    limited = anchors.join(_slots(found, positives), "id")
    best = _best_rows(_anchor_packs(limited, scale), packs, False, negatives)
    # A positive's window is its own slot and those below.  Slots in falling
    # order are one falling list, so its first rows are the window's best.
    merged = best.groupBy(F.col("anchor_id").alias("anchor")).agg(
        F.array_sort(F.collect_list(F.struct("slot", F.bitwise_not("score").alias("order"), "id", "score"))).alias("rows"))
    fits = F.filter("rows", lambda r: (r["score"] >= F.col("least")) & (r["score"] <= F.col("most")))
    return (found.join(merged, F.col("anchor_id") == F.col("anchor"))
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(fits, 1, negatives)).alias("place", "row"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                    "positive_score", F.col("row.score").alias("negative_score")))

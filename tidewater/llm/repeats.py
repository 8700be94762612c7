"""Passages repeated across documents, removed by suffix arrays.

The collection's suffix order is built column by column: each round puts one
more symbol in front of every string, and updates the Burrows-Wheeler transform
and the common prefixes of neighbouring suffixes.  Rounds are as many as the
longest string is long, so documents are first dealt out as short strings.

Every stretch of ``LENGTH`` bytes has an anchor: the smallest hash of its
``ANCHOR``-byte pieces.  Consecutive stretches with one anchor form a string,
and strings with one anchor go to the same task, so equal stretches always meet
there, whatever surrounds them."""

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import partitions, stored, text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
# Stretches of one string at most, which bounds the rounds.  Each piece of
# bytes is in that many stretches, so only periodic texts reach the limit.
STRETCHES = LENGTH - ANCHOR + 1
SLICE_BYTES = 4_000_000
BASE = 0x100000001B3


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every piece of ``size`` bytes, by doubling."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    out, done, power, width = None, 0, data.astype(np.uint64), 1
    while True:
        if size & width:
            if out is None:
                out, done = power, width
            else:
                n = len(data) - done - width + 1
                out, done = out[:n] * np.uint64(pow(BASE, width, 2**64)) + power[done:done + n], done + width
        if done == size:
            return out
        n = len(power) - width
        power, width = power[:n] * np.uint64(pow(BASE, width, 2**64)) + power[width:], width * 2


def _mix(value: np.ndarray) -> np.ndarray:
    value = value * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    return value * np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The anchor of every stretch of ``length`` bytes."""
    least = _mix(_hashes(data, ANCHOR))
    window, width = length - ANCHOR + 1, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = window - width
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def partners(data: np.ndarray, start: np.ndarray, size: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of these different strings may share a stretch with another.

    A stretch has its anchor and ``length - ANCHOR`` bytes around it, half of
    them or more on one side.  So two strings that share one agree in the
    anchor and that many bytes before or after it.  Strings in which the anchor
    occurs twice are kept in any case."""
    side = (length - ANCHOR + 1) // 2
    pieces, near = _hashes(data, ANCHOR), _hashes(data, side)
    mixed = _mix(pieces)
    count = size - ANCHOR + 1
    place, which = ranges(start, count), np.repeat(np.arange(len(start)), count)
    least = np.minimum.reduceat(mixed[place], np.cumsum(count) - count)
    hit = mixed[place] == least[which]
    place, which = place[hit], which[hit]
    twice = np.bincount(which, minlength=len(start)) > 1
    keep = twice.copy()
    before, after = place - side >= start[which], place + ANCHOR + side <= (start + size)[which]
    for fits, shift in ((before, -side), (after, ANCHOR)):
        key = least[which[fits]] + near[place[fits] + shift] * np.uint64(0x9E3779B97F4A7C15)
        _, group, many = np.unique(key, return_inverse=True, return_counts=True)
        keep[which[fits][many[group] > 1]] = True
    # One with a repeated anchor may share a stretch with any other of its anchor.
    return keep | np.isin(least, least[twice])


def strings_of(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Strings of documents that lie end to end in ``data``: their document,
    start, number of stretches and anchor."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    anchor = anchors(data, length)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(anchor)]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    stop = np.minimum(np.append(first[1:], len(anchor)), np.maximum(ends[doc[first]] - length + 1, first))
    count = stop - first
    pieces = -(-count // STRETCHES)
    which = np.repeat(np.arange(len(first)), pieces)
    start = first[which] + (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCHES
    return doc[start], start, np.minimum(stop[which] - start, STRETCHES), anchor[start]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of short ranges of ``data``, one after the other."""
    width = int(size.max(initial=1))
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    parts = [rows[start[i:i + 50_000]][np.arange(width) < size[i:i + 50_000, None]] for i in range(0, len(start), 50_000)]
    return np.concatenate(parts) if parts else data[:0]


def suffix_classes(data: np.ndarray, start: np.ndarray, size: np.ndarray, length: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of a collection of strings and class those of at least
    ``length`` bytes by their first ``length``.

    Each round inserts the next longer suffix of every string.  Where it goes
    follows from the place of the suffix it extends: of the suffixes with its
    first byte, it comes after as many as that byte occurs before that place in
    the transform.  Its common prefix with a neighbour is one more than the
    least common prefix between the places that both extend.  The transform,
    the prefixes and the owners are files, read and written in order each round.
    Returns per suffix its place in ``data`` and its class."""
    names = [f"{folder}/{n}" for n in ("transform", "prefixes", "owners")]
    kinds = (np.uint8, np.uint8, np.int32 if len(data) < 2**31 else np.int64)
    alphabet = np.unique(data)
    coded = np.searchsorted(alphabet, data).astype(np.uint8)
    # The end of a string sorts first and equals no other; byte 255 marks a start.
    live, depth = np.arange(len(start)), 0
    files = [coded[start + size - 1], np.zeros(len(start), np.uint8), (start + size).astype(kinds[2])]
    spot = live
    while live.size:
        for name, values in zip(names, files):
            values.tofile(name)
        transform, prefixes, owners = (np.fromfile(n, k) for n, k in zip(names, kinds))
        depth += 1
        first = transform[spot]
        order = np.argsort(transform, kind="stable")
        counts = np.bincount(transform, minlength=256)
        piles = np.cumsum(counts) - counts
        rank = np.empty(len(order), kinds[2])
        rank[order] = np.arange(len(order), dtype=kinds[2])
        # Ends come before all others, and each symbol's pile after the last.
        target = rank[spot].astype(np.int64) + len(start)
        by = np.argsort(target)
        live, spot, target, first = live[by], spot[by], target[by], first[by]
        here = target - len(start)

        def common(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """One more than the least prefix in (low, high] of the old order."""
            out, by_place = np.empty(len(low), np.int64), np.argsort(low + high)
            bounds = np.stack([low[by_place] + 1, high[by_place] + 1], 1).ravel()
            out[by_place] = np.minimum.reduceat(np.append(prefixes, 0), bounds)[::2]
            return np.minimum(out + 1, 255)

        before, after = here > piles[first], here + 1 < piles[first] + counts[first]
        up, down = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
        if before.any():
            up[before] = common(order[here[before] - 1], spot[before])
        if after.any():
            down[after] = common(spot[after], order[here[after] + 1])
        longer = size[live] > depth
        at = start[live] + size[live] - depth
        symbol = np.where(longer, coded[np.maximum(at - 1, 0)], 255).astype(np.uint8)
        slot = target - np.arange(len(target))
        files = [np.insert(transform, slot, symbol), np.insert(prefixes, slot, up.astype(np.uint8)), np.insert(owners, slot, at.astype(kinds[2]))]
        # The suffix after an inserted one now has that as its neighbour.
        files[1][target[after] + 1] = down[after]
        live, spot = live[longer], target[longer]
    prefixes, owners = files[1], files[2]
    return owners, np.cumsum(prefixes < length)


def repeated_stretches(data: np.ndarray, start: np.ndarray, count: np.ndarray, owner: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every stretch of every string, one after the other, whether it also
    is in a string with a smaller ``owner``."""
    size = count + length - 1
    text = gathered(data, start, size)
    begin = np.cumsum(size) - size
    with tempfile.TemporaryDirectory() as folder:
        place, group = suffix_classes(text, begin, size, length, folder)
    which = np.searchsorted(begin, place, side="right") - 1
    inside = place < begin[which] + count[which]
    place, group, which = place[inside], group[inside], which[inside]
    least = np.full(int(group.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner[which])
    found = np.zeros(len(text), bool)
    found[place] = least[group] < owner[which]
    return found[ranges(begin, count)]


def _spans(owner: np.ndarray, tag: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(tag), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], names=["owner", "tag", "start", "stop"])


def _meet(strings: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Covered spans of the strings of one task."""
    tag, owner, at, count = (strings[n].to_numpy() for n in ("tag", "owner", "at", "count"))
    texts = strings["bytes"].combine_chunks()
    size = count.astype(np.int64) + length - 1
    start = np.cumsum(size) - size
    data = np.frombuffer(texts.buffers()[2], np.uint8)[:int(size.sum())]
    anchor = np.concatenate([anchors(data[a:b], length)[start[i:j] - a] for i, j, a, b in _chunks(start, size)])
    # Equal strings are built into the order once, for their smallest owner;
    # those of larger owners are covered as a whole.
    code = texts.dictionary_encode()
    kind = code.indices.to_numpy().astype(np.int64)
    least = np.full(len(code.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, owner)
    later = owner > least[kind]
    yield _spans(owner[later], tag[later], at[later], at[later] + size[later])
    shown = np.full(len(least), -1)
    first = np.flatnonzero(~later)
    shown[kind[first[::-1]]] = first[::-1]
    # A string can only share stretches with others of its anchor.
    _, group, many = np.unique(anchor[shown], return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    use = shown[order[many[group[order]] > 1]]
    if use.size:
        found = [partners(data[ranges(start[part], size[part])], np.cumsum(size[part]) - size[part], size[part], length)
                 for part in _groups(anchor[use], size[use], use)]
        use = use[np.concatenate(found)]
    flags = np.zeros(0, bool)
    if use.size:
        flags = np.concatenate([repeated_stretches(data, start[part], count[part].astype(np.int64), owner[part], length)
                                for part in _groups(anchor[use], size[use], use)])
    # Repeated rows of one document share what is covered.
    offset = np.full(len(least), -1)
    offset[kind[use]] = np.cumsum(count[use].astype(np.int64)) - count[use]
    same = first[offset[kind[first]] >= 0]
    for part in np.array_split(same, max(1, len(same) // 200_000)):
        marks = flags[ranges(offset[kind[part]], count[part].astype(np.int64))]
        place = ranges(at[part].astype(np.int64), count[part].astype(np.int64))
        rows = np.repeat(part, count[part])
        head = marks.copy()
        joined = marks[1:] & marks[:-1] & (place[1:] == place[:-1] + 1) & (rows[1:] == rows[:-1])
        head[1:] &= ~joined
        tail = marks.copy()
        tail[:-1] &= ~joined
        yield _spans(owner[rows[head]], tag[rows[head]], place[head], place[tail] + length)


def _groups(key: np.ndarray, size: np.ndarray, values: np.ndarray, most: int = 4_000_000) -> list[np.ndarray]:
    """``values`` in parts of about ``most`` bytes that never part equal keys."""
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    total = np.add.reduceat(size, first).cumsum()
    cut = np.unique(np.searchsorted(total, np.arange(most, total[-1], most), side="right"))
    return np.split(values, first[cut[(cut > 0) & (cut < len(first))]])


def _chunks(start: np.ndarray, size: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[int, int, int, int]]:
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + most)))
        yield i, j, int(start[i]), int(start[j - 1] + size[j - 1])
        i = j


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes, as ``owner``, ``tag``, ``start`` and ``stop``, that
    strings of ``length`` bytes cover which also start in a text with a smaller
    ``owner``.  ``docs`` has ``owner``, ``tag`` and ``text``; the tag tells
    texts of one owner apart."""
    ship_package(docs.sparkSession)
    tasks = 2 * partitions(docs.sparkSession)
    layout = pa.schema([("tag", pa.int64()), ("owner", pa.int64()), ("at", pa.int32()), ("count", pa.uint8()), ("bytes", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                texts = [(t or "").encode() for t in part.to_pylist()]
                tag, owner = (batch.column(n).slice(done, len(part)).to_numpy() for n in ("tag", "owner"))
                done += len(part)
                data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
                doc, start, count, anchor = strings_of(data, ends, length)
                task = (anchor % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                edges = np.searchsorted(task[order], np.arange(tasks + 1))
                base = ends - [len(t) for t in texts]
                for to in np.flatnonzero(np.diff(edges)):
                    pick = order[edges[to]:edges[to + 1]]
                    d, s, n = doc[pick], start[pick], count[pick]
                    size = n + length - 1
                    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
                    strings = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(gathered(data, s, size))])
                    table = pa.Table.from_arrays([pa.array(tag[d]), pa.array(owner[d]), pa.array((s - base[d]).astype(np.int32)),
                                                  pa.array(n.astype(np.uint8)), strings], schema=layout)
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, layout, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=2))) as out:
                        out.write_table(table)
                    yield pa.RecordBatch.from_arrays([pa.array([int(to)], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["task", "strings"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, list[pa.Table]] = {}
        for batch in batches:
            for task, packed in zip(batch.column("task").to_pylist(), batch.column("strings")):
                groups.setdefault(task, []).append(pa.ipc.open_stream(packed.as_buffer()).read_all())
        while groups:
            yield from _meet(pa.concat_tables(groups.popitem()[1]), length)

    dealt = docs.mapInArrow(deal, "task int, strings binary").repartitionById(tasks, "task")
    return dealt.mapInArrow(meet, "owner long, tag long, start int, stop int")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text of ``doc_id`` and ``text`` without passages
    that a document with a smaller id has too.

    Removes each byte that a string of ``length`` bytes covers which also
    starts in a document with a smaller doc_id; overlaps count, and all strings
    are judged on the texts as they came.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes
    left; cuts can fall within a character).  A null text is empty.  Rows that
    share a doc_id do not remove each other's passages; a null doc_id counts as
    larger than any other."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("tag"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("owner"), "text")
    spans = stored(repeated_spans(rows.select("owner", "tag", "text"), length), "repeated-spans")
    spans = spans.groupBy("owner", "tag").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            bounds = lists.value_lengths().fill_null(0).to_numpy()
            flat, at = lists.flatten(), 0
            start, stop = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
            for text, n in zip(texts, bounds.tolist()):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start[at:at + n], 1)
                np.add.at(change, stop[at:at + n], -1)
                at += n
                gone = np.cumsum(change[:-1]) > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": runs, "kept": data[~gone].tobytes()})
            yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    joined = rows.join(spans, ["owner", "tag"], "left")
    result = F.arrow_udf(cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")("text", "spans")
    return joined.select("doc_id", result.alias("r")).select("doc_id", "r.*")


def repeat_digests(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document of a folder repeats others, and a digest of
    what is left."""
    left = remove_repeats(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

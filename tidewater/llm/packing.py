"""Token sequences of one length from documents, by multiway differencing."""

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chunks import ChunkEncoder, distinct_chunks, take_lists, word_encoder
from tidewater.llm.common import text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 2
# Tokens that a task packs together: enough for even windows, and little memory.
GROUP_TOKENS = 1 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@functools.lru_cache(maxsize=2)
def lower_case_encoder(definition: str) -> ChunkEncoder:
    """Encoder for a tokenizer that lower-cases and drops white space."""
    return word_encoder(definition, lambda chunk: chunk.removeprefix(" ").lower())


def balanced_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Divide items over ``count`` windows with nearly equal sums.

    Largest differencing: every item begins as a partial partition of its own,
    in which one window holds it.  The two partitions with the largest
    differences are merged again and again, the fullest window of one with the
    emptiest of the other, so that their imbalances cancel out."""
    if count < 2 or not sizes:
        return [list(range(len(sizes)))] + [[] for _ in range(count - 1)]
    # A partition: its sums in falling order, and the node that each stands for.
    # Node i below len(sizes) is item i; later ones join two nodes; -1 is empty.
    heap, joined = [], []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(count, np.int64), np.full(count, -1, np.int64)
        sums[0], nodes[0] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    turn, nodes_made = len(sizes), len(sizes)
    while len(heap) > 1:
        (_, _, a, x), (_, _, b, y) = heapq.heappop(heap), heapq.heappop(heap)
        b, y = b[::-1], y[::-1]
        both = np.flatnonzero((x >= 0) & (y >= 0))
        nodes = np.maximum(x, y)
        if both.size:
            joined.append(np.column_stack([x[both], y[both]]))
            nodes[both] = np.arange(nodes_made, nodes_made + both.size)
            nodes_made += both.size
        sums = a + b
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums, nodes))
        turn += 1
    window = np.full(nodes_made, -1, np.int64)
    found = heap[0][3]
    window[found[found >= 0]] = np.flatnonzero(found >= 0)
    pairs = np.concatenate(joined) if joined else np.empty((0, 2), np.int64)
    for node in range(nodes_made - 1, len(sizes) - 1, -1):
        window[pairs[node - len(sizes)]] = window[node]
    out = [[] for _ in range(count)]
    for item, place in enumerate(window[:len(sizes)].tolist()):
        out[place].append(item)
    return out


# A piece of a document: its doc_id, place in the document, ids, and the number of ids of the document.
Piece = tuple[int | None, int, np.ndarray, int]


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:at], total), (doc, start + at, ids[at:], total)


def _filled(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of the pieces, and the pieces left over, which together hold
    less than one window.

    There are as many windows as the pieces can fill.  What a window holds over
    its capacity is cut off and fills those with room."""
    whole = []
    rest = []
    for piece in pieces:
        while len(piece[2]) >= capacity:
            window, piece = _cut(piece, capacity)
            whole.append([window])
        if len(piece[2]):
            rest.append(piece)
    count = sum(len(p[2]) for p in rest) // capacity
    if not count:
        return whole, rest
    windows, over, short = [], [], []
    for items in balanced_windows([len(p[2]) for p in rest], count):
        window = [rest[i] for i in items]
        held = sum(len(p[2]) for p in window)
        while held > capacity:
            last = window.pop()
            held -= len(last[2])
            keep, more = _cut(last, max(0, capacity - held))
            if len(keep[2]):
                window.append(keep)
                held += len(keep[2])
            over.append(more)
        if held < capacity:
            short.append((window, capacity - held))
        windows.append(window)
    for window, room in short:
        while room:
            piece, more = _cut(over.pop(), room)
            window.append(piece)
            room -= len(piece[2])
            if len(more[2]):
                over.append(more)
    return whole + windows, over


def _short_windows(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The last pieces in windows whose lengths are falling powers of two."""
    held = sum(len(p[2]) for p in pieces)
    pieces = pieces[::-1]
    while held:
        room, window = 1 << (held.bit_length() - 1), []
        held -= room
        while room:
            piece, more = _cut(pieces.pop(), room)
            window.append(piece)
            room -= len(piece[2])
            if len(more[2]):
                pieces.append(more)
        yield window


def document_ids(texts: pa.Array, encoder: ChunkEncoder, end_id: int | None = None) -> Iterator[np.ndarray]:
    """Token ids of each text without special tokens, then ``end_id``."""
    end = np.array([] if end_id is None else [end_id], np.int32)
    for part in text_slices(texts, 4_000_000):
        chunks, codes, bounds = distinct_chunks(part, after_letters=True)
        ids, ends = take_lists(encoder(chunks), codes, bounds)
        ids = ids.to_numpy()
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.concatenate([ids[a:b], end])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    its document before it), ``length``, ``doc_tokens`` (all tokens of the
    document, ``end_id`` included), ``sequence_id``, ``offset`` in that
    sequence and ``ids`` as little-endian 32-bit numbers.

    Each task packs its documents in groups of about ``group_tokens``.  All
    sequences are full but for a task's last tokens, which get sequences with
    lengths of falling powers of two, so nothing is padded.  Most documents
    stay whole; those that are longer than a sequence, or that even out a
    window, are cut.  A null or empty text is ``end_id`` alone.  Repeated rows
    are packed like any others, and a null doc_id is kept."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, sequence = lower_case_encoder(shared.value), TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), document_ids(batch.column("text"), encoder, end_id)):
                pieces.append((doc, 0, ids, len(ids)))
                held += len(ids)
                if held >= group_tokens:
                    windows, pieces = _filled(pieces, capacity)
                    held = sum(len(p[2]) for p in pieces)
                    yield rows(windows, sequence)
                    sequence += len(windows)
        windows, pieces = _filled(pieces, capacity)
        yield rows([*windows, *_short_windows(pieces)], sequence)

    def rows(windows: list[list[Piece]], sequence: int) -> pa.RecordBatch:
        out = []
        for number, window in enumerate(windows, sequence):
            offset = 0
            for doc, start, ids, total in window:
                out.append((doc, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
        columns = zip(*out) if out else [[]] * 7
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces_of(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_pieces(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the documents of a folder into sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_pieces_of(read_table(spark, base, "documents"), path)
